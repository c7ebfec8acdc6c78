"""DuckDB SQL equivalents of the `streams` plans whose results differ from any batch query."""

from hitwatch.plans import loading_sql, reports_sql, security_sql, selections_sql
from hitwatch.plans.rankings_sql import TOTAL_BYTES
from hitwatch.plans.traffic_sql import TIMED_LOG

FEED_REPORTS = reports_sql.build_standard_reports_sql(loading_sql.PARSED_REQUESTS)

HOURLY_TOTALS = f"SELECT hour_start, count(*) AS hits, {TOTAL_BYTES} FROM {TIMED_LOG} GROUP BY hour_start"

BLOCKED_LINES = f"SELECT seq, host, ts, raw FROM ({security_sql.BLOCKED_REQUESTS})"

LOCKOUT_ALERTS = f"""
WITH in_time AS (
    SELECT * FROM access_log WHERE status = 401 OR (status = 200 AND resource = '/login')
    QUALIFY ts = max(ts) OVER (PARTITION BY host ORDER BY seq)
)
SELECT host, trigger_seq, trigger_ts, block_end
FROM (WITH access_log AS (SELECT * FROM in_time) SELECT * FROM ({security_sql.LOCKOUTS}))
"""

BANNED_REQUESTS = f"""
SELECT seq, host, ts, raw, min(ban_id) AS ban_id FROM ({selections_sql.HOST_REQUESTS_BETWEEN}) GROUP BY ALL
"""
