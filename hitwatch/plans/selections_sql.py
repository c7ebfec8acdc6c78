"""DuckDB SQL equivalents of the `selections` plans."""

FAILED_LOGINS = "SELECT seq, host, ts, resource, raw FROM access_log WHERE status = 401"

DISTINCT_LINES = "SELECT DISTINCT ts, raw FROM access_log"

REQUESTS_BETWEEN = """
SELECT range_id, seq, host, ts, raw
FROM review_ranges JOIN access_log ON ts BETWEEN range_start AND coalesce(range_end, 'infinity')
"""

HOST_REQUESTS_BETWEEN = """
SELECT ban_id, seq, host, ts, raw
FROM host_bans JOIN access_log USING (host)
WHERE ts BETWEEN block_start AND coalesce(block_end, 'infinity')
"""

REQUESTS_IN_INTERVALS = (
    f"SELECT DISTINCT seq, host, ts, raw FROM ({HOST_REQUESTS_BETWEEN})"
)

ORDERED_LOG = """
SELECT timezone('UTC', ts)::DATE AS day, row_number() OVER (PARTITION BY day ORDER BY ts, seq) AS position, seq, raw
FROM access_log
"""
