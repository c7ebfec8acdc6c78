"""DuckDB SQL equivalents of the `reports` plans."""

from hitwatch.plans import loading_sql, rankings_sql, security_sql, traffic_sql

_FILE_LOG = f"SELECT row_number() OVER (ORDER BY file_name, line_no) AS seq, * FROM ({loading_sql.FILE_REQUESTS})"


def _build_reports_sql(
    requests_sql: str, hours_sql: str, blocked_sql: str, blocked_position_expr: str
) -> str:
    return f"""
WITH access_log AS MATERIALIZED ({requests_sql})
SELECT 'hosts' AS report, rank::BIGINT AS position, host || ',' || hits AS line FROM ({rankings_sql.TOP_HOSTS})
UNION ALL SELECT 'resources', rank, resource FROM ({rankings_sql.TOP_RESOURCES})
UNION ALL SELECT 'hours', rank, time_label || ',' || hits FROM ({hours_sql})
UNION ALL SELECT 'blocked', {blocked_position_expr}, raw FROM ({blocked_sql})
"""


def build_standard_reports_sql(requests_sql: str) -> str:
    """Build a query for the four standard reports over `requests_sql`."""
    position_expr = "row_number() OVER (ORDER BY ts, seq)"
    return _build_reports_sql(
        requests_sql,
        traffic_sql.BUSIEST_WINDOWS,
        security_sql.BLOCKED_REQUESTS,
        position_expr,
    )


STANDARD_REPORTS = build_standard_reports_sql(_FILE_LOG)

TRAILING_REPORTS = _build_reports_sql(
    _FILE_LOG,
    traffic_sql.BUSIEST_TRAILING_WINDOWS,
    security_sql.BURST_BLOCKED_REQUESTS,
    "row_number() OVER (ORDER BY ts, raw)",
)

VARIANT_REPORTS = _build_reports_sql(
    _FILE_LOG, traffic_sql.BUSIEST_REQUESTS, security_sql.BURST_BLOCKED_REQUESTS, "NULL"
)

BANDWIDTH_REPORTS = f"""
WITH access_log AS MATERIALIZED ({loading_sql.PARSED_REQUESTS})
SELECT 'clock_hours' AS report, rank::BIGINT AS position,
       strftime(timezone('UTC', hour_start), '%Y-%m-%d %H:%M:%S') AS item, total_bytes AS amount
FROM ({traffic_sql.TOP_BANDWIDTH_HOURS})
UNION ALL SELECT 'windows', * FROM ({traffic_sql.TOP_BANDWIDTH_WINDOWS})
UNION ALL SELECT 'resource_hits', * FROM ({rankings_sql.TOP_RESOURCES_BY_HITS})
UNION ALL SELECT 'resource_bytes', * FROM ({rankings_sql.RESOURCE_BANDWIDTH})
"""

PUBLISHED_FILES = f"""
WITH lines AS ({build_standard_reports_sql("FROM main.access_log")}),
texts AS (
    SELECT report, count(line) AS lines, coalesce(string_agg(line || chr(10), '' ORDER BY position), '') AS text
    FROM unnest(['hosts', 'resources', 'hours', 'blocked']) reports(report)
    LEFT JOIN lines USING (report) GROUP BY report
)
SELECT texts.report || '.txt' AS report, texts.report != 'blocked' AS plain_file, lines, strlen(text) AS size_bytes,
       if(plain_file, text, NULL) AS content
FROM texts
"""

NUMBERED_FILE_REQUESTS = f"""
WITH access_log AS MATERIALIZED (
    FROM (SELECT file_name, line_no, row_number() OVER (ORDER BY file_name, line_no) AS seq
          FROM ({loading_sql.FILE_LINES}))
    JOIN ({loading_sql.FILE_REQUESTS}) USING (file_name, line_no)
)
SELECT access_log.*, hits FROM access_log JOIN ({traffic_sql.ROLLING_HITS}) USING (seq)
"""
