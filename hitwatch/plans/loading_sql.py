"""DuckDB SQL equivalents of the `loading` plans."""

from hitwatch.functions.parsing import LINE_PATTERN, REQUEST_PATTERN
from hitwatch.plans.rankings_sql import TOTAL_BYTES, build_group_rankings_sql

# The windows-1252 characters for bytes 0x80 to 0x9F, with U+FFFD for undefined bytes.
_CP1252_HIGH_CHARS = bytes(range(0x80, 0xA0)).decode("windows-1252", "replace")
_REQUEST_COLUMNS = "host, ts, tz, time_label, resource, status, bytes, raw"


def _build_full_match_literal(pattern: str) -> str:
    """Build an anchored regex literal. Uses POSIX classes, as DuckDB's whitespace shorthand omits vertical tab."""
    return (
        "'(?s)^"
        + pattern.replace(r"\s", "[[:space:]]").replace(r"\S", "[^[:space:]]")
        + "$'"
    )


def _build_parse_sql(lines_sql: str) -> str:
    return rf"""(
SELECT * EXCLUDE (f), f.host AS host, f.tz AS tz, f.time || ' ' || f.tz AS time_label,
       CASE WHEN regexp_full_match(f.time, '\d\d/[A-Za-z]{{3}}/\d{{4}}:\d\d:\d\d:\d\d') AND f.time[8:11] != '0000'
            THEN timezone('UTC', try_strptime(f.time, '%d/%b/%Y:%H:%M:%S')) END AS ts,
       regexp_extract(f.request, {_build_full_match_literal(REQUEST_PATTERN)}, 1) AS resource, try_cast(f.status AS INT) AS status,
       CASE WHEN regexp_full_match(f.size, '\d{{1,18}}') THEN f.size::BIGINT END AS bytes,
       CASE WHEN coalesce(f.host, '') = '' THEN 'shape' WHEN ts IS NULL THEN 'time' END AS reason
FROM (SELECT *, regexp_extract(raw, {_build_full_match_literal(LINE_PATTERN)}, ['host', 'time', 'tz', 'request', 'status', 'size']) AS f
      FROM ({lines_sql}))
)"""


_PARSED_LINES = _build_parse_sql(
    "SELECT line_id AS seq, server, received_at, raw, count(*) AS sent FROM log_lines GROUP BY ALL"
)

_LATEST_FILES = "SELECT * FROM log_files QUALIFY file_id = max(file_id) OVER (PARTITION BY file_name)"

FILE_LINES = rf"""
WITH coded AS (
    SELECT file_name, [('0x' || pair)::INT FOR pair IN regexp_extract_all(hex(content), '..')] AS codes
    FROM ({_LATEST_FILES})
),
decoded AS (
    SELECT file_name, [if(c BETWEEN 128 AND 159, '{_CP1252_HIGH_CHARS}'[c - 127], chr(c)) FOR c IN codes] AS characters
    FROM coded
),
divided AS (
    SELECT file_name, regexp_extract_all(array_to_string(characters, ''), '[^\r\n]*(\r\n|\r|\n)|[^\r\n]+') AS lines
    FROM decoded
)
SELECT file_name, generate_subscripts(lines, 1) AS line_no,
       regexp_replace(unnest(lines), '[\r\n\x{{FFFD}}]', '', 'g') AS raw
FROM divided
"""

FILE_REQUESTS = f"SELECT file_name, line_no, {_REQUEST_COLUMNS} FROM {_build_parse_sql(FILE_LINES)} WHERE reason IS NULL"

PARSED_REQUESTS = (
    f"SELECT seq, {_REQUEST_COLUMNS} FROM {_PARSED_LINES} WHERE reason IS NULL"
)

REJECTED_LINES = (
    f"SELECT seq, raw, reason FROM {_PARSED_LINES} WHERE reason IS NOT NULL"
)

INGEST_AUDIT = f"""
SELECT server, timezone('UTC', received_at)::DATE AS day, sum(sent)::BIGINT AS received,
       sum(sent - 1)::BIGINT AS resent, count(*) FILTER (reason IS NULL) AS parsed, count(reason) AS rejected,
       count(*) FILTER (reason IS NULL AND bytes IS NULL) AS no_bytes,
       count(*) FILTER (reason IS NULL AND tz != '-0400') AS odd_offsets
FROM {_PARSED_LINES} GROUP BY ALL
"""

DELIVERY_LAG = f"""
SELECT server, timezone('UTC', received_at)::DATE AS day, count(*) AS requests, count(*) FILTER (lag > 60) AS late,
       min(lag) AS min_lag_seconds, max(lag) AS max_lag_seconds
FROM (SELECT *, (floor(epoch(received_at)) - epoch(ts))::BIGINT AS lag FROM {_PARSED_LINES} WHERE reason IS NULL)
GROUP BY ALL
"""

LOADED_FILES = f"""
SELECT file_name, file_id, count(ts) AS requests, count(reason) AS rejected,
       coalesce(sum(bytes) FILTER (reason IS NULL), 0)::BIGINT AS total_bytes, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({_LATEST_FILES}) LEFT JOIN {_build_parse_sql(FILE_LINES)} USING (file_name) GROUP BY ALL
"""

MERGED_HOST_TOTALS = f"""
SELECT host, count(*) AS hits, {TOTAL_BYTES}, min(ts) AS first_ts, max(ts) AS last_ts,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS outcome
FROM (SELECT host, ts, bytes, false AS is_new FROM access_log
      UNION ALL
      SELECT host, ts, bytes, true FROM ({PARSED_REQUESTS}))
GROUP BY host
"""

DAILY_RANKINGS = build_group_rankings_sql(
    f"SELECT *, timezone('UTC', ts)::DATE AS day FROM ({PARSED_REQUESTS})", "day"
)

MAINTAINED_STORE = f"""
WITH dated AS (SELECT *, timezone('UTC', ts)::DATE AS day FROM access_log)
SELECT 'request' AS tier, day, resource, seq, raw, 1::BIGINT AS hits, coalesce(bytes, 0) AS total_bytes
FROM dated WHERE day >= DATE '2025-06-02'
UNION ALL
SELECT 'total', day, resource, NULL, NULL, count(*), {TOTAL_BYTES}
FROM dated WHERE day < DATE '2025-06-02' GROUP BY day, resource
"""
