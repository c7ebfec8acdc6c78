"""DuckDB reference SQL for the `audience` queries."""

from hitwatch.plans.rankings_sql import TOTAL_BYTES
from hitwatch.plans.traffic_sql import TIMED_LOG

_HOST_WINDOW = "(PARTITION BY host ORDER BY sec, seq)"
_PAGE_VIEW_PREDICATE = (
    "status IN (200, 304) AND (resource LIKE '%/' OR resource LIKE '%.html')"
)

_SESSION_CTES = f"""
flagged AS (SELECT *, coalesce(sec - lag(sec) OVER {_HOST_WINDOW} > 1800, true) AS opens FROM {TIMED_LOG}),
numbered AS (SELECT *, count(*) FILTER (opens) OVER {_HOST_WINDOW} AS session_no FROM flagged)
"""

HOST_SESSIONS = f"""
WITH {_SESSION_CTES}
SELECT host, session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS hits, {TOTAL_BYTES},
       first(resource ORDER BY sec, seq) AS entry_resource, last(resource ORDER BY sec, seq) AS exit_resource
FROM numbered GROUP BY host, session_no
"""

DAILY_VISITORS = f"""
WITH visits AS (SELECT host, day, day = min(day) OVER (PARTITION BY host) AS is_new FROM {TIMED_LOG} GROUP BY host, day)
SELECT day, count(*) AS hosts, count(*) FILTER (is_new) AS new_hosts, count(*) FILTER (NOT is_new) AS returning_hosts,
       (SELECT count(DISTINCT host) FROM visits week WHERE today.day - week.day BETWEEN 0 AND 6) AS week_hosts
FROM visits today GROUP BY day
"""

PAGE_TRANSITIONS = f"""
WITH moved AS (
    SELECT lag(resource) OVER {_HOST_WINDOW} AS from_page, resource AS to_page
    FROM {TIMED_LOG} WHERE {_PAGE_VIEW_PREDICATE}
    QUALIFY sec - lag(sec) OVER {_HOST_WINDOW} <= 1800
)
SELECT from_page, to_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM moved GROUP BY from_page, to_page
"""

DIRECTORY_ROLLUP = f"""
WITH paths AS (
    SELECT host, bytes, string_split(split_part(resource, '?', 1), '/') AS segments
    FROM access_log WHERE starts_with(resource, '/')
)
SELECT array_to_string(segments[1:depth], '/') || '/' AS folder, count(*) AS hits, {TOTAL_BYTES},
       count(DISTINCT host) AS hosts
FROM (SELECT *, unnest(range(1, len(segments))) AS depth FROM paths) GROUP BY folder
"""

BROKEN_RESOURCES = """
WITH served AS (
    SELECT resource, ts AS last_served_ts, seq AS last_served_seq
    FROM access_log WHERE status BETWEEN 200 AND 299 OR status = 304
    QUALIFY row_number() OVER (PARTITION BY resource ORDER BY ts DESC, seq DESC) = 1
)
SELECT resource, last_served_ts, min(ts) AS broken_ts, count(*) AS misses, count(DISTINCT host) AS hosts
FROM served JOIN access_log USING (resource)
WHERE status = 404 AND (ts, seq) > (last_served_ts, last_served_seq) GROUP BY ALL
"""

RELATED_PAGES = f"""
WITH {_SESSION_CTES},
held AS (
    SELECT host, session_no, resource AS page, count(*) OVER (PARTITION BY resource) AS visits
    FROM numbered WHERE {_PAGE_VIEW_PREDICATE} GROUP BY host, session_no, resource
),
pairs AS (
    SELECT a.page, b.page AS related_page, count(*) AS shared_visits,
           count(*) / (a.visits + b.visits - count(*)) AS similarity
    FROM held a JOIN held b USING (host, session_no) WHERE a.page != b.page
    GROUP BY a.page, b.page, a.visits, b.visits HAVING count(*) >= 2
)
SELECT page, row_number() OVER (PARTITION BY page ORDER BY similarity DESC, related_page)::INT AS rank, * EXCLUDE (page)
FROM pairs QUALIFY rank <= 10
"""

CACHE_SAVINGS = f"""
WITH RECURSIVE cacheable AS MATERIALIZED (
    SELECT resource, sec, bytes, row_number() OVER (PARTITION BY resource ORDER BY sec, seq) AS n
    FROM {TIMED_LOG} WHERE status = 200 AND bytes > 0 AND resource != '/login'
),
judged AS (
    SELECT unnest([60, 3600, 86400]) AS lifetime, resource, n, bytes, true AS fetched, sec AS cached_at,
           bytes AS cached_bytes
    FROM cacheable WHERE n = 1
    UNION ALL
    SELECT lifetime, own.resource, own.n, own.bytes, sec - cached_at >= lifetime OR own.bytes != cached_bytes AS miss,
           if(miss, sec, cached_at), if(miss, own.bytes, cached_bytes)
    FROM judged JOIN cacheable own ON own.resource = judged.resource AND own.n = judged.n + 1
)
SELECT lifetime AS lifetime_seconds, resource, count(*) AS hits, count(*) FILTER (fetched) AS fetches, {TOTAL_BYTES},
       coalesce(sum(bytes) FILTER (NOT fetched), 0)::BIGINT AS saved_bytes
FROM judged GROUP BY ALL
"""
