"""DuckDB SQL equivalents of the `traffic` queries."""

from hitwatch.plans.rankings_sql import (
    TOTAL_BYTES,
    build_group_rankings_sql,
    build_top_ten_sql,
)

# The access log with derived epoch second, UTC hour and UTC date columns.
TIMED_LOG = """(
    SELECT *, epoch(ts)::BIGINT AS sec, to_timestamp(floor(sec / 3600) * 3600) AS hour_start,
           timezone('UTC', ts)::DATE AS day
    FROM access_log
)"""

# One window per second of each hour in which a non-empty window can start, limited to the log's time range.
_FORWARD_WINDOWS = f"""
WITH counted AS (SELECT sec, count(*) AS n FROM {TIMED_LOG} GROUP BY sec),
hours AS (SELECT DISTINCT floor(sec / 3600)::BIGINT - unnest([0, 1]) AS hour FROM counted)
SELECT sec, (sum(coalesce(n, 0)) OVER (ORDER BY sec RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING))::BIGINT AS hits
FROM (SELECT hour * 3600 + unnest(range(3600)) AS sec FROM hours) LEFT JOIN counted USING (sec)
WHERE sec BETWEEN (SELECT min(sec) FROM counted) AND (SELECT max(sec) FROM counted)
"""

_TRAILING_WINDOWS = f"""
SELECT arg_max(time_label, seq) AS time_label, (sum(count(*)) OVER last_hour)::BIGINT AS hits,
       coalesce(sum(sum(bytes)) OVER last_hour, 0)::BIGINT AS total_bytes
FROM {TIMED_LOG} GROUP BY sec
WINDOW last_hour AS (ORDER BY sec RANGE 3599 PRECEDING)
"""


def build_rolling_sum_sql(
    value_expr: str, window_seconds: int, partition_key: str = "NULL"
) -> str:
    """Build SQL that sums `value_expr` per key over the trailing `window_seconds`, up to and including the current row."""
    preceding_window = f"PARTITION BY {partition_key} ORDER BY sec RANGE BETWEEN {window_seconds - 1} PRECEDING AND 1 PRECEDING"
    same_second_window = f"PARTITION BY {partition_key}, sec ORDER BY seq"
    sum_exprs = (
        f"coalesce(sum({value_expr}) OVER ({window}), 0)"
        for window in (preceding_window, same_second_window)
    )
    return f"({' + '.join(sum_exprs)})::BIGINT"


FORWARD_HITS = f"SELECT to_timestamp(sec) AS window_start, hits FROM ({_FORWARD_WINDOWS}) WHERE hits > 0"

BUSIEST_WINDOWS = build_top_ten_sql(
    f"""
SELECT strftime(make_timestamp(sec * 1000000), '%d/%b/%Y:%H:%M:%S ')
       || (SELECT tz FROM access_log ORDER BY ts, seq LIMIT 1) AS time_label, hits
FROM ({_FORWARD_WINDOWS})
""",
    "hits DESC, time_label",
)

BUSIEST_TRAILING_WINDOWS = build_top_ten_sql(
    f"SELECT time_label, hits FROM ({_TRAILING_WINDOWS})", "hits DESC, time_label"
)

TOP_BANDWIDTH_WINDOWS = build_top_ten_sql(
    f"SELECT time_label, total_bytes FROM ({_TRAILING_WINDOWS})",
    "total_bytes DESC, time_label",
)

BUSIEST_DISJOINT_WINDOWS = f"""
WITH RECURSIVE candidates AS MATERIALIZED (SELECT * FROM ({_FORWARD_WINDOWS}) WHERE hits > 0),
chosen(rank, sec, hits, taken) AS (
    SELECT 0, NULL::BIGINT, NULL::BIGINT, []::BIGINT[]
    UNION ALL
    SELECT rank + 1, best.sec, -best.fewest, list_append(taken, best.sec)
    FROM (SELECT rank, taken, min({{'fewest': -c.hits, 'sec': c.sec}}) AS best
          FROM chosen JOIN candidates c ON len([other FOR other IN taken IF abs(other - c.sec) < 3600]) = 0
          WHERE rank < 10 GROUP BY rank, taken)
)
SELECT rank, to_timestamp(sec) AS window_start, hits FROM chosen WHERE rank > 0
"""

PEAK_WINDOW_LEADERS = build_group_rankings_sql(
    f"""
SELECT window_start, host, resource, bytes
FROM ({BUSIEST_DISJOINT_WINDOWS}) JOIN access_log ON epoch(ts) - epoch(window_start) BETWEEN 0 AND 3599
""",
    "window_start",
)

HOURLY_BANDWIDTH = f"""
WITH hours AS (
    SELECT to_timestamp(unnest(generate_series(epoch(min(hour_start))::BIGINT, max(sec), 3600))) AS hour_start
    FROM {TIMED_LOG}
)
SELECT hour_start, {TOTAL_BYTES} FROM hours LEFT JOIN {TIMED_LOG} USING (hour_start) GROUP BY hour_start
"""

TOP_BANDWIDTH_HOURS = build_top_ten_sql(
    HOURLY_BANDWIDTH, "total_bytes DESC, hour_start"
)

HOURLY_STATUS_MIX = f"""
SELECT hour_start, count(*) AS hits,
       count(*) FILTER (status // 100 = 2) AS hits_2xx, count(*) FILTER (status // 100 = 3) AS hits_3xx,
       count(*) FILTER (status // 100 = 4) AS hits_4xx, count(*) FILTER (status // 100 = 5) AS hits_5xx,
       hits - hits_2xx - hits_3xx - hits_4xx - hits_5xx AS hits_other, hits_5xx / hits AS error_rate
FROM {TIMED_LOG} GROUP BY hour_start
"""

HOURLY_ANOMALIES = f"""
WITH hours AS (
    SELECT hour, to_timestamp(midnight + hour * 3600) AS hour_start
    FROM (SELECT epoch(day) AS midnight, unnest(range(24)) AS hour FROM (SELECT DISTINCT day FROM {TIMED_LOG}))
),
counted AS (
    SELECT hour, hour_start, count(seq) AS hits, median(count(seq)) OVER (PARTITION BY hour) AS usual_hits
    FROM hours LEFT JOIN {TIMED_LOG} USING (hour_start) GROUP BY hour, hour_start
)
SELECT hour_start, hits, usual_hits, median(abs(hits - usual_hits)) OVER (PARTITION BY hour) AS spread,
       abs(hits - usual_hits) > 5 * greatest(spread, 1) AS unusual
FROM counted
"""

ROLLING_HITS = (
    f"SELECT seq, ts, {build_rolling_sum_sql('1', 3600)} AS hits FROM {TIMED_LOG}"
)

ROLLING_BYTES = f"SELECT seq, ts, {build_rolling_sum_sql('bytes', 3600)} AS total_bytes FROM {TIMED_LOG}"

_LABELED_ROLLING_HITS = (
    f"SELECT seq, time_label, hits FROM ({ROLLING_HITS}) JOIN access_log USING (seq)"
)

BUSIEST_REQUESTS = f"SELECT rank, time_label, seq, hits FROM ({build_top_ten_sql(_LABELED_ROLLING_HITS, 'hits DESC, time_label, seq')})"

RATE_LIMITED_REQUESTS = f"SELECT seq, host, ts, {build_rolling_sum_sql('1', 20, 'host')} AS hits FROM {TIMED_LOG} QUALIFY hits > 10"

HOST_PEAK_RATES = f"""
WITH rates AS (
    SELECT host, ts, count(*) OVER (PARTITION BY host ORDER BY sec RANGE 19 PRECEDING) AS burst,
           count(*) OVER (PARTITION BY host ORDER BY sec RANGE 3599 PRECEDING) AS hour
    FROM {TIMED_LOG}
)
SELECT host, max(burst) AS burst_hits, first(ts ORDER BY burst DESC, ts) AS burst_end,
       max(hour) AS hour_hits, first(ts ORDER BY hour DESC, ts) AS hour_end
FROM rates GROUP BY host
"""

TRAFFIC_GAPS = """
SELECT lag(ts) OVER (ORDER BY ts) AS gap_start, ts AS gap_end, (epoch(ts) - epoch(gap_start))::BIGINT AS gap_seconds
FROM access_log QUALIFY gap_seconds > 300
"""

LATE_ARRIVALS = f"""
SELECT seq, host, ts,
       max(sec) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - sec AS late_seconds
FROM {TIMED_LOG} QUALIFY late_seconds > 60
"""
