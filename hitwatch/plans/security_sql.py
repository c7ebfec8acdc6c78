"""DuckDB SQL equivalents of the `security` plans."""

from itertools import product

from hitwatch.plans.traffic_sql import TIMED_LOG, build_rolling_sum_sql

_LOGIN_SUCCESS_PREDICATE = "(status = 200 AND resource = '/login')"


def _build_lockouts_sql(
    attempts: int = 3, within_seconds: int = 20, block_seconds: int = 300
) -> str:
    """Build a recursive lockout query. Each step finds the first failure streak starting after the prior lockout."""
    return f"""
WITH RECURSIVE runs AS MATERIALIZED (
    SELECT host, seq, sec, min(sec) OVER run AS first_sec
    FROM {TIMED_LOG} WHERE status = 401 OR {_LOGIN_SUCCESS_PREDICATE}
    WINDOW run AS (PARTITION BY host ORDER BY sec, seq ROWS {attempts - 1} PRECEDING)
    QUALIFY count(*) FILTER (status = 401) OVER run = {attempts} AND sec - first_sec < {within_seconds}
),
chain(host, moment) AS (
    SELECT host, min({{'sec': sec, 'seq': seq}}) FROM runs GROUP BY host
    UNION ALL
    SELECT host, min({{'sec': sec, 'seq': seq}})
    FROM chain JOIN runs USING (host) WHERE first_sec > moment.sec + {block_seconds} GROUP BY host
)
SELECT host, moment.seq AS trigger_seq, to_timestamp(moment.sec) AS trigger_ts, trigger_ts AS block_start,
       to_timestamp(moment.sec + {block_seconds}) AS block_end
FROM chain
"""


def _build_blocked_requests_sql(lockouts_sql: str) -> str:
    return f"""
SELECT seq, host, ts, resource, status, bytes, raw FROM access_log JOIN ({lockouts_sql}) USING (host)
WHERE (ts, seq) > (trigger_ts, trigger_seq) AND ts <= block_end
"""


def _build_burst_intervals_sql(partition_key: str) -> str:
    return f"""
SELECT host, seq AS trigger_seq, ts AS trigger_ts, to_timestamp(sec + 1) AS block_start,
       to_timestamp(sec + 300) AS block_end
FROM {TIMED_LOG} WHERE status = 401
QUALIFY sec - lag(sec, 2) OVER (PARTITION BY {partition_key} ORDER BY sec, seq) < 20
"""


def _build_burst_blocked_sql(partition_key: str) -> str:
    return f"""
SELECT trigger_seq, trigger_ts, seq, host, ts, raw
FROM ({_build_burst_intervals_sql(partition_key)}) JOIN access_log USING (host) WHERE ts BETWEEN block_start AND block_end
"""


def _build_policy_outcome_sql(
    attempts: int, within_seconds: int, block_seconds: int
) -> str:
    return f"""(
WITH found AS MATERIALIZED ({_build_lockouts_sql(attempts, within_seconds, block_seconds)})
SELECT {attempts} AS attempts, {within_seconds} AS within_seconds, {block_seconds} AS block_seconds,
       (SELECT count(*) FROM found) AS lockouts, (SELECT count(DISTINCT host) FROM found) AS hosts,
       count(*) AS blocked_hits, count(*) FILTER ({_LOGIN_SUCCESS_PREDICATE}) AS blocked_logins
FROM ({_build_blocked_requests_sql("SELECT * FROM found")})
)"""


LOCKOUTS = _build_lockouts_sql()

BLOCKED_REQUESTS = _build_blocked_requests_sql(LOCKOUTS)

FAILURE_BURSTS = " UNION ALL ".join(f"""
SELECT '{scope}' AS scope, seq, host, ts, {build_rolling_sum_sql("1", 20, partition_key)} AS failures
FROM {TIMED_LOG} WHERE status = 401 QUALIFY failures >= 3
""" for scope, partition_key in (("site", "NULL"), ("host", "host")))

BLOCK_INTERVALS = _build_burst_intervals_sql("NULL")

BLOCKED_BY_TRIGGER = _build_burst_blocked_sql("NULL")

BURST_BLOCKED_REQUESTS = f"SELECT DISTINCT ts, raw FROM ({BLOCKED_BY_TRIGGER})"

HOST_BURST_BLOCKED_REQUESTS = (
    f"SELECT DISTINCT ts, raw FROM ({_build_burst_blocked_sql('host')})"
)

BURST_CONTEXT = f"""
WITH triggers AS (SELECT trigger_seq, epoch(trigger_ts)::BIGINT AS t FROM ({BLOCK_INTERVALS})),
sides AS (
    SELECT trigger_seq, 'before' AS side, t - 20 AS first_sec, t AS last_sec FROM triggers
    UNION ALL
    SELECT trigger_seq, 'after', t, t + 300 FROM triggers
)
SELECT trigger_seq, side, row_number() OVER (PARTITION BY trigger_seq, side ORDER BY ts, seq) AS n,
       seq, host, ts, resource, status
FROM sides JOIN {TIMED_LOG} ON sec BETWEEN first_sec AND last_sec
"""

BURST_CONTEXT_COUNTS = f"""
SELECT trigger_seq, side, count(*) AS hits, count(*) FILTER (status = 401) AS failures,
       count(DISTINCT host) AS hosts
FROM ({BURST_CONTEXT}) GROUP BY ALL
"""

SITE_ATTACK_EPISODES = f"""
WITH triggers AS (
    SELECT *, coalesce(epoch(trigger_ts) - epoch(lag(trigger_ts) OVER in_order) >= 20, true) AS opens
    FROM ({BLOCK_INTERVALS}) WINDOW in_order AS (ORDER BY trigger_ts, trigger_seq)
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (ORDER BY trigger_ts, trigger_seq) AS episode FROM triggers),
weighted AS (SELECT *, count(*) OVER (PARTITION BY episode, host) AS own FROM numbered)
SELECT min(trigger_ts) AS start_ts, max(trigger_ts) AS end_ts, count(*) AS triggers,
       count(DISTINCT host) AS hosts, first(host ORDER BY own DESC, host) AS top_host
FROM weighted GROUP BY episode
"""

LOCKOUT_IMPACT_DAILY = f"""
WITH judged AS (
    SELECT *, seq IN (SELECT trigger_seq FROM ({LOCKOUTS})) AS triggers,
           seq IN (SELECT seq FROM ({BLOCKED_REQUESTS})) AS blocked
    FROM {TIMED_LOG}
)
SELECT day, count(*) AS hits, count(*) FILTER (status = 401) AS failures, count(*) FILTER (triggers) AS lockouts,
       count(*) FILTER (blocked) AS blocked_hits, count(DISTINCT host) FILTER (blocked) AS blocked_hosts,
       coalesce(sum(bytes) FILTER (blocked), 0)::BIGINT AS blocked_bytes,
       count(*) FILTER (blocked AND {_LOGIN_SUCCESS_PREDICATE}) AS blocked_logins
FROM judged GROUP BY day
"""

REPEAT_OFFENDERS = f"""
WITH found AS (
    SELECT *, epoch(trigger_ts) - epoch(lag(trigger_ts) OVER (PARTITION BY host ORDER BY trigger_ts)) AS gap
    FROM ({LOCKOUTS})
),
blocked AS (SELECT host, count(*) AS hits FROM ({BLOCKED_REQUESTS}) GROUP BY host)
SELECT host, count(*) AS lockouts, count(DISTINCT timezone('UTC', trigger_ts)::DATE) AS lockout_days,
       min(trigger_ts) AS first_trigger_ts, max(trigger_ts) AS last_trigger_ts,
       min(gap)::BIGINT AS shortest_gap_seconds, coalesce(max(hits), 0) AS blocked_hits
FROM found LEFT JOIN blocked USING (host) GROUP BY host HAVING count(*) >= 2
"""

LOCKOUT_POLICY_SWEEP = " UNION ALL ".join(
    _build_policy_outcome_sql(*settings)
    for settings in product((3, 5), (20, 60), (300, 900))
)

LOCKOUT_RULE_COMPARISON = f"""
WITH judged AS (
    SELECT host, seq IN (SELECT seq FROM ({BLOCKED_REQUESTS})) AS by_lockout,
           seq IN (SELECT seq FROM ({_build_burst_blocked_sql("host")})) AS by_host_burst,
           seq IN (SELECT seq FROM ({BLOCKED_BY_TRIGGER})) AS by_site_burst
    FROM access_log
)
SELECT by_lockout, by_host_burst, by_site_burst, count(*) AS hits, count(DISTINCT host) AS hosts
FROM judged GROUP BY ALL
"""

BAN_LIST = f"""
WITH periods AS (
    SELECT host, block_start, coalesce(epoch_us(block_end), 9e18::BIGINT) AS reach, block_end, true AS is_ban
    FROM host_bans WHERE host IS NOT NULL AND block_start <= coalesce(block_end, block_start)
    UNION ALL
    SELECT host, block_start, epoch_us(block_end), block_end, false FROM ({LOCKOUTS})
),
flagged AS (
    SELECT *, coalesce(epoch_us(block_start) - 1000000 > max(reach) OVER earlier, true) AS opens
    FROM periods
    WINDOW earlier AS (PARTITION BY host ORDER BY block_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY host ORDER BY block_start) AS n FROM flagged)
SELECT host, min(block_start) AS block_start, if(count(block_end) = count(*), max(block_end), NULL) AS block_end,
       count(*) FILTER (is_ban) AS bans, count(*) FILTER (NOT is_ban) AS lockouts
FROM numbered GROUP BY host, n
"""

BAN_REVIEW = """
SELECT ban_id, host,
       CASE WHEN host IS NULL THEN 'no host' WHEN block_start IS NULL THEN 'no start'
            WHEN block_end < block_start THEN 'ends before it starts' END AS problem,
       (SELECT count(*) FROM access_log request
        WHERE request.host = ban.host AND ts BETWEEN block_start AND coalesce(block_end, 'infinity')) AS hits
FROM host_bans ban
"""

SUSPECTED_BREAK_INS = f"""
WITH attempts AS (
    SELECT *, count(*) FILTER (status = 200) OVER earlier AS run
    FROM {TIMED_LOG} WHERE status = 401 OR {_LOGIN_SUCCESS_PREDICATE}
    WINDOW earlier AS (PARTITION BY host ORDER BY sec, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT login.seq, host, login.ts, count(*) AS failures,
       login.seq IN (SELECT seq FROM ({BLOCKED_REQUESTS})) AS blocked
FROM attempts login JOIN attempts failure USING (host, run)
WHERE login.status = 200 AND failure.status = 401 AND login.sec - failure.sec <= 300
GROUP BY login.seq, host, login.ts HAVING failures >= 3
"""

SLOW_GUESSING_HOSTS = f"""
WITH counted AS (
    SELECT host, ts, count(*) OVER (PARTITION BY host ORDER BY sec RANGE 3599 PRECEDING) AS recent
    FROM {TIMED_LOG} WHERE status = 401
)
SELECT host, count(*) AS failures, max(recent) AS peak_failures, first(ts ORDER BY recent DESC, ts) AS peak_ts
FROM counted ANTI JOIN ({LOCKOUTS}) USING (host) GROUP BY host HAVING peak_failures >= 10
"""

SCANNING_HOSTS = f"""
SELECT host, hour_start, count(*) AS hits, count(*) FILTER (status IN (403, 404)) AS misses,
       count(DISTINCT resource) FILTER (status IN (403, 404)) AS missed_resources
FROM {TIMED_LOG} GROUP BY ALL HAVING missed_resources >= 10 AND 2 * misses >= hits
"""

ATTACK_CAMPAIGNS = f"""
WITH RECURSIVE minutes AS (
    SELECT host, floor(sec / 60) AS minute, count(*) OVER (PARTITION BY host) AS size
    FROM {TIMED_LOG} WHERE status = 401 GROUP BY host, minute
),
linked AS MATERIALIZED (
    SELECT a.host, b.host AS other FROM minutes a JOIN minutes b USING (minute) WHERE a.host != b.host
    GROUP BY a.host, b.host HAVING count(*) >= 3 AND 2 * count(*) >= max(greatest(a.size, b.size))
),
reached(host, other) AS (
    SELECT host, host FROM linked
    UNION
    SELECT reached.host, linked.other FROM reached JOIN linked ON reached.other = linked.host
)
SELECT host, campaign, count(*) OVER (PARTITION BY campaign) AS members, links
FROM (SELECT host, min(other) AS campaign FROM reached GROUP BY host)
JOIN (SELECT host, count(*) AS links FROM linked GROUP BY host) USING (host)
"""

WATCH_LIST = f"""
WITH findings AS (
    SELECT host, 'lockout' AS signal, NULL AS campaign FROM ({LOCKOUTS})
    UNION ALL SELECT host, 'break-in', NULL FROM ({SUSPECTED_BREAK_INS})
    UNION ALL SELECT host, 'scan', NULL FROM ({SCANNING_HOSTS})
    UNION ALL SELECT host, 'slow', NULL FROM ({SLOW_GUESSING_HOSTS})
    UNION ALL SELECT host, 'campaign', campaign FROM ({ATTACK_CAMPAIGNS})
),
suspects AS (
    SELECT host, count(DISTINCT signal)::INT AS signals, count(*) FILTER (signal = 'lockout') AS lockouts,
           count(*) FILTER (signal = 'break-in') AS break_ins, count(*) FILTER (signal = 'scan') AS scan_hours,
           bool_or(signal = 'slow') AS slow_guessing, max(campaign) AS campaign
    FROM findings GROUP BY host
),
bans AS (SELECT host, block_start, coalesce(block_end, 'infinity') AS block_end FROM host_bans),
traffic AS (
    SELECT host, count(*) AS hits, max(ts) AS last_ts,
           count(*) FILTER (EXISTS (FROM bans WHERE host = own.host AND ts BETWEEN block_start AND block_end))
               AS banned_hits
    FROM access_log own GROUP BY host
)
SELECT *, EXISTS (
    FROM bans WHERE host = suspects.host AND (SELECT max(ts) FROM access_log) BETWEEN block_start AND block_end
) AS still_banned
FROM suspects JOIN traffic USING (host)
"""
