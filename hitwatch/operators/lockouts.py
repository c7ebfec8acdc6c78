"""Login lockout detection: by default, three consecutive failures within 20 seconds block a host for five minutes.

A host's requests are ordered by timestamp, then by arrival. A successful login resets its failure count,
and any other request has no effect. During a lockout every request is blocked, and none counts as a
failure or extends the lockout.

The rule is sequential, because whether a failure counts depends on earlier lockouts. However, one
attacker may account for a third of the log, so no step processes a host's full history in a single task:

1. A sliced window finds the *candidates*: failures that would trigger a lockout if none were active.
2. Among candidates whose first failure is in the same second, only the earliest can trigger.
   That leaves at most 86,400 per host and day.
3. A lockout from the previous day can only carry over into the first minutes of a day, so each day has
   few possible entry states. For each one, the end time of the day's last lockout is precomputed.
4. These small transition tables are chained across days, and each day then selects its triggers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitwatch.functions.arrays import partition_point, let_binding
from hitwatch.functions.clock import DAY, to_epoch_second, time_bucket
from hitwatch.functions.requests import is_failed_login, is_successful_login
from hitwatch.operators.blocks import build_block_slots, filter_blocked
from hitwatch.operators.joins import LookupTable
from hitwatch.operators.slices import SlicedWindow
from hitwatch.sources.tables import materialize

# Sentinel lockout end time that is earlier than any request.
_MIN_EPOCH_SECOND = -(2**62)


@dataclass(frozen=True)
class Policy:
    """Block a host for `block` seconds after `attempts` failed logins spanning less than `within` seconds."""

    attempts: int = 3
    within: int = 20
    block: int = 300

    def __post_init__(self) -> None:
        if min(self.attempts, self.within, self.block) < 1:
            raise ValueError(f"Every setting of a policy must be at least 1: {self}")

    @classmethod
    def parse(cls, text: str) -> Policy:
        """Parse a policy from an `attempts,within,block` string such as `3,20,300`."""
        attempts, within, block = map(int, text.split(","))
        return cls(attempts, within, block)


DEFAULT_POLICY = Policy()


def select_login_attempts(
    log: DataFrame, failure: Column | None = None, success: Column | None = None
) -> DataFrame:
    """Return the failed and successful login attempts: `host, sec, seq, failed`.

    `failure` and `success` override the default predicates for sites with different login responses.
    """
    is_failure = is_failed_login() if failure is None else failure
    is_success = is_successful_login() if success is None else success
    return log.filter(is_failure | is_success).select(
        "host",
        to_epoch_second().alias("sec"),
        "seq",
        F.coalesce(is_failure, F.lit(False)).alias("failed"),
    )


def lockouts(
    log: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    failure: Column | None = None,
    success: Column | None = None,
) -> DataFrame:
    """Return all lockouts: `host, trigger_seq, trigger_ts, block_start, block_end`."""
    return find_lockouts_by_policy(
        materialize(select_login_attempts(log, failure, success)), [policy]
    ).drop("policy")


def build_lockout_lookup(
    lockouts_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> LookupTable:
    """Build the block slot lookup table (see `build_block_slots`) for the lockouts detected under `policy`."""
    return build_block_slots(lockouts_df, F.lit(policy.block), at_once=True)


def blocked_requests(
    log: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    failure: Column | None = None,
    success: Column | None = None,
) -> DataFrame:
    """Return the requests made while their host was locked out, excluding the triggering request."""
    return filter_blocked(
        log,
        build_lockout_lookup(lockouts(log, policy, failure, success), policy),
        policy.block,
    )


def get_policy_setting(policies: Sequence[Policy], name: str) -> Column:
    """Look up the setting `name` for each row, using the `policy` column as an index into `policies`."""
    return F.get(F.lit([getattr(policy, name) for policy in policies]), "policy")


def find_lockout_candidates(
    attempts_df: DataFrame, policies: Sequence[Policy]
) -> DataFrame:
    """Find failures that complete a streak meeting a policy's thresholds: `policy, host, first_sec, sec, seq`.

    `first_sec` is the time of the streak's first failure. A host's earliest candidate always triggers a lockout.
    """
    # Columns holding the times of the current and preceding attempts. A preceding successful login is null.
    time_cols = [
        "sec",
        *(f"back_{n}" for n in range(1, max(policy.attempts for policy in policies))),
    ]
    window = SlicedWindow.fit(attempts_df, ["host"], ["sec", "seq"])
    failures_df = window.previous(
        attempts_df, F.when(F.col("failed"), F.col("sec")), time_cols[1:]
    ).filter("failed")

    def get_streak_start(policy: Policy) -> Column:
        streak_cols = time_cols[: policy.attempts]
        all_failed = " AND ".join(f"{name} IS NOT NULL" for name in streak_cols)
        return F.expr(
            f"if({all_failed} AND sec - {streak_cols[-1]} < {policy.within}, {streak_cols[-1]}, NULL)"
        )

    streak_starts = F.posexplode(F.array(*map(get_streak_start, policies))).alias(
        "policy", "first_sec"
    )
    return failures_df.select(streak_starts, "host", "sec", "seq").filter(
        F.isnotnull("first_sec")
    )


def find_lockouts_by_policy(
    attempts_df: DataFrame, policies: Sequence[Policy]
) -> DataFrame:
    """Find the lockouts for multiple policies at once from the output of `select_login_attempts`.

    Returns `policy`, an index into `policies`, followed by the columns of `lockouts`. All policies share
    the same scans, but `attempts_df` is still scanned several times, so it should be materialized.
    """
    block_seconds = get_policy_setting(policies, "block")
    candidate = F.struct(
        "first_sec",
        "trigger.sec",
        "trigger.seq",
        (F.col("trigger.sec") + block_seconds).alias("end"),
    )
    daily_df = (
        find_lockout_candidates(attempts_df.filter(F.isnotnull("host")), policies)
        .groupBy("policy", "host", "first_sec")
        .agg(F.min(F.struct("sec", "seq")).alias("trigger"))
        .groupBy("policy", "host", time_bucket("first_sec", DAY).alias("day"))
        .agg(F.sort_array(F.collect_list(candidate)).alias("candidates"))
        .withColumn(
            "most_lockouts",
            F.least(F.size("candidates"), (DAY / block_seconds).cast("int") + 1),
        )
    )
    # Every day has a match, but an inner join would add a filter to one side only and so compute `daily_df` twice.
    with_carryover_df = daily_df.join(
        _compute_lockout_carryover(daily_df, policies),
        ["policy", "host", "day"],
        "left",
    )
    triggers_df = with_carryover_df.select(
        "policy", "host", F.inline(_find_daily_triggers())
    )
    return triggers_df.selectExpr(
        "policy",
        "host",
        "seq AS trigger_seq",
        "timestamp_seconds(sec) AS trigger_ts",
        "timestamp_seconds(sec) AS block_start",
        "timestamp_seconds(end) AS block_end",
    )


def _count_candidates_started_by(candidates: Column, cutoff_sec: Column) -> Column:
    """Count the sorted candidates whose first failure is at or before `cutoff_sec`."""
    return partition_point(
        candidates, lambda candidate: candidate["first_sec"] <= cutoff_sec
    )


def _find_next_trigger(candidates: Column, locked_until: Column) -> Column:
    """Return the first candidate whose first failure is after `locked_until`, or null if there is none."""
    return F.get(candidates, _count_candidates_started_by(candidates, locked_until))


def _find_next_lockout_end(candidates: Column, locked_until: Column) -> Column:
    return F.coalesce(_find_next_trigger(candidates, locked_until)["end"], locked_until)


def _repeat(
    num_iterations: Column, initial_state: Column, step: Callable[[Column], Column]
) -> Column:
    return F.aggregate(
        F.array_repeat(F.lit(0), num_iterations),
        initial_state,
        lambda state, _: step(state),
    )


def _find_daily_triggers() -> Column:
    """Select the `candidates` that trigger by repeatedly taking the next one after the last lockout or `locked_until`."""

    def append_next_trigger(triggers: Column) -> Column:
        last_end = F.coalesce(
            F.try_element_at(triggers, F.lit(-1))["end"], F.col("locked_until")
        )
        next_trigger = _find_next_trigger(F.col("candidates"), last_end)
        return let_binding(
            next_trigger,
            lambda x: F.when(x.isNull(), triggers).otherwise(
                F.array_append(triggers, x)
            ),
        )

    return _repeat(
        F.col("most_lockouts"), F.slice("candidates", 1, 0), append_next_trigger
    )


def _build_daily_transitions(policies: Sequence[Policy]) -> Column:
    """Map each possible first trigger of a `day` to the end of that day's last lockout: `first_sec, end`.

    The first trigger is either one of the `candidates` within the previous day's carryover range, or
    the next one after that range. A whole day can therefore be treated as a short list of long candidates.
    """
    candidates = F.col("candidates")
    max_carryover_sec = (
        F.col("day") * DAY
        + get_policy_setting(policies, "within")
        + get_policy_setting(policies, "block")
    )

    def build_transition(first_trigger: Column) -> Column:
        last_end = _repeat(
            F.col("most_lockouts") - 1,
            first_trigger["end"],
            partial(_find_next_lockout_end, candidates),
        )
        return F.struct(
            first_trigger["first_sec"].alias("first_sec"), last_end.alias("end")
        )

    return F.transform(
        F.slice(
            candidates,
            1,
            _count_candidates_started_by(candidates, max_carryover_sec) + 1,
        ),
        build_transition,
    )


def _compute_lockout_carryover(
    daily_df: DataFrame, policies: Sequence[Policy]
) -> DataFrame:
    """Compute `locked_until` for each day with candidates: the end of the last lockout from earlier days."""

    def apply_transition(acc: Column, day: Column) -> Column:
        return F.array_append(
            acc, _find_next_lockout_end(day["ways"], F.try_element_at(acc, F.lit(-1)))
        )

    daily_summary = F.struct("day", _build_daily_transitions(policies).alias("ways"))
    hosts_df = daily_df.groupBy("policy", "host").agg(
        F.sort_array(F.collect_list(daily_summary)).alias("days")
    )
    lockout_ends = F.aggregate(
        "days", F.array(F.lit(_MIN_EPOCH_SECOND)), apply_transition
    )
    carryovers = F.arrays_zip(
        F.col("days.day").alias("day"), lockout_ends.alias("locked_until")
    )
    return hosts_df.select("policy", "host", F.inline(carryovers))
