"""Two streaming implementations of login lockout detection.

`stream_lockout_alerts` emits alerts immediately and never retracts them. `stream_blocked_requests` is
exact: a late login produces the same result as if it had arrived on time.

Neither uses per-key state, which would send all of an attacker's rows to one task. Each micro-batch runs the
batch operator over its own rows and the recent logins of the same hosts, which are stored in tables.
A job's policy therefore must not change while it uses the same output directory.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitwatch.functions.clock import to_epoch_second, time_bucket
from hitwatch.operators.joins import LookupTable, broadcast_or_salted_join
from hitwatch.operators.lockouts import (
    DEFAULT_POLICY,
    Policy,
    find_lockouts_by_policy,
    select_login_attempts,
)
from hitwatch.operators.periods import cut_spans, in_piece, with_slot
from hitwatch.operators.slices import SlicedWindow
from hitwatch.session import run_concurrently
from hitwatch.sources.tables import materialize, materialize_with_metrics
from hitwatch.streaming.batches import BatchLog, for_each_batch, expand_minutes

_REQUESTS_SCHEMA = "seq bigint, host string, ts timestamp, raw string"
_ATTEMPTS_SCHEMA = "host string, sec bigint, seq bigint, failed boolean"
_LOCKOUTS_SCHEMA = (
    "host string, trigger_seq bigint, trigger_ts timestamp, block_end timestamp"
)


def stream_lockout_alerts(
    requests: DataFrame,
    out_dir: str,
    policy: Policy = DEFAULT_POLICY,
    every: str | None = None,
) -> StreamingQuery:
    """Write an alert for each lockout in the same batch as the failed login that triggers it.

    Batches must arrive in `seq` order. A login attempt is dropped if its host already has one with a
    later event time, since the alerts it could affect have already been emitted.
    """

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        since = batch_df.agg(F.min("sec")).first()[0]
        if since is None:
            return
        attempts_log = BatchLog(spark, f"{out_dir}/attempts", _ATTEMPTS_SCHEMA)
        alerts_log = _get_alerts_log(spark, out_dir)

        watermarks_df = (
            attempts_log.read(batch_id, since)
            .groupBy("host")
            .agg(F.max("sec").alias("clock"))
        )
        candidates_df = broadcast_or_salted_join(
            batch_df, watermarks_df, ["host"], "left"
        ).filter("clock IS NULL OR sec >= clock")
        running_max_df = SlicedWindow.fit(batch_df, ["host"], ["seq"]).running_max(
            candidates_df, F.col("sec"), "reached"
        )
        on_time_df = attempts_log.write(
            running_max_df.filter("sec = reached"), F.col("sec"), batch_id
        )

        recent_alerts_df = alerts_log.read(
            batch_id, since - policy.within - policy.block
        )
        new_alerts_df = _recompute_lockouts(
            _get_earliest_attempt_times(on_time_df),
            recent_alerts_df,
            attempts_log.read(batch_id + 1, since - policy.within),
            policy,
        )
        alerts_log.write(new_alerts_df, to_epoch_second("trigger_ts"), batch_id)

    return for_each_batch(
        select_login_attempts(requests), write_alerts, out_dir, every, cache=True
    )


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the alerts emitted so far: `host, trigger_seq, trigger_ts, block_end, batch`."""
    return _get_alerts_log(spark, out_dir).read()


def stream_blocked_requests(
    requests: DataFrame,
    out_dir: str,
    policy: Policy = DEFAULT_POLICY,
    every: str | None = None,
) -> StreamingQuery:
    """Update the `BlockedRequestLog` in `out_dir` with each batch. Rows may arrive out of order."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        BlockedRequestLog(batch_df.sparkSession, out_dir, policy).add(
            batch_df, batch_id
        )

    return for_each_batch(requests, process_batch, out_dir, every)


class BlockedRequestLog:
    """An incremental view that, after every batch, equals `blocked_requests` over all rows received so far.

    Lockouts and blocked requests are stored as changelogs: +1 for an insertion and -1 for a retraction caused by
    a late login. A batch evaluates its own requests and reprocesses older ones only for the minutes in which
    a lockout has changed. It rereads login history only as far back as its own logins can affect the result.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        self.spark = spark
        self.policy = policy
        self.requests = BatchLog(spark, f"{out_dir}/requests", _REQUESTS_SCHEMA)
        self.attempts = BatchLog(spark, f"{out_dir}/attempts", _ATTEMPTS_SCHEMA)
        self.lockout_changes = BatchLog(
            spark, f"{out_dir}/lockout_changes", f"{_LOCKOUTS_SCHEMA}, change bigint"
        )
        self.blocked_changes = BatchLog(
            spark, f"{out_dir}/blocked_changes", f"{_REQUESTS_SCHEMA}, change bigint"
        )

    def current(self, minutes: Collection[int] | None = None) -> DataFrame:
        """Return the currently blocked requests, optionally limited to `minutes`: `seq, host, ts, raw`."""
        return _compute_net_changes(self.blocked_changes.read(minutes=minutes)).drop(
            "change"
        )

    def add(self, requests: DataFrame, batch_id: int) -> DataFrame:
        """Process one batch and return the requests it blocked or unblocked, with their `change`."""
        (new_requests_df, new_minutes), changed_minutes = run_concurrently(
            self.spark,
            partial(
                self.requests.write_with_minutes, requests, to_epoch_second(), batch_id
            ),
            partial(self._revise_lockouts, select_login_attempts(requests), batch_id),
        )
        changes_df = self._judge(
            new_requests_df, new_minutes, changed_minutes, batch_id
        )
        return self.blocked_changes.write(changes_df, to_epoch_second(), batch_id)

    def _judge(
        self,
        new_requests_df: DataFrame,
        new_minutes: list[int],
        changed_minutes: set[int],
        batch_id: int,
    ) -> DataFrame:
        """Join new requests to all lockout changes, and earlier requests to this batch's lockout changes."""
        prior_requests_df = self.requests.read(batch_id, minutes=changed_minutes).drop(
            "batch"
        )
        candidates_df = new_requests_df.withColumn("new_request", F.lit(True)).union(
            prior_requests_df.withColumn("new_request", F.lit(False))
        )
        lookback_minutes = expand_minutes(new_minutes, -self.policy.block, 0)
        is_new = F.col("batch") == batch_id
        lockouts_df = self.lockout_changes.read(
            batch_id + 1, minutes={*lookback_minutes, *changed_minutes}
        ).select(
            "host",
            "change",
            F.struct("trigger_ts", "trigger_seq").alias("trigger"),
            to_epoch_second("trigger_ts").alias("first_sec"),
            to_epoch_second("block_end").alias("last_sec"),
            F.explode(
                F.when(is_new, F.lit([True, False])).otherwise(F.lit([True]))
            ).alias("new_request"),
        )
        joined_df = LookupTable.store(
            cut_spans(lockouts_df), ["host", "slot", "new_request"]
        ).join(with_slot(candidates_df))
        blocked_df = joined_df.filter(
            in_piece() & (F.struct("ts", "seq") > F.col("trigger"))
        )
        return _compute_net_changes(
            blocked_df.select("seq", "host", "ts", "raw", "change")
        )

    def _revise_lockouts(self, attempts_df: DataFrame, batch_id: int) -> set[int]:
        """Recompute lockouts for the hosts returned by `_unsettled` and return the affected minutes."""
        policy = self.policy
        _, new_minutes = self.attempts.write_with_minutes(
            attempts_df, F.col("sec"), batch_id
        )
        hosts_df, metrics = materialize_with_metrics(
            self._unsettled(new_minutes, batch_id), since=F.min("since")
        )
        since = metrics["since"]
        if since is None:
            return set()

        prior_changes_df = self.lockout_changes.read(
            batch_id, since - policy.within - policy.block
        ).join(hosts_df, "host")
        is_unaffected = to_epoch_second("trigger_ts") < F.col("since")
        recent_attempts_df = self.attempts.read(batch_id + 1, since - policy.within)
        recomputed_df = _recompute_lockouts(
            hosts_df,
            _compute_net_changes(prior_changes_df.filter(is_unaffected)),
            recent_attempts_df,
            policy,
        ).withColumn("change", F.lit(1))
        retractions_df = (
            prior_changes_df.filter(~is_unaffected)
            .withColumn("change", F.negative("change"))
            .select(*recomputed_df.columns)
        )
        changes_df = _compute_net_changes(recomputed_df.union(retractions_df))
        _, trigger_minutes = self.lockout_changes.write_with_minutes(
            changes_df, to_epoch_second("trigger_ts"), batch_id
        )
        return expand_minutes(trigger_minutes, 0, policy.block)

    def _unsettled(self, new_minutes: list[int], batch_id: int) -> DataFrame:
        """Return each host's earliest new attempt with enough nearby failures to affect a lockout: `host, since`."""
        sec, within = F.col("sec"), self.policy.within
        nearby_attempts_df = self.attempts.read(
            batch_id + 1, minutes=expand_minutes(new_minutes, -within, within)
        )
        # These sliding windows overlap by half, so any failure streak that triggers a lockout fits within one.
        window_id = F.explode(
            F.array(time_bucket(sec, within), time_bucket(sec, within) + 1)
        )
        windows_df = (
            nearby_attempts_df.withColumn("stretch", window_id)
            .groupBy("host", "stretch")
            .agg(
                F.count_if("failed").alias("failures"),
                F.min(F.when(F.col("batch") == batch_id, sec)).alias("sec"),
            )
        )
        return _get_earliest_attempt_times(
            windows_df.filter(
                (F.col("failures") >= self.policy.attempts) & sec.isNotNull()
            )
        )


def _get_alerts_log(spark: SparkSession, out_dir: str) -> BatchLog:
    return BatchLog(spark, f"{out_dir}/alerts", _LOCKOUTS_SCHEMA)


def _get_earliest_attempt_times(attempts_df: DataFrame) -> DataFrame:
    """Return the epoch second of each host's earliest attempt: `host, since`."""
    return attempts_df.groupBy("host").agg(F.min("sec").alias("since"))


def _recompute_lockouts(
    hosts_df: DataFrame,
    prior_lockouts_df: DataFrame,
    attempts_df: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Recompute each host's lockouts from its `since` second onward, given its prior lockouts.

    An attempt counts only if it follows the end of the last prior lockout and can still be part of a failure streak.
    """
    ends_df = prior_lockouts_df.groupBy("host").agg(
        to_epoch_second(F.max("block_end")).alias("end")
    )
    cutoffs_df = hosts_df.join(ends_df, "host", "left").selectExpr(
        "host", f"greatest(since - {policy.within}, end) AS after"
    )
    eligible_df = (
        broadcast_or_salted_join(attempts_df, cutoffs_df, ["host"])
        .filter("sec > after")
        .select("host", "sec", "seq", "failed")
    )
    return find_lockouts_by_policy(materialize(eligible_df), [policy]).select(
        "host", "trigger_seq", "trigger_ts", "block_end"
    )


def _compute_net_changes(changes_df: DataFrame) -> DataFrame:
    """Sum `change` for each distinct row and drop rows whose net change is zero."""
    key_cols = [name for name in changes_df.columns if name not in ("change", "batch")]
    return (
        changes_df.groupBy(*key_cols)
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )
