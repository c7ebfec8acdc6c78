"""Verify that after each micro-batch, streaming output matches the batch operator run on all rows so far.

Attacks, malformed lines and crashes are synthetic.
"""

import random
from collections import Counter
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hitwatch import schemas
from hitwatch.operators import hourly, peaks, rankings
from hitwatch.operators.lockouts import Policy
from hitwatch.sources.feeds import read_feed
from hitwatch.streaming import bans, batches, ingest, lockouts, reports, totals
from tests import brute_force
from tests.support import (
    FAILED_LOGIN,
    SUCCESSFUL_LOGIN,
    make_arrow_table,
    timestamp_at,
    list_part_files,
    label,
    to_log_tuples,
    make_log,
    make_dataframe,
    assign_seq,
    recorded_inputs,
    make_request,
    collect_sorted_rows,
    stopping_at,
    read_lines,
    parse_timeline,
)


def remove_last_commit(out_dir):
    """Simulate a crash after the last batch was written but before Spark committed it to the checkpoint."""
    commits_dir = Path(out_dir, "checkpoint/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


class StreamHarness:
    """Manage a source directory and the streaming job that reads it, restarting the job for each batch."""

    def __init__(self, spark, base_dir, job, schema=schemas.ACCESS_LOG):
        self.folder = base_dir / "feed"
        self.out_dir = str(base_dir / "out")
        self.schema = schema
        self.requests = []
        self.folder.mkdir()
        self.start = lambda **options: job(
            read_feed(spark, str(self.folder), schema), out_dir=self.out_dir, **options
        )

    def land(self, rows):
        pq.write_table(make_arrow_table(rows, self.schema), self.folder / ".landing")
        (self.folder / ".landing").rename(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )

    def land_requests(self, requests):
        offset = len(self.requests)
        self.requests += requests
        self.land(to_log_tuples(self.requests)[offset:])

    def catch_up(self):
        self.start().awaitTermination()

    def send(self, requests):
        self.land_requests(requests)
        self.catch_up()

    def repeat_last_batch(self):
        remove_last_commit(self.out_dir)
        self.catch_up()


def make_rankings_reader(schema):
    return lambda spark, out_dir: totals.get_ranking_snapshots(
        spark, out_dir, schema
    ).read()


@pytest.mark.parametrize(
    ("job", "stored", "batch_form"),
    [
        (
            totals.stream_top_hosts,
            make_rankings_reader(totals.HOST_RANKING_SCHEMA),
            rankings.top_hosts,
        ),
        (
            totals.stream_top_resources,
            make_rankings_reader(totals.RESOURCE_RANKING_SCHEMA),
            rankings.top_resources,
        ),
        (
            totals.stream_busiest_windows,
            make_rankings_reader(totals.WINDOW_RANKING_SCHEMA),
            peaks.busiest_windows,
        ),
        (
            totals.stream_hourly_totals,
            totals.stored_hourly_totals,
            hourly.hourly_totals,
        ),
    ],
)
def test_totals_include_late_rows_and_are_idempotent_on_replay(
    spark, tmp_path, job, stored, batch_form
):
    harness = StreamHarness(spark, tmp_path, job)
    harness.send([make_request(f"h{n:02}", 5000 * n, f"/{n:02}") for n in range(20)])
    assert collect_sorted_rows(stored(spark, harness.out_dir)) == collect_sorted_rows(
        batch_form(make_log(spark, harness.requests))
    )
    late_request = make_request("h19", -900_000, "/19", tz="-400")
    harness.send(
        [
            late_request,
            make_request("h18", 1, "/00", size=-70),
            make_request("h", 2, size=None),
        ]
    )
    harness.repeat_last_batch()
    assert collect_sorted_rows(stored(spark, harness.out_dir)) == collect_sorted_rows(
        batch_form(make_log(spark, harness.requests))
    )


def test_running_query_publishes_results_as_files_arrive(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, totals.stream_top_hosts)
    query = harness.start(k=1, every="200 milliseconds")
    try:
        for timeline, expected_top_host in (
            ("aG0 aG1 bG2", (1, "a", 2)),
            ("bG3 bG4", (1, "b", 3)),
        ):
            harness.land_requests(parse_timeline(timeline))
            query.processAllAvailable()
            assert collect_sorted_rows(
                make_rankings_reader(totals.HOST_RANKING_SCHEMA)(spark, harness.out_dir)
            ) == [expected_top_host]
    finally:
        query.stop()


def test_late_logins_trigger_and_retract_lockouts(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, lockouts.stream_blocked_requests)
    for timeline, expected_blocked in [
        ("aF-3 aF-1 aG5 bF-9 bF-7 bF-5 bG7", [("b", 7)]),
        ("aF-2 bS-6", [("a", 5)]),
        ("aG299 aG300 aG-2", [("a", 5), ("a", 299)]),
    ]:
        harness.send(parse_timeline(timeline))
        assert (
            collect_sorted_rows(
                lockouts.BlockedRequestLog(spark, harness.out_dir).current(),
                "host",
                "ts",
            )
            == expected_blocked
        )


def test_stream_handles_min_and_max_timestamps(spark, tmp_path):
    min_date_offset, max_date_offset = (
        (bound - timestamp_at(0).date()).days * 86400 for bound in (date.min, date.max)
    )
    harness = StreamHarness(spark, tmp_path, lockouts.stream_blocked_requests)
    for template in ("aF{0} aF{0} aF{1} aF{1}", "aF{0} aG{0} aF{1} aG{1}"):
        harness.send(
            parse_timeline(template.format(min_date_offset, max_date_offset + 86399))
        )
    assert collect_sorted_rows(
        lockouts.BlockedRequestLog(spark, harness.out_dir).current(), "seq"
    ) == [(5,), (7,)]


def test_batch_rereads_its_output_only_to_evaluate_lockouts(spark, tmp_path):
    blocked_log = lockouts.BlockedRequestLog(spark, str(tmp_path))
    with recorded_inputs() as inputs:
        blocked_log.add(make_log(spark, parse_timeline("aF0 aF1 aF2 aG3 bG4")), 0)
    tables = ("requests", "attempts", "lockout_changes")
    assert [
        sum(f"/{table}/" in str(files) for files in inputs) for table in tables
    ] == [1, 2, 1]
    assert collect_sorted_rows(blocked_log.current(), "seq") == [(3,)]


def test_lockout_is_retracted_and_retriggered_across_minute_boundaries(spark, tmp_path):
    blocked_log = lockouts.BlockedRequestLog(spark, str(tmp_path), Policy(block=61))
    requests = []
    steps = [
        ("aF57 aF58 aF59", []),
        ("aG120 aG121", [120]),
        ("aS57", []),
        ("aF58", [120]),
        ("aF59", [59, 120]),
    ]
    for batch_id, (timeline, expected_blocked) in enumerate(steps):
        offset = len(requests)
        requests += parse_timeline(timeline)
        blocked_log.add(
            make_dataframe(spark, to_log_tuples(requests)[offset:], schemas.ACCESS_LOG),
            batch_id,
        )
        assert [
            ts for (ts,) in collect_sorted_rows(blocked_log.current(), "ts")
        ] == expected_blocked


def test_blocked_log_handles_empty_batches_nulls_and_duplicates(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, lockouts.stream_blocked_requests)
    attack = parse_timeline("aF0 aF1 aF2 aG3")
    harness.send([])
    harness.send([row | {"ts": None} for row in attack])
    harness.send(
        [
            *(row | {"host": None} for row in attack),
            *attack,
            attack[3] | {"raw": None, "status": None},
        ]
    )
    harness.land(to_log_tuples(harness.requests)[-2:] * 2)
    harness.catch_up()
    blocked_df = lockouts.BlockedRequestLog(spark, harness.out_dir).current()
    assert collect_sorted_rows(blocked_df, "seq", "raw") == [
        (11, attack[3]["raw"]),
        (12, None),
    ]


def make_out_of_order_batches(seed):
    """Generate three batches of mostly login requests spanning midnight, with many late arrivals."""
    rng = random.Random(seed)
    request_types = [FAILED_LOGIN] * 8 + [SUCCESSFUL_LOGIN, {}]
    delays = [0] * 5 + [3, 40, 900]
    requests = [
        make_request(
            rng.choice("aabc"), n - rng.choice(delays), **rng.choice(request_types)
        )
        for n in range(-750, 750)
    ]
    return [requests[:500], requests[500:752], requests[752:]]


@pytest.mark.parametrize(
    "write, crash, run_batches",
    [
        ("overwrite_table", "lockout_changes", 30),
        ("overwrite_table", "blocked_changes", 1),
        ("overwrite_partitions", "requests/closed", 1),
    ],
)
def test_blocked_log_is_correct_after_crash_recovery(
    spark, tmp_path, monkeypatch, write, crash, run_batches
):
    monkeypatch.setattr(batches, "RUN_BATCHES", run_batches)
    harness = StreamHarness(spark, tmp_path, lockouts.stream_blocked_requests)
    first_batch, second_batch, third_batch = make_out_of_order_batches(crash)
    harness.send(first_batch)
    with stopping_at(batches, write, f"/out/{crash}"):
        harness.send(second_batch)
    harness.send(third_batch)
    harness.repeat_last_batch()
    actual = collect_sorted_rows(
        lockouts.BlockedRequestLog(spark, harness.out_dir).current(), "seq"
    )
    assert [seq for (seq,) in actual] == brute_force.simulate_lockouts(
        assign_seq(harness.requests)
    )[1]


def test_rows_read_per_batch_stay_bounded_and_closed_hours_are_compacted(
    spark, tmp_path, monkeypatch
):
    row_counts = []
    original_read_partitions = batches.read_partitions

    def spy_read_partitions(spark, path, schema, partitions):
        files = [
            file for name in partitions for file in list_part_files(f"{path}/{name}")
        ]
        row_counts[-1].append(sum(pq.read_metadata(file).num_rows for file in files))
        return original_read_partitions(spark, path, schema, partitions)

    monkeypatch.setattr(batches, "read_partitions", spy_read_partitions)
    monkeypatch.setattr(batches, "RUN_BATCHES", 2)
    blocked_log = lockouts.BlockedRequestLog(spark, str(tmp_path))
    requests = []
    for batch_id in range(8):
        # Each batch has 30 minutes of failed logins, plus one with a timestamp months in the past.
        requests += [
            make_request("a", 1800 * batch_id + 5 * n, **FAILED_LOGIN)
            for n in range(360)
        ]
        requests.append(make_request("a", -5_000_000 - 7200 * batch_id, **FAILED_LOGIN))
        row_counts.append([])
        blocked_log.add(
            make_dataframe(spark, to_log_tuples(requests)[-361:], schemas.ACCESS_LOG),
            batch_id,
        )
    rows_read_per_batch = list(map(sum, row_counts))
    assert max(rows_read_per_batch[4:]) <= 1.05 * max(rows_read_per_batch[:4])
    assert len(list(tmp_path.glob("requests/recent/*/*"))) == 4
    assert {
        len(list_part_files(hour_dir))
        for hour_dir in tmp_path.glob("requests/closed/hour=*")
    } == {1}
    assert [
        seq for (seq,) in collect_sorted_rows(blocked_log.current(), "seq")
    ] == brute_force.simulate_lockouts(assign_seq(requests))[1]


@pytest.mark.parametrize(
    "job", [totals.stream_top_resources, totals.stream_busiest_windows]
)
def test_updating_one_total_does_not_rewrite_other_state_files(spark, tmp_path, job):
    harness = StreamHarness(spark, tmp_path, job)
    harness.send([make_request("a", 50_000 * n, f"/{n}") for n in range(12)])
    files_before = list_part_files(f"{harness.out_dir}/state/totals")
    harness.send([make_request("a", 200_000, "/4")])
    files_after = list_part_files(f"{harness.out_dir}/state/totals")
    assert (
        len(files_before) > 5
        and files_before < files_after
        and len(files_after - files_before) == 1
    )


def test_each_alert_is_emitted_once_in_its_triggering_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "RUN_BATCHES", 2)
    harness = StreamHarness(spark, tmp_path, lockouts.stream_lockout_alerts)
    expected = {}
    for batch_id, requests in enumerate(
        [
            *make_out_of_order_batches(0),
            parse_timeline("dF-2 dF-1"),
            parse_timeline("dS-9 dF0"),
        ]
    ):
        harness.send(requests)
        if batch_id == 2:
            harness.repeat_last_batch()
        expected = (
            dict.fromkeys(
                brute_force.simulate_alerts(assign_seq(harness.requests)), batch_id
            )
            | expected
        )
        assert collect_sorted_rows(
            lockouts.read_alerts(spark, harness.out_dir), "trigger_seq", "batch"
        ) == sorted(expected.items())
    assert set(expected.values()) == {0, 1, 2, 4}


def test_banned_requests_are_logged_once_without_leaking_temp_tables(spark, tmp_path):
    ban_rows = [
        (7, "a", timestamp_at(0), None, None),
        (3, "a", timestamp_at(5), timestamp_at(6), None),
    ]
    bans_df = make_dataframe(spark, ban_rows, schemas.TABLES["host_bans"])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    entries_before = set(checkpoint_dir.iterdir())
    harness = StreamHarness(
        spark, tmp_path, partial(bans.stream_banned_requests, bans=bans_df)
    )
    harness.send(parse_timeline("aG900000 bG5"))
    harness.send(parse_timeline("aG5 aG5 aG-1"))
    harness.repeat_last_batch()
    assert set(checkpoint_dir.iterdir()) == entries_before
    assert collect_sorted_rows(
        bans.read_banned_requests(spark, harness.out_dir), "seq", "ban_id"
    ) == [(0, 7), (2, 3), (3, 3)]


def test_each_file_is_ingested_exactly_once(spark, tmp_path, any_size):
    landing_dir = tmp_path / "landing"
    out_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    for file_name, timeline in (("new.log", "éG0"), ("old.log", "bG-9000000")):
        (landing_dir / file_name).write_bytes(
            f"damaged\r\n{parse_timeline(timeline)[0]['raw']}".encode("windows-1252")
        )
        ingest.stream_access_log(spark, str(landing_dir), out_dir).awaitTermination()
    remove_last_commit(out_dir)
    ingest.stream_access_log(spark, str(landing_dir), out_dir).awaitTermination()
    ingested_df = ingest.read_streamed_requests(spark, out_dir)
    assert collect_sorted_rows(ingested_df, "file_name", "line_no", "host") == [
        ("new.log", 2, "é"),
        ("old.log", 2, "b"),
    ]
    assert collect_sorted_rows(
        ingest.read_streamed_rejects(spark, out_dir), "file_name", "line_no"
    ) == [("new.log", 1), ("old.log", 1)]


def test_reports_update_incrementally_and_deduplicate_redelivered_lines(
    spark, tmp_path
):
    harness = StreamHarness(
        spark, tmp_path, reports.stream_reports, "line_id bigint, raw string"
    )
    lines = list(
        enumerate(
            [None, *(row["raw"] for row in parse_timeline("aF0 aF2 aF3 aG4 aS1 bG5"))]
        )
    )

    def read_report(name):
        return read_lines(f"{harness.out_dir}/{name}.txt")

    harness.land(lines[:5] * 2)
    harness.catch_up()
    assert (read_report("hosts"), read_report("blocked")) == (["a,4"], [lines[4][1]])

    harness.land(lines)
    harness.catch_up()
    harness.repeat_last_batch()
    assert (read_report("hosts"), read_report("resources"), read_report("blocked")) == (
        ["a,5", "b,1"],
        ["/login", "/"],
        [],
    )
    assert read_report("hours") == [f"{label(start)},{6 - start}" for start in range(6)]
    assert collect_sorted_rows(
        reports.read_quarantined_lines(spark, harness.out_dir), "seq", "reason"
    ) == [(0, "shape")]


def test_reports_scan_parsed_lines_once_per_downstream_table(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, reports.stream_reports, "line_id bigint, raw string"
    )
    harness.land(
        list(
            enumerate(
                ["damaged", *(row["raw"] for row in parse_timeline("aG0 aG1 bG2"))]
            )
        )
    )
    with recorded_inputs() as inputs:
        harness.catch_up()
    read_counts = Counter(file for files in inputs for file in files)
    assert max(read_counts.values()) == len(
        ["hosts", "resources", "seconds", "requests", "attempts", "rejects"]
    )
    assert read_lines(f"{harness.out_dir}/hosts.txt") == ["a,2", "b,1"]


def test_reports_handle_null_and_out_of_order_line_ids(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, reports.stream_reports, "line_id bigint, raw string"
    )
    line_a, line_b = (row["raw"] for row in parse_timeline("aG0 bG1"))
    initial_lines = [(None, line_a), (1, line_a), (5, line_a), (7, "")]
    for lines in (
        [(None, None)],
        initial_lines,
        [*initial_lines, (3, line_b), (6, "?")],
    ):
        harness.land(lines)
        harness.catch_up()
    assert read_lines(f"{harness.out_dir}/hosts.txt") == ["a,4", "b,1"]
    assert collect_sorted_rows(
        reports.read_quarantined_lines(spark, harness.out_dir), "seq", "raw"
    ) == [(6, "?"), (7, ""), (None, None)]
