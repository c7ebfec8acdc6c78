"""Tests that batch jobs give the same result across incremental runs, reruns and crash recovery.

Malformed lines are synthetic and crashes are simulated.
"""

import pytest

from hitwatch import schemas
from hitwatch.jobs import daily_reports, file_load, host_totals, request_store
from hitwatch.jobs.ban_list import store_ban_list
from hitwatch.jobs.export import export_ordered_log, append_blocked_by_trigger
from hitwatch.jobs.ingest import (
    store_access_log,
    store_rejects,
    read_stored_rejects,
    read_stored_requests,
)
from hitwatch.jobs.watch_list import build_watch_list
from tests.support import (
    timestamp_at,
    list_part_files,
    make_log,
    make_dataframe,
    collect_sorted_rows,
    stopping_at,
    read_lines,
    parse_timeline,
)

SECONDS_PER_DAY = 86400


def raw(word):
    return "damaged" if word == "?" else parse_timeline(word)[0]["raw"]


def make_collected_lines(spark, tokens_by_id):
    """Build a DataFrame of raw lines from `{line_id: timeline token}`, each duplicated. `?` is a malformed line."""
    return make_dataframe(
        spark,
        [(line_id, raw(token)) for line_id, token in tokens_by_id.items()] * 2,
        "line_id bigint, raw string",
    )


def make_deliveries(spark, *files):
    rows = [
        (file_id, name, "\n".join(map(raw, timeline.split())).encode())
        for file_id, name, timeline in files
    ]
    return make_dataframe(
        spark, rows, "file_id bigint, file_name string, content binary"
    )


def test_ingest_deduplicates_partitions_by_day_and_quarantines_rejects(spark, tmp_path):
    store_access_log(make_collected_lines(spark, {9: "zG-1"}), str(tmp_path))
    lines_df = make_collected_lines(
        spark, {1: "aG0", 2: "aG0", 3: "?", 4: f"bG{SECONDS_PER_DAY}"}
    )
    for write_fn in (store_access_log, store_rejects):
        write_fn(lines_df, str(tmp_path))
        assert collect_sorted_rows(
            read_stored_requests(spark, str(tmp_path)), "seq", "host"
        ) == [(1, "a"), (2, "a"), (4, "b")]
        assert collect_sorted_rows(read_stored_rejects(spark, str(tmp_path))) == [
            (3, "damaged", "shape")
        ]
    assert sorted(partition.name for partition in tmp_path.glob("kind=requests/*")) == [
        "day=2025-06-01",
        "day=2025-06-02",
    ]


@pytest.mark.parametrize("crash", [None, "lines/run=1", "lines/run=0", "ledger/"])
def test_redelivered_file_replaces_its_rows(spark, tmp_path, crash):
    store_path = str(tmp_path)
    file_load.load_deliveries(
        make_deliveries(
            spark, (1, "a", "aG0 aG1 ?"), (2, "b", "bG2 ?"), (5, "c", "? cG3")
        ),
        store_path,
    )
    redeliveries = [(3, "c", "zG9"), (6, "a", "aG7"), (7, "b", "")]
    if crash:
        with stopping_at(file_load, "overwrite_table", crash):
            file_load.load_deliveries(make_deliveries(spark, *redeliveries), store_path)
    for _ in range(2):
        file_load.load_deliveries(
            make_deliveries(spark, *redeliveries, (8, "d", "dG4 dG4")), store_path
        )

    assert collect_sorted_rows(file_load.summarize_loaded_files(spark, store_path)) == [
        ("a", 6, 1, 0, 100, 7, 7),
        ("b", 7, 0, 0, 0, None, None),
        ("c", 5, 1, 1, 100, 3, 3),
        ("d", 8, 2, 0, 200, 4, 4),
    ]
    requests_df = file_load.read_loaded_requests(spark, store_path)
    assert collect_sorted_rows(requests_df, "file_name", "line_no", "ts") == [
        ("a", 1, 7),
        ("c", 2, 3),
        ("d", 1, 4),
        ("d", 2, 4),
    ]
    assert collect_sorted_rows(
        file_load.read_loaded_rejects(spark, store_path), "file_name", "line_no", "raw"
    ) == [("c", 1, "damaged")]
    assert not list(
        tmp_path.glob("lines/run=0/kind=*")
    ), "most of that run was superseded"


def test_single_file_redelivery_writes_only_its_own_lines(spark, tmp_path):
    file_load.load_deliveries(
        make_deliveries(spark, *((n, f"file{n}", "aG0 aG1") for n in range(20))),
        str(tmp_path),
    )
    files_before = list_part_files(tmp_path / "lines")
    file_load.load_deliveries(
        make_deliveries(spark, (20, "file7", "bG2")), str(tmp_path)
    )
    files_after = list_part_files(tmp_path / "lines")
    assert (
        files_before < files_after
        and spark.read.parquet(*map(str, files_after - files_before)).count() == 1
    )
    assert file_load.read_loaded_requests(spark, str(tmp_path)).count() == 39


@pytest.mark.parametrize("crash", [None, "rejects/"])
def test_merge_counts_each_line_once(spark, tmp_path, crash):
    store_path = str(tmp_path)
    first_batch = {1: "bG5", 2: "cG6", 3: "?"}
    host_totals.init_host_totals(make_log(spark, parse_timeline("aG1 bG2")), store_path)
    if crash:
        with stopping_at(host_totals, "overwrite_table", crash):
            host_totals.merge_host_totals(
                make_collected_lines(spark, first_batch), store_path
            )
    for batch in (first_batch, {**first_batch, 4: "cG0"}, first_batch):
        host_totals.merge_host_totals(make_collected_lines(spark, batch), store_path)
    host_totals.init_host_totals(make_log(spark, []), store_path)
    assert collect_sorted_rows(host_totals.read_host_totals(spark, store_path)) == [
        ("a", 1, 100, 1, 1, "kept"),
        ("b", 2, 200, 2, 5, "updated"),
        ("c", 2, 200, 0, 6, "inserted"),
    ]


@pytest.mark.parametrize("crash", [None, "rankings"])
def test_late_arriving_line_refreshes_only_its_day_partition(spark, tmp_path, crash):
    store_path = str(tmp_path / "store")
    daily_reports.refresh_daily_reports(
        make_collected_lines(
            spark, {1: "aG0", 2: "bG1", 3: f"cG{SECONDS_PER_DAY}", 4: "?"}
        ),
        store_path,
    )
    unaffected_files = list(tmp_path.glob("store/rankings/day=2025-06-02/part-*"))
    late_df = make_collected_lines(spark, {3: f"cG{SECONDS_PER_DAY}", 4: "?", 5: "bG2"})
    if crash:
        with stopping_at(daily_reports, "overwrite_partitions", f"/store/{crash}"):
            daily_reports.refresh_daily_reports(late_df, store_path)
    assert daily_reports.refresh_daily_reports(late_df, store_path) == [
        timestamp_at(0).date()
    ]
    assert daily_reports.refresh_daily_reports(late_df, store_path) == []

    hosts_df = daily_reports.read_daily_reports(spark, store_path).filter(
        "report = 'hosts'"
    )
    assert [row[2:] for row in collect_sorted_rows(hosts_df)] == [
        (1, "b", 2),
        (2, "a", 1),
        (1, "c", 1),
    ]
    assert unaffected_files and all(path.exists() for path in unaffected_files)
    assert spark.read.parquet(f"{store_path}/rejects").count() == 1


def test_export_orders_late_rows_by_event_time_and_overwrites_previous_export(
    spark, tmp_path
):
    export_ordered_log(
        make_log(spark, parse_timeline(f"zG{9 * SECONDS_PER_DAY}")), str(tmp_path)
    )
    positions_df = export_ordered_log(
        make_log(spark, parse_timeline("bG5 aG5 cG-1 dG0 dG0")), str(tmp_path)
    )
    assert collect_sorted_rows(positions_df, "seq", "position") == [
        (0, 3),
        (1, 4),
        (2, 1),
        (3, 1),
        (4, 2),
    ]
    assert {
        partition.name: read_lines(partition) for partition in tmp_path.glob("day=*")
    } == {
        "day=2025-05-31": [raw("cG-1")],
        "day=2025-06-01": [raw(token) for token in ("dG0", "dG0", "bG5", "aG5")],
    }


def test_ban_list_quarantines_invalid_bans(spark, tmp_path):
    ban_rows = [
        (1, "a", timestamp_at(303), timestamp_at(400), None),
        (2, None, timestamp_at(0), None, None),
        (3, "a", timestamp_at(9), timestamp_at(1), None),
    ]
    log_df = make_log(spark, parse_timeline("aF0 aF1 aF2"))
    bans_df = make_dataframe(spark, ban_rows, schemas.TABLES["host_bans"])
    for _ in range(2):
        assert collect_sorted_rows(store_ban_list(log_df, bans_df, str(tmp_path))) == [
            ("a", 2, 400, 1, 1)
        ]
    invalid_df = spark.read.parquet(f"{tmp_path}/invalid_bans")
    assert collect_sorted_rows(invalid_df, "ban_id", "problem") == [
        (2, "no host"),
        (3, "ends before it starts"),
    ]


@pytest.mark.parametrize("crash", [None, "overwrite_table", "overwrite_partitions"])
def test_maintenance_rolls_up_expired_requests_once_and_skips_unchanged_partitions(
    spark, tmp_path, crash
):
    store_path = str(tmp_path)
    cutoff = timestamp_at(10)
    log_df = make_log(
        spark,
        parse_timeline(
            f"aG-5 aG9 aG10 aG{SECONDS_PER_DAY} aG{2 * SECONDS_PER_DAY} aG-5 aF-6 aG{SECONDS_PER_DAY}"
        ),
    )
    request_store.append_requests(log_df.filter("seq < 5"), store_path)
    request_store.maintain_store(spark, store_path, cutoff)
    unaffected_files = list_part_files(tmp_path / "day=2025-06-03")
    request_store.append_requests(log_df.filter("seq >= 5"), store_path)
    if crash:
        with stopping_at(request_store, crash, store_path):
            request_store.maintain_store(spark, store_path, cutoff)
    for _ in range(2):
        request_store.append_requests(log_df, store_path)
        request_store.maintain_store(spark, store_path, cutoff)

    assert collect_sorted_rows(
        request_store.read_uncompacted_requests(spark, store_path)
    ) == collect_sorted_rows(log_df.filter("seq IN (2, 3, 4, 7)"))
    assert collect_sorted_rows(
        request_store.read_store_contents(spark, store_path).filter("tier = 'total'")
    ) == [
        ("total", timestamp_at(-5).date(), "/", None, None, 2, 200),
        ("total", timestamp_at(-5).date(), "/login", None, None, 1, 100),
        ("total", timestamp_at(9).date(), "/", None, None, 1, 100),
    ]
    assert len(list_part_files(tmp_path)) == 4 and unaffected_files < list_part_files(
        tmp_path
    )


def test_watch_list_combines_signals_bans_and_evidence(spark, tmp_path):
    log_df = make_log(
        spark, parse_timeline("aF0 aF1 aF2 aS3 bF0 bF60 bF120 cF1 cF61 cF121 dG500")
    )
    ban_rows = [
        (1, "a", timestamp_at(2), None, None),
        (2, "a", timestamp_at(3), timestamp_at(3), None),
        (3, "b", timestamp_at(0), timestamp_at(499), None),
    ]
    bans_df = make_dataframe(
        spark,
        [*ban_rows, (4, "d", timestamp_at(0), None, None)],
        schemas.TABLES["host_bans"],
    )
    assert collect_sorted_rows(build_watch_list(log_df, bans_df, str(tmp_path))) == [
        ("a", 2, 1, 1, 0, False, None, 4, 3, 2, True),
        ("b", 1, 0, 0, 0, False, "b", 3, 120, 3, False),
        ("c", 1, 0, 0, 0, False, "b", 3, 121, 0, False),
    ]
    evidence_df = spark.read.parquet(f"{tmp_path}/evidence")
    assert collect_sorted_rows(evidence_df, "seq", "raw") == collect_sorted_rows(
        log_df.filter("host != 'd'"), "seq", "raw"
    )
