"""Tests for text readers, report and table writers, and scratch storage. Corrupt files are synthetic."""

import bz2
import gzip
from pathlib import Path
from unittest.mock import Mock

import pytest

from hitwatch.operators.ingest import parse_lines
from hitwatch.session import run_concurrently
from hitwatch.sources import folders, reports, text
from hitwatch.sources.deliveries import write_log_files
from hitwatch.sources.feeds import split_by_arrival
from hitwatch.sources.reports import read_reports, write_raw_lines, write_report
from hitwatch.sources.tables import SnapshotTable, materialize, overwrite_table
from hitwatch.sources.text import read_log_lines
from tests.awkward_tables import FILE_NAMES
from tests.support import (
    make_log,
    make_dataframe,
    recorded_writes,
    collect_sorted_rows,
    settings,
    read_lines,
    parse_timeline,
)

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 12,
}


def test_lines_split_on_lf_crlf_or_cr_and_decode_as_windows_1252(
    spark, tmp_path, any_size
):
    padding = "x" * 60
    files = {
        "empty": (b"", []),
        "blank": (b"\n", [""]),
        "mixed": (
            f"{padding}\na\r\n\r b \rlast".encode(),
            [padding, "a", "", " b ", "last"],
        ),
        "coded": (
            b"\x93\xe9\x94\x80\n\xc3\xa9\n" + padding.encode() + b"\n\x81",
            ["“é”€", "Ã©", padding, ""],
        ),
        "marked": (b"\xef\xbb\xbf" + padding.encode() + b"\r\n", ["ï»¿" + padding]),
        "odd [1]+ %41": (f"{padding}\n".encode(), [padding]),
    }
    for name, (content, _) in files.items():
        (tmp_path / name).write_bytes(content)
    expected = [
        (name, n, line)
        for name, (_, lines) in files.items()
        for n, line in enumerate(lines, 1)
    ]
    assert collect_sorted_rows(read_log_lines(spark, str(tmp_path))) == sorted(expected)


@pytest.mark.parametrize("most_splits", [text.MAX_BROADCAST_SPLITS, 0])
def test_large_file_is_read_in_parallel_with_sequential_line_numbers(
    spark, tmp_path, as_if_huge, monkeypatch, most_splits
):
    monkeypatch.setattr(text, "MAX_BROADCAST_SPLITS", most_splits)
    lines = ["x" * (n % 7) for n in range(600)]
    (tmp_path / "log.txt").write_bytes("\r\n".join(lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 101}):
        lines_df = read_log_lines(spark, str(tmp_path / "log.txt"))
    assert (
        len(lines_df.inputFiles()) > 20
    ), "each task stores the lines that it has read"
    assert collect_sorted_rows(lines_df) == [
        ("log.txt", n, line) for n, line in enumerate(lines, 1)
    ]


def test_no_lines_are_lost_when_parallelism_drops_during_read(
    spark, tmp_path, as_if_huge
):
    (tmp_path / "log.txt").write_text("line\n" * 1000)
    with settings(spark, {"spark.sql.files.openCostInBytes": 1}):
        with settings(spark, {"spark.sql.leafNodeDefaultParallelism": 7}):
            lines_df = read_log_lines(spark, str(tmp_path / "log.txt"))
        with settings(spark, {"spark.sql.leafNodeDefaultParallelism": 3}):
            assert collect_sorted_rows(lines_df, "line_no") == [
                (n,) for n in range(1, 1001)
            ]


def test_reader_supports_globs_compression_and_custom_encoding(spark, tmp_path):
    (tmp_path / "web1").mkdir()
    (tmp_path / "web1/a.log").write_bytes("é".encode() + b"\xff\n")
    (tmp_path / "web1/a.log.gz").write_bytes(gzip.compress("ü\n€\n".encode()))
    (tmp_path / "web1/notes.txt").write_text("no log")
    lines_df = read_log_lines(spark, f"{tmp_path}/*/*.log*", "UTF-8")
    assert collect_sorted_rows(lines_df) == [
        ("web1/a.log", 1, "é\ufffd"),
        ("web1/a.log.gz", 1, "ü"),
        ("web1/a.log.gz", 2, "€"),
    ]


def test_all_codecs_yield_same_lines_and_are_materialized_once(
    spark, tmp_path, any_size
):
    line = parse_timeline("aG0")[0]["raw"]
    content = f"\ufeff{line}\n{line}\n".encode()
    for name, file_bytes in {
        "a.log": content,
        "a.gz": gzip.compress(content),
        "a.bz2": bz2.compress(content),
    }.items():
        (tmp_path / name).write_bytes(file_bytes)
    content_df = make_dataframe(spark, [(content.decode()[:-1],)], "value string")
    for codec in ("deflate", "lz4", "snappy"):
        content_df.write.text(f"{tmp_path}/{codec}", compression=codec)
    with recorded_writes() as plans:
        parsed_df = read_log_lines(spark, str(tmp_path), stored_as=parse_lines)
    assert (
        collect_sorted_rows(parsed_df, "line_no", "host", "raw")
        == [(1, "ï»¿a", f"ï»¿{line}")] * 6 + [(2, "a", line)] * 6
    )
    assert sum("FileScan text" in plan for plan in plans) == 1


def test_delivered_file_names_round_trip_without_path_traversal(spark, tmp_path):
    deliveries_df = make_dataframe(
        spark,
        [(name, b"line") for name in FILE_NAMES],
        "file_name string, content binary",
    )
    write_log_files(deliveries_df, f"{tmp_path}/in box")
    assert [path.name for path in tmp_path.iterdir()] == ["in box"]
    assert collect_sorted_rows(read_log_lines(spark, f"{tmp_path}/in box")) == sorted(
        (name, 1, "line") for name in FILE_NAMES
    )


@pytest.mark.parametrize("most_parts", [reports.MAX_PART_FILES, 11])
def test_multipart_report_is_unquoted_and_reads_back_in_order(
    spark, tmp_path, monkeypatch, most_parts
):
    monkeypatch.setattr(reports, "MAX_PART_FILES", most_parts)
    ranking_df = spark.range(300).selectExpr(
        "300 - id AS rank", "concat(' \"é\",', id) AS item", "id AS amount"
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        write_report(ranking_df, f"{tmp_path}/r.txt", ["item", "amount"])
    expected = [f' "é",{n},{n}' for n in reversed(range(300))]
    assert len(list(tmp_path.glob("r.txt/part-*"))) > 10
    assert read_lines(tmp_path / "r.txt") == expected
    assert collect_sorted_rows(
        read_reports(spark, {"r": f"{tmp_path}/r.txt"}), "position", "line"
    ) == list(enumerate(expected, 1))


def test_write_raw_lines_supports_overwrite_and_append(spark, tmp_path):
    requests = parse_timeline("aG2 bG1 cG1")
    expected = [requests[index]["raw"] for index in (1, 2, 0)]
    for _ in range(2):
        write_raw_lines(make_log(spark, requests), f"{tmp_path}/log")
    assert read_lines(tmp_path) == expected
    write_raw_lines(make_log(spark, requests), f"{tmp_path}/log", mode="append")
    assert read_lines(tmp_path) == expected * 2


@pytest.mark.parametrize("write", [write_raw_lines, overwrite_table])
@pytest.mark.parametrize(
    "target, held",
    [
        ("", "log.txt"),
        ("log.txt", "log.txt"),
        ("", "date=2025-06-01/access.log"),
        ("", "part-1.log"),
    ],
)
def test_writers_refuse_to_overwrite_non_output_files(
    spark, tmp_path, write, target, held
):
    (tmp_path / held).parent.mkdir(exist_ok=True)
    (tmp_path / held).write_text("precious")
    with pytest.raises(FileExistsError):
        write(make_log(spark, []), str(tmp_path / target))
    assert (tmp_path / held).read_text() == "precious"


def test_output_paths_must_not_overlap_input_globs(spark):
    folders.validate_no_path_overlap(
        spark, ["/logs/*.log", "/data/in"], ["/logs/out", "/data/input"]
    )
    for output in ("/logs", "/logs/a.log", "file:///logs/b.log/inside"):
        with pytest.raises(ValueError, match="overlaps"):
            folders.validate_no_path_overlap(spark, ["/logs/*.log"], [output])


def test_snapshot_table_reads_latest_committed_version(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert collect_sorted_rows(table.read()) == []
    for version in (8, 9, 10):
        table.write(spark.range(version - 8), version)
    assert (
        collect_sorted_rows(table.read()) == [(0,), (1,)]
        and len(list(tmp_path.iterdir())) == 2
    )
    with pytest.raises(Exception, match="made-up crash"):
        table.write(
            spark.range(1).selectExpr("bigint(raise_error('made-up crash')) AS id"), 10
        )
    assert collect_sorted_rows(table.read()) == [(0,)]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def create_scratch_file():
        return Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file://"))

    unscoped_path = create_scratch_file()
    with folders.scratch_scope(spark):
        scoped_paths = [
            create_scratch_file(),
            *run_concurrently(spark, create_scratch_file),
        ]
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)
    assert unscoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.new_scratch_path(mock_spark, "table")


def test_split_by_arrival_returns_consecutive_batches_without_data_loss(spark):
    df = spark.range(90).selectExpr("id DIV 4 AS arrival")
    batches = [
        collect_sorted_rows(batch_df) for batch_df in split_by_arrival(df, "arrival", 3)
    ]
    assert all(20 < len(batch) < 40 for batch in batches)
    assert sum(batches, []) == collect_sorted_rows(df)
