"""End-to-end tests that generate text reports from a text log via the jobs and the CLI."""

import pytest

from hitwatch import cli
from hitwatch.jobs.reports import (
    publish_report_files,
    get_report_paths,
    run_reports,
    run_trailing_reports,
    run_variant_reports,
)
from tests.support import make_log, collect_sorted_rows, read_lines, parse_timeline

# Sample log reverse-engineered from the expected reports below. One host has repeated failed logins.
SAMPLE_LOG = """\
199.72.81.55 - - [01/Jul/1995:00:00:01 -0400] "POST /login HTTP/1.0" 401 1420
unicomp6.unicomp.net - - [01/Jul/1995:00:00:06 -0400] "GET /shuttle/countdown/ HTTP/1.0" 200 4000
199.72.81.55 - - [01/Jul/1995:00:00:09 -0400] "POST /login HTTP/1.0" 401 1420
burger.letters.com - - [01/Jul/1995:00:00:11 -0400] "GET /shuttle/countdown/liftoff.html HTTP/1.0" 304 0
199.72.81.55 - - [01/Jul/1995:00:00:12 -0400] "POST /login HTTP/1.0" 401 1420
199.72.81.55 - - [01/Jul/1995:00:00:13 -0400] "POST /login HTTP/1.0" 401 1420
199.72.81.55 - - [01/Jul/1995:00:00:14 -0400] "POST /login HTTP/1.0" 401 1420
burger.letters.com - - [01/Jul/1995:00:00:14 -0400] "GET /shuttle/countdown/ HTTP/1.0" 200 4000
burger.letters.com - - [01/Jul/1995:00:00:15 -0400] "GET /shuttle/countdown/liftoff.html HTTP/1.0" 304 0
199.72.81.55 - - [01/Jul/1995:00:00:15 -0400] "POST /login HTTP/1.0" 401 1420
""".splitlines()


def make_hours_lines(seconds, hits):
    return [
        f"01/Jul/1995:00:00:{second:02} -0400,{count}"
        for second, count in zip(seconds, hits, strict=True)
    ]


EXPECTED_REPORTS = {
    "hosts": ["199.72.81.55,6", "burger.letters.com,3", "unicomp6.unicomp.net,1"],
    "resources": ["/login", "/shuttle/countdown/", "/shuttle/countdown/liftoff.html"],
    "hours": make_hours_lines(range(1, 11), [10, 9, 9, 9, 9, 9, 8, 8, 8, 7]),
    "blocked": [SAMPLE_LOG[5], SAMPLE_LOG[6], SAMPLE_LOG[9]],
}


@pytest.fixture
def log_file(tmp_path):
    (tmp_path / "log.txt").write_text(
        "\n".join([*SAMPLE_LOG[:4], "no request", *SAMPLE_LOG[4:]])
    )
    return str(tmp_path / "log.txt")


def read_reports(out_dir):
    return {name: read_lines(path) for name, path in get_report_paths(out_dir).items()}


def test_standard_reports(spark, log_file, tmp_path, any_size):
    result_df = run_reports(spark, log_file, **get_report_paths(f"{tmp_path}/out"))
    assert read_reports(f"{tmp_path}/out") == EXPECTED_REPORTS
    assert collect_sorted_rows(result_df) == sorted(
        (name, *entry)
        for name in EXPECTED_REPORTS
        for entry in enumerate(EXPECTED_REPORTS[name], 1)
    )
    rejects_df = spark.read.parquet(f"{tmp_path}/out/rejects")
    assert collect_sorted_rows(rejects_df, "seq.*", "raw", "reason") == [
        ("log.txt", 5, "no request", "shape")
    ]


def test_trailing_reports_have_one_window_per_second_with_a_request(
    spark, log_file, tmp_path
):
    run_trailing_reports(spark, log_file, f"{tmp_path}/out")
    expected_hours = make_hours_lines(
        [15, 14, 13, 12, 11, 9, 6, 1], [10, 8, 6, 5, 4, 3, 2, 1]
    )
    assert read_reports(f"{tmp_path}/out") == {
        **EXPECTED_REPORTS,
        "hours": expected_hours,
    }


def test_variant_reports_have_one_window_per_request(spark, log_file, tmp_path):
    run_variant_reports(spark, log_file, f"{tmp_path}/out")
    actual = read_reports(f"{tmp_path}/out")
    actual["blocked"].sort()
    assert actual == {
        **EXPECTED_REPORTS,
        "hours": make_hours_lines(
            [15, 15, 14, 14, 13, 12, 11, 9, 6, 1], range(10, 0, -1)
        ),
    }


def test_cli_applies_custom_block_policy(spark, log_file, tmp_path):
    cli.main(
        [
            "trailing-reports",
            log_file,
            f"{tmp_path}/out",
            "--policy",
            "4,20,300",
            "--encoding",
            "UTF-8",
        ]
    )
    assert read_lines(tmp_path / "out/blocked.txt") == [SAMPLE_LOG[6], SAMPLE_LOG[9]]


def test_cli_writes_reports_and_overwrites_on_rerun(spark, log_file, tmp_path):
    paths = get_report_paths(
        f"{tmp_path}/out", ["hosts", "hours", "resources", "blocked"]
    ).values()
    cli.main(["reports", log_file, *paths])
    assert read_reports(f"{tmp_path}/out") == EXPECTED_REPORTS

    (tmp_path / "empty.txt").touch()
    cli.main(["reports", f"{tmp_path}/empty.txt", *paths])
    assert read_reports(f"{tmp_path}/out") == {name: [] for name in EXPECTED_REPORTS}


def test_rankings_are_published_as_single_files_and_overwrite_existing(spark, tmp_path):
    requests = parse_timeline("éF0 éF1 éF2 éG3")
    make_log(spark, requests).write.parquet(f"{tmp_path}/table")
    (tmp_path / "hosts.txt").write_text("an older and longer report\n" * 3)
    published_df = publish_report_files(
        spark, f"{tmp_path}/table", **get_report_paths(tmp_path)
    )
    metadata_by_file = {row[0]: row[1:] for row in collect_sorted_rows(published_df)}
    assert (tmp_path / "hosts.txt").read_bytes() == "é,4\n".encode()
    assert metadata_by_file["hosts.txt"] == (True, 1, 5, "é,4\n")
    assert metadata_by_file["blocked.txt"] == (
        False,
        1,
        len(requests[3]["raw"].encode()) + 1,
        None,
    )


@pytest.mark.parametrize(
    "report, place", [("hosts", "log.txt"), ("blocked", ""), ("hours", "out/hosts.txt")]
)
def test_raises_if_report_path_overlaps_input_or_another_report(
    spark, log_file, tmp_path, report, place
):
    with pytest.raises(ValueError, match="overlaps"):
        run_reports(
            spark,
            log_file,
            **get_report_paths(f"{tmp_path}/out") | {report: f"{tmp_path}/{place}"},
        )
    assert [path.name for path in tmp_path.iterdir()] == ["log.txt"]


def test_cli_analyse_text_writes_reports_and_queryable_table(spark, log_file, tmp_path):
    for _ in range(2):
        cli.main(["analyse-text", log_file, f"{tmp_path}/data"])
    access_log_df = spark.read.parquet(f"{tmp_path}/data/access_log.parquet")
    assert [
        raw for _, raw in collect_sorted_rows(access_log_df, "seq", "raw")
    ] == SAMPLE_LOG
    assert read_lines(tmp_path / "data/clock_hours.txt") == [
        "1995-07-01 00:00:00,16520"
    ]
    assert read_lines(tmp_path / "data/resource_bytes.txt")[:2] == [
        "/login,8520",
        "/shuttle/countdown/,8000",
    ]
    cli.main(["query", "rolling_hits", f"{tmp_path}/data", "--out", f"{tmp_path}/hits"])
    assert [
        hits
        for _, hits in collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/hits"), "seq", "hits"
        )
    ] == list(range(1, 11))
