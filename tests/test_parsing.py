"""Tests for parsing log lines into requests. All lines, valid or malformed, are synthetic."""

import random

from pyspark.sql import functions as F

from hitwatch.functions.clock import format_iso_time, format_log_time
from hitwatch.functions.requests import extract_network
from hitwatch.operators.ingest import (
    ingest_access_log,
    compute_ingest_audit,
    ingest_rejects,
)
from tests import brute_force
from tests.support import timestamp_at, make_dataframe, collect_sorted_rows, settings


def make_log_line(
    timestamp="01/Jun/2025:00:00:01 -0400", request='"GET /a HTTP/1.0"', tail="200 5"
):
    return f"h - - [{timestamp}] {request} {tail}"


def parse_outcomes(spark, raw_lines):
    """Return `(host, second, tz, resource, status, bytes)` or the rejection reason for each line."""
    lines_df = make_dataframe(
        spark, list(enumerate(raw_lines)), "seq bigint, raw string"
    )
    parsed_rows = collect_sorted_rows(
        ingest_access_log(lines_df),
        "seq",
        "host",
        "ts",
        "tz",
        "resource",
        "status",
        "bytes",
    )
    outcomes = [
        (seq, tuple(fields)) for seq, *fields in parsed_rows
    ] + collect_sorted_rows(ingest_rejects(lines_df), "seq", "reason")
    assert sorted(seq for seq, _ in outcomes) == list(range(len(raw_lines)))
    return [outcome for _, outcome in sorted(outcomes)]


def test_extracts_resource_between_method_and_protocol(spark):
    expected = {
        '"GET /b"': "/b",
        '"/no-method HTTP/1.0"': "/no-method",
        '"GET /c d HTTP/1.0"': "/c d",
        '"GET /e[1] HTTP/1.0"': "/e[1]",
        '"GET /f",g HTTP/1.0"': '/f",g',
        "“GET /é HTTP/1.0”": "/é",
        '"GET \t /padded \t HTTP/1.1  "': "/padded",
        '"GET /x HTTP/1.0 HTTP/1.1"': "/x HTTP/1.0",
        '"get /lower"': "get /lower",
        '"GET /a b  HTTP/1.0"': "/a b ",
        '"GET "': "",
        '""': "",
    }
    outcomes = parse_outcomes(
        spark, [make_log_line(request=request) for request in expected]
    )
    assert [fields[3] for fields in outcomes] == list(expected.values())


def test_invalid_size_becomes_null_without_rejecting_line(spark):
    expected = {
        "-": None,
        "0": 0,
        "007": 7,
        "5000000000": 5_000_000_000,
        "-5": None,
        "1e3": None,
        "9" * 19: None,
    }
    outcomes = parse_outcomes(
        spark, [make_log_line(tail=f"200 {size}") for size in expected]
    )
    assert [fields[5] for fields in outcomes] == list(expected.values())


def test_timezone_offset_is_preserved_but_not_applied(spark):
    outcomes = parse_outcomes(
        spark,
        [
            make_log_line(f"01/jUN/2025:00:00:02 {tz}")
            for tz in ("-0400", "-400", "+0530")
        ],
    )
    assert [fields[1:3] for fields in outcomes] == [
        (2, "-0400"),
        (2, "-400"),
        (2, "+0530"),
    ]


def test_reject_reason_distinguishes_malformed_line_from_invalid_timestamp(spark):
    malformed_lines = [
        None,
        "",
        " ",
        "truncated line",
        make_log_line(tail="200"),
        make_log_line(tail="20 5"),
        " " + make_log_line(),
        make_log_line() + " x",
    ]
    invalid_timestamps = [
        "31/Feb/2025:00:00:00",
        "29/Feb/2025:00:00:00",
        "01/Jun/2025:24:00:00",
        "01/Jun/2025:00:00:60",
    ]
    invalid_timestamps += [
        "1/Jun/2025:00:00:00",
        "01/Juni/2025:00:00:00",
        "01/Xyz/2025:00:00:00",
        "00/Jun/2025:00:00:00",
    ]
    invalid_timestamp_lines = [
        make_log_line(f"{timestamp} -0400") for timestamp in invalid_timestamps
    ]
    for ansi in ("true", "false"):
        with settings(spark, {"spark.sql.ansi.enabled": ansi}):
            assert parse_outcomes(spark, malformed_lines + invalid_timestamp_lines) == [
                "shape"
            ] * len(malformed_lines) + ["time"] * len(invalid_timestamp_lines)


def test_parser_matches_python_reference_on_fuzzed_lines(spark):
    rng = random.Random(0)
    fuzz_tokens = [
        *' \t\x0b"”[]/:-+09aZ \u0085٣$\\',
        "",
        "  ",
        " HTTP/",
        "GET ",
        '" 200 ',
    ]
    lines = []
    for _ in range(5000):
        line = make_log_line()
        for _ in range(rng.randint(1, 4)):
            position = rng.choice([rng.randrange(len(line)), rng.randint(36, 51)])
            line = (
                line[:position]
                + rng.choice(fuzz_tokens)
                + line[position + rng.choice([0, 0, 1, 3]) :]
            )
        lines.append(line)
    assert parse_outcomes(spark, lines) == [brute_force.parse(line) for line in lines]


def test_very_long_request_is_not_truncated(spark):
    resource = "/" + " " * 500_000 + "a b" * 100_000
    assert (
        parse_outcomes(spark, [make_log_line(request=f'"GET {resource} HTTP/1.0"')])[0][
            3
        ]
        == resource
    )


def test_audit_accounts_for_every_row(spark):
    lines = [
        (1, make_log_line()),
        (1, make_log_line()),
        (2, make_log_line(tail="304 -")),
        (3, None),
        (4, make_log_line("01/Jun/2025:00:00:01 -400")),
    ]
    rows = [(line_id, None, timestamp_at(5), raw) for line_id, raw in lines]
    collected_df = make_dataframe(
        spark, rows, "line_id bigint, server string, received_at timestamp, raw string"
    )
    assert collect_sorted_rows(compute_ingest_audit(collected_df)) == [
        (None, timestamp_at(0).date(), 5, 1, 3, 1, 1, 1)
    ]


def test_timestamps_are_formatted_in_utc_including_before_epoch(spark):
    seconds_df = make_dataframe(spark, [(-1,), (1749287100,)], "sec bigint")
    assert collect_sorted_rows(
        seconds_df, format_iso_time("sec"), format_log_time("sec")
    ) == [
        ("1969-12-31 23:59:59", "31/Dec/1969:23:59:59"),
        ("2025-06-07 09:05:00", "07/Jun/2025:09:05:00"),
    ]


def test_extract_network_returns_ip_prefix_or_domain(spark):
    expected = {
        "10.4.7.999": "10.4.7",
        "1.2.3": "2.3",
        "2001:DB8:0::1": "2001:db8:0",
        "X.Y.É.Org": "É.org",
        "": "",
    }
    hosts_df = make_dataframe(spark, [(host,) for host in expected], "host string")
    assert (
        dict(collect_sorted_rows(hosts_df, "host", extract_network(F.col("host"))))
        == expected
    )
