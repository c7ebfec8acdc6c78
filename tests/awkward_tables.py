"""Small input tables covering the edge cases that the schemas allow.

All hosts, attacks and malformed lines here are synthetic test data.
"""

import random

import pyarrow.parquet as pq

from hitwatch import schemas
from tests.support import (
    FAILED_LOGIN,
    SUCCESSFUL_LOGIN,
    make_arrow_table,
    timestamp_at,
    make_request,
)

DAY = 86400

# Includes names that differ only in case or Unicode normalization form, and two that sort differently
# by code point than by UTF-16 code unit.
HOSTS = [
    *(
        "a.example",
        "A.example",
        "café.example",
        "café.example",
        "～.example",
        "\U0001f600.example",
    ),
    *(
        "localhost",
        "x.y.Z.example",
        "trailing.dot.",
        "10.4.7.1",
        "10.4.7.999",
        "1.2.3",
        "2001:DB8:0::1",
        "::1",
    ),
]
RESOURCES = [
    *(
        "/",
        "",
        "/a/",
        "/a/b/c.html",
        "/a/B/c.html",
        "/a//../d.html",
        "/a/b/?x=/y/",
        "relative/",
        "/c d",
        '/f",g',
    ),
    *(
        "/e[1]",
        "/é€/",
        "/login/",
        "/login?next=/",
        "/img.png",
        "/x.HTML",
        "/" + "long/" * 40,
    ),
]
MALFORMED_LINES = [
    "",
    " \t",
    "truncated line",
    ' lead.example - - [01/Jun/2025:00:00:01 -0400] "GET / HTTP/1.0" 200 1',
    'a.example - - [31/Feb/2025:00:00:09 -0400] "GET /i HTTP/1.0" 200 1',
    'a.example - - [01/Jun/2025:24:00:00 -0400] "GET /i HTTP/1.0" 200 1',
    'a.example - - [1/Jun/2025:00:00:00 -0400] "GET /i HTTP/1.0" 200 1',
    "a.example  -\t- [01/JUN/2025:00:00:07 +0530] “GET /é HTTP/1.0”\t200  1,024 ",
    'a.example - - [01/May/2025:00:00:03 -0400] "GET /stray" 200 1234567890123456789',
]
FILE_NAMES = [
    "b.log",
    "B.log",
    "_hidden",
    ".dot",
    "../up",
    "a/b c+%41.log",
    "",
    "x.gz",
    "é*?:[",
    "n" * 300,
]


def make_edge_case_requests(seed, scale=1.0):
    """Generate requests in arrival order, which only approximates event-time order."""
    rng = random.Random(seed)

    def make_random_request(host, second):
        status = rng.choice(
            [200, 200, 200, 206, 304, 302, 401, 403, 404, 404, 500, 101, 999]
        )
        size = rng.choice([None, 0, 1, 700, 700, 5_000_000_000])
        return make_request(
            host,
            second,
            rng.choice(RESOURCES),
            status,
            size,
            rng.choice(["-0400", "-400", "+0100"]),
        )

    def make_login(host, second, failure_rate):
        return make_request(
            host,
            second,
            **(FAILED_LOGIN if rng.random() < failure_rate else SUCCESSFUL_LOGIN),
        )

    def sample_seconds(count, start, end):
        return [rng.randint(start, end) for _ in range(int(count * scale))]

    requests = [
        make_random_request(rng.choice(HOSTS), second)
        for second in sample_seconds(300, -DAY - 500, DAY)
    ]
    requests += [
        make_random_request(rng.choice(HOSTS), second)
        for second in sample_seconds(30, 7 * DAY - 900, 7 * DAY + 900)
    ]
    requests += [
        make_random_request("proxy.example", second)
        for second in sample_seconds(300, -4000, 4000)
    ]
    # Many logins and duplicate lines within a single second.
    requests += [
        make_login("proxy.example", second, 0.5)
        for second in sample_seconds(60, 7200, 7200)
    ]
    requests += [
        make_request("copy.example", second)
        for second in sample_seconds(150, 7200, 7200)
    ]
    # A continuous attack that spans midnight, and brute-force attempts that sometimes succeed.
    requests += [
        make_login("attacker.example", second, 1) for second in range(-700, 700, 7)
    ]
    requests += [
        make_login(rng.choice(HOSTS[:3]), second, 0.8)
        for second in sample_seconds(200, DAY - 400, DAY + 400)
    ]
    requests += [
        make_login("slow.example", second, 1) for second in range(30000, 32000, 100)
    ]
    requests += [
        make_request("scanner.example", 40000 + n, f"/probe{n}", 404, None)
        for n in range(12)
    ]
    requests += [
        make_request("a.example", 50000, "/gone.html", status)
        for status in (404, 200, 404, 404)
    ]
    # A coordinated attack by staggered pairs of hosts, each pair overlapping the next in time.
    requests += [
        make_login(f"gang{n}.example", 60000 + 60 * (n // 2 + attempt), 1)
        for n in range(14)
        for attempt in range(4)
    ]
    return sorted(
        requests,
        key=lambda row: row["ts"].timestamp()
        + rng.choice([0] * 12 + [30, 61, 1e5])
        + rng.random(),
    )


def _make_raw_lines(seed):
    lines = [row["raw"] for row in make_edge_case_requests(seed, 0.5)]
    for index, line in enumerate(MALFORMED_LINES):
        lines.insert(index * 70, line)
    return lines


def _make_log_lines():
    lines = [*_make_raw_lines(2), None]
    rows = [
        (3 * n - 50, [None, "web1", "WEB1"][n % 3], timestamp_at(n * 200.5), raw)
        for n, raw in enumerate(lines)
    ]
    return rows + rows[::10] + [rows[5]] * 200


def _make_log_files():
    lines = [line.encode("windows-1252", "replace") for line in _make_raw_lines(3)]
    lines_per_file = len(lines) // len(FILE_NAMES) + 1
    files = [("b.log", b"replaced later\n"), ("emptied.log", lines[1] + b"\n")]
    for index, name in enumerate(FILE_NAMES):
        newline = [b"\n", b"\r\n", b"\r"][index % 3]
        files.append(
            (
                name,
                newline.join(
                    lines[index * lines_per_file : (index + 1) * lines_per_file]
                )
                + newline * (index % 2),
            )
        )
    files += [
        (
            "marked.log",
            b"\xef\xbb\xbf"
            + lines[2]
            + b"\n\n\r\x81\n"
            + lines[3]
            + b"\x8d\n\x00\x85\xa0\n\x9d",
        ),
        ("emptied.log", b""),
    ]
    return [
        (10 * n, name, timestamp_at(n), content)
        for n, (name, content) in enumerate(files)
    ]


def _make_host_bans():
    rng = random.Random(4)
    starts = [rng.randint(-4000, 4000) for _ in range(40)]
    periods = [
        ("proxy.example", start, start + rng.choice([0, 1, 30, 200, 700]))
        for start in starts
    ]
    periods += periods[:3] + [
        ("a.example", -9e8, 2e11),
        ("A.example", 0, None),
        ("A.example", 500, 600),
        ("copy.example", 7200, 7200),
        ("copy.example", 7199.5, 7200.5),
        ("copy.example", 7200.25, 7300),
        ("copy.example", 7301, 7400),
        ("copy.example", 7401.5, 7500),
        ("attacker.example", -390, -380),
        ("proxy.example ", -DAY, DAY),
        ("localhost", DAY, -DAY),
        ("localhost", None, DAY),
        (None, -DAY, DAY),
    ]
    ban_ids = rng.sample(range(1000), len(periods))
    return [
        (ban_id, host, timestamp_at(start), timestamp_at(end), None)
        for ban_id, (host, start, end) in zip(ban_ids, periods)
    ]


def _make_review_ranges():
    ranges = [
        (-600, 600),
        (-600, 600),
        (7200, 7200),
        (7200.5, 9000),
        (DAY, None),
        (None, 0),
        (9, 1),
        (-9e8, -8e8),
    ]
    return [
        (n, timestamp_at(start), timestamp_at(end), None)
        for n, (start, end) in enumerate(ranges)
    ]


def write_awkward_tables(folder):
    """Write all input tables to `folder`, populated with edge-case data."""
    requests = [
        (5 * n - 999, *row.values()) for n, row in enumerate(make_edge_case_requests(1))
    ]
    random.Random(5).shuffle(requests)
    labels = [
        ("attacker.example", True, False),
        ("a.example", False, False),
        ("unseen", None, True),
    ]
    write_tables(
        folder,
        access_log=requests,
        log_lines=_make_log_lines(),
        log_files=_make_log_files(),
        host_bans=_make_host_bans(),
        host_labels=[(n, *label) for n, label in enumerate(labels)],
        review_ranges=_make_review_ranges(),
    )


def write_tables(folder, **values):
    """Write all input tables to `folder` as Parquet. Tables missing from `values` are written empty."""
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            make_arrow_table(values.get(name, []), schema), f"{folder}/{name}.parquet"
        )
