"""Sequential pure-Python reference implementations for verifying the distributed operators.

Requests are the dictionaries returned by `support.assign_seq`.
"""

import re
from collections import defaultdict
from datetime import datetime, timezone

from hitwatch.functions.parsing import LINE_PATTERN, REQUEST_PATTERN
from hitwatch.operators.lockouts import DEFAULT_POLICY
from tests.support import BASE_TIME


def get_elapsed_seconds(row):
    return int((row["ts"] - BASE_TIME).total_seconds())


def sort_by_time(requests):
    return sorted(requests, key=lambda row: (row["ts"], row["seq"]))


def is_successful_login(row):
    return row["status"] == 200 and row["resource"] == "/login"


def simulate_lockouts(requests, policy=DEFAULT_POLICY):
    """Return two sorted lists of `seq` values: lockout triggers and blocked requests."""
    failures, locked_until = defaultdict(list), {}
    trigger_seqs, blocked_seqs = [], []
    for row in sort_by_time(requests):
        host, now = row["host"], get_elapsed_seconds(row)
        if now <= locked_until.get(host, now - 1):
            blocked_seqs.append(row["seq"])
        elif is_successful_login(row):
            failures[host] = []
        elif row["status"] == 401:
            failures[host] = [
                failed_at
                for failed_at in failures[host]
                if now - failed_at < policy.within
            ] + [now]
            if len(failures[host]) >= policy.attempts:
                trigger_seqs.append(row["seq"])
                failures[host], locked_until[host] = [], now + policy.block
    return sorted(trigger_seqs), sorted(blocked_seqs)


def simulate_alerts(requests, policy=DEFAULT_POLICY):
    """Return the `seq` of each lockout trigger, ignoring logins that arrive out of order for their host."""
    watermarks, on_time_logins = {}, []
    for row in requests:
        if (row["status"] == 401 or is_successful_login(row)) and row[
            "ts"
        ] >= watermarks.get(row["host"], row["ts"]):
            watermarks[row["host"]] = row["ts"]
            on_time_logins.append(row)
    return simulate_lockouts(on_time_logins, policy)[0]


def find_burst_triggers(requests, policy, scope):
    """Return the failed logins that complete a burst."""
    failures_by_key, triggers = defaultdict(list), []
    for row in sort_by_time(requests):
        if row["status"] == 401:
            failure_times = failures_by_key[row["host"] if scope == "host" else None]
            failure_times.append(get_elapsed_seconds(row))
            if (
                sum(
                    get_elapsed_seconds(row) - failed_at < policy.within
                    for failed_at in failure_times
                )
                >= policy.attempts
            ):
                triggers.append(row)
    return triggers


def forward_hits(seconds, window_length):
    """Return `{start: hits}` for every window starting from `min(seconds)` through `max(seconds)`."""
    starts = range(min(seconds), max(seconds) + 1)
    return {
        start: sum(start <= sec < start + window_length for sec in seconds)
        for start in starts
    }


def parse(raw_line):
    """Parse a log line into `host, second, tz, resource, status, bytes`, or return its rejection reason."""
    match = re.fullmatch(LINE_PATTERN, raw_line, re.ASCII | re.DOTALL)
    if not match:
        return "shape"
    host, time, tz, request_line, status, size = match.groups()
    if not re.fullmatch(r"\d\d/[A-Za-z]{3}/\d{4}(:\d\d){3}", time, re.ASCII):
        return "time"
    try:
        ts = datetime.strptime(time, "%d/%b/%Y:%H:%M:%S").replace(tzinfo=timezone.utc)
    except ValueError:
        return "time"
    resource = re.fullmatch(REQUEST_PATTERN, request_line, re.ASCII | re.DOTALL).group(
        1
    )
    bytes_sent = int(size) if re.fullmatch(r"[0-9]{1,18}", size) else None
    return host, (ts - BASE_TIME).total_seconds(), tz, resource, int(status), bytes_sent


def find_connected_components(edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
