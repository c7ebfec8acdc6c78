"""Request log filters. The predicates are pushed down to the Parquet scan."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitwatch.functions.requests import FAILED_LOGIN_STATUS


def filter_failed_logins(
    log: DataFrame, status: int = FAILED_LOGIN_STATUS
) -> DataFrame:
    """Return the requests rejected with `status`, on any resource."""
    return log.filter(F.col("status") == status)


def filter_requests_between(
    log: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the requests from `start` to `end`, inclusive. Naive datetimes are the log's wall-clock time (as UTC)."""
    start, end = (
        bound if bound.tzinfo else bound.replace(tzinfo=timezone.utc)
        for bound in (start, end)
    )
    return log.filter(F.col("ts").between(start, end))


def filter_host_requests_between(
    log: DataFrame, host: str, start: datetime, end: datetime
) -> DataFrame:
    """Return one host's requests from `start` to `end`, inclusive."""
    return filter_requests_between(log.filter(F.col("host") == host), start, end)


def deduplicate_lines(log: DataFrame) -> DataFrame:
    """Return the distinct log lines: `ts, raw`."""
    return log.select("ts", "raw").distinct()
