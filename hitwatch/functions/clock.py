"""Expressions for Unix epoch seconds, UTC dates and time formatting."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS_PER_SECOND = 1_000_000


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def to_epoch_second(ts: Column | str = "ts") -> Column:
    """Convert a timestamp to epoch seconds."""
    return F.unix_seconds(ts)


def time_sort_key() -> Column:
    """Return a numeric sort key equivalent to `ts, seq`. It allows hash aggregation, whereas a struct forces a sort."""
    return F.unix_micros("ts") * F.lit(Decimal(2**64)) + F.col("seq")


def time_bucket(epoch_second: Column | str, width: Column | int) -> Column:
    """Return the index of the `width`-second bucket containing an epoch second."""
    return F.floor(_to_column(epoch_second) / width)


def to_utc_hour(ts: Column | str = "ts") -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(time_bucket(to_epoch_second(ts), HOUR) * HOUR)


def to_utc_date(ts: Column | str = "ts") -> Column:
    """Convert a timestamp to its UTC date."""
    return epoch_to_utc_date(to_epoch_second(ts))


def epoch_to_utc_date(epoch_second: Column | str) -> Column:
    """Convert an epoch second to its UTC date."""
    return F.date_from_unix_date(time_bucket(epoch_second, DAY).cast("int"))


def _format_time_of_day(epoch_second: Column | str) -> Column:
    second_of_day = F.pmod(epoch_second, F.lit(DAY))
    parts = (
        time_bucket(second_of_day, HOUR),
        time_bucket(second_of_day % HOUR, MINUTE),
        second_of_day % MINUTE,
    )
    return F.concat_ws(":", *(F.lpad(part.cast("string"), 2, "0") for part in parts))


def format_log_time(epoch_second: Column | str) -> Column:
    """An epoch second as a log writes it, such as 07/Jun/2025:09:05:00."""
    return F.concat_ws(
        ":",
        F.date_format(epoch_to_utc_date(epoch_second), "dd/MMM/yyyy"),
        _format_time_of_day(epoch_second),
    )


def format_iso_time(epoch_second: Column | str) -> Column:
    """An epoch second written like 2025-06-07 09:05:00."""
    return F.concat_ws(
        " ",
        epoch_to_utc_date(epoch_second).cast("string"),
        _format_time_of_day(epoch_second),
    )


def format_iso_hour(epoch_second: Column | str) -> Column:
    """Format an epoch second as its UTC date and hour, e.g. 2025-06-07T09."""
    return F.concat_ws(
        "T",
        epoch_to_utc_date(epoch_second).cast("string"),
        F.substring(_format_time_of_day(epoch_second), 1, 2),
    )
