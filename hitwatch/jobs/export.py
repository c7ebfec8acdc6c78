"""Export raw log lines as text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hitwatch.functions.clock import to_utc_date, to_epoch_second
from hitwatch.operators.bursts import blocked_by_trigger
from hitwatch.operators.slices import SlicedWindow
from hitwatch.sources.reports import write_raw_lines, write_raw_lines_by_day
from hitwatch.sources.tables import materialize


def export_ordered_log(log: DataFrame, path: str) -> DataFrame:
    """Overwrite the export at `path` with all lines, sorted by time and partitioned by day.

    Returns `day, position, seq, raw`, where `position` is the request's 1-based row number within its day.
    """
    write_raw_lines_by_day(log, path)
    lines = log.select(
        to_utc_date().alias("day"), to_epoch_second().alias("sec"), "seq", "raw"
    )
    numbered = SlicedWindow.fit(lines, ["day"], ["sec", "seq"]).row_number(
        lines, "position"
    )
    return numbered.select("day", "position", "seq", "raw")


def append_blocked_by_trigger(
    log: DataFrame, intervals: DataFrame, path: str
) -> DataFrame:
    """Append one line per `blocked_by_trigger` row to the text log at `path`, and return those rows."""
    matches = materialize(blocked_by_trigger(log, intervals))
    write_raw_lines(matches, path, mode="append", order=())
    return matches
