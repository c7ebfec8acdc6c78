"""Read and write headerless UTF-8 text reports.

Short rankings are single files. Reports that grow with the log are folders of part files, so they can be written
in parallel. Reading the part files in name order, as `cat blocked.txt/part-*` does, preserves line order.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitwatch.functions.clock import to_utc_date, format_iso_hour, to_epoch_second
from hitwatch.session import get_shuffle_partitions
from hitwatch.sources import folders
from hitwatch.sources.tables import create_empty_table
from hitwatch.sources.text import read_lines_from_paths

# Spark pads part numbers to five digits, so only this many part files sort correctly by name.
MAX_PART_FILES = 100_000
TIME_ORDER = ("ts", "seq")


def write_ranking_file(
    ranking: DataFrame, path: str, columns: Sequence[str], sep: str = ","
) -> None:
    """Overwrite the file at `path` with a `top_k` ranking, using the same line format as `write_report`."""
    check_ranking_path(ranking.sparkSession, path)
    lines = sorted(ranking.select("rank", _format_line(columns, sep)).collect())
    folders.write_small_file(
        ranking.sparkSession, path, "".join(f"{line}\n" for _, line in lines)
    )


def check_ranking_path(spark: SparkSession, path: str) -> None:
    """Raise `IsADirectoryError` if the ranking's output path is a folder."""
    if folders.is_folder(spark, path):
        raise IsADirectoryError(f"Will not replace the folder {path} by a file")


def write_report(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    sep: str = ",",
    order: Sequence[str] = ("rank",),
) -> None:
    """Overwrite the folder at `path` with one line per row: its `columns` joined by `sep`, without quoting."""
    with folders.own_output(df.sparkSession, path, replace=True):
        _sort_rows(df, order).select(_format_line(columns, sep)).write.mode(
            "overwrite"
        ).text(path)


def write_raw_lines(
    requests: DataFrame,
    path: str,
    mode: str = "overwrite",
    order: Sequence[str] = TIME_ORDER,
) -> None:
    """Write the requests' raw log lines. An empty `order` skips the sort; mode 'append' adds to an existing log."""
    with folders.own_output(requests.sparkSession, path, replace=mode == "overwrite"):
        _sort_rows(requests, order).select("raw").write.mode(mode).text(path)


def write_raw_lines_by_day(requests: DataFrame, path: str) -> None:
    """Overwrite all of `path` with the raw log lines, partitioned by `day` and sorted by time."""
    _write_time_partitions(
        requests.withColumn("day", to_utc_date()), path, "day", "static"
    )


def overwrite_raw_line_hours(
    requests: DataFrame, path: str, hours: Iterable[str]
) -> None:
    """Overwrite the raw line partitions for `hours` (`format_iso_hour` values). `requests` must hold all their rows."""
    spark = requests.sparkSession
    with_hour_df = requests.withColumn("hour", format_iso_hour(to_epoch_second()))
    _write_time_partitions(with_hour_df, path, "hour", "dynamic")
    for hour in set(hours) - set(with_hour_df.agg(F.collect_set("hour")).first()[0]):
        create_empty_table(spark, "raw string").write.mode("overwrite").text(
            f"{path}/hour={hour}"
        )


def _write_time_partitions(
    requests: DataFrame, path: str, partition_col: str, overwrite_mode: str
) -> None:
    writer = (
        _sort_rows(requests, [partition_col, *TIME_ORDER])
        .select(partition_col, "raw")
        .write.mode("overwrite")
    )
    with folders.own_output(requests.sparkSession, path, replace=True):
        writer.option("partitionOverwriteMode", overwrite_mode).partitionBy(
            partition_col
        ).text(path)


def _format_line(columns: Sequence[str], sep: str) -> Column:
    return F.concat_ws(sep, *(F.col(name).cast("string") for name in columns))


def _sort_rows(df: DataFrame, order: Sequence[str]) -> DataFrame:
    if not order:
        return df
    if get_shuffle_partitions(df.sparkSession) > MAX_PART_FILES:
        return df.repartitionByRange(MAX_PART_FILES, *order).sortWithinPartitions(
            *order
        )
    return df.orderBy(*order)


def read_reports(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read the reports in `{name: path}` verbatim, returning `report, position, line`."""
    lines_df = read_lines_from_paths(
        spark,
        list(map(folders.literal, paths.values())),
        lambda full_path: full_path,
        "UTF-8",
    )

    def match_report_name(name: str, path: str) -> Column:
        return F.when(
            F.concat("file_name", F.lit("/")).startswith(
                f"{folders.qualify_path(spark, path)}/"
            ),
            name,
        )

    report_window = Window.partitionBy("report").orderBy("file_name")
    file_offsets_df = (
        lines_df.groupBy("file_name")
        .count()
        .withColumn(
            "report",
            F.coalesce(*(match_report_name(*report) for report in paths.items())),
        )
        .withColumn("skipped", F.sum("count").over(report_window) - F.col("count"))
    )
    # Safe to broadcast: one row per part file, and a write produces at most MAX_PART_FILES.
    joined_df = lines_df.join(F.broadcast(file_offsets_df), "file_name")
    return joined_df.selectExpr(
        "report", "skipped + line_no AS position", "raw AS line"
    )
