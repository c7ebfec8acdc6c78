"""Read text files as numbered lines without shuffling the text.

Lines end with LF, CRLF or a lone CR. Small files are read whole and split into lines in the same task.
Large or compressed files are read as input splits. Their lines are decoded, transformed and materialized
in a single pass, then numbered using the per-split line counts. Only executors open files.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitwatch.functions.encoding import BYTE_ENCODING, LOG_ENCODING, decode_line
from hitwatch.functions.file_names import COMPRESSED_PATTERN, decode_file_name
from hitwatch.session import limit_listing_tasks
from hitwatch.sources import folders
from hitwatch.sources.marks import with_bom_flag
from hitwatch.sources.tables import materialize

# Config key for the maximum size of a file that a single task reads whole.
WHOLE_FILE_SETTING = "spark.hitwatch.maxWholeFileBytes"
DEFAULT_WHOLE_FILE_BYTES = 8 << 20
# Equivalent to 256 TB at the default split size.
MAX_BROADCAST_SPLITS = 1 << 21

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Maps each `raw` line to exactly one output row, preserving the other columns.
LineTransform = Callable[[DataFrame], DataFrame]


def read_log_lines(
    spark: SparkSession,
    path: str,
    encoding: str = LOG_ENCODING,
    stored_as: LineTransform | None = None,
) -> DataFrame:
    """Read a file, folder tree or glob pattern as `file_name, line_no, raw`.

    `file_name` is relative to the folder and `line_no` is 1-based. Blank lines are kept. If a `stored_as`
    transform such as `parse_lines` is given, its output is materialized for reuse and returned instead.
    """
    return read_lines_from_paths(
        spark, [path], make_file_name_resolver(spark, path), encoding, stored_as
    )


def read_lines_from_paths(
    spark: SparkSession,
    paths: Sequence[str],
    name_of: Callable[[Column], Column],
    encoding: str,
    stored_as: LineTransform | None = None,
) -> DataFrame:
    """Read multiple paths like `read_log_lines`, using `name_of` to map each full path to its `file_name`."""
    files_df = _select_file_contents(
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return _lines(
        files_df,
        [] if files_df.filter("in_splits").isEmpty() else paths,
        name_of,
        encoding,
        stored_as,
    )


def watch_files(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream the files that land under `folder`. Each micro-batch can be passed to `split_batch_into_lines`."""
    limit_listing_tasks(spark)
    # By default, Spark ignores files last modified more than a week before the newest file.
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
    }
    return _select_file_contents(
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(**options)
        .load(folder)
    )


def make_file_name_resolver(
    spark: SparkSession, path: str
) -> Callable[[Column], Column]:
    """Return a function that maps the full path of a file matched by `path` to its relative file name."""
    root = folders.qualify_path(spark, path)
    if not folders.is_folder(spark, path):
        root = re.split(r"[*?\[{]", root)[0].rpartition("/")[0]
    return lambda full_path: decode_file_name(
        F.substr(full_path, F.lit(len(root.rstrip("/")) + 2))
    )


def split_batch_into_lines(
    files_df: DataFrame, name_of: Callable[[Column], Column], encoding: str
) -> DataFrame:
    """Split a micro-batch from `watch_files` into `file_name, line_no, raw` rows."""
    # Collect the paths: Spark needs them to scan only these files, and a batch has a bounded file count.
    split_paths = [
        folders.literal(row.path)
        for row in files_df.filter("in_splits").select("path").collect()
    ]
    return _lines(files_df, split_paths, name_of, encoding, None)


def split_content_into_lines(
    files_df: DataFrame,
    encoding: str = LOG_ENCODING,
    kept: Sequence[str] = ("file_name",),
) -> DataFrame:
    """Explode each file's binary `content` into one row per line: `*kept, line_no, raw`."""
    text = F.decode("content", BYTE_ENCODING)
    # Normalize line endings, since splitting on a single character is much faster than on a regex.
    for line_ending in ("\r\n", "\r"):
        text = F.replace(text, F.lit(line_ending), F.lit("\n"))
    line_arrays_df = files_df.select(*kept, F.split(text, "\n").alias("pieces"))
    # The last element follows the final line ending, so it only counts as a line if it is non-empty.
    line_count_expr = "size(pieces) - int(element_at(pieces, -1) = '')"
    lines_df = line_arrays_df.selectExpr(
        *kept, f"posexplode(slice(pieces, 1, {line_count_expr}))"
    )
    return lines_df.select(
        *kept,
        F.expr("pos + 1L AS line_no"),
        decode_line(F.col("col"), encoding).alias("raw"),
    )


def _needs_split_read(spark: SparkSession, size: str, path: str) -> Column:
    max_whole_file_bytes = int(
        spark.conf.get(WHOLE_FILE_SETTING, str(DEFAULT_WHOLE_FILE_BYTES))
    )
    return (F.col(size) > max_whole_file_bytes) | F.col(path).rlike(COMPRESSED_PATTERN)


def _select_file_contents(files_df: DataFrame) -> DataFrame:
    """Select `path, content, in_splits` without opening files that will be read in splits."""
    needs_split_read = _needs_split_read(files_df.sparkSession, "length", "path")
    whole_files_df = files_df.filter(~needs_split_read).selectExpr(
        "path", "content", "false AS in_splits"
    )
    return whole_files_df.union(
        files_df.filter(needs_split_read).selectExpr("path", "binary(NULL)", "true")
    )


def _lines(
    files_df: DataFrame,
    split_paths: Sequence[str],
    name_of: Callable[[Column], Column],
    encoding: str,
    stored_as: LineTransform | None,
) -> DataFrame:
    """Convert `_select_file_contents` output to lines. `in_splits` files must be at or under `split_paths`."""
    named_files_df = files_df.withColumn("file_name", name_of(F.col("path")))
    lines_df = split_content_into_lines(
        named_files_df.filter("NOT in_splits"), encoding
    )
    lines_df = materialize(stored_as(lines_df)) if stored_as else lines_df
    if not split_paths:
        return lines_df
    split_files_df = with_bom_flag(
        named_files_df.filter("in_splits").select("path", "file_name")
    )
    return lines_df.unionByName(
        _read_lines_in_splits(
            split_files_df, split_paths, encoding, stored_as or (lambda df: df)
        )
    )


def _read_lines_in_splits(
    files_df: DataFrame, paths: Sequence[str], encoding: str, transform: LineTransform
) -> DataFrame:
    spark = files_df.sparkSession
    text_df = spark.read.text(list(paths), recursiveFileLookup=True)
    decoded_df = text_df.filter(
        _needs_split_read(spark, "_metadata.file_size", "_metadata.file_name")
    ).select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("id"),
        decode_line(
            F.decode(F.col("value").cast("binary"), BYTE_ENCODING), encoding
        ).alias("raw"),
    )
    # Split size depends on the executor count, so a second scan could produce different splits and IDs.
    materialized_df = materialize(transform(decoded_df))
    offsets_df = _compute_split_offsets(materialized_df, files_df)
    num_splits, has_any_bom = offsets_df.selectExpr("count(*)", "any(marked)").first()
    joined_df = materialized_df.join(
        F.broadcast(offsets_df) if num_splits <= MAX_BROADCAST_SPLITS else offsets_df,
        ["uri", "split"],
    )
    lines_df = joined_df.withColumn("line_no", F.col("id") + F.col("shift")).drop(
        "uri", "split", "id", "shift"
    )
    if not has_any_bom:
        return lines_df.drop("marked")

    is_bom_stripped = F.col("marked") & (F.col("line_no") == 1)
    raw_with_bom = F.concat(F.lit(codecs.BOM_UTF8.decode(encoding)), "raw").alias("raw")
    restored_df = transform(
        lines_df.filter(is_bom_stripped).select("file_name", "line_no", raw_with_bom)
    )
    return (
        lines_df.filter(~is_bom_stripped)
        .drop("marked")
        .unionByName(materialize(restored_df))
    )


def _compute_split_offsets(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Compute each split's offset (`shift`) from row IDs to line numbers: `uri, split, shift, file_name, marked`."""
    split_stats_df = lines_df.groupBy("uri", "split").agg(
        F.min("id").alias("first_id"), F.count("*").alias("lines")
    )
    preceding_line_count = F.sum("lines").over(
        Window.partitionBy("uri").orderBy("split")
    ) - F.col("lines")
    offsets_df = split_stats_df.withColumn(
        "shift", preceding_line_count + 1 - F.col("first_id")
    )
    joined_df = offsets_df.join(
        files_df, F.expr("url_decode(replace(uri, '+', '%2B')) = path")
    )
    return materialize(joined_df.select("uri", "split", "shift", "file_name", "marked"))
