"""File and folder utilities for any file system that Spark supports."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from fnmatch import fnmatchcase
from functools import cache
from itertools import combinations, product
from typing import Any

from pyspark.sql import SparkSession

# Name prefixes of Spark output entries: part files, marker files, staging folders and partitions.
_SPARK_ENTRY_PATTERN = re.compile(r"\.?(?:part-|_|spark-staging-)|\w+=")
# Empty marker file that identifies output folders written by this library.
OUTPUT_MARKER = "_HITWATCH"

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_local_folder_lock = threading.Lock()


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` for `path`, using the session's credentials."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path with a scheme, matching how Spark reports file paths."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """Return the text of a file written by `write_small_file`, or None if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create or overwrite a plain UTF-8 file, so readers never see a partial write."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    file_system, hadoop_path = _resolve_hadoop_path(spark, qualify_path(spark, path))
    temp_path = hadoop.Path(hadoop_path.getParent(), f".{uuid.uuid4().hex}")
    stream = file_system.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    ).rename(temp_path, hadoop_path, options)


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files at or under `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_entry_names(spark: SparkSession, path: str) -> list[str]:
    """List the names of a folder's direct children, or a file's own name. A missing path gives an empty list."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]


def literal(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` unless `path` is unused, or holds only this library's output, or a partition of it.

    Overwriting deletes existing contents, so this guards against data loss from a mistyped or swapped path.
    """
    names = list_entry_names(spark, path)
    table_root = re.sub(r"(?:/\w+=[^/]*)+/?\Z", "", path)
    if (
        OUTPUT_MARKER in names
        or names
        and table_root != path
        and exists(spark, f"{table_root}/{OUTPUT_MARKER}")
    ):
        unexpected_names = [
            name for name in names if not _SPARK_ENTRY_PATTERN.match(name)
        ]
    else:
        unexpected_names = [
            name
            for name in names
            if not name.startswith(("_temporary", ".spark-staging-"))
        ]
    if unexpected_names:
        raise FileExistsError(
            f"Will not replace {path}: {unexpected_names[0]!r} is not the output of an earlier run"
        )


def validate_no_path_overlap(
    spark: SparkSession, inputs: Iterable[str], outputs: Iterable[str]
) -> None:
    """Raise `ValueError` if an output path equals, contains or is nested under an input or another output.

    An input may be a glob pattern.
    """
    inputs, outputs = (
        [qualify_path(spark, path).rstrip("/") for path in paths]
        for paths in (inputs, outputs)
    )
    for output, other in (*product(outputs, inputs), *combinations(outputs, 2)):
        segment_pairs = zip(output.split("/"), other.split("/"))
        if all(
            segment == pattern or fnmatchcase(segment, re.sub(r"\{.*\}", "*", pattern))
            for segment, pattern in segment_pairs
        ):
            raise ValueError(f"Will not write to {output}: it overlaps {other}")


@contextmanager
def own_output(spark: SparkSession, path: str, replace: bool) -> Iterator[None]:
    """Guard against unsafe overwrites, and add `OUTPUT_MARKER` if the write replaces or creates the folder."""
    if replace:
        check_replaceable(spark, path)
    should_write_marker = replace or not list_entry_names(spark, path)
    try:
        yield
    finally:
        if should_write_marker:
            file_system, marker_path = _resolve_hadoop_path(
                spark, f"{path}/{OUTPUT_MARKER}"
            )
            file_system.createNewFile(marker_path)


def list_partition_values(
    spark: SparkSession, folder: str, partition_col: str
) -> list[str]:
    """List the values of the `partition_col=value` partitions directly under `folder`, which need not exist."""
    prefix = f"{partition_col}="
    return [
        name.removeprefix(prefix)
        for name in list_entry_names(spark, folder)
        if name.startswith(prefix)
    ]


def get_last_complete_partition(
    spark: SparkSession, folder: str, partition_col: str
) -> int:
    """Return the highest integer value of `partition_col` with a fully written partition, or -1 if there is none."""
    partition_values = sorted(
        map(int, list_partition_values(spark, folder, partition_col)), reverse=True
    )
    return next(
        (
            n
            for n in partition_values
            if is_write_complete(spark, f"{folder}/{partition_col}={n}")
        ),
        -1,
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in the shared folder named by `spark.checkpoint.dir`.

    Only a local session may leave that setting out; it then gets a temporary folder, which goes when Python ends.
    """
    return f"{_scratch_scope.get() or _get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate tables in a new scratch folder and delete it on exit.

    DataFrames created inside the block must not be used after it exits.
    """
    folder = new_scratch_path(spark, "scope")
    token = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        delete_scratch_folder(spark, folder)


def delete_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a scratch folder. Only the code that just wrote it may call this."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    with _local_folder_lock:
        return f"file://{_get_local_temp_dir().name}"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="hitwatch-", ignore_cleanup_errors=True)
