"""Helpers for log files delivered as table rows: `file_id, file_name, content`."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitwatch.functions.file_names import encode_file_name
from hitwatch.sources import folders


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery (highest `file_id`) for each file name."""
    latest_ids_df = deliveries.groupBy("file_name").agg(
        F.max("file_id").alias("file_id")
    )
    return deliveries.join(latest_ids_df.select("file_id"), "file_id", "left_semi")


def write_log_files(deliveries: DataFrame, folder: str) -> None:
    """Write each delivery's raw bytes to `folder` under its file name. File names must be unique.

    Spark's writers generate their own file names, so tasks write through Arrow instead. Each file is written
    to a temporary path and then renamed, so readers never see partial files and task retries are idempotent.
    """
    spark = deliveries.sparkSession
    folders.make_folder(spark, folder)
    uri = quote(
        re.sub(r"\As3[an]:", "s3:", folders.qualify_path(spark, folder)), safe="/:@"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as file:
                    file.write(content.as_buffer())
                if "/" in name:
                    file_system.create_dir(f"{root}/{name.rpartition('/')[0]}")
                file_system.move(temp_path, f"{root}/{name}")
            yield batch.select(["name"])

    files_df = deliveries.select(
        encode_file_name(F.col("file_name")).alias("name"), "content"
    )
    files_df.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()


def unpack_latest_files(deliveries: DataFrame) -> str:
    """Write the latest delivery of each file to a new shared scratch folder and return its path."""
    folder = folders.new_scratch_path(deliveries.sparkSession, "log-files")
    write_log_files(get_latest_deliveries(deliveries), folder)
    return folder
