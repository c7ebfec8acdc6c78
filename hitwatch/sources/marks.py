"""Detect files that start with a UTF-8 byte order mark (BOM), which Spark's text reader silently drops."""

from __future__ import annotations

import codecs
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitwatch.session import get_shuffle_partitions

# Arrow codec by file extension. Arrow's gzip reader also accepts zlib streams.
_STREAM_CODECS = {
    "gz": "gzip",
    "gzip": "gzip",
    "deflate": "gzip",
    "bz2": "bz2",
    "zst": "zstd",
    "zstd": "zstd",
}
# Hadoop writes these formats in blocks, each prefixed with its uncompressed and compressed sizes.
_BLOCK_CODECS = {"lz4": "lz4_raw", "snappy": "snappy"}


def with_bom_flag(files_df: DataFrame) -> DataFrame:
    """Add the BOM flag `marked` for each file `path`. Executors check each file's first decompressed bytes."""

    def has_bom(file_system: FileSystem, path: str) -> bool:
        extension = path.rpartition(".")[2].lower()
        with file_system.open_input_stream(
            path, compression=_STREAM_CODECS.get(extension)
        ) as file:
            header = file.read(8)
            if extension in _BLOCK_CODECS and len(header) == 8:
                uncompressed_size, compressed_size = struct.unpack(">II", header)
                header = pa.decompress(
                    file.read(compressed_size),
                    uncompressed_size,
                    _BLOCK_CODECS[extension],
                    asbytes=True,
                )
        return header.startswith(codecs.BOM_UTF8)

    @F.arrow_udf("boolean")
    def has_bom_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for paths in batches:
            uris = (
                quote(re.sub(r"\As3[an]:", "s3:", path), safe="/:@")
                for path in paths.to_pylist()
            )
            yield pa.array(
                [has_bom(*FileSystem.from_uri(uri)) for uri in uris], pa.bool_()
            )

    return files_df.repartition(
        get_shuffle_partitions(files_df.sparkSession), "path"
    ).withColumn("marked", has_bom_udf("path"))
