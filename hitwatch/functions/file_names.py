"""Reversible encoding of arbitrary strings as safe file names.

Delivered file names come from the data, so they may contain slashes or `..`, be empty or too long, or look
like hidden or compressed files to Spark. Unsafe names are hex-encoded; safe names are stored unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File extensions that Spark's text reader treats as compressed.
COMPRESSED_PATTERN = r"(?i)\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"

_SAFE_NAME_PATTERN = r"\A[A-Za-z0-9](?:[\w.-]{0,198}[A-Za-z0-9])?\z"
_ESCAPED_PATTERN = r"\Ahex~([0-9A-F/]*)~\z"


def encode_file_name(name: Column) -> Column:
    """Encode `name` as a safe relative path."""
    escaped = F.concat(
        F.lit("hex~"), F.regexp_replace(F.hex(name), ".{200}", "$0/"), F.lit("~")
    )
    return F.when(
        name.rlike(_SAFE_NAME_PATTERN) & ~name.rlike(COMPRESSED_PATTERN), name
    ).otherwise(escaped)


def decode_file_name(path: Column) -> Column:
    """Decode a path produced by `encode_file_name`. Any other path is returned unchanged."""
    hex_digits = F.replace(F.regexp_extract(path, _ESCAPED_PATTERN, 1), F.lit("/"))
    return F.when(
        path.rlike(_ESCAPED_PATTERN), F.unhex(hex_digits).cast("string")
    ).otherwise(path)
