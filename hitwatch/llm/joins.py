"""Join documents with their per-document findings, and with lookup tables that may be too large to broadcast."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitwatch.operators.joins import LookupTable, salted_join
from hitwatch.sources.tables import materialize

MAX_BROADCAST_BYTES = 64 << 20
# Per-row memory overhead in a broadcast hash table, excluding the row's values.
ROW_OVERHEAD_BYTES = 64


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Return `name`, with underscores appended as needed to avoid colliding with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def row_key(id_column: str = "doc_id", content_column: str = "text") -> Column:
    """Build a non-null join key that identifies a row without carrying its content.

    The key includes a content hash because rows with the same id may differ.
    """
    return F.concat_ws(
        ":", F.hex(F.xxhash64(content_column)), F.col(id_column).cast("string")
    )


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    transform_fn: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Left join `findings` to the documents and apply `transform_fn` to the result.

    `findings` must have at most one row per `key`, built with `row_key`. `transform_fn` receives the documents and
    the matching row as a struct column, which is null if there is no match. Helper columns never shadow a column
    of `docs` and are dropped from the result.
    """
    key_column = make_unique_column_name(docs, "key")
    finding_column = make_unique_column_name(docs, "found")
    finding_structs_df = findings.select(
        F.col("key").alias(key_column), F.struct("*").alias(finding_column)
    )
    return transform_fn(
        docs.withColumn(key_column, row_key()).join(
            finding_structs_df, key_column, "left"
        ),
        F.col(finding_column),
    ).drop(key_column, finding_column)


def estimate_broadcast_bytes(df: DataFrame) -> int:
    """Estimate the memory needed to broadcast `df`, based on all of its values rather than their compressed size."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + ROW_OVERHEAD_BYTES
    return df.select(F.sum(row_bytes)).first()[0] or 0


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner join with a materialized lookup table, broadcasting it if its estimated size is at most `max_bytes`.

    Otherwise a Bloom filter of bounded size drops most unmatched rows, and the rest go through a salted shuffle join.
    """
    size_bytes = estimate_broadcast_bytes(lookup_df)
    if size_bytes <= max_bytes:
        return df.join(F.broadcast(lookup_df), join_keys)
    return salted_join(
        materialize(LookupTable(lookup_df, join_keys, size_bytes).sieve(df)),
        lookup_df,
        join_keys,
    )
