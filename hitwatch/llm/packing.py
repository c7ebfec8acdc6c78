"""Pack documents into fixed-length training sequences by concatenating and splitting them.

The corpus is treated as a single token stream in `doc_id` order. The first pass tokenises each range partition,
records each document's offset within its partition, and materializes the result. The second pass adds the token
totals of the preceding partitions to get global offsets, and splits at every multiple of the sequence length.
Only the last sequence needs padding, and the result does not depend on how the input was partitioned.

Token ids are stored in binary columns as little-endian uint32 values, the layout a data loader memory-maps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitwatch.functions.arrays import let_binding
from hitwatch.llm.batches import (
    build_binary_array,
    lengths_to_offsets,
    rebatch_by_text_size,
)
from hitwatch.llm.text import text_or_empty
from hitwatch.llm.tokenising import encode, load_vocabulary
from hitwatch.sources.tables import materialize

SEQUENCE_TOKENS = 1024
ID_BYTES = 4
CHUNK_BYTES = 4 << 20


def pack_documents(
    docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS, end_id: int = 0
) -> DataFrame:
    """Split documents at sequence boundaries and return one row per segment.

    Each document is encoded with the `tokenizers` file at `tokenizer_path` and terminated with `end_id`, so a null
    or empty text yields only that token. Rows with duplicate ids are all packed, ordered by text hash. Null ids
    sort first.

    The output columns are `doc_id`, `start` (the segment's token offset within the document), `length`, `ids`,
    `doc_tokens`, `sequence_id` (zero-based) and `offset` (within that sequence).
    """
    if length < 1:
        raise ValueError(f"A sequence needs at least one token, not {length}")
    tokens_df = materialize(
        _tokenise_range_partitions(docs, tokenizer_path, end_id), compression="zstd"
    )

    # Safe to collect to the driver: there is only one total per shuffle partition.
    partition_totals = (
        tokens_df.groupBy("part")
        .agg(F.sum("doc_tokens").alias("total"))
        .toArrow()
        .sort_by("part")
    )
    partition_offsets = pa.table(
        {
            "part": partition_totals["part"],
            "base": lengths_to_offsets(partition_totals["total"].to_numpy())[:-1],
        }
    )
    with_offsets_df = tokens_df.join(
        F.broadcast(docs.sparkSession.createDataFrame(partition_offsets)), "part"
    )
    doc_start = F.col("base") + F.col("before")
    doc_end = doc_start + F.col("doc_tokens")

    def split_into_segments(ids: Column) -> Column:
        def build_segment(sequence_id: Column) -> Column:
            segment_start = F.greatest(doc_start, sequence_id * length)
            segment_length = (
                F.least(doc_end, (sequence_id + 1) * length) - segment_start
            )
            return F.struct(
                (segment_start - doc_start).alias("start"),
                segment_length.alias("length"),
                F.substring(
                    ids,
                    (segment_start - doc_start) * ID_BYTES + 1,
                    segment_length * ID_BYTES,
                ).alias("ids"),
                F.col("doc_tokens"),
                sequence_id.alias("sequence_id"),
                (segment_start - sequence_id * length).alias("offset"),
            )

        sequence_id_bounds = (
            F.call_function("div", position, F.lit(length))
            for position in (doc_start, doc_end - 1)
        )
        return F.transform(F.sequence(*sequence_id_bounds), build_segment)

    return with_offsets_df.select(
        "doc_id", F.inline(let_binding(F.col("ids"), split_into_segments))
    )


def assemble_sequences(
    segments: DataFrame, length: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Assemble the segments from `pack_documents` into padded training sequences.

    The output columns are `sequence_id`, `n_tokens` (excluding padding), `ids` (padded to `length`) and `boundaries`,
    which lists the `offset, length, doc_id, start` of each segment in order and can be used to build attention masks.
    """
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences_df = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_segments.alias("parts")
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.rpad(
            concatenated_ids,
            length * ID_BYTES,
            F.lit(pad_id.to_bytes(ID_BYTES, "little")),
        ).alias("ids"),
        F.transform("parts", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _tokenise_range_partitions(
    docs: DataFrame, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Range-partition and tokenise the documents.

    Returns `doc_id, doc_tokens, ids`, plus `before` (the token offset within the partition) and `part` (its id).
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        load_vocabulary(tokenizer_path)
    )

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_offset = 0
        for chunk in rebatch_by_text_size(batches, CHUNK_BYTES):
            ids, offsets = encode(vocabulary.value, chunk["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            binary_ids = build_binary_array(
                ids.astype("<u4", copy=False), offsets * ID_BYTES
            ).cast(pa.binary())
            columns = [
                chunk["doc_id"],
                np.diff(offsets),
                binary_ids,
                running_offset + offsets[:-1],
            ]
            yield pa.record_batch(columns, ["doc_id", "doc_tokens", "ids", "before"])
            running_offset += offsets[-1]
            # Arrow's memory pool would otherwise retain this chunk's allocations, even while the worker is idle.
            pa.default_memory_pool().release_unused()

    texts_df = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    sort_keys = ["doc_id", "text_hash"]
    partitioned_df = (
        texts_df.withColumn("text_hash", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    tokens_df = partitioned_df.mapInArrow(
        tokenise_partition, "doc_id long, doc_tokens long, ids binary, before long"
    )
    return tokens_df.withColumn("part", F.spark_partition_id())
