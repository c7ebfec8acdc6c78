"""Score documents with a stupid-backoff language model whose n-gram counts stay distributed across the cluster.

The model follows Brants et al., "Large Language Models in Machine Translation" (2007). The plan is relational:

    words  = documents, tokenized and materialized in blocks
    ngrams = explode(words), counted within each block and partitioned into buckets by hash
    counts = ngrams, summed by hash within each bucket
    joined = ngrams joined with counts, per bucket
    scores = words joined with those counts, per block; scored with backoff and summed per document

One row per n-gram would shuffle more than ten times the corpus size, so each row packs all n-grams of one
(block, bucket) pair into binary columns. Each block lists an n-gram only once, so frequent words do not create hot
keys. Block and bucket groups are both bounded in size, because their number scales with the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitwatch.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    find_run_starts,
    rebatch_by_text_size,
)
from hitwatch.llm.text import PLAIN_WORD_PATTERN, text_or_empty
from hitwatch.llm.varints import pack, pack_rising, unpack, unpack_rising
from hitwatch.session import get_shuffle_partitions
from hitwatch.sources.tables import materialize

ORDER = 3
BACKOFF = 0.4
BLOCK_BYTES = 5 << 20
NGRAMS_PER_BUCKET = 3_000_000
MIN_BUCKETS_PER_PARTITION = 4
# N-gram hashes use this many bits beyond the minimum needed to index all n-grams. This keeps the collision rate
# below one in 250,000 regardless of corpus size.
SPARE_HASH_BITS = 18
MIN_HASH_BITS = 44

_IS_WORD_BYTE = np.array(
    [bool(re.fullmatch(PLAIN_WORD_PATTERN, chr(byte))) for byte in range(256)]
)
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = ORDER,
    backoff: float = BACKOFF,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score how predictable each row of `docs` is, given the n-gram counts of the whole `corpus`.

    Without a corpus, scoring is leave-one-out: each document's own n-grams are subtracted from the counts, since
    they would otherwise always match. Copies of a document, including duplicate rows, still predict each other.

    A word's score is the count of the longest observed n-gram ending in it, divided by the count of that n-gram's
    context. It is multiplied by `backoff` once for each word the n-gram falls short of `order`, or of the available
    length near the start of the text. An unseen word backs off once more and uses a count of 1. Tokenization
    matches `extract_plain_words`.

    Returns `doc_id`, `n_words`, `n_backoffs`, `n_unseen`, `log10_score` (summed over the words) and
    `perplexity`. Text that is null or has no words yields zeros and a null perplexity.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            f"The order must be 1 or more and the backoff in (0, 1], not {order} and {backoff}"
        )
    words_df = _build_word_blocks(docs, block_bytes)
    corpus_words_df = (
        words_df if corpus is None else _build_word_blocks(corpus, block_bytes)
    )
    n_words, n_corpus_words = (
        df.select(F.sum("n_words")).first()[0] or 0
        for df in (words_df, corpus_words_df)
    )
    max_ngrams = max(n_words, n_corpus_words) * order
    model = _BackoffModel(
        order=order,
        backoff=backoff,
        corpus_words=n_corpus_words,
        holds_out=corpus is None,
        hash_bits=min(
            63, max(MIN_HASH_BITS, max_ngrams.bit_length() + SPARE_HASH_BITS)
        ),
        buckets=max(
            MIN_BUCKETS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession),
            max_ngrams // NGRAMS_PER_BUCKET,
        ),
    )

    def explode_ngrams(blocks_df: DataFrame) -> DataFrame:
        return blocks_df.mapInArrow(
            model.explode, "block long, bucket long, hashes binary, counts binary"
        )

    counts_df = (
        explode_ngrams(corpus_words_df)
        .groupBy("bucket")
        .applyInArrow(
            lambda ngrams: model.count(ngrams),
            "bucket long, hashes binary, counts binary",
        )
    )
    joined_df = (
        explode_ngrams(words_df)
        .groupBy("bucket")
        .cogroup(counts_df.groupBy("bucket"))
        .applyInArrow(
            lambda ngrams, count_table: model.join(ngrams, count_table),
            "block long, bucket long, counts binary",
        )
    )
    scores_df = (
        words_df.groupBy("block")
        .cogroup(joined_df.groupBy("block"))
        .applyInArrow(
            lambda block, joined_counts: model.score(block, joined_counts),
            "doc_id long, n_words long, n_backoffs long, n_unseen long, log10_score double",
        )
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10, -F.try_divide("log10_score", "n_words"))
    )


def _build_word_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Materialize blocks of whole documents, with words dictionary-encoded against a per-block vocabulary."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches, block_bytes):
            words, lengths = _split_words(chunk["text"])
            encoded = words.dictionary_encode()
            frequency_order = np.argsort(
                -np.bincount(encoded.indices.to_numpy()), kind="stable"
            )
            word_ids = np.argsort(frequency_order).astype("<u4")[
                encoded.indices.to_numpy()
            ]
            vocabulary = b" ".join(
                encoded.dictionary.take(frequency_order).to_numpy(zero_copy_only=False)
            )
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(chunk)], chunk["doc_id"]
                    ),
                    "lengths": [lengths],
                    "n_words": [len(word_ids)],
                    "vocabulary": [zstandard.compress(vocabulary)],
                    # Split the ids into byte planes so the high bytes of frequent words form compressible zero runs.
                    "words": [
                        zstandard.compress(
                            word_ids.view(np.uint8).reshape(-1, 4).T.tobytes(), 1
                        )
                    ],
                }
            )

    texts_df = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    schema = "doc_ids array<long>, lengths array<long>, n_words long, vocabulary binary, words binary"
    return materialize(
        texts_df.mapInArrow(encode_blocks, schema).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize `texts` and return a flat array of their words along with the word count of each text."""
    data, offsets = flatten_binary_array(texts)
    in_word = _IS_WORD_BYTE[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    first_idx = np.flatnonzero(in_word & ~continues_word[:-1])
    last_idx = np.flatnonzero(in_word & ~continues_word[1:])
    words = build_binary_array(
        _LOWERCASE_TABLE[data[in_word]], lengths_to_offsets(last_idx + 1 - first_idx)
    )
    return words, np.diff(np.searchsorted(first_idx, offsets))


@dataclass(frozen=True)
class _BackoffModel:
    """The Arrow functions for each step of the scoring plan, and their shared configuration."""

    order: int
    backoff: float
    corpus_words: int
    holds_out: bool
    hash_bits: int
    buckets: int

    def explode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each block's distinct n-gram hashes in ascending order with their counts, one row per bucket."""
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            hashes = np.concatenate([hashes for _, hashes in self._ngrams(block)])
            hashes.sort()
            run_starts = find_run_starts(hashes)
            hashes, counts = hashes[run_starts], np.diff(run_starts, append=len(hashes))
            buckets = hashes.view(np.int64) // (
                (2**self.hash_bits - 1) // self.buckets + 1
            )
            offsets = np.append(find_run_starts(buckets), len(hashes))
            yield pa.record_batch(
                {
                    "block": pa.repeat(block["block"][0], len(offsets) - 1),
                    "bucket": buckets[offsets[:-1]],
                    "hashes": pack_rising(hashes, offsets),
                    "counts": pack(counts, offsets),
                }
            )

    def count(self, ngrams: pa.Table) -> pa.Table:
        """Aggregate one bucket of the count table.

        In leave-one-out mode, n-grams seen only once are pruned because they occur in no other document.
        """
        hashes = unpack_rising(ngrams["hashes"])[0]
        counts = unpack(ngrams["counts"])[0]
        sort_idx = np.argsort(hashes, kind="stable")
        run_starts = find_run_starts(hashes[sort_idx])
        hashes = hashes[sort_idx[run_starts]]
        counts = np.add.reduceat(counts[sort_idx], run_starts)
        keep_mask = counts > self.holds_out
        offsets = np.unique([0, keep_mask.sum()])
        return pa.table(
            {
                "bucket": ngrams["bucket"][: len(offsets) - 1],
                "hashes": pack_rising(hashes[keep_mask], offsets),
                "counts": pack(counts[keep_mask], offsets),
            }
        )

    def join(self, ngrams: pa.Table, count_table: pa.Table) -> pa.Table:
        """Look up the corpus counts for each row of n-grams, using 0 for those missing from `count_table`."""
        hashes, offsets = unpack_rising(ngrams["hashes"])
        corpus_hashes = np.append(
            unpack_rising(count_table["hashes"])[0], np.uint64(2**self.hash_bits)
        )
        corpus_counts = np.append(unpack(count_table["counts"])[0], np.uint64(0))
        indices = np.searchsorted(corpus_hashes, hashes)
        packed_counts = pack(
            corpus_counts[indices] * (corpus_hashes[indices] == hashes), offsets
        )
        return ngrams.select(["block", "bucket"]).append_column("counts", packed_counts)

    def score(self, block: pa.Table, joined_counts: pa.Table) -> pa.Table:
        """Compute per-document totals for a block from the corpus counts of its distinct n-grams."""
        lengths = block["lengths"][0].values.to_numpy()
        doc_idx = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        counts = self._counts_by_word(
            block,
            doc_idx,
            unpack(joined_counts.sort_by("bucket")["counts"])[0].view(np.int64),
        )

        match_lengths = np.zeros(len(doc_idx), np.int8)
        ngram_counts = np.ones(len(doc_idx), np.int64)
        context_counts = np.maximum(self.corpus_words - self.holds_out * lengths, 1)[
            doc_idx
        ]
        for length in range(1, self.order + 1):
            match_idx = np.flatnonzero(
                (match_lengths == length - 1) & (counts[length - 1] > 0)
            )
            match_lengths[match_idx], ngram_counts[match_idx] = (
                length,
                counts[length - 1, match_idx],
            )
            if length > 1:
                context_counts[match_idx] = np.maximum(
                    counts[length - 2, match_idx - 1], ngram_counts[match_idx]
                )
        backoffs = (
            np.minimum(
                np.arange(len(doc_idx)) - lengths_to_offsets(lengths)[doc_idx] + 1,
                self.order,
            )
            - match_lengths
        )

        def sum_by_doc(values: np.ndarray) -> np.ndarray:
            return np.bincount(doc_idx, values, len(lengths)).astype(np.float64)

        return pa.table(
            {
                "doc_id": block["doc_ids"][0].values,
                "n_words": lengths,
                "n_backoffs": sum_by_doc(backoffs).astype(np.int64),
                "n_unseen": sum_by_doc(match_lengths == 0).astype(np.int64),
                "log10_score": sum_by_doc(
                    np.log10(ngram_counts / context_counts)
                    + backoffs * np.log10(self.backoff)
                ),
            }
        )

    def _ngrams(
        self, block: pa.RecordBatch | pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n from 1 to `order`, yield a mask of the words that end an n-gram and those n-grams' hashes."""
        vocabulary = zstandard.decompress(block["vocabulary"][0].as_py()).split(b" ")
        byte_planes = np.frombuffer(
            zstandard.decompress(block["words"][0].as_py()), np.uint8
        )
        word_ids = np.frombuffer(byte_planes.reshape(4, -1).T.tobytes(), "<u4")
        word_hashes = hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, vocabulary), np.uint64
        )[word_ids]
        lengths = block["lengths"][0].values.to_numpy()
        position = np.arange(len(word_hashes)) - np.repeat(
            lengths_to_offsets(lengths)[:-1], lengths
        )
        for context_length in range(self.order):
            if context_length:
                context_hashes = np.roll(hashes, 1)
                hashes = (
                    (context_hashes ^ context_hashes >> 29) * _HASH_MULTIPLIER
                    ^ word_hashes
                ) * _HASH_MULTIPLIER
            yield position >= context_length, hashes[position >= context_length] >> (
                64 - self.hash_bits
            )

    def _counts_by_word(
        self, block: pa.Table, doc_idx: np.ndarray, distinct_counts: np.ndarray
    ) -> np.ndarray:
        """Return the count of the n-gram ending at each word for each n-gram length, or 0 where there is none."""
        end_mask, hashes = map(np.concatenate, zip(*self._ngrams(block)))
        sort_idx = np.argsort(hashes, kind="stable")
        hashes = hashes[sort_idx]
        flat_idx = np.flatnonzero(end_mask)[sort_idx]
        corpus_counts = np.repeat(
            distinct_counts, np.diff(find_run_starts(hashes), append=len(hashes))
        )
        if self.holds_out:
            in_doc_counts = np.diff(
                find_run_starts(hashes, np.tile(doc_idx, self.order)[flat_idx]),
                append=len(hashes),
            )
            corpus_counts -= np.repeat(in_doc_counts, in_doc_counts)
        counts = np.zeros(len(end_mask), np.int64)
        counts[flat_idx] = corpus_counts
        return counts.reshape(self.order, len(doc_idx))
