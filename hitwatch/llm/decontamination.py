"""Detect benchmark contamination in training documents, and remove the matching spans or the whole documents.

Both sides are tokenized with `extract_plain_words`. The benchmark's n-grams form a lookup table keyed by hash,
which is broadcast if it is small enough; otherwise a Bloom filter of it is broadcast. Every document n-gram
probes it, and hash matches are verified by comparing the words. Only hits are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitwatch.functions.arrays import with_optimizer_barrier, let_binding
from hitwatch.llm.joins import MAX_BROADCAST_BYTES, lookup_join, row_key, join_findings
from hitwatch.llm.text import (
    DELIMITER_CHARS,
    PLAIN_WORD_PATTERN,
    find_all_matches,
    extract_plain_words,
    index_range,
    text_or_empty,
    ngram_text,
)
from hitwatch.sources.tables import materialize

NGRAM_WORDS = 10


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, and the sorted arrays `hit_words` and `item_ids` for every input row.

    `benchmark` has columns `item_id, text`. Each run of `ngram_size` consecutive words in an item is an n-gram. A
    shorter item forms a single n-gram, unless it has no words. `hit_words` holds the zero-based positions of the
    words in matching n-grams, and `item_ids` the distinct items those n-grams come from. Both are empty for clean,
    empty or null text. An item with a null id still produces hits.
    """
    n_words = F.regexp_count(text_or_empty(), F.lit(PLAIN_WORD_PATTERN)).cast("long")
    word_counts_df = docs.select(
        "doc_id", n_words.alias("n_words"), row_key().alias("key")
    )
    joined_df = word_counts_df.join(
        _find_ngram_hits(docs, benchmark, ngram_size, max_broadcast_bytes),
        "key",
        "left",
    )
    array_columns = [
        F.coalesce(name, F.array()).alias(name) for name in ("hit_words", "item_ids")
    ]
    return joined_df.select("doc_id", "n_words", *array_columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows of `docs` that contain no benchmark n-gram, unchanged."""
    hits_df = materialize(
        _find_ngram_hits(docs, benchmark, ngram_size, max_broadcast_bytes).select("key")
    )
    return join_findings(docs, hits_df, lambda df, finding: df.filter(finding.isNull()))


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return all rows of `docs` with each matched word and its trailing delimiters removed. Clean texts are unchanged."""

    def remove_spans(df: DataFrame, finding: Column) -> DataFrame:
        def concat_unmatched_tokens(tokens: Column) -> Column:
            unmatched_indices = F.array_except(
                index_range(F.size(tokens)), finding["hit_words"]
            )
            return F.concat_ws(
                "", F.transform(unmatched_indices, lambda index: F.get(tokens, index))
            )

        text = F.col("text")
        cleaned_text = F.concat(
            F.regexp_extract(text, f"^[{DELIMITER_CHARS}]*", 0),
            let_binding(
                find_all_matches(text, f"{PLAIN_WORD_PATTERN}[{DELIMITER_CHARS}]*"),
                concat_unmatched_tokens,
            ),
        )
        return df.withColumn(
            "text", F.when(finding.isNull(), text).otherwise(cleaned_text)
        )

    hits_df = materialize(
        _find_ngram_hits(docs, benchmark, ngram_size, max_broadcast_bytes).select(
            "key", "hit_words"
        )
    )
    return join_findings(docs, hits_df, remove_spans)


def _build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return one row per distinct benchmark n-gram: `hash, phrase, length, items`."""
    words, length = F.col("words"), F.col("length")
    items_df = benchmark.select(
        "item_id",
        with_optimizer_barrier(extract_plain_words(text_or_empty())).alias("words"),
    )
    items_df = items_df.withColumn(
        "length", F.least(F.size(words), F.lit(ngram_size))
    ).filter(length > 0)
    ngram_starts_df = items_df.withColumn(
        "start", F.explode(index_range(F.size(words) - length + 1))
    )
    grouped_by_ngram = ngram_starts_df.groupBy(
        ngram_text(words, F.col("start"), length).alias("phrase"), length
    )
    return grouped_by_ngram.agg(
        F.array_sort(F.collect_set("item_id")).alias("items")
    ).withColumn("hash", F.xxhash64("phrase"))


def _find_ngram_hits(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, max_broadcast_bytes: int
) -> DataFrame:
    """Return `key, hit_words, item_ids` for each document that contains a benchmark n-gram."""
    if ngram_size < 1:
        raise ValueError(f"A window needs at least one word, not {ngram_size}")
    benchmark_ngrams_df = materialize(_build_benchmark_ngrams(benchmark, ngram_size))
    ngram_lengths = sorted(
        benchmark_ngrams_df.select(F.collect_set("length")).first()[0]
    )

    words = F.col("words")
    start = F.col("start")
    length = F.col("length")
    doc_ngrams_df = (
        docs.select(row_key().alias("key"), text_or_empty().alias("text"))
        .select(
            "key",
            with_optimizer_barrier(extract_plain_words(F.col("text"))).alias("words"),
        )
        .withColumn("length", F.explode(F.lit(ngram_lengths).cast("array<int>")))
        .withColumn("start", F.explode(index_range(F.size(words) - length + 1)))
        .select("key", "start", ngram_text(words, start, length).alias("seen"))
        .withColumn("hash", F.xxhash64("seen"))
    )
    verified_hits_df = lookup_join(
        doc_ngrams_df, benchmark_ngrams_df, ["hash"], max_broadcast_bytes
    ).filter("seen = phrase")
    return verified_hits_df.groupBy("key").agg(
        _union_arrays(F.sequence(start, start + length - 1)).alias("hit_words"),
        _union_arrays(F.col("items")).alias("item_ids"),
    )


def _union_arrays(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))
