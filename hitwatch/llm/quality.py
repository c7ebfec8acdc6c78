"""Evaluate document quality with count-based heuristics and a likelihood ratio of trusted text to the raw corpus.

The ratio is the importance weight from Xie et al., "Data Selection for Language Models via Importance
Resampling" (2023), normalised by document length and compared with a threshold instead of being used for
sampling. Fitting shuffles hashes, bucket counts and duplicated texts. Reporting shuffles one small row per
document, and filtering needs no shuffle.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitwatch.functions.arrays import with_optimizer_barrier, let_binding
from hitwatch.llm.joins import row_key, make_unique_column_name
from hitwatch.llm.text import (
    PLAIN_WORD_PATTERN,
    NON_SPACE_PATTERN,
    find_all_matches,
    index_range,
    text_or_empty,
    ngram_hashes,
    ngram_text,
)
from hitwatch.operators.joins import LookupTable
from hitwatch.sources.tables import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
# A run of letters and digits, or a run of ASCII punctuation. Case is preserved because all-caps is a quality signal.
TOKEN_PATTERN = PLAIN_WORD_PATTERN + r"|\p{Punct}+"
# Weights are fixed-point integers so that scores do not depend on summation order.
WEIGHT_UNITS_PER_NAT = 10_000

_TOKEN_COLUMNS = ("tokens", "token", "place")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 20
    repeat_window: int = 8  # words
    max_repeat_percent: int = 30
    # In nats per n-gram. At 0 a text is equally likely under both models; typical text scores close to 0.
    min_log_ratio: float = -0.25


@dataclass(frozen=True)
class RatioModel:
    """Log ratio of target to corpus relative frequency for each bucket of hashed n-grams up to `order`."""

    weights: tuple[int, ...]
    order: int

    def weight(self, tokens: Column, token: Column, position: Column) -> Column:
        """Sum the weights of the n-grams that end with `token` at `position`."""
        weight_table = F.from_json(
            F.lit(json.dumps(self.weights, separators=",:")), "array<long>"
        )
        buckets = _hash_ngram_buckets(
            tokens, token, position, self.order, len(self.weights)
        )
        return reduce(add, (F.get(weight_table, bucket) for bucket in buckets))

    def log_ratio(self, total_weight: Column, n_tokens: Column) -> Column:
        """Return the mean weight of a text's n-grams in nats, or 0 if it has none."""
        return (
            total_weight
            / (WEIGHT_UNITS_PER_NAT * self.order)
            / F.greatest(n_tokens, F.lit(1))
        )


def fit_ratio_model(
    target: DataFrame,
    corpus: DataFrame,
    order: int = 2,
    bucket_bits: int = 14,
    smoothing: float = 4.0,
) -> RatioModel:
    """Fit a model on all n-grams of the trusted `target` and raw `corpus`, hashed into `2 ** bucket_bits` buckets.

    Each target bucket gets `smoothing` pseudocounts, and each corpus bucket gets the same amount scaled by relative
    size, so a bucket that is rare in both has a weight near 0. If either input has no text, every weight is 0.

    Exact duplicates are counted once per input. Otherwise a frequently duplicated high-quality text would lower its
    own score and be dropped along with all its copies. Near duplicates are all counted.
    """
    n_buckets = 1 << bucket_bits

    def count_ngrams(docs: DataFrame, is_trusted: bool) -> DataFrame:
        ngram_bucket = F.stack(
            F.lit(order),
            *_hash_ngram_buckets(*map(F.col, _TOKEN_COLUMNS), order, n_buckets),
        )
        texts_df = docs.select("text", F.lit(1).alias("times")).unionByName(
            _compute_duplicate_corrections(docs)
        )
        ngrams_df = _explode_tokens(texts_df, "times").select(
            ngram_bucket.alias("bucket"), "times"
        )
        return ngrams_df.groupBy("bucket").agg(
            F.sum("times").alias("count"), F.lit(is_trusted).alias("trusted")
        )

    by_bucket = (
        count_ngrams(target, True)
        .unionByName(count_ngrams(corpus, False))
        .groupBy("bucket")
    )
    counts_df = materialize(
        by_bucket.agg(
            F.expr("sum(if(trusted, count, 0)) AS target"),
            F.expr("sum(if(trusted, 0, count)) AS corpus"),
        )
    )
    target_total, corpus_total = counts_df.selectExpr(
        "sum(target)", "sum(corpus)"
    ).first()
    weights = {}
    if target_total and corpus_total:
        ratio = (F.col("target") + smoothing) / (
            F.col("corpus") * (target_total / corpus_total) + smoothing
        )
        weights = dict(
            counts_df.select(
                "bucket", F.round(F.log(ratio) * WEIGHT_UNITS_PER_NAT).cast("long")
            ).collect()
        )
    return RatioModel(
        tuple(weights.get(bucket, 0) for bucket in range(n_buckets)), order
    )


def evaluate_quality(
    docs: DataFrame, model: RatioModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality metrics, a score and pass/fail flags for every row. Words are split on ASCII whitespace.

    * `n_words` and `word_chars`: the number of words and their total length in code points;
    * `n_symbols`: the number of characters matching `SYMBOL_PATTERN`;
    * `n_dup_lines`: the number of non-blank lines that duplicate an earlier line;
    * `n_repeat_words`: the number of words covered by a window that occurs at least twice in the text;
    * `base_failed`: whether the text has too few words or too many repeated words;
    * `kept`: whether `base_failed` is false and `log_ratio` is at or above the threshold.

    A null or empty text gets 0 for every metric and fails the minimum word count.
    """
    text, words = F.col("text"), F.col("words")
    texts_df = docs.select(
        "doc_id", row_key().alias("key"), text_or_empty().alias("text")
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NON_SPACE_PATTERN))
    metrics = (
        F.size(words).cast("long").alias("n_words"),
        F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
        (
            F.octet_length(text)
            - F.octet_length(F.regexp_replace(text, SYMBOL_PATTERN, ""))
        )
        .cast("long")
        .alias("n_symbols"),
        let_binding(lines, _count_duplicates).cast("long").alias("n_dup_lines"),
        _count_repeated_words(words, rules.repeat_window).alias("n_repeat_words"),
    )
    words_df = texts_df.select(
        "*",
        with_optimizer_barrier(find_all_matches(text, NON_SPACE_PATTERN)).alias(
            "words"
        ),
    )
    log_ratio = model.log_ratio(
        F.sum(model.weight(*map(F.col, _TOKEN_COLUMNS))), F.count("*")
    )
    scores_df = (
        _explode_tokens(texts_df, "key")
        .groupBy("key")
        .agg(log_ratio.alias("log_ratio"))
    )
    return (
        words_df.select("key", "doc_id", *metrics)
        .join(scores_df, "key", "left")
        .drop("key")
        .fillna(0.0, "log_ratio")
        .withColumn(
            "base_failed",
            _fails_count_rules(F.col("n_words"), F.col("n_repeat_words"), rules),
        )
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("log_ratio") >= rules.min_log_ratio)
        )
    )


def filter_by_quality(
    docs: DataFrame, model: RatioModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of `docs` that `evaluate_quality` marks as `kept`, unchanged."""

    def compute_log_ratio(tokens: Column) -> Column:
        weights = F.transform(
            tokens, lambda token, position: model.weight(tokens, token, position)
        )
        return model.log_ratio(
            F.aggregate(weights, F.lit(0).cast("long"), add), F.size(tokens)
        )

    words_col_name = make_unique_column_name(docs, "words")
    words = F.col(words_col_name)
    fails_rules = _fails_count_rules(
        F.size(words).cast("long"),
        _count_repeated_words(words, rules.repeat_window),
        rules,
    )
    words_df = docs.withColumn(
        words_col_name,
        with_optimizer_barrier(find_all_matches(text_or_empty(), NON_SPACE_PATTERN)),
    )
    score = F.when(
        ~fails_rules,
        let_binding(
            find_all_matches(text_or_empty(), TOKEN_PATTERN), compute_log_ratio
        ),
    )
    return words_df.filter(score >= rules.min_log_ratio).drop(words_col_name)


def _compute_duplicate_corrections(docs: DataFrame) -> DataFrame:
    """Return each duplicated `text` with a negative weight (`times`) that reduces its net count to one."""
    hashed_df = docs.select("text", F.xxhash64("text").alias("hash"))
    duplicate_hashes = LookupTable.store(
        hashed_df.groupBy("hash").count().filter("count > 1"), ["hash"]
    )
    duplicates_df = (
        duplicate_hashes.sieve(hashed_df).groupBy("text").count().filter("count > 1")
    )
    return duplicates_df.select("text", (1 - F.col("count")).alias("times"))


def _explode_tokens(texts: DataFrame, passthrough_col: str) -> DataFrame:
    """Return one row per token. Exploded rows benefit from Spark codegen, at half the cost of looping over an array."""
    tokens_df = texts.select(
        passthrough_col,
        with_optimizer_barrier(find_all_matches(text_or_empty(), TOKEN_PATTERN)).alias(
            "tokens"
        ),
    )
    return tokens_df.select("*", F.posexplode("tokens").alias("place", "token"))


def _hash_ngram_buckets(
    tokens: Column, token: Column, position: Column, order: int, n_buckets: int
) -> list[Column]:
    """Hash the n-grams that end with `token` at `position` into buckets. N-grams are shorter at the start of a text."""
    previous_tokens = [F.get(tokens, position - lag) for lag in range(1, order)]
    return [
        F.hash(token, *previous_tokens[:lag]).bitwiseAND(n_buckets - 1)
        for lag in range(order)
    ]


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _fails_count_rules(
    n_words: Column, n_repeat_words: Column, rules: QualityRules
) -> Column:
    return (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )


def _count_repeated_words(words: Column, window_size: int) -> Column:
    """Count the words covered by a window that occurs more than once.

    A hash prefilter rules out most texts; windows are compared exactly only for the rest.
    """

    def build_window(start: Column) -> Column:
        return F.struct(
            ngram_text(words, start, window_size).alias("words"), start.alias("start")
        )

    def count_covered_words(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["words"].isin(
                F.get(sorted_windows, index - 1)["words"],
                F.get(sorted_windows, index + 1)["words"],
            )

        position_ranges = F.transform(
            F.filter(sorted_windows, is_duplicate)["start"],
            lambda start: F.sequence(start, start + window_size - 1),
        )
        return F.size(F.array_distinct(F.flatten(position_ranges)))

    may_have_repeats = F.size(
        F.array_distinct(ngram_hashes(words, window_size))
    ) < F.size(words)
    windows = F.sort_array(
        F.transform(index_range(F.size(words) - window_size + 1), build_window)
    )
    return (
        F.when(may_have_repeats, let_binding(windows, count_covered_words))
        .otherwise(0)
        .cast("long")
    )
