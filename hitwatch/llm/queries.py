"""Predefined corpus queries. Each takes a Spark session and a directory of Parquet tables, and returns a report.

Each query runs an operator with its default settings over a full table, and flattens array columns into counts,
lists and digests that are easy to compare between runs. The input tables are:

* `documents`: `doc_id, text, source`;
* `labels`: `doc_id, quality, toxic`, annotator labels (0 or 1) for a subset of the documents;
* `benchmark`: `item_id, text`;
* `pages`: `page_id, url`.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitwatch.llm import (
    decontamination,
    identifiers,
    licenses,
    line_dedup,
    lm_scoring,
    packing,
    pii,
    quality,
    simhash,
)
from hitwatch.llm.joins import lookup_join
from hitwatch.llm.secret_scan import GENERIC_RULES, find_secrets
from hitwatch.llm.url_filter import ListedRule, classify_urls, mine_rules, split_url

TOKENIZER_FILE = "byte_bpe_50k.json"
LISTED_URL_RULES = (
    ListedRule("allow", "com", "/"),
    ListedRule("block", "example.com", "/en/"),
    ListedRule("allow", "www.example.com", "/en/"),
    ListedRule("block", "net", "/es/"),
    ListedRule("block", "net", "/fr/"),
)


def load(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the table at `<sf_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> quality.RatioModel:
    """Fit a ratio model of the documents labelled high quality and not flagged as toxic against all of `docs`."""
    trusted_ids_df = (
        labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1")
        .select("doc_id")
        .distinct()
    )
    return quality.fit_ratio_model(
        lookup_join(docs.select("doc_id", "text"), trusted_ids_df, ["doc_id"]), docs
    )


def pack_with_default_tokenizer(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack `docs` with the default tokenizer, loaded from `tokenizer_dir` or, if unset, `$TOKENIZER_DIR`."""
    return packing.pack_documents(
        docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the credential spans in each document so they can be masked before training."""
    return _build_span_report(
        find_secrets(load(spark, sf_dir, "documents")),
        [rule.kind for rule in GENERIC_RULES],
    )


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decide whether to keep each crawled page based only on its URL.

    A page's URL path contains the id of its document. Rules are mined from the pages whose document is labelled,
    and a page counts as bad if that document is toxic or low quality.
    """
    pages_df = load(spark, sf_dir, "pages")
    doc_id = F.regexp_extract(split_url(F.col("url"))[1], "/([0-9]+)", 1).try_cast(
        "long"
    )
    labels_df = load(spark, sf_dir, "labels").selectExpr(
        "doc_id", "quality = 0 OR toxic = 1 AS bad"
    )
    labelled_urls_df = (
        pages_df.select("url", doc_id.alias("doc_id"))
        .distinct()
        .join(labels_df, "doc_id")
    )
    classified_df = classify_urls(
        pages_df, LISTED_URL_RULES, mine_rules(labelled_urls_df)
    )
    mined_rule = F.array_join("mined_rule", " ").alias("mined_rule")
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", mined_rule, "confidence"
    )


def backoff_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score how well the rest of the corpus predicts each document. Gibberish scores low, duplicates unusually high."""
    return lm_scoring.score_documents(load(spark, sf_dir, "documents"))


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the position of each document segment in the packed training sequences."""
    segments_df = pack_with_default_tokenizer(load(spark, sf_dir, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's overlap with benchmark items, which would inflate the scores of a model trained on it."""
    contamination_df = decontamination.find_contamination(
        load(spark, sf_dir, "documents"), load(spark, sf_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        F.sha2(
            F.concat_ws(",", F.sort_array(F.col("item_ids").cast("array<string>"))), 256
        ).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document passes the quality filter, with the underlying metrics and score."""
    docs = load(spark, sf_dir, "documents")
    quality_df = quality.evaluate_quality(
        docs, fit_quality_model(docs, load(spark, sf_dir, "labels"))
    )
    return quality_df.select(
        *(name for name in quality_df.columns if name != "log_ratio"), "log_ratio"
    )


def line_dedup_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text without boilerplate lines shared by many sources, and the number removed."""
    cleaned_df = line_dedup.remove_boilerplate(
        load(spark, sf_dir, "documents"), count_as="n_removed"
    )
    return cleaned_df.select("doc_id", "n_removed", "text")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(load(spark, sf_dir, "documents"))
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the licences mentioned in each document, to help decide whether it may be used."""
    return licenses.scan_licenses(load(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        _array_size("phrases").alias("n_base"),
        F.array_min("phrases.start").cast("long").alias("first_word"),
        F.array_max("phrases.start").cast("long").alias("last_word"),
        F.concat_ws(",", F.sort_array(F.array_distinct("phrases.label"))).alias(
            "base_labels"
        ),
        F.concat_ws(",", "labels").alias("labels"),
        "score",
        _format_spans(F.col("detections"), "label").alias("detections"),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the spans in each document that contain PII or terms that could re-identify it."""
    return _build_span_report(
        pii.find_personal_data(load(spark, sf_dir, "documents")),
        identifiers.IDENTIFIER_KINDS,
    )


def _array_size(column: Column | str) -> Column:
    return F.size(column).cast("long")


def _format_spans(spans: Column, label_field: str = "kind") -> Column:
    return F.concat_ws(
        ",",
        F.transform(
            spans,
            lambda span: F.concat_ws(
                ":", span[label_field], span["start"], span["end"]
            ),
        ),
    )


def _build_span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Summarise each document with a span count per kind in `base_kinds`, a digest of those spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return spans_df.select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(_format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )
