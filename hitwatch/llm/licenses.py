"""Detect licence notices using an ordered list of signatures.

Documents are tokenized with `extract_plain_words`, so matching ignores punctuation, case and line breaks. A keyword
prefilter selects the signatures to evaluate, which for most documents is none. Overlaps are resolved by dropping
matches contained in another match, then the lower-priority match of each remaining overlap. No shuffle is needed.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitwatch.functions.arrays import (
    with_optimizer_barrier,
    partition_point,
    let_binding,
)
from hitwatch.llm.license_signatures import SIGNATURES, Signature
from hitwatch.llm.text import extract_plain_words, index_range, text_or_empty

# Phrase-to-label mapping. These phrases are always reported, regardless of overlapping matches.
FIXED_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
FIXED_PHRASE_PRIORITY = 70
_RULES_SCHEMA = "array<struct<label: string, priority: int, keyword: string, pattern: string, rank: int>>"


def scan_licenses(
    docs: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    phrases: Mapping[str, str] = FIXED_PHRASES,
) -> DataFrame:
    """Scan each row for licence notices and return `doc_id, n_words, phrases, detections, labels, score`.

    `phrases` holds the fixed-phrase matches and `detections` the signature matches left after overlap resolution;
    ties on priority and span go to the signature listed first. Both are sorted arrays of
    `start, end, label, priority`, with zero-based word offsets and an exclusive end. `labels` holds the sorted
    distinct labels of both, and `score` is their highest priority divided by 100. Text that is null, empty or has
    no licence notice yields empty arrays and a score of 0.
    """
    phrase_signatures = [
        Signature(label, FIXED_PHRASE_PRIORITY, max(text.split(), key=len), text)
        for text, label in phrases.items()
    ]
    keywords = sorted(
        {signature.keyword for signature in (*signatures, *phrase_signatures)}
    )
    words = F.col("words")
    tokenized_df = (
        docs.select(
            "doc_id",
            with_optimizer_barrier(extract_plain_words(text_or_empty())).alias("words"),
        )
        .withColumn(
            "keywords",
            with_optimizer_barrier(
                F.array_intersect(words, _typed_literal(keywords, "array<string>"))
            ),
        )
        .withColumn(
            "joined",
            with_optimizer_barrier(
                F.when(F.size("keywords") > 0, F.concat_ws(" ", words))
            ),
        )
    )
    matches_df = tokenized_df.select(
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        F.inline(
            F.array(
                F.struct(
                    _find_signature_matches(phrase_signatures).alias("phrases"),
                    _resolve_overlaps(
                        _resolve_overlaps(
                            _find_signature_matches(signatures), _contains
                        ),
                        _outranks,
                    ).alias("detections"),
                )
            )
        ),
    )
    all_matches = F.concat("phrases", "detections")
    return matches_df.withColumns(
        {
            **{
                name: F.transform(name, lambda match: match.dropFields("rank"))
                for name in ("phrases", "detections")
            },
            "labels": F.sort_array(F.array_distinct(all_matches["label"])),
            "score": F.coalesce(F.array_max(all_matches["priority"]), F.lit(0)) / 100,
        }
    )


def _typed_literal(values: list, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), schema)


def _find_signature_matches(signatures: Sequence[Signature]) -> Column:
    """Return `start, end, label, priority, rank` for every match, sorted by start. Rank 0 is the highest priority."""
    ranked_signatures = enumerate(
        sorted(signatures, key=lambda signature: -signature.priority)
    )
    rules = [
        vars(signature)
        | {"pattern": f"(?<![^ ])(?:{signature.pattern})(?![^ ])", "rank": rank}
        for rank, signature in ranked_signatures
    ]

    def has_match(rule: Column) -> Column:
        return F.array_contains("keywords", rule["keyword"]) & F.regexp_like(
            "joined", rule["pattern"]
        )

    def locate_matches(rule: Column) -> Column:
        def build_match(first_idx: Column, last_idx: Column) -> Column:
            rule_fields = [
                rule[name].alias(name) for name in ("label", "priority", "rank")
            ]
            return F.struct(
                first_idx.alias("start"), (last_idx + 1).alias("end"), *rule_fields
            )

        def extract_spans(tokens: Column) -> Column:
            indices = index_range(F.size(tokens))
            start_indices = F.filter(
                indices, lambda idx: F.get(tokens, idx).startswith("<")
            )
            return F.zip_with(
                start_indices,
                F.filter(indices, lambda idx: F.get(tokens, idx).endswith(">")),
                build_match,
            )

        # Words never contain angle brackets, so wrapping each match in them marks its first and last word.
        return let_binding(
            F.split(F.regexp_replace("joined", rule["pattern"], F.lit("<$0>")), " "),
            extract_spans,
        )

    return F.sort_array(
        F.flatten(
            F.transform(
                F.filter(_typed_literal(rules, _RULES_SCHEMA), has_match),
                locate_matches,
            )
        )
    )


def _resolve_overlaps(
    matches: Column, supersedes: Callable[[Column, Column], Column]
) -> Column:
    """Drop matches superseded by another, comparing each only with those that start close enough to overlap it."""

    def drop_superseded(sorted_matches: Column, max_length: Column) -> Column:
        def should_keep(own: Column) -> Column:
            window_start = partition_point(
                sorted_matches,
                lambda other: other["start"] <= own["start"] - max_length,
            )
            window_end = partition_point(
                sorted_matches, lambda other: other["start"] < own["end"]
            )
            candidates = let_binding(
                window_start,
                lambda offset: F.slice(sorted_matches, offset + 1, window_end - offset),
            )
            return ~F.exists(candidates, lambda other: supersedes(other, own))

        return F.filter(sorted_matches, should_keep)

    def resolve(sorted_matches: Column) -> Column:
        max_length = F.array_max(
            F.transform(sorted_matches, lambda match: match["end"] - match["start"])
        )
        return let_binding(
            max_length, lambda length: drop_superseded(sorted_matches, length)
        )

    return let_binding(matches, resolve)


def _contains(other: Column, own: Column) -> Column:
    covers_span = (other["start"] <= own["start"]) & (other["end"] >= own["end"])
    is_longer = other["end"] - other["start"] > own["end"] - own["start"]
    return covers_span & (is_longer | (other["rank"] < own["rank"]))


def _outranks(other: Column, own: Column) -> Column:
    return (other["end"] > own["start"]) & (other["rank"] < own["rank"])
