"""Redact personally identifiable information (PII) and the terms that could be used to re-identify it.

Masking an address is not enough if the name next to it co-occurs with that address throughout the corpus. Following
Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016), the disclosure of
an entity c by a term t is their pointwise mutual information, normalised by the information content of c:

    disclosure(c, t) = log(p(c, t) / (p(c) p(t))) / -log p(c)

The entities are the `identifiers` found in the corpus. p(c), p(t) and p(c, t) are the fractions of all documents that
contain c, t and both, at any distance. A term above the disclosure threshold is generalised to its prefix if that
prefix is within the threshold, and removed otherwise.

There is no minimum support, and duplicate documents are all counted. Frequencies cannot distinguish a name that occurs
once from any other word that occurs once, so both are redacted in a document that contains an identifier.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitwatch.functions.arrays import let_binding
from hitwatch.llm.identifiers import PREFILTER_PATTERN, find_identifiers
from hitwatch.llm.joins import lookup_join, row_key, join_findings
from hitwatch.llm.spans import replace_spans
from hitwatch.llm.text import PLAIN_WORD_PATTERN, extract_plain_words, text_or_empty
from hitwatch.operators.joins import LookupTable, salted_join, spread_join
from hitwatch.sources.tables import materialize

SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, replacement: string>>"
)
TERM_KIND = "term"
REDACTION_MARKER = "[REMOVED]"
_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class DisclosurePolicy:
    """Disclosure threshold and prefix length used to redact terms."""

    # A score of 1 means full disclosure: the term never occurs without the entity.
    max_disclosure: float = 0.9
    stem_letters: int = 3


def find_disclosing_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each `entity, term, disclosure` above the policy threshold. A term ending in `*` is a prefix wildcard."""
    pii_docs = _find_docs_with_identifiers(docs)
    mentions = _build_entity_mentions(pii_docs)
    terms_df = materialize(
        _compute_disclosures(docs, pii_docs, mentions, policy).drop("key").distinct()
    )
    entities_df = materialize(mentions.select("cohort", "entity").distinct())
    return spread_join(entities_df, terms_df, ["cohort"], "entity", "term").select(
        "entity", "term", "disclosure"
    )


def find_personal_data(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return `doc_id` and the PII `spans` for every row.

    Each span has `kind, start, end, replacement`. Offsets are in code points and `end` is exclusive.

    Identifier spans come first, ordered by kind and start. They are followed by spans of kind 'term', one for every
    occurrence of a word that discloses an entity in the same document. A text without identifiers, including an
    empty or null one, therefore has no spans. An entity that appears in every document has zero information
    content, so no term discloses it.
    """
    joined_df = docs.select("doc_id", row_key().alias("key")).join(
        _spans(docs, policy), "key", "left"
    )
    return joined_df.select(
        "doc_id", F.coalesce("spans", F.array().cast(SPANS_SCHEMA)).alias("spans")
    )


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return all rows of `docs` with the spans from `find_personal_data` redacted. Other texts are unchanged."""

    @F.pandas_udf("string")
    def redact_spans(texts: pd.Series, spans: pd.Series) -> pd.Series:
        edits = (
            [(span["start"], span["end"], span["replacement"]) for span in doc_spans]
            for doc_spans in spans
        )
        return pd.Series(
            list(map(replace_spans, texts.fillna(""), edits)), dtype=object
        )

    def apply_redactions(df: DataFrame, findings: Column) -> DataFrame:
        has_findings = findings.isNotNull()
        text = F.col("text")
        redacted_text = redact_spans(
            F.when(has_findings, text),
            F.coalesce(findings["spans"], F.array().cast(SPANS_SCHEMA)),
        )
        return df.withColumn(
            "text", F.when(has_findings, redacted_text).otherwise(text)
        )

    return join_findings(docs, _spans(docs, policy), apply_redactions)


def _find_docs_with_identifiers(docs: DataFrame) -> DataFrame:
    """Materialize the rows that contain an identifier.

    Returns `key, text`, the distinct `entities`, and a unique `row` id that distinguishes duplicate rows.
    """

    @F.pandas_udf("array<string>")
    def extract_entities(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [
                sorted({entity for *_, entity in find_identifiers(text)})
                for text in texts
            ],
            dtype=object,
        )

    candidates_df = docs.where(F.col("text").rlike(PREFILTER_PATTERN))
    # Mark the UDF nondeterministic so Spark does not evaluate it twice, for the filter and for the projection.
    scanned_df = candidates_df.select(
        row_key().alias("key"),
        "text",
        extract_entities.asNondeterministic()("text").alias("entities"),
    )
    pii_docs = scanned_df.where(F.size("entities") > 0).withColumn(
        "row", F.monotonically_increasing_id()
    )
    return materialize(pii_docs, compression="zstd")


def _build_entity_mentions(pii_docs: DataFrame) -> DataFrame:
    """Materialize each `row, entity` pair with the entity's document frequency (`with_entity`) and `cohort`.

    A cohort groups the entities that occur in exactly the same rows. They share a disclosure score for any term, so
    the words of an address directory are joined once with all the addresses unique to it, not once per address.
    """
    mentions = pii_docs.select("row", F.explode("entities").alias("entity"))
    cohort_key = F.concat_ws(
        ":", F.count("*"), F.min("row"), F.bit_xor(F.xxhash64("row"))
    )
    entity_stats_df = materialize(
        mentions.groupBy("entity").agg(
            F.count("*").alias("with_entity"), cohort_key.alias("cohort")
        )
    )
    return materialize(salted_join(mentions, entity_stats_df, ["entity"]))


def _iter_non_identifier_words(
    text: str, identifiers: Iterable[tuple[str, int, int, str]]
) -> Iterator[tuple[int, int, str]]:
    """Yield `start, end` and the ASCII-lowercased text of each plain word that does not overlap an identifier."""
    identifier_positions = {
        position for _, start, end, _ in identifiers for position in range(start, end)
    }
    for match in re.finditer(PLAIN_WORD_PATTERN, text.translate(_LOWERCASE_TABLE)):
        if identifier_positions.isdisjoint(range(*match.span())):
            yield *match.span(), match[0]


def _stem(word: Column, policy: DisclosurePolicy) -> Column:
    return F.concat(F.left(word, F.lit(policy.stem_letters)), F.lit("*"))


def _extract_terms(words: Column, policy: DisclosurePolicy) -> Column:
    """Return the distinct words followed by their distinct stems."""

    def append_stems(distinct_words: Column) -> Column:
        return F.concat(
            distinct_words,
            F.array_distinct(
                F.transform(distinct_words, lambda word: _stem(word, policy))
            ),
        )

    return let_binding(F.array_distinct(words), append_stems)


def _doc_frequency_cutoff(
    entity_doc_freq: Column, n_docs: int, policy: DisclosurePolicy
) -> Column:
    """Return the document frequency at or above which a term cannot exceed the disclosure threshold.

    The bound holds even if the term occurs in every row that contains the entity.
    """
    rounding_guard = 1 + 1e-9
    return (
        entity_doc_freq
        * F.exp((1 - policy.max_disclosure) * F.log(n_docs / entity_doc_freq))
        * rounding_guard
    )


def _find_candidate_terms(
    pii_docs: DataFrame,
    mentions: DataFrame,
    term: Column,
    n_docs: int,
    policy: DisclosurePolicy,
) -> LookupTable:
    """Build a lookup table of each `term` that may disclose an entity, with its document frequency cutoff (`reach`).

    A term must co-occur with an entity to disclose it, and is pruned if it is already too frequent in `pii_docs` alone.
    """
    # All entities that occur in a single row share one cutoff, so only texts with a repeated entity need a join.
    singleton_cutoff = _doc_frequency_cutoff(F.lit(1), n_docs, policy)
    max_cutoff = F.max(
        _doc_frequency_cutoff(F.col("with_entity"), n_docs, policy)
    ).alias("reach")
    row_cutoffs = LookupTable.store(
        mentions.where("with_entity > 1").groupBy("row").agg(max_cutoff), ["row"]
    )
    occurrences_df = pii_docs.select(
        term, F.lit(1).alias("uses"), singleton_cutoff.alias("reach")
    )
    term_cutoffs_df = (
        row_cutoffs.sieve(pii_docs)
        .join(row_cutoffs.table, "row")
        .select(term, F.lit(0).alias("uses"), "reach")
    )

    terms_df = (
        occurrences_df.union(term_cutoffs_df)
        .groupBy("term")
        .agg(F.sum("uses").alias("uses"), F.max("reach").alias("reach"))
    )
    # Tighten the cutoff: a term's co-occurrence count with an entity cannot exceed its frequency in `pii_docs`.
    terms_df = terms_df.withColumn(
        "reach", F.least("reach", F.col("uses") * singleton_cutoff)
    )
    return LookupTable.store(terms_df.where("uses < reach").drop("uses"), ["term"])


def _find_rare_terms(occurrences: DataFrame, candidates: LookupTable) -> DataFrame:
    """Count the candidates' `occurrences` and materialize `term, with_term` for those below their cutoff."""
    # Union in the candidate rows to supply `reach` without a join. Prefilter false positives get a null `reach`.
    combined_df = candidates.sieve(occurrences).unionByName(
        candidates.table, allowMissingColumns=True
    )
    counts_df = combined_df.groupBy("term").agg(
        F.count_if(F.isnull("reach")).alias("with_term"), F.max("reach").alias("reach")
    )
    return materialize(counts_df.where("with_term < reach").drop("reach"))


def _compute_disclosures(
    docs: DataFrame, pii_docs: DataFrame, mentions: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return each `cohort, term, disclosure` above the threshold, with the `key` of every row that contains both."""
    n_docs = docs.count()
    information_content = F.log(F.lit(n_docs) / F.col("with_entity"))

    def compute_disclosure(cooccurrence_count: Column) -> Column:
        return F.try_divide(
            information_content + F.log(cooccurrence_count / F.col("with_term")),
            information_content,
        )

    term = F.explode(
        _extract_terms(extract_plain_words(text_or_empty()), policy)
    ).alias("term")
    rare_terms_df = _find_rare_terms(
        docs.select(term),
        _find_candidate_terms(pii_docs, mentions, term, n_docs, policy),
    )
    cutoff = _doc_frequency_cutoff(F.col("with_entity"), n_docs, policy)
    cohorts_df = mentions.select(
        "row", "cohort", "with_entity", cutoff.alias("reach")
    ).distinct()
    doc_terms_df = lookup_join(
        pii_docs.select("row", "key", term), rare_terms_df, ["term"]
    )
    pairs_df = (
        doc_terms_df.join(cohorts_df, "row")
        .where("with_term < reach")
        .drop("row", "reach")
    )
    pairs_df = materialize(pairs_df, compression="zstd")

    scores_df = pairs_df.groupBy("cohort", "term", "with_entity", "with_term").agg(
        F.count("*").alias("with_both")
    )
    scores_df = scores_df.select(
        "cohort", "term", compute_disclosure(F.col("with_both")).alias("disclosure")
    )
    violations_df = materialize(
        scores_df.where(F.col("disclosure") > policy.max_disclosure)
    )
    return lookup_join(
        pairs_df.select("key", "cohort", "term"), violations_df, ["cohort", "term"]
    )


def _spans(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Materialize `key, spans` for each distinct document that contains an identifier."""
    pii_docs = _find_docs_with_identifiers(docs)
    disclosures_df = _compute_disclosures(
        docs, pii_docs, _build_entity_mentions(pii_docs), policy
    )
    risky_terms_df = disclosures_df.groupBy("key").agg(
        F.collect_set("term").alias("risky")
    )

    @F.pandas_udf(SPANS_SCHEMA)
    def locate_spans(texts: pd.Series, risky_terms: pd.Series) -> pd.Series:
        spans = (
            _locate_pii_spans(text, set(terms), policy.stem_letters)
            for text, terms in zip(texts, risky_terms)
        )
        return pd.Series(list(map(list, spans)), dtype=object)

    texts_df = (
        pii_docs.select("key", "text")
        .dropDuplicates(["key"])
        .join(risky_terms_df, "key", "left")
    )
    return materialize(
        texts_df.select(
            "key", locate_spans("text", F.coalesce("risky", F.array())).alias("spans")
        )
    )


def _locate_pii_spans(
    text: str, risky_terms: set[str], stem_letters: int
) -> Iterator[dict]:
    identifiers = list(find_identifiers(text))
    for kind, start, end, _ in identifiers:
        yield {
            "kind": kind,
            "start": start,
            "end": end,
            "replacement": f"[{kind.upper()}]",
        }
    for start, end, word in (
        _iter_non_identifier_words(text, identifiers) if risky_terms else ()
    ):
        if word in risky_terms:
            can_generalise = (
                len(word) > stem_letters
                and f"{word[:stem_letters]}*" not in risky_terms
            )
            replacement = (
                f"{text[start : start + stem_letters]}*"
                if can_generalise
                else REDACTION_MARKER
            )
            yield {
                "kind": TERM_KIND,
                "start": start,
                "end": end,
                "replacement": replacement,
            }
