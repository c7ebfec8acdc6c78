import hashlib
import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from hitwatch.llm import queries
from hitwatch.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from hitwatch.llm.pii import (
    DisclosurePolicy,
    find_disclosing_terms,
    find_personal_data,
    sanitise,
)
from tests.llm.corpus import (
    assert_other_columns_untouched,
    make_docs,
    make_edge_case_rows,
    plain_words,
    generate_text,
    assert_same_rows,
    read_sample_rows,
    collect_tuples,
)
from tests.support import list_part_files

# All names, addresses and numbers in this file are synthetic test data.
TEXT_FRAGMENTS = [
    *"a@b.c x @ . _ + - ( ) 1 25 256 007 10.0.0.1 +1 4111111111111111 5555 é".split(),
    " ",
]
EMAIL_ADDRESS = "jd7@mail.example"
ROWS = [
    *(
        (
            doc_id,
            f"{generate_text(doc_id, 8, 10)} Zoltanne Quixbury, {EMAIL_ADDRESS} {generate_text(-doc_id, 8, 10)}",
        )
        for doc_id in range(1, 5)
    ),
    *((doc_id, "Copied notice from 192.0.2.1") for doc_id in range(10, 20)),
    *((doc_id, f"{generate_text(doc_id, 40, 10)} quite") for doc_id in range(20, 80)),
]


def find_pii_brute_force(text):
    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def is_luhn_valid(digits):
        return (
            sum(digits[-1::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        ) % 10 == 0

    checks = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda match: max(map(int, match.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(IDENTIFIER_KINDS, checks)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_find_identifiers_matches_brute_force():
    rng, seen_kinds = random.Random(4), set()
    for text in ("".join(rng.choices(TEXT_FRAGMENTS, k=14)) for _ in range(5000)):
        actual = [identifier[:3] for identifier in find_identifiers(text)]
        assert actual == find_pii_brute_force(text)
        seen_kinds |= {kind for kind, _, _ in actual}
    assert seen_kinds == set(IDENTIFIER_KINDS)


def test_long_character_runs_scan_in_linear_time():
    assert not list(find_identifiers("a" * 500_000 + " @ +" + "1" * 500_000 + ".1.1.1"))


def test_disclosure_is_pmi_normalized_by_entity_self_information(spark):
    rows = [*ROWS, (90, "quixbury alone")]
    terms = find_disclosing_terms(
        make_docs(spark, rows), DisclosurePolicy(max_disclosure=0.5)
    )
    actual = dict(collect_tuples(terms, "term", "disclosure"))
    partial_disclosure = math.log((4 / 75) / (4 / 75 * 5 / 75)) / -math.log(4 / 75)
    notice_terms = dict.fromkeys(
        ["copied", "cop*", "notice", "not*", "from", "fro*"], 1
    )
    identifier_terms = {
        term: 1
        for word in plain_words(f"{EMAIL_ADDRESS} 192.0.2.1")
        for term in (word, f"{word[:3]}*")
    }
    assert actual == pytest.approx(
        {
            "zoltanne": 1,
            "zol*": 1,
            "quixbury": partial_disclosure,
            **notice_terms,
            **identifier_terms,
        }
    )


def test_disclosing_terms_are_generalised_or_removed(spark):
    rows = [
        *ROWS,
        ROWS[0],
        *make_edge_case_rows(),
        (None, f"{generate_text(5, 20_000, 10)} 192.0.2.1"),
    ]
    docs = make_docs(spark, rows)
    cleaned = sanitise(docs)

    def build_expected_text(text):
        text = text and text.replace(
            f"Zoltanne Quixbury, {EMAIL_ADDRESS}", "[REMOVED] Qui*, [EMAIL]"
        )
        text = text and text.replace(
            "Copied notice from", "[REMOVED] [REMOVED] [REMOVED]"
        )
        return text and text.replace("192.0.2.1", "[IP]")

    assert_same_rows(
        collect_tuples(cleaned, "doc_id", "text"),
        [(doc_id, build_expected_text(text)) for doc_id, text in rows],
    )
    assert_other_columns_untouched(cleaned, docs)


@pytest.mark.parametrize("copies", [1, 2, 200])
def test_redacts_name_in_rare_and_repeated_email_signatures(spark, copies):
    clean_rows = [
        (doc_id, f"{generate_text(doc_id, 20, 10)} Regards")
        for doc_id in range(1000, 1400)
    ]
    pii_rows = [
        (doc_id, f"Regards, Zoltanne {EMAIL_ADDRESS}") for doc_id in range(copies)
    ]
    expected = [(doc_id, "Regards, [REMOVED] [EMAIL]") for doc_id in range(copies)]
    assert_same_rows(
        collect_tuples(
            sanitise(make_docs(spark, pii_rows + clean_rows)), "doc_id", "text"
        ),
        expected + clean_rows,
    )


@pytest.mark.parametrize("near", [0, 4])
def test_redacts_name_at_any_distance_from_email(spark, near):
    clean_rows = [(doc_id, generate_text(doc_id, 40, 10)) for doc_id in range(100, 300)]
    bodies = [
        generate_text(doc_id, 2 if doc_id < near else 200, 10) for doc_id in range(10)
    ]
    pii_rows = [
        (doc_id, f"Zoltanne\n{body}\n{EMAIL_ADDRESS}")
        for doc_id, body in enumerate(bodies)
    ]
    expected = [
        (doc_id, f"[REMOVED]\n{body}\n[EMAIL]") for doc_id, body in enumerate(bodies)
    ]
    assert_same_rows(
        collect_tuples(
            sanitise(make_docs(spark, pii_rows + clean_rows)), "doc_id", "text"
        ),
        expected + clean_rows,
    )


def test_contact_list_avoids_name_email_cross_product(spark):
    contact_list = "\n".join(f"name{i} box{i}@mail.example" for i in range(20_000))
    cleaned = dict(
        collect_tuples(
            sanitise(make_docs(spark, [(0, contact_list), *ROWS])), "doc_id", "text"
        )
    )
    assert Counter(cleaned[0].split("\n")) == {"[REMOVED] [EMAIL]": 20_000}


def compute_expected_disclosures(texts):
    """Compute the disclosure score of every co-occurring (entity, term) pair by brute force."""
    entity_counts = Counter()
    term_counts = Counter()
    pair_counts = Counter()
    for text in texts:
        entities = {entity for *_, entity in find_identifiers(text)}
        terms = {term for word in plain_words(text) for term in (word, f"{word[:3]}*")}
        entity_counts.update(entities)
        term_counts.update(terms)
        pair_counts.update((entity, term) for entity in entities for term in terms)
    return {
        (entity, term): 1
        + math.log(pair_count / term_counts[term])
        / math.log(len(texts) / entity_counts[entity])
        for (entity, term), pair_count in pair_counts.items()
    }


def test_sample_disclosures_match_brute_force(spark, sample):
    disclosures = compute_expected_disclosures(
        [text or "" for (text,) in read_sample_rows(sample, "documents", "text")]
    )
    expected = {pair: score for pair, score in disclosures.items() if score > 0.9}
    actual = collect_tuples(
        find_disclosing_terms(queries.load(spark, str(sample), "documents"))
    )
    assert len(actual) == len(expected) > 0
    assert {(entity, term): score for entity, term, score in actual} == pytest.approx(
        expected
    )


@pytest.mark.parametrize("limit", [0.5, 0.9])
def test_disclosures_match_brute_force_across_term_and_entity_frequencies(
    spark, uncoalesced, limit
):
    def generate_words(prefix, start):
        return " ".join(f"{prefix}{i}" for i in range(start, 60))

    texts = [
        f"box{size}@mail.example {generate_words(f'w{size}x', row)}"
        for size in (1, 2, 5, 30)
        for row in range(size)
    ]
    texts += [
        " ".join(generate_words(f"w{size}x", row) for size in (1, 2, 5, 30))
        for row in range(1, 60)
    ]
    rows = [
        *enumerate(texts),
        (1, texts[1]),
        (None, texts[3]),
        (0, None),
        (None, None),
        (7, ""),
    ]
    disclosures = compute_expected_disclosures([text or "" for _, text in rows])
    expected = {pair: score for pair, score in disclosures.items() if score > limit}
    actual = collect_tuples(
        find_disclosing_terms(
            make_docs(spark, rows), DisclosurePolicy(max_disclosure=limit)
        )
    )
    assert 0 < len(actual) == len(expected) < len(disclosures)
    assert {(entity, term): score for entity, term, score in actual} == pytest.approx(
        expected
    )


def test_terms_without_cooccurring_identifier_are_not_materialized(spark):
    clean_rows = [
        (doc_id, " ".join(f"only{doc_id}x{i}" for i in range(100)))
        for doc_id in range(1, 100)
    ]
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_files = list_part_files(checkpoint_dir)
    actual = dict(
        collect_tuples(
            sanitise(make_docs(spark, [(0, f"Zoltanne {EMAIL_ADDRESS}"), *clean_rows])),
            "doc_id",
            "text",
        )
    )
    assert actual == {0: "[REMOVED] [EMAIL]", **dict(clean_rows)}
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in list_part_files(checkpoint_dir) - existing_files
        )
        < 100
    )


def test_handles_entity_in_every_document_and_empty_table(spark):
    spans = collect_tuples(find_personal_data(make_docs(spark, ROWS[:4])), "spans.kind")
    assert spans == [(["email"],)] * 4
    assert find_personal_data(make_docs(spark, [])).count() == 0


def test_sample_report_matches_reference(spark, sample):
    report_by_id = {
        row[0]: row[1:]
        for row in collect_tuples(queries.personal_data(spark, str(sample)))
    }
    for doc_id, text in read_sample_rows(sample, "documents", "doc_id", "text"):
        spans = find_pii_brute_force(text)
        expected_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        *counts, digest, reported_spans = report_by_id.pop(doc_id)
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in IDENTIFIER_KINDS
        ]
        assert digest == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert reported_spans.startswith(expected_spans) and bool(
            reported_spans
        ) == bool(expected_spans)
    assert not report_by_id
