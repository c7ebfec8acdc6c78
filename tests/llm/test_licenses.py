import random
import re
from re import _parser as syntax

from hitwatch.llm import queries
from hitwatch.llm.license_signatures import SIGNATURES, Signature
from hitwatch.llm.licenses import FIXED_PHRASES, scan_licenses
from tests.llm.corpus import (
    make_docs,
    make_edge_case_rows,
    plain_words,
    assert_same_rows,
    read_sample_rows,
    collect_tuples,
)
from tests.support import physical_plan

RANKED_SIGNATURES = [
    (signature, re.compile(f"(?<![^ ])(?:{signature.pattern})(?![^ ])"))
    for signature in sorted(SIGNATURES, key=lambda signature: -signature.priority)
]


def generate_matching_text(parsed_pattern, rng):
    """Generate a random string that matches a parsed regex."""
    parts = []
    for opcode, value in parsed_pattern:
        if opcode is syntax.BRANCH:
            parts.append(generate_matching_text(rng.choice(value[1]), rng))
        elif opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT):
            parts += [
                generate_matching_text(value[2], rng)
                for _ in range(rng.randint(value[0], min(value[1], 3)))
            ]
        elif opcode is syntax.IN:
            parts.append(generate_matching_text([rng.choice(value)], rng))
        else:
            parts.append(
                "x"
                if opcode is syntax.NOT_LITERAL
                else chr(value if opcode is syntax.LITERAL else value[0])
            )
    return "".join(parts)


def detect_without_prefilter(text):
    normalized = " ".join(plain_words(text))
    matches = []
    for rank, (signature, pattern) in enumerate(RANKED_SIGNATURES):
        for match in pattern.finditer(normalized):
            start = normalized.count(" ", 0, match.start())
            matches.append(
                (set(range(start, start + match[0].count(" ") + 1)), rank, signature)
            )
    outermost = [
        a
        for a in matches
        if not any(a[0] < b[0] or a[0] == b[0] and b[1] < a[1] for b in matches)
    ]
    best_matches = [
        a for a in outermost if not any(a[0] & b[0] and b[1] < a[1] for b in outermost)
    ]
    return sorted(
        (min(positions), max(positions) + 1, signature.label, signature.priority)
        for positions, _, signature in best_matches
    )


def test_keyword_prefilter_has_no_false_negatives():
    rng = random.Random(1)
    assert len(SIGNATURES) > 250
    for signature in SIGNATURES:
        for _ in range(20):
            text = generate_matching_text(syntax.parse(signature.pattern), rng)
            assert signature.keyword in plain_words(text) == text.split(" "), signature


def test_detections_match_brute_force(spark):
    rng = random.Random(2)
    notices = [
        generate_matching_text(syntax.parse(signature.pattern), rng)
        for signature in SIGNATURES
    ]
    rows = [
        (doc_id, ", ".join([notice.upper(), *rng.choices(notices, k=2)]))
        for doc_id, notice in enumerate(notices)
    ]
    rows += make_edge_case_rows()
    actual = collect_tuples(
        scan_licenses(make_docs(spark, rows)), "doc_id", "detections"
    )
    assert_same_rows(
        actual, [(doc_id, detect_without_prefilter(text)) for doc_id, text in rows]
    )


def test_common_notices_get_most_specific_label(spark):
    notices = {
        "// SPDX-License-Identifier: GPL-2.0-or-later": (["gpl-2"], 1.0),
        "the GNU Lesser General Public\n * License, v2.1": (["lgpl-2.1"], 0.8),
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": (
            ["cc-by-nc-sa"],
            0.8,
        ),
        "CC BY-NC-ND. All rights reserved.": (
            ["all-rights-reserved", "cc-by-nc", "cc-by-nc-nd"],
            0.7,
        ),
        "Sie kommt mit dem Apache. Submit licenses in general.": ([], 0.0),
    }
    actual = collect_tuples(
        scan_licenses(make_docs(spark, list(enumerate(notices)))),
        "doc_id",
        "labels",
        "score",
    )
    assert_same_rows(
        actual,
        [(doc_id, *expected) for doc_id, expected in enumerate(notices.values())],
    )


def test_overlaps_resolve_by_containment_then_priority_then_order(spark):
    signatures = [
        Signature("inner", 99, "b", "b"),
        *(Signature(label, 50, "a", "a b") for label in ("first", "twin")),
    ]
    docs = make_docs(spark, [(1, "a b"), (2, "a b c")])
    result = scan_licenses(
        docs, [*signatures, Signature("crossing", 60, "c", "b c")], {}
    )
    assert_same_rows(
        collect_tuples(result, "doc_id", "labels"), [(1, ["first"]), (2, ["crossing"])]
    )


def test_handles_many_notices_and_empty_table(spark):
    result = scan_licenses(
        make_docs(spark, [(1, "Released under the MIT License. " * 10_000)])
    )
    assert collect_tuples(result.selectExpr("size(phrases)", "size(detections)")) == [
        (10_000, 10_000)
    ]
    assert scan_licenses(make_docs(spark, [])).count() == 0


def test_sample_report_matches_reference(spark, sample):
    def build_expected_row(doc_id, text):
        words = plain_words(text)
        matches = [
            (start, label)
            for start in range(len(words))
            for phrase, label in FIXED_PHRASES.items()
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        first, last = (matches[0][0], matches[-1][0]) if matches else (None, None)
        return (
            doc_id,
            len(words),
            len(matches),
            first,
            last,
            ",".join(sorted({label for _, label in matches})),
        )

    result = queries.license_scan(spark, str(sample))
    expected = [
        build_expected_row(*row)
        for row in read_sample_rows(sample, "documents", "doc_id", "text")
    ]
    assert_same_rows(collect_tuples(result, *result.columns[:6]), expected)
    labels = {row[0] for row in collect_tuples(result, "labels")}
    assert labels == {"mit", "apache-2", "cc-by-nc", "gpl-3", "all-rights-reserved", ""}
    assert "Exchange" not in physical_plan(result)
