import math
import re
from collections import Counter

import pytest

from hitwatch.llm import queries
from hitwatch.llm.quality import (
    QualityRules,
    fit_ratio_model,
    evaluate_quality,
    filter_by_quality,
)
from tests.llm.corpus import (
    assert_other_columns_untouched,
    make_docs,
    make_edge_case_rows,
    generate_text,
    assert_same_rows,
    read_sample_rows,
    split_on_whitespace,
    collect_tuples,
)
from tests.support import physical_plan

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def numbered_words(count):
    return " ".join(f"w{i}" for i in range(count))


def reference_counts(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_and_filtering_at_threshold_boundaries(spark):
    texts = [
        *(numbered_words(19), numbered_words(20), "x " * 8 + numbered_words(20)),
        *(
            "x " * 9 + numbered_words(21),
            "x " * 9 + numbered_words(20),
            "<a>\n<a>\n \n \n<a> \n<a>\r\n<a>",
        ),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    docs = make_docs(spark, rows)
    neutral_model = fit_ratio_model(make_docs(spark, []), docs)
    expected = [reference_counts(*row) for row in rows]
    assert [row[-1] for row in expected[:5]] == [True, False, False, False, True]
    boundary_rules = QualityRules(min_log_ratio=0)
    assert_same_rows(
        collect_tuples(
            evaluate_quality(docs, neutral_model, boundary_rules),
            *COUNT_COLUMNS,
            "kept",
        ),
        [(*row, not row[-1]) for row in expected],
    )
    filtered = filter_by_quality(docs, neutral_model, boundary_rules)
    assert_same_rows(
        collect_tuples(filtered, "doc_id", "text"),
        [row for row in rows if not reference_counts(*row)[-1]],
    )
    assert_other_columns_untouched(filtered, docs)


def test_log_ratio_matches_hand_computed_values(spark):
    # Both texts contain "a" and its start-of-text bigram, so these have zero weight. Only the target has "b" and "a b".
    docs = make_docs(spark, [(1, "a b"), (2, "a!"), (3, None)])
    model = fit_ratio_model(docs.filter("doc_id = 1"), docs, smoothing=1)
    scores = dict(collect_tuples(evaluate_quality(docs, model), "doc_id", "log_ratio"))
    assert scores == pytest.approx(
        {1: 2 * math.log(2 / 1.5) / 4, 2: 2 * math.log(1 / 1.5) / 4, 3: 0}, abs=1e-4
    )


@pytest.mark.parametrize("flood_is_trusted", [False, True])
def test_heavy_duplication_does_not_affect_filtering(spark, flood_is_trusted):
    clean_rows = [(doc_id, generate_text(doc_id, 300)) for doc_id in range(200)]
    low_quality_rows = [
        (500, generate_text(500, 300).replace(" ", "### ")),
        (501, None),
        (502, None),
        (503, ""),
    ]
    duplicate_rows = [
        (doc_id, clean_rows[0][1]) for doc_id in (*range(1000, 1100), 1000, None, None)
    ]
    trusted_rows = clean_rows if flood_is_trusted else clean_rows[1:]
    docs = make_docs(spark, clean_rows + low_quality_rows + duplicate_rows)
    model = fit_ratio_model(
        make_docs(spark, trusted_rows + duplicate_rows * 3 * flood_is_trusted), docs
    )
    assert_same_rows(
        collect_tuples(filter_by_quality(docs, model), "doc_id"),
        [(doc_id,) for doc_id, _ in clean_rows + duplicate_rows],
    )
    assert model == fit_ratio_model(
        make_docs(spark, trusted_rows), make_docs(spark, clean_rows + low_quality_rows)
    )


def test_empty_table(spark):
    empty_docs = make_docs(spark, [])
    assert (
        evaluate_quality(empty_docs, fit_ratio_model(empty_docs, empty_docs)).count()
        == 0
    )


def test_predictions_agree_with_held_out_labels(spark, sample):
    docs, labels = (
        queries.load(spark, str(sample), name) for name in ("documents", "labels")
    )
    model = queries.fit_quality_model(docs, labels.filter("doc_id % 2 = 0"))
    scored = evaluate_quality(docs, model)
    filtered = filter_by_quality(docs, model)
    held_out = scored.join(labels.filter("doc_id % 2 = 1"), "doc_id").filter(
        "NOT base_failed"
    )
    confusion_matrix = Counter(collect_tuples(held_out, "quality", "kept"))
    assert confusion_matrix[0, False] >= 10 and confusion_matrix[1, True] >= 100
    assert (
        confusion_matrix[0, True] + confusion_matrix[1, False]
        <= 0.02 * confusion_matrix.total()
    )
    assert_same_rows(
        collect_tuples(filtered, "doc_id"),
        collect_tuples(scored.filter("kept"), "doc_id"),
    )
    assert "Exchange" not in physical_plan(filtered)


def test_sample_counts_match_reference(spark, sample):
    expected = [
        reference_counts(*row)
        for row in read_sample_rows(sample, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        collect_tuples(queries.quality_rules(spark, str(sample)), *COUNT_COLUMNS),
        expected,
    )
