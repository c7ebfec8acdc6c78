import pytest

from hitwatch.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    assert_other_columns_untouched,
    make_docs,
    make_edge_case_rows,
    plain_words,
    generate_text,
    assert_same_rows,
    collect_tuples,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
LONG_ITEM = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (9, LONG_ITEM),
    (10, LONG_ITEM),
    (10, LONG_ITEM),
    (3, "Short Été?"),
    (None, "solo"),
    (4, None),
    (5, "..."),
]
ROWS = [
    (1, "Start: ONE, two three four five six seven eight nine ten; end."),
    (2, "two three four five six seven eight nine ten"),
    (3, f"- short_Été {LONG_ITEM} between {LONG_ITEM}"),
    (4, "short été"),
    (4, "short Été"),
    *make_edge_case_rows(),
]


def compute_expected_contamination(text):
    words = plain_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, plain_words(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        size = min(len(item_words), 10)
        ngrams = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
            if item_words
        ]
        for start in (
            start
            for start in range(len(words))
            if words[start : start + size] in ngrams
        ):
            matched_positions |= set(range(start, start + size))
            matched_item_ids |= {item_id} - {None}
    return len(words), sorted(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize("max_broadcast_bytes", [10**6, 0])
def test_find_contamination_matches_brute_force(spark, max_broadcast_bytes):
    rows = [*ROWS, (5, f"{generate_text(1, 20_000)} {LONG_ITEM}")]
    result = find_contamination(
        make_docs(spark, rows),
        make_docs(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
        10,
        max_broadcast_bytes,
    )
    assert_same_rows(
        collect_tuples(result),
        [(doc_id, *compute_expected_contamination(text)) for doc_id, text in rows],
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = make_docs(spark, ROWS)
    cleaned = drop_contaminated(
        docs, make_docs(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    )
    assert_same_rows(
        collect_tuples(cleaned, "doc_id", "text"),
        [row for row in ROWS if not compute_expected_contamination(row[1])[1]],
    )
    assert_other_columns_untouched(cleaned, docs)


def test_span_removal_preserves_surrounding_text(spark):
    docs = make_docs(spark, ROWS)
    cleaned = remove_contaminated_spans(
        docs, make_docs(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    )
    replacements = {
        ROWS[0][1]: "Start: end.",
        ROWS[2][1]: "- between ",
        "short Été": "",
        "solo": "",
    }
    assert_same_rows(
        collect_tuples(cleaned, "doc_id", "text"),
        [(doc_id, replacements.get(text, text)) for doc_id, text in ROWS],
    )
    assert_other_columns_untouched(cleaned, docs)


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_docs(spark, []), make_docs(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
    assert drop_contaminated(
        make_docs(spark, ROWS), make_docs(spark, [], BENCHMARK_SCHEMA)
    ).count() == len(ROWS)
