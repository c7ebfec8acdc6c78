import pytest

from hitwatch.llm.line_dedup import find_boilerplate_lines, remove_boilerplate
from tests.llm.corpus import (
    assert_other_columns_untouched,
    make_docs,
    make_edge_case_rows,
    generate_text,
    assert_same_rows,
    collect_tuples,
)

SCHEMA = "doc_id bigint, text string, source string"


def test_removes_only_lines_meeting_distinct_site_threshold(spark):
    changed_cases = [
        ((1, "Cookies\nfirst\n\ntwo sites\nCookies", "a"), "first\n\ntwo sites"),
        (
            (2, "own footer\n\n  Cookies\r\ntwo sites\n", "b"),
            "own footer\n\ntwo sites\n",
        ),
        ((3, "\nCookies\ncookies", ""), "\ncookies"),
        ((4, "Cookies", None), ""),
        ((4, "Cookies", None), ""),
        ((None, "Cookies\nx\n" * 20_000, "a"), "x\n" * 20_000),
    ]
    unchanged_rows = [
        (4, "two sites", None),
        *((10 + i, "own footer", "b") for i in range(50)),
    ]
    unchanged_rows += [(*row, "a") for row in make_edge_case_rows()]
    docs = make_docs(spark, [row for row, _ in changed_cases] + unchanged_rows, SCHEMA)
    cleaned = remove_boilerplate(docs, min_sites=3)
    assert_same_rows(
        collect_tuples(cleaned, "doc_id", "text", "source"),
        [(row[0], text, row[2]) for row, text in changed_cases] + unchanged_rows,
    )
    assert_other_columns_untouched(cleaned, docs)


def test_estimates_near_a_high_threshold_are_replaced_by_exact_counts(spark):
    site_counts = [1000, *range(2990, 3010), 6000]
    rows = [
        (site, "\n".join(f"on {n}" for n in site_counts if site < n), f"site{site}")
        for site in range(6000)
    ]
    actual = sorted(
        collect_tuples(
            find_boilerplate_lines(make_docs(spark, rows, SCHEMA), min_sites=3000),
            "sites",
            "exact",
        )
    )
    assert actual[:-1] == [(n_sites, True) for n_sites in range(3000, 3010)]
    assert 5400 < actual[-1][0] < 6600 and not actual[-1][1]


def test_keep_originals_deduplicates_articles_and_removes_banner(spark, uncoalesced):
    first, second, third, fourth = (generate_text(seed, 60) for seed in range(10, 14))
    article = f"{first}\n\n{second}"
    cases = [
        # Exact duplicates: the original row appears twice and one copy has a null ID.
        *(((doc_id, f"Cookies\n{article}", "a"), article) for doc_id in (20, 20)),
        *(
            ((doc_id, f"Cookies\n{article}", site), "")
            for doc_id, site in ((21, "b"), (100, "c"), (None, "d"))
        ),
        # Near-duplicates with one unique line each, and an earlier document that only quotes them.
        ((30, f"{third}\n{fourth}\nby a", "a"), f"{third}\n{fourth}\nby a"),
        *(
            ((doc_id, f"{third}\n{fourth}\nby {site}", site), f"by {site}")
            for doc_id, site in ((31, "b"), (32, "c"))
        ),
        ((0, f"{third}\n{generate_text(14, 200)}", "d"), generate_text(14, 200)),
        # The banner mostly accompanies other content, so it is removed even when it is the entire document.
        ((1, "Cookies", "a"), ""),
        *(
            (
                (doc_id, f"Cookies\n{generate_text(doc_id, 30)}", "a"),
                generate_text(doc_id, 30),
            )
            for doc_id in range(40, 46)
        ),
        # A document sharing exactly half of its bytes does not count as a reprint.
        *(
            ((doc_id, f"half\n{doc_id}", str(doc_id)), str(doc_id))
            for doc_id in range(500, 503)
        ),
        *(((*row, "a"), row[1]) for row in make_edge_case_rows()),
    ]
    docs = make_docs(spark, [row for row, _ in cases], SCHEMA)
    cleaned = remove_boilerplate(docs, min_sites=3, keep_originals=True)
    assert_same_rows(
        collect_tuples(cleaned, "doc_id", "text"),
        [(row[0], text) for row, text in cases],
    )
    assert_other_columns_untouched(cleaned, docs)


@pytest.mark.parametrize("keep_originals", [False, True])
def test_empty_table(spark, keep_originals):
    assert (
        remove_boilerplate(
            make_docs(spark, [], SCHEMA), keep_originals=keep_originals
        ).count()
        == 0
    )
