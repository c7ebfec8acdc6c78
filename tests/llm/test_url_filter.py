import random
import re
from collections import Counter
from itertools import combinations

import pytest

from hitwatch.llm import queries
from hitwatch.llm.url_filter import classify_urls, mine_rules
from tests.llm.corpus import (
    ASCII_LOWERCASE_TABLE,
    make_docs,
    assert_same_rows,
    read_sample_rows,
    collect_tuples,
)

PAGES_SCHEMA = "page_id bigint, url string"
LABELLED_URLS_SCHEMA = "url string, bad boolean"


def make_labelled_urls(seed, count):
    """Generate URLs labelled bad for host 'casino', or host 'free' with 'pills' in the path, with 2% label noise."""
    rng, examples = random.Random(seed), []
    for i in range(count):
        host = rng.choice(["casino", "free", "free", "news", "shop", "wiki"])
        path = rng.sample(["pills", "books", "free", "games", "maps", "casino"], 2)
        is_bad = host == "casino" or host == "free" and "pills" in path
        examples.append(
            (
                f"https://{host}.test/{'/'.join(path)}/{i}",
                is_bad != (rng.random() < 0.02),
            )
        )
    return examples


def reference_verdict(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (match[1].translate(ASCII_LOWERCASE_TABLE), match[2]) if match else ("", "")
    )
    matching_rules = [
        r
        for r in queries.LISTED_URL_RULES
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    best_rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        host,
        path,
        best_rule and best_rule.host + best_rule.path,
        best_rule.verdict if best_rule else "allow",
    )


@pytest.fixture(scope="module")
def mined(spark):
    examples = make_labelled_urls(1, 1500)
    dirty_rows = [*examples[:50], (None, True), ("http://casino.test/", None)]
    return mine_rules(make_docs(spark, [*examples, *dirty_rows], LABELLED_URLS_SCHEMA))


def test_mined_rules_are_minimal_high_confidence_itemsets(mined):
    counts, bad_counts = Counter(), Counter()
    for url, is_bad in make_labelled_urls(1, 1500):
        host, tld, *path = re.findall("[a-z]+", url)[1:]
        tokens = sorted(
            [f"host:{host}", f"host:{tld}", *(f"path:{word}" for word in path)]
        )
        for itemset in (
            subset for size in range(1, 5) for subset in combinations(tokens, size)
        ):
            counts[itemset] += 1
            bad_counts[itemset] += is_bad
    candidates = [
        tokens
        for tokens in counts
        if bad_counts[tokens] >= max(10, 0.8 * counts[tokens])
    ]
    minimal_itemsets = [
        tokens
        for tokens in candidates
        if not any(set(other) < set(tokens) for other in candidates)
    ]
    assert ("host:free", "path:pills") in minimal_itemsets
    expected = [
        (list(tokens), bad_counts[tokens] / counts[tokens], bad_counts[tokens] / 1500)
        for tokens in minimal_itemsets
    ]
    assert_same_rows(collect_tuples(mined, "tokens", "confidence", "support"), expected)


def test_mined_rules_generalize_to_held_out_urls(spark, mined):
    held_out = make_labelled_urls(2, 1000)
    pages_df = make_docs(
        spark,
        [(page_id, url) for page_id, (url, _) in enumerate(held_out)],
        PAGES_SCHEMA,
    )
    verdicts = dict(
        collect_tuples(classify_urls(pages_df, [], mined), "page_id", "verdict")
    )
    assert (
        sum(
            (verdicts[page_id] == "block") == is_bad
            for page_id, (_, is_bad) in enumerate(held_out)
        )
        > 960
    )


def test_listed_rules_take_precedence_and_edge_case_urls_are_classified(spark, mined):
    urls = [
        *(
            None,
            "",
            "example.com/en/",
            "://",
            "http://COM",
            "x://a.NET/es/É?b://c/#d",
            "http://notnet/es/",
        ),
        *(
            "http://www.example.com/en/",
            "http://m.example.com/en/1",
            "http://example.com/EN/",
            "http://a\n.net/fr/\n",
        ),
        *(
            "http://example.com:80/en/",
            "http://net?/es/",
            "http://casino.com/",
            "http://a.org/" + "long/" * 20_000,
        ),
    ]
    rows = [*enumerate(urls), (1, ""), (None, "http://net/fr/")]
    pages_df = make_docs(spark, [*rows, (1, "http://casino.org")], PAGES_SCHEMA)
    actual = collect_tuples(
        classify_urls(pages_df, queries.LISTED_URL_RULES, mined),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert_same_rows(
        actual,
        [
            *((page_id, *reference_verdict(url)) for page_id, url in rows),
            (1, "casino.org", "", None, "block"),
        ],
    )


def test_long_url_template_avoids_combinatorial_explosion(spark):
    template = "/".join("x" * length for length in range(1, 41))
    examples = [
        (f"http://a.test/{template if n % 3 == 0 else 'news'}/{n}", n % 3 == 0)
        for n in range(90)
    ]
    rules = collect_tuples(
        mine_rules(make_docs(spark, examples, LABELLED_URLS_SCHEMA)),
        "tokens",
        "confidence",
    )
    assert [(len(tokens), confidence) for tokens, confidence in rules] == [
        (1, 1.0)
    ] * 40


def learn_path_rules(spark, labelled_paths):
    """Mine rules from (path words, label) pairs and return (words, confidence, support) tuples."""
    examples = [
        (f"http:///{'/'.join(words)}/{i}", is_bad)
        for i, (words, is_bad) in enumerate(labelled_paths)
    ]
    rules = collect_tuples(
        mine_rules(make_docs(spark, examples, LABELLED_URLS_SCHEMA)),
        "tokens",
        "confidence",
        "support",
    )
    return [
        ([token.removeprefix("path:") for token in tokens], *metrics)
        for tokens, *metrics in rules
    ]


def test_mining_uses_all_tokens_of_long_urls(spark):
    template = ["x" * length for length in range(1, 41)]
    labelled_paths = [([*template, "free", "pills"], i < 27) for i in range(30)] + [
        (template, False)
    ] * 20
    labelled_paths += [([word], False) for word in ("free", "pills")] * 100
    expected_pairs = [
        ["free", "pills"],
        *(
            [word, template_word]
            for word in ("free", "pills")
            for template_word in template
        ),
    ]
    assert_same_rows(
        learn_path_rules(spark, labelled_paths),
        [(pair, 27 / 30, 27 / 250) for pair in expected_pairs],
    )


def test_template_tokens_that_also_occur_alone_avoid_combinatorial_explosion(spark):
    template = ["x" * length for length in range(1, 41)]
    labelled_paths = [(template, i % 2 == 0) for i in range(40)] + [
        ([word], False) for word in template
    ]
    assert learn_path_rules(spark, labelled_paths) == []


def test_rules_for_long_urls_match_brute_force(spark):
    rng = random.Random(3)
    labelled_paths = []
    counts = Counter()
    bad_counts = Counter()
    for i in range(200):
        words = sorted(rng.sample("abcdefghijklmn", 13 if i % 25 == 0 else 6))
        is_bad = {"a", "b", "c"} <= set(words) or rng.random() < 0.4
        labelled_paths.append((words, is_bad))
        for itemset in (
            subset for size in range(1, 14) for subset in combinations(words, size)
        ):
            counts[itemset] += 1
            bad_counts[itemset] += is_bad
    candidates = [
        words
        for words in counts
        if bad_counts[words] >= 10 and bad_counts[words] / counts[words] >= 0.8
    ]
    minimal_itemsets = [
        words
        for words in candidates
        if not any(set(other) < set(words) for other in candidates)
    ]
    assert max(map(len, minimal_itemsets)) > 2
    expected = [
        (list(words), bad_counts[words] / counts[words], bad_counts[words] / 200)
        for words in minimal_itemsets
    ]
    assert_same_rows(learn_path_rules(spark, labelled_paths), expected)


def test_empty_tables(spark):
    empty_rules_df = mine_rules(make_docs(spark, [], LABELLED_URLS_SCHEMA))
    assert (
        empty_rules_df.count()
        == classify_urls(
            make_docs(spark, [], PAGES_SCHEMA), queries.LISTED_URL_RULES, empty_rules_df
        ).count()
        == 0
    )


def test_url_filter_query_matches_reference_on_sample_data(spark, sample):
    actual = collect_tuples(
        queries.url_filter(spark, str(sample)),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert_same_rows(
        actual,
        [
            (page_id, *reference_verdict(url))
            for page_id, url in read_sample_rows(sample, "pages", "page_id", "url")
        ],
    )
