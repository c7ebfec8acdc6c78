"""URL filtering with manual allow/block rules and association rules mined from labelled URLs.

FP-growth finds the itemsets of URL tokens that are frequent among bad URLs. Those with enough support and
confidence become rules, which are applied at scale through an inverted index on their rarest token.

A URL with n tokens contains 2^n itemsets, and MLlib's FP-growth would enumerate them all. Here each itemset is extended
one token at a time over its conditional pattern base, stopping when no minimal rule can result: when it is already
a rule, or when it matches the same URLs as one of its subsets, as happens with the tokens of a site's URL template.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitwatch.llm.joins import lookup_join, row_key
from hitwatch.llm.text import DELIMITER_CHARS, lower_ascii, find_all_matches
from hitwatch.sources.tables import materialize

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Digits are mostly page numbers, so they are treated as delimiters.
_TOKEN_PATTERN = f"[^0-9{DELIMITER_CHARS}]+"


@dataclass(frozen=True)
class ListedRule:
    """A manual rule that allows or blocks a host and its subdomains for URLs whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds and input size limit for rule mining."""

    min_confidence: float = (
        0.8  # fraction of the labelled URLs matching the rule that are bad
    )
    min_support: float = (
        0.002  # fraction of all labelled URLs that are bad and match the rule
    )
    min_examples: int = (
        10  # support as an absolute count, to avoid spurious rules when labels are scarce
    )
    # With more labelled URLs than this, mining uses a hash-based sample of about this size.
    max_labelled: int = 500_000


def split_url(url: Column) -> tuple[Column, Column, Column]:
    """Split a URL into host (A-Z lowercased), path and query. All are empty if the URL is null or lacks `://`."""
    host, path, query = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    return lower_ascii(host), path, query


def extract_url_tokens(url: Column) -> Column:
    """Return a URL's distinct lowercased tokens, prefixed by component: `host:casino`, `path:win`, `query:ref`."""

    def tokenise_part(prefix: str, part: Column) -> Column:
        return F.transform(
            find_all_matches(lower_ascii(part), _TOKEN_PATTERN),
            lambda word: F.concat(F.lit(f"{prefix}:"), word),
        )

    return F.array_distinct(
        F.concat(*map(tokenise_part, ("host", "path", "query"), split_url(url)))
    )


def mine_rules(
    labelled_urls: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine and materialize rules from `url, bad` rows: sorted `tokens`, the rarest as `anchor`, `confidence, support`.

    Rows with a null in either column are dropped, and the rest are deduplicated. A rule is pruned as redundant if a
    subset of its tokens is already a rule. The result is empty if there are no bad URLs.
    """
    examples = materialize(labelled_urls.select("url", "bad").dropna().distinct())
    sample_fraction = config.max_labelled / max(examples.count(), 1)
    examples = examples.filter(
        F.pmod(F.xxhash64("url"), F.lit(1 << 30)) < sample_fraction * (1 << 30)
    )
    total = max(examples.count(), config.min_examples, 1)
    min_count = max(config.min_examples, config.min_support * total, 1)

    tokens = examples.withColumn("token", F.explode(extract_url_tokens(F.col("url"))))
    token_counts = tokens.groupBy("token").agg(
        F.count("*").alias("uses"), F.count_if("bad").alias("bad_uses")
    )
    frequent_tokens = materialize(token_counts.filter(F.col("bad_uses") >= min_count))
    confidence = F.col("bad_uses") / F.col("uses")
    is_confident = confidence >= config.min_confidence
    rarest_first = F.sort_array(F.collect_list(F.struct("uses", "token")))["token"]
    low_confidence_tokens = lookup_join(
        tokens, frequent_tokens.filter(~is_confident), ["token"]
    )
    transactions = low_confidence_tokens.groupBy("url", "bad").agg(
        rarest_first.alias("rest")
    )
    paths = transactions.selectExpr(
        "CAST(array() AS array<string>) AS tokens",
        "rest",
        "1 AS uses",
        "int(bad) AS bad_uses",
    )

    itemsets = frequent_tokens.select(
        F.array("token").alias("tokens"), "uses", "bad_uses"
    )
    rules = itemsets.filter(is_confident)
    while not (paths := _build_conditional_bases(paths)).isEmpty():
        itemsets = _extend_frequent_itemsets(
            paths, itemsets.filter(~is_confident), min_count
        )
        rules = rules.unionByName(itemsets.filter(is_confident))
        paths = _prune_paths(paths, itemsets.filter(~is_confident))
    return materialize(
        rules.select(
            F.sort_array("tokens").alias("tokens"),
            confidence.alias("confidence"),
            (F.col("bad_uses") / total).alias("support"),
            F.col("tokens")[0].alias("anchor"),
        )
    )


def classify_urls(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Assign a verdict, allow or block, to every row of `page_id, url`.

    The longest match in `listed_rules` takes precedence, with ties broken by list order. Otherwise, a URL is blocked if
    it contains all tokens of one of the `mined_rules`. A URL that is null or lacks `://` has no tokens and is allowed.

    Returns `page_id, url, host, path`, `rule` (host and path of the listed rule, or null), `verdict`, and the
    `mined_rule` tokens and `confidence` of the highest-confidence matching mined rule, or nulls.
    """
    keyed = pages.select("page_id", "url", row_key("page_id", "url").alias("key"))
    probes = keyed.select(
        "key", extract_url_tokens(F.col("url")).alias("own")
    ).withColumn("anchor", F.explode_outer("own"))
    matches = lookup_join(probes, mined_rules, ["anchor"]).filter(
        F.size(F.array_except("tokens", "own")) == 0
    )
    best_matches = matches.groupBy("key").agg(
        F.max(F.struct("confidence", "support", "tokens")).alias("mined")
    )

    host, path, _ = split_url(F.col("url"))
    parsed = keyed.join(best_matches, "key", "left").withColumns(
        {"host": host, "path": path}
    )
    mined_verdict = F.when(F.col("mined").isNull(), "allow").otherwise("block")
    return parsed.withColumn(
        "listed", _match_longest_rule(listed_rules, F.col("host"), F.col("path"))
    ).select(
        "page_id",
        "url",
        "host",
        "path",
        F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", mined_verdict).alias("verdict"),
        F.col("mined.tokens").alias("mined_rule"),
        F.col("mined.confidence").alias("confidence"),
    )


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("uses").alias("uses"), F.sum("bad_uses").alias("bad_uses")
    )


def _build_conditional_bases(paths: DataFrame) -> DataFrame:
    """Materialize the paths for itemsets that are one token longer. Identical paths are merged, as in an FP-tree.

    A path holds the counts `uses, bad_uses` of URLs containing its `tokens`, then the more frequent tokens in `rest`.
    """
    extendable = _sum_counts(paths.filter(F.size("rest") > 1), "tokens", "rest")
    exploded = extendable.select(
        "*", F.posexplode("rest").alias("place", "token")
    ).filter(F.col("place") < F.size("rest") - 1)
    suffix = F.slice("rest", F.col("place") + 2, F.size("rest"))
    extended = exploded.withColumns(
        {"tokens": F.array_append("tokens", F.col("token")), "rest": suffix}
    )
    return materialize(_sum_counts(extended, "tokens", "rest"))


def _extend_frequent_itemsets(
    paths: DataFrame, low_confidence_itemsets: DataFrame, min_count: float
) -> DataFrame:
    """Materialize `tokens, uses, bad_uses` for the frequent itemsets that extend those of `paths` by one token.

    An itemset is kept only if every subset with one token removed is in `low_confidence_itemsets` and matches more URLs.
    """
    extended = paths.withColumn("token", F.explode("rest")).withColumn(
        "tokens", F.array_append("tokens", F.col("token"))
    )
    candidates = _sum_counts(extended, "tokens").filter(F.col("bad_uses") >= min_count)
    subset = F.explode(
        F.transform("tokens", lambda token: F.array_remove("tokens", token))
    )
    subset_counts = low_confidence_itemsets.select(
        F.col("tokens").alias("part"), F.col("uses").alias("part_uses")
    )
    valid_subsets = lookup_join(
        candidates.withColumn("part", subset), subset_counts, ["part"]
    ).filter("part_uses > uses")
    return materialize(
        valid_subsets.groupBy(*candidates.columns)
        .count()
        .filter(F.col("count") == F.size("tokens"))
        .drop("count")
    )


def _prune_paths(paths: DataFrame, low_confidence_itemsets: DataFrame) -> DataFrame:
    """Filter each path's `rest` to the tokens that extend it to one of the `low_confidence_itemsets`."""
    prefix = F.slice("tokens", 1, F.size("tokens") - 1).alias("tokens")
    extensions = low_confidence_itemsets.select(
        prefix, F.element_at("tokens", -1).alias("token")
    )
    next_tokens = materialize(
        extensions.groupBy("tokens").agg(F.collect_list("token").alias("onward"))
    )
    joined = lookup_join(paths, next_tokens, ["tokens"])
    return joined.withColumn(
        "rest", F.filter("rest", lambda token: F.array_contains("onward", token))
    ).drop("onward")


def _match_longest_rule(
    listed_rules: Sequence[ListedRule], host: Column, path: Column
) -> Column:
    def match_rule(rule: ListedRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return F.when(
            is_match,
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(listed_rules, key=lambda rule: -len(rule.host + rule.path))
    return F.coalesce(
        *map(match_rule, longest_first),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )
