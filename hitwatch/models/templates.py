"""Learning families of addresses, such as `/news/*/*.html` and `/search?q=*`.

An address is a sequence of parts, each with the character that introduces it: path segments, the file
extension, and the names and values of the query string. Addresses with the same introducing characters
start out as one family, and all places of a family are judged at once. Where only a few different parts
stand, they are structure and stay. Where many do, the place varies and becomes `*`, except for parts that
are a big share of the whole site. The families that result are then judged once more, each by itself.
So the work is the same few aggregations, however many parts an address has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitwatch.functions.requests import total
from hitwatch.operators.joins import broadcast_or_salted_join
from hitwatch.sources.tables import materialize

WILDCARD = "*"
# The second pass recovers literals in a small group that were masked by a large group with the same delimiters.
REFINEMENT_PASSES = 2


def assign_resource_templates(
    log: DataFrame, max_variants: int = 6, min_share: float = 0.01
) -> DataFrame:
    """Assign a template to every resource: `resource, template, hits, total_bytes`.

    A position becomes a wildcard if it has more than `max_variants` distinct tokens. A token is still
    kept as a literal if it accounts for `min_share` of all distinct resources, all requests or all bytes.
    """
    resources = log.groupBy("resource").agg(
        F.count("*").alias("hits"), total("bytes").alias("total_bytes")
    )
    derived_columns = {
        "id": F.monotonically_increasing_id(),
        "parts": _split_resource(F.col("resource")),
    }
    resources = materialize(resources.withColumns(derived_columns))
    site_totals = resources.agg(*_traffic_aggregates()).first()
    # In a small log even a single URL can exceed the share threshold, so a token must also recur.
    is_shared = F.col("resources") > 1
    is_repeated = F.col("hits") >= max_variants
    exceeds_share = {
        name: F.col(name) > min_share * site_totals[name]
        for name in ("resources", "hits", "total_bytes")
    }
    is_significant = (
        is_shared & (exceeds_share["resources"] | exceeds_share["total_bytes"])
    ) | (is_repeated & exceeds_share["hits"])

    resources = resources.withColumn(
        "template", F.concat_ws(" ", F.transform("parts", _extract_leading_delimiter))
    )
    for _ in range(REFINEMENT_PASSES):
        resources = materialize(
            _refine_templates(resources, max_variants, is_significant)
        )
    return resources.select("resource", "template", "hits", "total_bytes")


def learn_resource_templates(
    log: DataFrame, max_variants: int = 6, min_share: float = 0.01
) -> DataFrame:
    """Aggregate traffic by URL template: `template, resources, hits, total_bytes, example`.

    Every request belongs to exactly one template. `example` is the template's most requested resource.
    """
    return (
        assign_resource_templates(log, max_variants, min_share)
        .groupBy("template")
        .agg(
            *_traffic_aggregates(),
            F.min(F.struct(F.negative("hits"), "resource"))["resource"].alias(
                "example"
            ),
        )
    )


def _traffic_aggregates() -> list[Column]:
    return [
        F.count("*").alias("resources"),
        total("hits").alias("hits"),
        total("total_bytes").alias("total_bytes"),
    ]


def _split_resource(resource: Column) -> Column:
    """Split a URL into tokens that concatenate back to the original."""
    path = F.substring_index(resource, "?", 1)
    query = F.substr(resource, F.length(path) + 1)
    segments = F.split(path, r"(?=/)|(?<!/)(?=\.[A-Za-z0-9]{1,5}\z)")
    return F.array_remove(F.concat(segments, F.split(query, "(?=[?&=])")), "")


def _extract_leading_delimiter(part: Column) -> Column:
    return F.regexp_extract(part, r"\A[/.?&=]", 0)


def _refine_templates(
    resources: DataFrame, max_variants: int, is_significant: Column
) -> DataFrame:
    """Recompute `template` by choosing a literal or wildcard per position among resources with the same template."""
    position_keys = ["family", "position"]
    token = F.col("part")
    keyed_resources = resources.select(
        "id", "hits", "total_bytes", "parts", F.unhex(F.md5("template")).alias("family")
    )
    tokens = keyed_resources.select(
        "*", F.posexplode("parts").alias("position", "part")
    ).drop("parts")
    token_stats = materialize(
        tokens.groupBy(*position_keys, "part").agg(*_traffic_aggregates())
    )
    with_cardinality = broadcast_or_salted_join(
        token_stats,
        token_stats.groupBy(*position_keys).agg(F.count("*").alias("variants")),
        position_keys,
    )
    literals = with_cardinality.filter(
        (F.col("variants") <= max_variants)
        | is_significant
        | (token == _extract_leading_delimiter(token))
    )
    with_literals = broadcast_or_salted_join(
        tokens,
        literals.select(*position_keys, token, token.alias("kept")),
        [*position_keys, "part"],
        "left",
    )

    template_token = F.coalesce(
        "kept", F.concat(_extract_leading_delimiter(token), F.lit(WILDCARD))
    ).alias("learned")
    ordered_tokens = F.sort_array(F.collect_list(F.struct("position", template_token)))[
        "learned"
    ]
    templates = with_literals.groupBy("id").agg(
        F.concat_ws("", ordered_tokens).alias("template")
    )
    return (
        resources.drop("template").join(templates, "id", "left").fillna("", "template")
    )
