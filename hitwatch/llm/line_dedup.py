"""Remove boilerplate: lines that appear on many different sites, such as cookie notices and share buttons.

The threshold applies to distinct sites, not occurrences, so a site-specific footer or a refrain is kept. Each task
builds a HyperLogLog sketch of the sites per line hash and the aggregation merges them, so a line on a million sites
costs only one small sketch per task. Exact counts are computed only for lines whose estimate is near the threshold.
"""

from __future__ import annotations

import math
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitwatch.functions.arrays import let_binding
from hitwatch.llm.joins import row_key, join_findings
from hitwatch.llm.text import index_range
from hitwatch.operators.joins import salted_join
from hitwatch.sources.tables import materialize

MIN_SITES = 10
# HyperLogLog precision: each sketch has 2**SKETCH_BITS registers.
SKETCH_BITS = 10
# Trust an estimate only if it is this many standard errors, and at least two sites, away from the threshold.
SKETCH_ERROR_MULTIPLIER = 6
_WHITE_SPACE = " \t\x0b\x0c\r"


def find_boilerplate_lines(
    docs: DataFrame, site_col: str = "source", min_sites: int = MIN_SITES
) -> DataFrame:
    """Return `line_hash, sites, exact` for the lines that appear on at least `min_sites` sites.

    `exact` is false when `sites` is an estimate. Lines are split on LF and trimmed before comparison; blank lines
    are ignored. Documents with a null `site_col` do not contribute to the site count.
    """
    return _find_frequent_lines(_hash_lines(docs, site_col), min_sites)


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    count_as: str | None = None,
    keep_originals: bool = False,
) -> DataFrame:
    """Return all rows of `docs` with the lines identified by `find_boilerplate_lines` removed.

    The remaining lines keep their order and content. Text that is all boilerplate becomes empty, and null text
    stays null. If `count_as` is set, a column of that name holds the number of lines removed from each row.

    By default, an article reprinted on many sites is removed entirely; `keep_originals` preserves one copy. A row is
    a reprint if boilerplate lines make up more than half of its bytes. A line that occurs mostly in reprints is
    treated as body text rather than page template, and is kept in the reprint with the smallest id. Both
    thresholds are strict, so exactly half does not qualify. Duplicate rows count once and get the same result,
    and a row with a null id is never chosen as the original.
    """
    lines_df = _hash_lines(docs, site_col)
    boilerplate_df = _find_frequent_lines(lines_df, min_sites).select("line_hash")
    if keep_originals:
        flagged_df = _exclude_original_copies(
            salted_join(lines_df.drop("site"), boilerplate_df, ["line_hash"])
        )
    else:
        flagged_df = salted_join(
            lines_df.select("key", "line_no", "line_hash"),
            boilerplate_df,
            ["line_hash"],
        )
    removals_df = materialize(
        flagged_df.groupBy("key").agg(F.collect_set("line_no").alias("line_nos"))
    )

    def apply_removals(df: DataFrame, findings: Column) -> DataFrame:
        def drop_flagged_lines(lines: Column) -> Column:
            kept_indices = F.array_except(
                index_range(F.size(lines)), findings["line_nos"]
            )
            return F.concat_ws(
                "\n", F.transform(kept_indices, lambda idx: F.get(lines, idx))
            )

        updates = {
            "text": F.when(findings.isNull(), F.col("text")).otherwise(
                let_binding(F.split("text", "\n"), drop_flagged_lines)
            )
        }
        if count_as:
            updates[count_as] = F.coalesce(
                F.array_size(findings["line_nos"]), F.lit(0)
            ).cast("long")
        return df.withColumns(updates)

    return join_findings(docs, removals_df, apply_removals)


def _hash_lines(docs: DataFrame, site_col: str) -> DataFrame:
    """Materialize `key, doc_id, site, text_bytes, line_no, line_hash, bytes` for every non-blank line."""
    site_hash = F.when(F.col(site_col).isNotNull(), F.xxhash64(site_col)).alias("site")
    keyed_df = docs.select(
        row_key().alias("key"),
        "doc_id",
        site_hash,
        F.octet_length("text").alias("text_bytes"),
        "text",
    )
    lines_df = keyed_df.select(
        "*", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    ).drop("text")
    trimmed_df = lines_df.withColumn(
        "line", F.btrim("line", F.lit(_WHITE_SPACE))
    ).filter("line != ''")
    hashed_df = trimmed_df.withColumns(
        {"line_hash": F.xxhash64("line"), "bytes": F.octet_length("line")}
    )
    return materialize(hashed_df.drop("line"))


def _exclude_original_copies(flagged_df: DataFrame) -> DataFrame:
    """Return the flagged line occurrences, excluding each body line's occurrences in its lowest-id reprint."""
    flagged_lines = F.collect_set(F.struct("line_no", "line_hash", "bytes")).alias(
        "lines"
    )
    per_doc_df = flagged_df.groupBy("key", "doc_id", "text_bytes").agg(flagged_lines)
    is_reprint = F.aggregate("lines.bytes", F.lit(0), add) > F.col("text_bytes") / 2
    classified_df = per_doc_df.withColumn("reprint", is_reprint)
    occurrences_df = materialize(
        classified_df.select("key", "doc_id", "reprint", F.inline("lines")).drop(
            "bytes"
        )
    )

    first_id = F.min(F.when(F.col("reprint"), F.col("doc_id"))).alias("first_id")
    is_body = (2 * F.count_if("reprint") > F.count("*")).alias("is_body")
    body_lines_df = materialize(
        occurrences_df.groupBy("line_hash")
        .agg(first_id, is_body)
        .filter("is_body")
        .drop("is_body")
    )
    return salted_join(occurrences_df, body_lines_df, ["line_hash"], "left").filter(
        "(doc_id = first_id) IS NOT TRUE"
    )


def _find_frequent_lines(lines_df: DataFrame, min_sites: int) -> DataFrame:
    if min_sites < 2:
        raise ValueError(f"Boilerplate needs at least two sites, not {min_sites}")
    margin = max(
        2.0, min_sites * SKETCH_ERROR_MULTIPLIER * 1.04 / math.sqrt(2**SKETCH_BITS)
    )
    site_count = F.col("sites")
    sketches_df = lines_df.groupBy("line_hash").agg(
        F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch")
    )
    estimates_df = sketches_df.select(
        "line_hash", F.hll_sketch_estimate("sketch").alias("sites")
    )
    candidates_df = materialize(estimates_df.filter(site_count >= min_sites - margin))

    confident_df = candidates_df.filter(site_count > min_sites + margin)
    borderline_df = candidates_df.filter(site_count <= min_sites + margin).select(
        "line_hash"
    )
    occurrences_df = salted_join(lines_df, borderline_df, ["line_hash"])
    exact_df = (
        occurrences_df.groupBy("line_hash")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(site_count >= min_sites)
    )
    return materialize(
        confident_df.withColumn("exact", F.lit(False)).unionByName(
            exact_df.withColumn("exact", F.lit(True))
        )
    )
