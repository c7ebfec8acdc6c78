"""Find related pages by their co-occurrence in sessions (visits).

Generating page pairs is cheap for a typical session, but a proxy or crawler may cover the whole site in one session.
So page pairs are generated only for short sessions. Pages that appear in the same set of long sessions form an
equivalence class (the `kind` column), and long sessions generate only class pairs. Within a class, the pages with the
fewest sessions are the most similar to any page that shares only long sessions with them, so only the first few of
each class need to be scored. The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitwatch.functions.requests import is_page_view
from hitwatch.operators.joins import broadcast_or_salted_join, spread_join
from hitwatch.operators.ordering import top_k_per_group
from hitwatch.operators.visits import (
    SESSION_GAP_SECONDS,
    get_session_slot,
    sessionize_slots,
)
from hitwatch.sources.tables import materialize

# Sessions with more distinct pages than this are treated as long.
SHORT_VISIT_PAGES = 64


def related_pages(
    log: DataFrame, k: int = 10, min_visits: int = 2, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return the `k` most similar pages for each page: `page, rank, related_page, shared_visits, similarity`.

    Two pages are related if they co-occur in at least `min_visits` sessions. `similarity` is the Jaccard index:
    sessions containing both pages divided by sessions containing either. Ties are broken by page name.
    """
    session_pages_df = _get_session_pages(log, gap)
    # `kind` is an order-independent 128-bit hash of a page's long sessions, or null if the page has none.
    hash_halves = [
        F.bit_xor(F.when(F.col("long"), F.xxhash64(F.lit(seed), "visit")))
        for seed in (0, 1)
    ]
    class_id = F.concat(F.hex(hash_halves[0]), F.lit(":"), F.hex(hash_halves[1]))
    pages_df = session_pages_df.groupBy("page").agg(
        F.count("*").alias("visits"), class_id.alias("kind")
    )
    pages_df = materialize(pages_df.filter(F.col("visits") >= min_visits))
    session_pages_df = materialize(
        broadcast_or_salted_join(session_pages_df, pages_df, ["page"])
    )

    session_classes_df = materialize(
        session_pages_df.filter("long").select("visit", "kind").distinct()
    )
    class_pairs_df = spread_join(
        session_classes_df,
        session_classes_df.toDF("visit", "related_kind"),
        ["visit"],
        "kind",
        "related_kind",
    )
    long_counts_df = materialize(
        class_pairs_df.groupBy("kind", "related_kind").agg(
            F.count("*").alias("long_visits")
        )
    )
    short_pairs_df = broadcast_or_salted_join(
        _count_short_session_pairs(session_pages_df),
        long_counts_df,
        ["kind", "related_kind"],
        "left",
    )
    pair_cols = ["page", "visits", "related_page", "related_visits"]
    candidates_df = short_pairs_df.selectExpr(
        *pair_cols, "short_visits + coalesce(long_visits, 0) AS shared_visits"
    ).union(
        _find_long_session_candidates(
            pages_df, long_counts_df.filter(F.col("long_visits") >= min_visits), k
        ).select(*pair_cols, "long_visits")
    )
    scored_df = (
        candidates_df.filter(
            (F.col("shared_visits") >= min_visits)
            & (F.col("page") != F.col("related_page"))
        )
        .groupBy(*pair_cols)
        .agg(F.max("shared_visits").alias("shared_visits"))
        .withColumn(
            "similarity",
            F.expr("shared_visits / (visits + related_visits - shared_visits)"),
        )
    )
    top_df = top_k_per_group(scored_df, ["page"], "similarity", "related_page", k)
    return top_df.select("page", "rank", "related_page", "shared_visits", "similarity")


def _get_session_pages(log: DataFrame, gap: int) -> DataFrame:
    """Return the distinct `visit, page` pairs, with a `long` flag for long sessions."""
    page_views_df = (
        log.filter(is_page_view())
        .select("host", get_session_slot(gap), F.col("resource").alias("page"))
        .distinct()
    )
    sessionized_df = page_views_df.join(sessionize_slots(log, gap), ["host", "slot"])
    session_pages_df = materialize(
        sessionized_df.select(
            F.concat_ws(" ", "session_no", "host").alias("visit"), "page"
        ).distinct()
    )
    long_sessions_df = (
        session_pages_df.groupBy("visit")
        .agg((F.count("*") > SHORT_VISIT_PAGES).alias("long"))
        .filter("long")
    )
    return broadcast_or_salted_join(
        session_pages_df, long_sessions_df, ["visit"], "left"
    ).fillna(False, "long")


def _count_short_session_pairs(session_pages_df: DataFrame) -> DataFrame:
    """Count the shared short sessions (`short_visits`) per ordered page pair, keeping each page's `visits` and `kind`."""
    page_cols = ["page", "visits", "kind"]
    sessions_df = (
        session_pages_df.filter("NOT long")
        .groupBy("visit")
        .agg(F.collect_list(F.struct(*page_cols)).alias("pages"))
    )
    related_cols = F.inline("pages").alias(*(f"related_{name}" for name in page_cols))
    pairs_df = (
        sessions_df.select("pages", F.inline("pages"))
        .select(*page_cols, related_cols)
        .filter("page != related_page")
    )
    return materialize(
        pairs_df.groupBy(*pairs_df.columns).agg(F.count("*").alias("short_visits"))
    )


def _find_long_session_candidates(
    pages_df: DataFrame, long_counts_df: DataFrame, k: int
) -> DataFrame:
    """For each page, find the candidates that could rank in its top `k` based on `long_visits` alone."""

    def keep_least_visited(df: DataFrame, *group_cols: str) -> DataFrame:
        # Keep `k + 1` rows, since one of them may be the page itself and self-pairs are dropped later.
        rank = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy("related_visits", "related_page")
        )
        return (
            df.withColumn("place", rank).filter(F.col("place") <= k + 1).drop("place")
        )

    related_df = pages_df.filter("kind IS NOT NULL").toDF(
        "related_page", "related_visits", "related_kind"
    )
    class_candidates_df = broadcast_or_salted_join(
        long_counts_df, keep_least_visited(related_df, "related_kind"), ["related_kind"]
    )
    return broadcast_or_salted_join(
        pages_df,
        keep_least_visited(class_candidates_df, "kind", "long_visits"),
        ["kind"],
    )
