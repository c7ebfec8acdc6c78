"""Global and per-group top-k selection without a full sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame, metric_col: str, tiebreaker: str | Sequence[str], k: int = 10
) -> DataFrame:
    """Return the top `k` rows by `metric_col` with a 1-based `rank`, breaking ties by ascending `tiebreaker`."""
    tiebreaker_cols = [tiebreaker] if isinstance(tiebreaker, str) else tiebreaker
    top_df = df.orderBy(F.desc(metric_col), *tiebreaker_cols).limit(k)
    sortable_row = F.struct(
        F.negative(metric_col).alias("_order"),
        *tiebreaker_cols,
        F.struct(*df.columns).alias("_row"),
    )
    ranked_df = top_df.agg(F.posexplode(F.sort_array(F.collect_list(sortable_row))))
    return ranked_df.selectExpr("pos + 1 AS rank", "col._row.*")


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    metric_col: str,
    tiebreaker: str,
    k: int = 10,
) -> DataFrame:
    """Return the top `k` rows of each group. Spark limits each task to `k` rows per group before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc(metric_col), tiebreaker)
    )
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)
