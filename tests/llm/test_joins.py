from hitwatch.llm.joins import lookup_join, estimate_broadcast_bytes
from tests.llm.corpus import assert_same_rows, collect_tuples


def test_broadcast_estimate_uses_value_sizes_not_row_count(spark):
    wide_df = spark.range(2).selectExpr("repeat('x', 6000) AS text")
    assert (
        estimate_broadcast_bytes(spark.range(100))
        < 10_000
        < estimate_broadcast_bytes(wide_df)
    )


def test_large_lookup_join_does_not_materialize_unmatched_rows(spark):
    joined = lookup_join(
        spark.range(100_000), spark.range(0, 100_000, 1000), ["id"], max_bytes=0
    )
    assert_same_rows(
        collect_tuples(joined), [(key,) for key in range(0, 100_000, 1000)]
    )
    assert spark.read.parquet(*joined.inputFiles()).count() < 1000
