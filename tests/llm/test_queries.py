import duckdb
import pytest

from hitwatch.llm import queries, queries_sql
from tests.llm.corpus import assert_same_rows, collect_tuples


@pytest.mark.parametrize(
    "query, sql, finding",
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP_SQL, "contaminated"),
        (
            queries.line_dedup_texts,
            queries_sql.TEXTS_WITHOUT_BOILERPLATE_SQL,
            "n_removed > 0",
        ),
    ],
    ids=["benchmark_overlap", "line_dedup_texts"],
)
def test_query_matches_reference_sql(spark, sample, query, sql, finding):
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.read_parquet(str(sample / f"{name}.parquet")).create_view(name)
    conn.sql(sql).to_table("expected")
    expected = conn.table("expected")
    result = query(spark, str(sample))
    assert result.columns == expected.columns
    assert 0 < len(expected.filter(finding)) < len(expected)
    assert_same_rows(collect_tuples(result), expected.fetchall())
