"""Compare the built-in queries with their reference SQL on three datasets."""

import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pytest

from hitwatch import schemas
from hitwatch.plans.catalog import get_builtin_queries
from hitwatch.plans.catalog_sql import RESULT_SQL as SQL
from tests.awkward_tables import write_awkward_tables, write_tables
from tests.support import LARGE_INPUT_CONF, physical_plan, recorded_writes, settings

QUERIES = get_builtin_queries()
EXACT_QUERY_NAMES = [name for name in QUERIES if name in SQL]
UNSCALABLE_OPERATORS_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def tables(request, spark, data_root, tmp_path_factory):
    """Yield one dataset: `sql` queries it in DuckDB, and `runs` holds a future for each query's result and plan.

    On such small inputs a query uses at most one core, so the queries for the selected tests run concurrently.
    """
    data_dir = (
        data_root / "sf0.001"
        if request.param == "sample"
        else tmp_path_factory.mktemp(request.param)
    )
    if request.param != "sample":
        (write_awkward_tables if request.param == "awkward" else write_tables)(data_dir)

    def run_query(name):
        result_df = QUERIES[name](spark, str(data_dir))
        return SimpleNamespace(plan=physical_plan(result_df), table=result_df.toArrow())

    tests = [test for test in request.session.items if "tables" in test.fixturenames]
    selected_queries = dict.fromkeys(test.callspec.params["name"] for test in tests)
    conf_overrides = LARGE_INPUT_CONF if request.param == "awkward" else {}
    with duckdb.connect() as connection, settings(
        spark, conf_overrides
    ), ThreadPoolExecutor(6) as pool:
        for table in schemas.TABLES:
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        with recorded_writes() if conf_overrides else nullcontext([]) as write_plans:
            futures = {name: pool.submit(run_query, name) for name in selected_queries}
            yield SimpleNamespace(
                sql=connection.sql, runs=futures, writes=write_plans, kind=request.param
            )
            pool.shutdown(cancel_futures=True)


def normalize_table(table):
    """Return an Arrow table's (column, type) pairs and sorted rows, with timestamps cast to microseconds."""
    dtypes = [
        "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)
        for dtype in table.schema.types
    ]
    columns = [
        column.cast("int64") if dtype == "timestamp" else column
        for column, dtype in zip(table.columns, dtypes)
    ]
    return list(zip(table.column_names, dtypes)), sorted(
        zip(*(column.to_pylist() for column in columns)), key=repr
    )


def test_every_reference_sql_has_a_builtin_query():
    assert set(SQL) == set(EXACT_QUERY_NAMES)


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_query_matches_reference_sql(tables, name):
    actual_schema, actual_rows = normalize_table(tables.runs[name].result().table)
    expected_schema, expected_rows = normalize_table(
        tables.sql(SQL[name]).to_arrow_table()
    )
    assert actual_schema == expected_schema
    assert actual_rows == expected_rows
    assert actual_rows or tables.kind != "sample", "two empty results prove nothing"


@pytest.mark.parametrize("name", QUERIES)
def test_query_plan_has_no_unscalable_operators(tables, name):
    query_plan = tables.runs[name].result().plan
    # Jobs and streams do their work in write actions, so also check every write plan recorded so far.
    for plan in (query_plan, *(tables.writes.pop() for _ in range(len(tables.writes)))):
        assert not re.search(UNSCALABLE_OPERATORS_PATTERN, plan)
    if tables.kind == "awkward":
        # On large inputs, a single-partition window may only process one summary row per slice.
        single_partition_windows = re.findall(
            r"Window (.*)\n.*Sort .*\n.*Exchange SinglePartition", query_plan
        )
        assert all(
            "windowspecdefinition(_slice" in window
            for window in single_partition_windows
        )
