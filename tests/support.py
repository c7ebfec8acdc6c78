"""Helpers for building small logs and reading results."""

from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from hitwatch import schemas
from hitwatch.operators.joins import FILTER_BYTES_SETTING
from hitwatch.operators.slices import SLICE_ROWS_SETTING
from hitwatch.sources.text import WHOLE_FILE_SETTING

# Test log timestamps are offsets from this time, which is midnight on a month boundary.
BASE_TIME = datetime(2025, 6, 1, tzinfo=timezone.utc)
MONTH_NAMES = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()

FAILED_LOGIN = {"resource": "/login", "status": 401}
SUCCESSFUL_LOGIN = {"resource": "/login", "status": 200}

# Low thresholds that force small inputs through the large-input slicing, filtering and splitting code paths.
LARGE_INPUT_CONF = {
    SLICE_ROWS_SETTING: 2,
    FILTER_BYTES_SETTING: 0,
    WHOLE_FILE_SETTING: 50,
}


def timestamp_at(offset_seconds):
    """Return the timestamp `offset_seconds` after `BASE_TIME`, or None if the offset is None."""
    return (
        None
        if offset_seconds is None
        else BASE_TIME + timedelta(seconds=offset_seconds)
    )


def label(offset_seconds, tz="-0400"):
    """Format the time `offset_seconds` after `BASE_TIME` as an access log timestamp."""
    ts = timestamp_at(offset_seconds)
    return f"{ts:%d}/{MONTH_NAMES[ts.month - 1]}/{ts:%Y:%H:%M:%S} {tz}"


def make_request(host, offset_seconds, resource="/", status=200, size=100, tz="-0400"):
    """Build an access log row as a dict, without `seq`."""
    time_label = label(offset_seconds, tz)
    raw = f'{host} - - [{time_label}] "GET {resource} HTTP/1.0" {status} {"-" if size is None else size}'
    values = (
        host,
        timestamp_at(offset_seconds),
        tz,
        time_label,
        resource,
        status,
        size,
        raw,
    )
    return dict(zip(schemas.column_names(schemas.REQUEST_FIELDS), values))


def parse_timeline(timeline):
    """Parse tokens like `aF12` into requests: host, F(ailed login)/S(uccessful login)/G(et), offset in seconds."""
    request_types = {"F": FAILED_LOGIN, "S": SUCCESSFUL_LOGIN, "G": {}}
    return [
        make_request(token[0], int(token[2:]), **request_types[token[1]])
        for token in timeline.split()
    ]


def assign_seq(requests):
    """Return the requests with their list index added as `seq`."""
    return [{"seq": seq, **row} for seq, row in enumerate(requests)]


def to_log_tuples(requests):
    """Convert requests to access log tuples, using list order as arrival order."""
    return [tuple(row.values()) for row in assign_seq(requests)]


def make_log(spark, requests):
    """Build an access log DataFrame from requests in arrival order."""
    return make_dataframe(spark, to_log_tuples(requests), schemas.ACCESS_LOG)


def make_dataframe(spark, values, schema):
    """Build a DataFrame from tuples and a flat Spark DDL schema."""
    return spark.createDataFrame(make_arrow_table(values, schema))


def make_arrow_table(values, schema):
    """Build an Arrow table from tuples and a flat Spark DDL schema."""
    arrow_types = {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "double": pa.float64(),
        "string": pa.string(),
        "binary": pa.binary(),
        "boolean": pa.bool_(),
        "timestamp": pa.timestamp("us", "UTC"),
    }
    columns = [column.split() for column in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[i] for row in values], arrow_types[dtype])
            for i, (name, dtype) in enumerate(columns)
        }
    )


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as a sorted list of tuples, converting timestamps to seconds since `BASE_TIME`."""

    def normalize_value(value):
        return (
            (value - BASE_TIME).total_seconds()
            if isinstance(value, datetime)
            else value
        )

    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(map(normalize_value, row.values())) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def physical_plan(df):
    """Return the physical plan as a string, as printed by `explain`."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_writes():
    """Capture the physical plan of every Parquet or text write within the context, across all threads."""
    plans = []

    def wrap_write(original_write):
        def record_and_write(writer, *args, **kwargs):
            plans.append(physical_plan(writer._df))
            return original_write(writer, *args, **kwargs)

        return record_and_write

    patched_methods = {
        name: wrap_write(getattr(DataFrameWriter, name)) for name in ("parquet", "text")
    }
    with patch.multiple(DataFrameWriter, **patched_methods):
        yield plans


@contextmanager
def recorded_inputs():
    """Capture the input files of every `collect` or Parquet write within the context, across all threads."""
    input_files = []
    original_collect = DataFrame.collect
    original_write = DataFrameWriter.parquet

    def record_and_collect(df):
        input_files.append(df.inputFiles())
        return original_collect(df)

    def record_and_write(writer, *args, **kwargs):
        input_files.append(writer._df.inputFiles())
        return original_write(writer, *args, **kwargs)

    with patch.object(DataFrame, "collect", record_and_collect):
        with patch.object(DataFrameWriter, "parquet", record_and_write):
            yield input_files


def list_part_files(directory):
    """Return the set of part files under a directory. File names are unique to each write."""
    return set(Path(directory).rglob("part-*"))


def read_lines(report_path):
    """Read lines from a single file, or from all part files under a directory in path order."""
    files = (
        [Path(report_path)]
        if Path(report_path).is_file()
        else sorted(list_part_files(report_path))
    )
    text = b"".join(path.read_bytes() for path in files).decode()
    assert not text or text.endswith("\n")
    return text.split("\n")[:-1]


class SimulatedCrash(Exception):
    """Raised to simulate a crash partway through a job."""


@contextmanager
def stopping_at(module, function, path_part):
    """Inject and expect a crash when `module.function(df, path, ...)` is called with a path containing `path_part`."""
    original_write = getattr(module, function)

    def write_or_crash(df, path, *args, **kwargs):
        if path_part in path:
            raise SimulatedCrash("made-up crash")
        return original_write(df, path, *args, **kwargs)

    with patch.object(module, function, write_or_crash), pytest.raises(
        Exception, match="made-up crash"
    ):
        yield


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
