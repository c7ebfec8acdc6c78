"""Built-in queries. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

A query runs an operator or job with its default settings. Queries that write output use a new
directory under `spark.checkpoint.dir`; call the job directly to choose the output path.

Companion `_sql` modules define the expected results in plain DuckDB SQL for the tests.
"""
