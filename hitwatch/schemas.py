"""Input table schemas.

Timestamps store the log's wall-clock time as if it were UTC; the offset in `tz` is kept but never applied.
`seq` is arrival order. Operators only compare it, so it can be any orderable type: requests read from
text files use a struct of file name and line number.
"""

REQUEST_FIELDS = (
    "host string, ts timestamp, tz string, time_label string, "
    "resource string, status int, bytes bigint, raw string"
)
ACCESS_LOG = f"seq bigint, {REQUEST_FIELDS}"
REJECTS = "seq bigint, raw string, reason string"

FILE_REQUESTS = f"file_name string, line_no bigint, {REQUEST_FIELDS}"
FILE_REJECTS = "file_name string, line_no bigint, raw string, reason string"

TABLES = {
    "access_log": ACCESS_LOG,
    "log_lines": "line_id bigint, server string, received_at timestamp, raw string",
    "log_files": "file_id bigint, file_name string, delivered_at timestamp, content binary",
    "host_bans": "ban_id bigint, host string, block_start timestamp, block_end timestamp, reason string",
    "host_labels": "label_id bigint, host string, abusive boolean, holdout boolean",
    "review_ranges": "range_id bigint, range_start timestamp, range_end timestamp, title string",
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema such as those above."""
    return [column.split()[0] for column in schema.split(",")]
