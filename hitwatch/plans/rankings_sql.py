"""DuckDB SQL equivalents of the `rankings` plans."""


def build_top_ten_sql(source_sql: str, order_by: str) -> str:
    """Build a query for the top ten rows of `source_sql` sorted by `order_by`, with rank as the first column."""
    return f"SELECT (row_number() OVER (ORDER BY {order_by}))::INT AS rank, * FROM ({source_sql}) QUALIFY rank <= 10"


def build_group_rankings_sql(requests_sql: str, group_col: str) -> str:
    """Build a query for the top ten hosts and resources in `requests_sql` for each value of `group_col`."""
    return f"""
WITH grouped AS ({requests_sql})
SELECT {group_col}, report,
       (row_number() OVER (PARTITION BY {group_col}, report ORDER BY amount DESC, item))::INT AS rank, item, amount
FROM (SELECT {group_col}, 'hosts' AS report, host AS item, count(*) AS amount FROM grouped GROUP BY ALL
      UNION ALL
      SELECT {group_col}, 'resources', resource, coalesce(sum(bytes), 0)::BIGINT FROM grouped GROUP BY ALL)
QUALIFY rank <= 10
"""


TOTAL_BYTES = "coalesce(sum(bytes), 0)::BIGINT AS total_bytes"
_RESOURCE_BYTES = f"SELECT resource, {TOTAL_BYTES} FROM access_log GROUP BY resource"

TOP_HOSTS = build_top_ten_sql(
    "SELECT host, count(*) AS hits FROM access_log GROUP BY host", "hits DESC, host"
)

TOP_RESOURCES = build_top_ten_sql(_RESOURCE_BYTES, "total_bytes DESC, resource")

TOP_RESOURCES_BY_HITS = build_top_ten_sql(
    "SELECT resource, count(bytes) AS hits FROM access_log GROUP BY resource",
    "hits DESC, resource",
)

RESOURCE_BANDWIDTH = f"""
SELECT row_number() OVER (ORDER BY total_bytes DESC, resource) AS rank, * FROM ({_RESOURCE_BYTES})
"""

HOST_TRAFFIC = f"""
SELECT host, count(*) AS hits, count(bytes) AS sized_hits, {TOTAL_BYTES}, count(DISTINCT resource) AS resources
FROM access_log GROUP BY host
"""

NETWORK_TRAFFIC = rf"""
WITH named AS (
    SELECT *, translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name,
           string_split(name, '.') AS labels
    FROM access_log
)
SELECT CASE WHEN regexp_full_match(name, '\d+\.\d+\.\d+\.\d+') THEN array_to_string(labels[1:3], '.')
            WHEN contains(name, ':') THEN array_to_string(string_split(name, ':')[1:3], ':')
            ELSE array_to_string(labels[greatest(len(labels) - 1, 1):], '.') END AS network,
       count(DISTINCT host) AS hosts, count(*) AS hits, count(*) FILTER (status = 401) AS failures, {TOTAL_BYTES}
FROM named GROUP BY network
"""
