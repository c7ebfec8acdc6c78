"""DuckDB reference SQL for each built-in query with an exact expected result, keyed by query name."""

from hitwatch.plans import (
    audience_sql,
    loading_sql,
    rankings_sql,
    reports_sql,
    security_sql,
    selections_sql,
    streams_sql,
    traffic_sql,
)

RESULT_SQL = {
    "run_reports": reports_sql.STANDARD_REPORTS,
    "run_trailing_reports": reports_sql.TRAILING_REPORTS,
    "run_variant_reports": reports_sql.VARIANT_REPORTS,
    "run_bandwidth_reports": reports_sql.BANDWIDTH_REPORTS,
    "read_log_files": loading_sql.FILE_LINES,
    "ingest_access_log": loading_sql.PARSED_REQUESTS,
    "ingest_rejects": loading_sql.REJECTED_LINES,
    "ingest_audit": loading_sql.INGEST_AUDIT,
    "delivery_lag": loading_sql.DELIVERY_LAG,
    "incremental_file_load": loading_sql.LOADED_FILES,
    "merge_host_totals": loading_sql.MERGED_HOST_TOTALS,
    "refresh_daily_reports": loading_sql.DAILY_RANKINGS,
    "export_ordered_log": selections_sql.ORDERED_LOG,
    "top_hosts": rankings_sql.TOP_HOSTS,
    "top_resources": rankings_sql.TOP_RESOURCES,
    "top_resources_by_hits": rankings_sql.TOP_RESOURCES_BY_HITS,
    "resource_bandwidth": rankings_sql.RESOURCE_BANDWIDTH,
    "host_traffic": rankings_sql.HOST_TRAFFIC,
    "failed_logins": selections_sql.FAILED_LOGINS,
    "host_requests_between": selections_sql.HOST_REQUESTS_BETWEEN,
    "requests_between": selections_sql.REQUESTS_BETWEEN,
    "requests_in_intervals": selections_sql.REQUESTS_IN_INTERVALS,
    "distinct_lines": selections_sql.DISTINCT_LINES,
    "busiest_windows": traffic_sql.BUSIEST_WINDOWS,
    "busiest_trailing_windows": traffic_sql.BUSIEST_TRAILING_WINDOWS,
    "top_bandwidth_hours": traffic_sql.TOP_BANDWIDTH_HOURS,
    "top_bandwidth_windows": traffic_sql.TOP_BANDWIDTH_WINDOWS,
    "hourly_bandwidth": traffic_sql.HOURLY_BANDWIDTH,
    "rolling_hits": traffic_sql.ROLLING_HITS,
    "rolling_bytes": traffic_sql.ROLLING_BYTES,
    "forward_hits": traffic_sql.FORWARD_HITS,
    "busiest_requests": traffic_sql.BUSIEST_REQUESTS,
    "busiest_disjoint_windows": traffic_sql.BUSIEST_DISJOINT_WINDOWS,
    "peak_window_drivers": traffic_sql.PEAK_WINDOW_LEADERS,
    "lockouts": security_sql.LOCKOUTS,
    "blocked_requests": security_sql.BLOCKED_REQUESTS,
    "failure_bursts": security_sql.FAILURE_BURSTS,
    "block_intervals": security_sql.BLOCK_INTERVALS,
    "burst_blocked_requests": security_sql.BURST_BLOCKED_REQUESTS,
    "host_burst_blocked_requests": security_sql.HOST_BURST_BLOCKED_REQUESTS,
    "blocked_by_trigger": security_sql.BLOCKED_BY_TRIGGER,
    "burst_context": security_sql.BURST_CONTEXT,
    "burst_context_counts": security_sql.BURST_CONTEXT_COUNTS,
    "lockout_impact_daily": security_sql.LOCKOUT_IMPACT_DAILY,
    "repeat_offenders": security_sql.REPEAT_OFFENDERS,
    "lockout_policy_sweep": security_sql.LOCKOUT_POLICY_SWEEP,
    "lockout_rule_comparison": security_sql.LOCKOUT_RULE_COMPARISON,
    "merge_ban_list": security_sql.BAN_LIST,
    "ban_review": security_sql.BAN_REVIEW,
    "suspected_break_ins": security_sql.SUSPECTED_BREAK_INS,
    "slow_guessing_hosts": security_sql.SLOW_GUESSING_HOSTS,
    "site_attack_episodes": security_sql.SITE_ATTACK_EPISODES,
    "scanning_hosts": security_sql.SCANNING_HOSTS,
    "host_peak_rates": traffic_sql.HOST_PEAK_RATES,
    "rate_limited_requests": traffic_sql.RATE_LIMITED_REQUESTS,
    "host_sessions": audience_sql.HOST_SESSIONS,
    "page_transitions": audience_sql.PAGE_TRANSITIONS,
    "directory_rollup": audience_sql.DIRECTORY_ROLLUP,
    "network_traffic": rankings_sql.NETWORK_TRAFFIC,
    "hourly_status_mix": traffic_sql.HOURLY_STATUS_MIX,
    "broken_resources": audience_sql.BROKEN_RESOURCES,
    "daily_visitors": audience_sql.DAILY_VISITORS,
    "traffic_gaps": traffic_sql.TRAFFIC_GAPS,
    "late_arrivals": traffic_sql.LATE_ARRIVALS,
    "hourly_anomalies": traffic_sql.HOURLY_ANOMALIES,
    "stream_access_log": loading_sql.FILE_REQUESTS,
    "stream_reports": streams_sql.FEED_REPORTS,
    "stream_top_hosts": rankings_sql.TOP_HOSTS,
    "stream_top_resources": rankings_sql.TOP_RESOURCES,
    "stream_busiest_windows": traffic_sql.BUSIEST_WINDOWS,
    "stream_blocked_requests": streams_sql.BLOCKED_LINES,
    "stream_lockout_alerts": streams_sql.LOCKOUT_ALERTS,
    "stream_hourly_bandwidth": streams_sql.HOURLY_TOTALS,
    "stream_banned_requests": streams_sql.BANNED_REQUESTS,
    "attack_campaigns": security_sql.ATTACK_CAMPAIGNS,
    "analyse_text_logs": reports_sql.NUMBERED_FILE_REQUESTS,
    "publish_report_files": reports_sql.PUBLISHED_FILES,
    "maintain_request_store": loading_sql.MAINTAINED_STORE,
    "build_watch_list": security_sql.WATCH_LIST,
    "cache_savings": audience_sql.CACHE_SAVINGS,
    "related_pages": audience_sql.RELATED_PAGES,
}
