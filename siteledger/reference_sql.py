"""Reference SQL for the queries whose results SQL can state exactly.

Each statement is written beside its query's code and reads the input
tables by name; the tests run it with DuckDB and compare.
"""

from siteledger.plans import event_log, stores

REFERENCE_SQL: dict[str, str] = {
    "daily_traffic_totals": stores.DAILY_TRAFFIC_TOTALS_SQL,
    "daily_conversion_totals": stores.DAILY_CONVERSION_TOTALS_SQL,
    "sessions_by_source": stores.SESSIONS_BY_SOURCE_SQL,
    "top_source": stores.TOP_SOURCE_SQL,
    "join_conversions": stores.JOIN_CONVERSIONS_SQL,
    "join_top_source": stores.JOIN_TOP_SOURCE_SQL,
    "events_report": event_log.EVENTS_REPORT_SQL,
}
