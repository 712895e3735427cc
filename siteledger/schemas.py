"""Declared schemas of the input and stored tables."""

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType,
                               DoubleType, LongType, StringType, StructField,
                               StructType, TimestampType)

WEB_EVENTS = StructType([
    StructField("event_id", LongType()),
    StructField("property_id", LongType()),
    StructField("ts", TimestampType()),
    StructField("received_at", TimestampType()),
    StructField("user_id", LongType()),
    StructField("event_name", StringType()),
    StructField("source", StringType()),
    StructField("medium", StringType()),
    StructField("campaign", StringType()),
    StructField("device_category", StringType()),
    StructField("country", StringType()),
    StructField("page_path", StringType()),
    StructField("is_page_view", BooleanType()),
    StructField("conversion_credit", DecimalType(9, 4)),
    StructField("revenue", DecimalType(18, 2)),
    StructField("engagement_ms", LongType()),
])

_VALUE_LIST = ArrayType(StructType([StructField("value", StringType())]))

REPORT_RESPONSES = StructType([
    StructField("response_id", LongType()),
    StructField("property_id", LongType()),
    StructField("report", StringType()),
    StructField("date_from", DateType()),
    StructField("date_to", DateType()),
    StructField("fetched_at", TimestampType()),
    StructField("row_count", LongType()),
    StructField("rows", ArrayType(StructType([
        StructField("dimension_values", _VALUE_LIST),
        StructField("metric_values", _VALUE_LIST),
    ]))),
])

PROPERTIES = StructType([
    StructField("property_id", LongType()),
    StructField("display_name", StringType()),
    StructField("currency_code", StringType()),
    StructField("time_zone", StringType()),
    StructField("created_at", TimestampType()),
])


def _struct(fields):
    return StructType([StructField(n, t) for n, t in fields])


TRAFFIC_KEY = ["property_id", "report_date", "source", "medium", "campaign",
               "device_category", "country"]
TRAFFIC_METRICS = ["sessions", "total_users", "new_users", "engaged_sessions",
                   "engagement_rate", "avg_session_duration", "bounce_rate",
                   "screen_page_views"]
EVENTS_KEY = ["property_id", "report_date", "event_name"]
EVENTS_METRICS = ["event_count", "total_users"]
PAGES_KEY = ["property_id", "report_date", "page_path"]
PAGES_METRICS = ["screen_page_views", "total_users", "avg_engagement_time"]
CONVERSIONS_KEY = ["property_id", "report_date", "conversion_event", "source",
                   "medium"]
CONVERSIONS_METRICS = ["conversions", "total_revenue"]
SUMMARY_KEY = ["property_id", "report_date"]
SUMMARY_COLUMNS = ["property_id", "report_date", "sessions", "total_users",
                   "new_users", "engagement_rate", "conversions",
                   "conversion_rate", "top_source", "updated_at"]

TRAFFIC_STORE = _struct([
    ("property_id", LongType()), ("report_date", DateType()),
    ("source", StringType()), ("medium", StringType()),
    ("campaign", StringType()), ("device_category", StringType()),
    ("country", StringType()),
    ("sessions", LongType()), ("total_users", LongType()),
    ("new_users", LongType()), ("engaged_sessions", LongType()),
    ("engagement_rate", DoubleType()), ("avg_session_duration", DoubleType()),
    ("bounce_rate", DoubleType()), ("screen_page_views", LongType()),
    ("ingested_at", TimestampType()),
])
EVENT_STORE = _struct([
    ("property_id", LongType()), ("report_date", DateType()),
    ("event_name", StringType()), ("event_count", LongType()),
    ("total_users", LongType()), ("ingested_at", TimestampType()),
])
PAGE_STORE = _struct([
    ("property_id", LongType()), ("report_date", DateType()),
    ("page_path", StringType()), ("screen_page_views", LongType()),
    ("total_users", LongType()), ("avg_engagement_time", DoubleType()),
    ("ingested_at", TimestampType()),
])
CONVERSION_STORE = _struct([
    ("property_id", LongType()), ("report_date", DateType()),
    ("conversion_event", StringType()), ("source", StringType()),
    ("medium", StringType()), ("conversions", LongType()),
    ("total_revenue", DoubleType()), ("ingested_at", TimestampType()),
])
SUMMARY = _struct([
    ("property_id", LongType()), ("report_date", DateType()),
    ("sessions", LongType()), ("total_users", LongType()),
    ("new_users", LongType()), ("engagement_rate", DoubleType()),
    ("conversions", LongType()), ("conversion_rate", DoubleType()),
    ("top_source", StringType()), ("updated_at", TimestampType()),
])

# Report name -> (stored table name, key columns, metric columns, schema).
STORES = {
    "traffic": ("traffic_store", TRAFFIC_KEY, TRAFFIC_METRICS, TRAFFIC_STORE),
    "events": ("event_store", EVENTS_KEY, EVENTS_METRICS, EVENT_STORE),
    "pages": ("page_store", PAGES_KEY, PAGES_METRICS, PAGE_STORE),
    "conversions": ("conversion_store", CONVERSIONS_KEY, CONVERSIONS_METRICS,
                    CONVERSION_STORE),
}

# Rows that each daily run submitted to each stored table.
LOAD_LOG = StructType([
    StructField("run_date", DateType()),
    StructField("table_name", StringType()),
    StructField("rows", LongType()),
])
