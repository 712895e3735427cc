"""Jobs over the raw web event log.

Every job takes a session and the folder holding the input tables, reads
``web_events`` with its declared schema and returns a DataFrame; nothing is
collected.  Sessions are always built from the whole log, so a report's
date range never splits a visit and a first visit is first in all history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.operators import data_quality, page_flow, reports, sessions
from siteledger.session import workspace_dir
from siteledger.sources import events as event_source
from siteledger.sources.tables import input_path, read_table
from siteledger.schemas import PROPERTIES


def web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log with its declared schema."""
    return event_source.read_web_events(spark,
                                        input_path(data_dir, "web_events"))


def smallest_property(spark: SparkSession, data_dir: str) -> int:
    """The lowest site id, a default for single-site jobs."""
    props = read_table(spark, input_path(data_dir, "properties"), PROPERTIES)
    return props.agg(F.min("property_id")).first()[0]


def scan_events(spark: SparkSession, data_dir: str, property_id=None,
                date_from="2026-03-01", date_to="2026-03-07") -> DataFrame:
    """One site's raw events with ``ts`` between two inclusive dates."""
    if property_id is None:
        property_id = smallest_property(spark, data_dir)
    return event_source.scan_events(web_events(spark, data_dir), property_id,
                                    date_from, date_to)


def ingest_events(spark: SparkSession, data_dir: str,
                  target: str | None = None) -> DataFrame:
    """Land the log as a clean table by site and UTC event date."""
    target = target or workspace_dir(spark, "ingest_events")
    return event_source.ingest_events(web_events(spark, data_dir), target)


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visit of the whole log."""
    return sessions.sessionize(web_events(spark, data_dir)) \
        .select(*sessions.SESSION_COLUMNS)


def session_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its visit's start and traffic dimensions."""
    return sessions.session_attribution(web_events(spark, data_dir))


def user_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen time per site and visitor over all history."""
    return sessions.user_first_seen(web_events(spark, data_dir))


def traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight session metrics by date and the five traffic dimensions."""
    return reports.traffic_report(web_events(spark, data_dir))


def sessions_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, engaged sessions and engagement rate by date and device."""
    return reports.sessions_by_device(web_events(spark, data_dir))


def landing_pages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and bounce rate by date and a visit's first page path."""
    return reports.landing_pages_report(web_events(spark, data_dir))


def events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event count and visitors by date and event name."""
    return reports.events_report(web_events(spark, data_dir))


def pages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views, visitors and engagement per visitor by date and path."""
    return reports.pages_report(web_events(spark, data_dir))


def conversions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions and revenue by event and the visit's source and medium."""
    return reports.conversions_report(web_events(spark, data_dir))


def run_report(spark: SparkSession, data_dir: str,
               dimensions=("date", "deviceCategory", "country"),
               metrics=("sessions", "totalUsers", "engagementRate",
                        "averageSessionDuration"),
               date_from=None, date_to=None) -> DataFrame:
    """A generic report; by default visits by day, device and country."""
    return reports.run_report(web_events(spark, data_dir), list(dimensions),
                              list(metrics), date_from, date_to)


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitors and exact events per site and day."""
    return reports.approx_daily_users(web_events(spark, data_dir))


def frequent_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of pages that many visits view one after another."""
    return page_flow.frequent_page_paths(web_events(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages by how strongly visitors' moves lead to them."""
    return page_flow.page_importance(web_events(spark, data_dir))


def late_data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complete a date's events and visitors are after each further day."""
    return data_quality.late_data_profile(web_events(spark, data_dir))


# Reference SQL (DuckDB, input tables registered as views by name) for the
# events report: each event_id once, dated by the UTC date of ts.
EVENTS_REPORT_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM web_events)
SELECT property_id, CAST(timezone('UTC', ts) AS DATE) AS report_date,
       event_name, CAST(COUNT(*) AS BIGINT) AS event_count,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS total_users
FROM e GROUP BY ALL
"""
