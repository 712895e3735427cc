"""Jobs over the stored daily report tables: scans, totals and the summary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from siteledger.operators import merge, summary
from siteledger.operators.upsert import upsert_summary as write_summary
from siteledger.plans.responses import store
from siteledger.schemas import PROPERTIES, SUMMARY, STORES
from siteledger.session import workspace_dir
from siteledger.sources import tables
from siteledger.sources.tables import input_path, read_table


def scan_table(spark: SparkSession, data_dir: str, date_from="2026-02-05",
               date_to="2026-02-09", report: str = "traffic") -> DataFrame:
    """A stored table's rows in an inclusive date range (None: unbounded)."""
    return tables.scan_table(store(spark, data_dir, report), date_from,
                             date_to)


def rolling_window(spark: SparkSession, data_dir: str, as_of="2026-02-14",
                   lookback: int = 3) -> DataFrame:
    """Stored traffic rows of the run date and the ``lookback`` days before."""
    return tables.rolling_window(store(spark, data_dir, "traffic"), as_of,
                                 lookback)


def daily_traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and day: summed traffic and the plain mean engagement."""
    return summary.daily_traffic_totals(store(spark, data_dir, "traffic"))


def daily_conversion_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and day: summed conversions and revenue."""
    return summary.daily_conversion_totals(
        store(spark, data_dir, "conversions"))


def sessions_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, day and exact source text: summed sessions."""
    return summary.sessions_by_source(store(spark, data_dir, "traffic"))


def top_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and day: the source with the most sessions."""
    return summary.top_source(store(spark, data_dir, "traffic"))


def join_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily traffic totals with conversions (0 when none) and their rate."""
    return summary.join_conversions(store(spark, data_dir, "traffic"),
                                    store(spark, data_dir, "conversions"))


def join_top_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily traffic totals with the day's top source."""
    return summary.join_top_source(store(spark, data_dir, "traffic"))


def daily_summary(spark: SparkSession, data_dir: str, date_from=None,
                  date_to=None, run_ts=None) -> DataFrame:
    """The one-row-per-site-and-day summary over the stored tables."""
    return summary.daily_summary(store(spark, data_dir, "traffic"),
                                 store(spark, data_dir, "conversions"),
                                 date_from, date_to, run_ts)


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and days per stored table and site, zeros included."""
    props = read_table(spark, input_path(data_dir, "properties"), PROPERTIES)
    stores = {STORES[r][0]: store(spark, data_dir, r) for r in STORES}
    return merge.load_counts(props, stores)


def refresh_summary(spark: SparkSession, data_dir: str,
                    date_from="2026-02-10", date_to="2026-02-20",
                    summary_path: str | None = None, run_ts=None
                    ) -> DataFrame:
    """Recompute and upsert the summary for an inclusive date range.

    The summary table at ``summary_path`` (a fresh working folder by
    default) receives the rows; summary rows of other dates are untouched.
    Returns the rows upserted, read back from the table.
    """
    path = summary_path or f"{workspace_dir(spark, 'refresh_summary')}/summary"
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    rows = daily_summary(spark, data_dir, date_from, date_to, run_ts)
    write_summary(spark, path, rows)
    return tables.scan_table(read_table(spark, path, SUMMARY), date_from,
                             date_to)


def upsert_summary(spark: SparkSession, data_dir: str,
                   batches=(("2026-02-01", "2026-02-15"),
                            ("2026-02-10", "2026-02-28"))) -> DataFrame:
    """Upsert the summary of several date ranges in turn into a new table.

    Each batch carries its own run time, so overlapping dates show the time
    of the batch that wrote them last.  Returns the final table.
    """
    path = f"{workspace_dir(spark, 'upsert_summary')}/summary"
    base = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    for i, (lo, hi) in enumerate(batches):
        run_ts = base + dt.timedelta(seconds=i)
        write_summary(spark, path,
                      daily_summary(spark, data_dir, lo, hi, run_ts))
    return read_table(spark, path, SUMMARY)


# Reference SQL (DuckDB, input tables registered as views by name) stating
# what the stored-table queries above return; the tests compare with it.
DAILY_TRAFFIC_TOTALS_SQL = """
SELECT property_id, report_date,
       CAST(SUM(sessions) AS BIGINT) AS sessions,
       CAST(SUM(total_users) AS BIGINT) AS total_users,
       CAST(SUM(new_users) AS BIGINT) AS new_users,
       AVG(engagement_rate) AS engagement_rate,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM traffic_store GROUP BY property_id, report_date
"""

DAILY_CONVERSION_TOTALS_SQL = """
SELECT property_id, report_date,
       CAST(SUM(conversions) AS BIGINT) AS conversions,
       CAST(SUM(total_revenue) AS DOUBLE) AS total_revenue
FROM conversion_store GROUP BY property_id, report_date
"""

SESSIONS_BY_SOURCE_SQL = """
SELECT property_id, report_date, source,
       CAST(SUM(sessions) AS BIGINT) AS sessions
FROM traffic_store GROUP BY property_id, report_date, source
"""

TOP_SOURCE_SQL = """
SELECT property_id, report_date, source AS top_source, sessions
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY property_id, report_date
                               ORDER BY sessions DESC,
                                        source COLLATE "binary" ASC NULLS LAST) AS rk
  FROM (""" + SESSIONS_BY_SOURCE_SQL + """) s
) ranked WHERE rk = 1
"""

JOIN_CONVERSIONS_SQL = """
SELECT t.property_id, t.report_date, t.sessions,
       CAST(COALESCE(c.conversions, 0) AS BIGINT) AS conversions,
       CASE WHEN t.sessions > 0
            THEN CAST(COALESCE(c.conversions, 0) AS DOUBLE) / t.sessions
            ELSE 0.0 END AS conversion_rate
FROM (""" + DAILY_TRAFFIC_TOTALS_SQL + """) t
LEFT JOIN (""" + DAILY_CONVERSION_TOTALS_SQL + """) c
  ON t.property_id = c.property_id AND t.report_date = c.report_date
"""

JOIN_TOP_SOURCE_SQL = """
SELECT t.property_id, t.report_date, t.sessions, t.total_users, t.new_users,
       t.engagement_rate, s.top_source
FROM (""" + DAILY_TRAFFIC_TOTALS_SQL + """) t
LEFT JOIN (""" + TOP_SOURCE_SQL + """) s
  ON t.property_id = s.property_id AND t.report_date = s.report_date
"""
