"""Dashboard jobs: KPI changes, readouts, chart series, the daily table and
the published feed, all derived from the daily summary of the stores."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from siteledger.operators import data_quality, kpis, summary
from siteledger.plans.responses import upsert_conversions, upsert_traffic
from siteledger.plans.stores import daily_summary
from siteledger.schemas import PROPERTIES
from siteledger.session import workspace_dir
from siteledger.sources.feed import export_feed as write_feed
from siteledger.sources.feed import read_feed
from siteledger.sources.tables import input_path, read_table


def kpi_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change, trend and label of four KPIs per summary row."""
    return kpis.kpi_deltas(daily_summary(spark, data_dir))


def latest_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's latest day as display text with change labels."""
    return kpis.latest_kpis(daily_summary(spark, data_dir))


def sessions_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sessions per site, oldest day first."""
    return kpis.sessions_series(daily_summary(spark, data_dir))


def users_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily new and total users per site, oldest day first."""
    return kpis.users_series(daily_summary(spark, data_dir))


def daily_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily table per site, newest day first, as display text."""
    return kpis.daily_detail(daily_summary(spark, data_dir))


def export_feed(spark: SparkSession, data_dir: str,
                path: str | None = None) -> DataFrame:
    """Publish the summary as JSON rows and return the feed read back."""
    target = path or f"{workspace_dir(spark, 'export_feed')}/feed"
    write_feed(daily_summary(spark, data_dir), target)
    return read_feed(spark, target)


def dashboard_load(spark: SparkSession, data_dir: str,
                   out_dir: str | None = None) -> DataFrame:
    """The whole dashboard load from one read of the feed.

    The feed is published, read once and kept for the load; from it the
    readouts, both chart series and the daily table are written under
    ``out_dir`` (a fresh working folder by default), together with the
    sites that have no summary row and so show the no-data state.  Returns
    the readouts.
    """
    root = out_dir or workspace_dir(spark, "dashboard_load")
    write_feed(daily_summary(spark, data_dir), f"{root}/feed")
    feed = (read_feed(spark, f"{root}/feed").orderBy("property_id",
                                                     "report_date")
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        props = read_table(spark, input_path(data_dir, "properties"),
                           PROPERTIES)
        views = kpis.dashboard_views(feed, props)
        for name, view in views.items():
            view.write.mode("overwrite").parquet(f"{root}/{name}")
    finally:
        feed.unpersist()
    return spark.read.parquet(f"{root}/readouts").select(
        *kpis.READOUT_COLUMNS)


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days that break their site's weekly pattern, with all responses applied."""
    return data_quality.unusual_days(summary.daily_summary(
        upsert_traffic(spark, data_dir), upsert_conversions(spark, data_dir)))
