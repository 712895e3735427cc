"""Dashboard views over the daily summary: deltas, readouts, series, table.

Each site is its own dashboard, so every window is partitioned by
``property_id``; a partition holds one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteledger.functions import (change_label, change_pct, change_trend,
                                  count_text, date_label, percent_text,
                                  source_text)

# KPI name in output columns -> summary column.
KPIS = {"sessions": "sessions", "users": "total_users",
        "engagement": "engagement_rate", "conversions": "conversions"}


def with_changes(summary: DataFrame) -> DataFrame:
    """Summary rows with ``prev_date`` and, per KPI, change, trend and label
    against the previous row of the same site (even across a date gap)."""
    by_date = Window.partitionBy("property_id").orderBy("report_date")
    out = summary.withColumn("prev_date", F.lag("report_date").over(by_date))
    for name, col in KPIS.items():
        out = out.withColumn(f"_prev_{name}", F.lag(col).over(by_date))
    for name, col in KPIS.items():
        change = change_pct(F.col(col), F.col(f"_prev_{name}"))
        out = (out.withColumn(f"{name}_change", change)
               .withColumn(f"{name}_trend", change_trend(f"{name}_change"))
               .withColumn(f"{name}_label", change_label(f"{name}_change")))
    return out


def kpi_deltas(summary: DataFrame) -> DataFrame:
    """Day-over-day change of the four KPIs for every summary row."""
    cols = ["property_id", "report_date", "prev_date"]
    for name in KPIS:
        cols += [f"{name}_change", f"{name}_trend", f"{name}_label"]
    return with_changes(summary).select(*cols)


READOUT_COLUMNS = [
    "property_id", "report_date", "prev_date", "sessions_text", "users_text",
    "engagement_text", "conversions_text", "sessions_delta", "users_delta",
    "engagement_delta", "conversions_delta", "sessions_trend", "users_trend",
    "engagement_trend", "conversions_trend"]


def latest_kpis(summary: DataFrame) -> DataFrame:
    """Each site's latest day: four KPIs as text with their change labels."""
    newest = Window.partitionBy("property_id").orderBy(F.desc("report_date"))
    rows = (with_changes(summary)
            .withColumn("_pos", F.row_number().over(newest))
            .where(F.col("_pos") == 1))
    return rows.select(
        "property_id", "report_date", "prev_date",
        count_text("sessions").alias("sessions_text"),
        count_text("total_users").alias("users_text"),
        percent_text("engagement_rate").alias("engagement_text"),
        count_text("conversions").alias("conversions_text"),
        *[F.col(f"{n}_label").alias(f"{n}_delta") for n in KPIS],
        *[F.col(f"{n}_trend") for n in KPIS])


def _position(ascending: bool):
    order = F.col("report_date") if ascending else F.desc("report_date")
    return F.row_number().over(
        Window.partitionBy("property_id").orderBy(order)).cast("int")


def sessions_series(summary: DataFrame, month_names=None) -> DataFrame:
    """Daily sessions per site, oldest day first."""
    return (summary.select(
        "property_id", _position(True).alias("position"), "report_date",
        date_label("report_date", month_names).alias("date_label"),
        "sessions")
        .orderBy("property_id", "position"))


def users_series(summary: DataFrame, month_names=None) -> DataFrame:
    """Daily new users and total users per site, oldest day first."""
    return (summary.select(
        "property_id", _position(True).alias("position"), "report_date",
        date_label("report_date", month_names).alias("date_label"),
        "new_users", "total_users")
        .orderBy("property_id", "position"))


def daily_detail(summary: DataFrame, month_names=None) -> DataFrame:
    """The daily table per site, newest day first, values as display text."""
    return (summary.select(
        "property_id", _position(False).alias("position"), "report_date",
        date_label("report_date", month_names).alias("date_label"),
        source_text("top_source").alias("source_text"),
        count_text("sessions").alias("sessions_text"),
        count_text("total_users").alias("users_text"),
        percent_text("engagement_rate").alias("engagement_text"),
        count_text("conversions").alias("conversions_text"))
        .orderBy("property_id", "position"))


def no_data_sites(summary: DataFrame, properties: DataFrame) -> DataFrame:
    """Sites without any summary row: their dashboard shows no data."""
    return (properties.select("property_id")
            .join(summary.select("property_id"), "property_id", "left_anti")
            .select("property_id"))


def dashboard_views(summary: DataFrame, properties: DataFrame
                    ) -> dict[str, DataFrame]:
    """Everything one dashboard load shows, from the same summary rows."""
    return {"readouts": latest_kpis(summary),
            "sessions_series": sessions_series(summary),
            "users_series": users_series(summary),
            "daily_detail": daily_detail(summary),
            "no_data": no_data_sites(summary, properties)}
