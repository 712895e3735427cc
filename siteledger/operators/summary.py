"""The one-row-per-day summary and its building blocks, from stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteledger.functions import ratio_or_zero
from siteledger.sources.tables import scan_table

DAY = ["property_id", "report_date"]


def _run_time(run_ts) -> Column:
    if run_ts is None:
        return F.current_timestamp()
    if isinstance(run_ts, Column):
        return run_ts
    return F.lit(run_ts).cast("timestamp")


def daily_traffic_totals(traffic: DataFrame) -> DataFrame:
    """Per site and day: summed sessions, users and new users, the plain
    (unweighted) mean of the rows' engagement rates, and the row count."""
    return traffic.groupBy(*DAY).agg(
        F.sum("sessions").cast("long").alias("sessions"),
        F.sum("total_users").cast("long").alias("total_users"),
        F.sum("new_users").cast("long").alias("new_users"),
        F.avg("engagement_rate").alias("engagement_rate"),
        F.count(F.lit(1)).cast("long").alias("rows"))


def daily_conversion_totals(conversions: DataFrame) -> DataFrame:
    """Summed conversions (negatives included) and revenue per site and day."""
    return conversions.groupBy(*DAY).agg(
        F.sum("conversions").cast("long").alias("conversions"),
        F.sum("total_revenue").cast("double").alias("total_revenue"))


def sessions_by_source(traffic: DataFrame) -> DataFrame:
    """Summed sessions per site, day and source (text compared exactly)."""
    return traffic.groupBy(*DAY, "source").agg(
        F.sum("sessions").cast("long").alias("sessions"))


def _pick_top(by_source: DataFrame) -> DataFrame:
    """Keep each day's source with the most sessions; ties go to the lowest
    source in code-point order and NULL loses every tie."""
    rank = Window.partitionBy(*DAY).orderBy(
        F.desc("sessions"), F.asc_nulls_last("source"))
    return (by_source.withColumn("_rank", F.row_number().over(rank))
            .where(F.col("_rank") == 1).drop("_rank"))


def top_source(traffic: DataFrame) -> DataFrame:
    """The source with the most stored sessions per site and day."""
    return (_pick_top(sessions_by_source(traffic))
            .select(*DAY, F.col("source").alias("top_source"), "sessions"))


def join_conversions(traffic: DataFrame, conversions: DataFrame) -> DataFrame:
    """Traffic totals with the day's conversion total (0 when none) and the
    per-session conversion rate.  Conversions are totalled per day before
    the join, so a day's row never fans out."""
    totals = daily_traffic_totals(traffic)
    conv = daily_conversion_totals(conversions).select(*DAY, "conversions")
    joined = totals.join(conv, DAY, "left")
    conv_col = F.coalesce(F.col("conversions"), F.lit(0)).cast("long")
    return joined.select(
        *DAY, "sessions", conv_col.alias("conversions"),
        ratio_or_zero(conv_col, F.col("sessions")).alias("conversion_rate"))


def join_top_source(traffic: DataFrame) -> DataFrame:
    """Traffic totals with the day's top source attached, one row per day."""
    totals = daily_traffic_totals(traffic).drop("rows")
    return totals.join(top_source(traffic).drop("sessions"), DAY, "left")


def daily_summary(traffic: DataFrame, conversions: DataFrame,
                  date_from=None, date_to=None, run_ts=None) -> DataFrame:
    """One row per site and day with traffic: totals, conversions, rate and
    top source.

    The traffic table is scanned once: it is aggregated per day and source
    (sessions, users, new users, the sum and count of engagement rates), the
    top source is picked over that per-day partitioning, and the day totals
    are folded from the same rows.  Conversions are totalled per day before
    the left join, so days with conversions but no traffic get no row.
    """
    t = scan_table(traffic, date_from, date_to)
    c = scan_table(conversions, date_from, date_to)
    per_source = t.groupBy(*DAY, "source").agg(
        F.sum("sessions").cast("long").alias("sessions"),
        F.sum("total_users").cast("long").alias("_users"),
        F.sum("new_users").cast("long").alias("_new"),
        F.sum("engagement_rate").alias("_rate_sum"),
        F.count("engagement_rate").alias("_rate_n"))
    day = Window.partitionBy(*DAY)
    ranked = per_source.withColumn(
        "_rank", F.row_number().over(day.orderBy(
            F.desc("sessions"), F.asc_nulls_last("source"))))
    days = ranked.groupBy(*DAY).agg(
        F.sum("sessions").cast("long").alias("sessions"),
        F.sum("_users").cast("long").alias("total_users"),
        F.sum("_new").cast("long").alias("new_users"),
        (F.sum("_rate_sum") / F.sum("_rate_n")).alias("engagement_rate"),
        F.max(F.when(F.col("_rank") == 1, F.struct("source")))
        .alias("_top"))
    conv = daily_conversion_totals(c).select(*DAY, "conversions")
    joined = days.join(conv, DAY, "left")
    conv_col = F.coalesce(F.col("conversions"), F.lit(0)).cast("long")
    return joined.select(
        *DAY, "sessions", "total_users", "new_users", "engagement_rate",
        conv_col.alias("conversions"),
        ratio_or_zero(conv_col, F.col("sessions")).alias("conversion_rate"),
        F.col("_top.source").alias("top_source"),
        _run_time(run_ts).alias("updated_at"))
