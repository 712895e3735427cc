"""Checks of the data itself: days that break a site's pattern, and late data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteledger.functions import utc_date
from siteledger.sources.events import distinct_events

KPIS = ["sessions", "total_users", "engagement_rate", "conversions"]
#: Earlier rows of the same weekday that a judgement needs.
BASELINE_ROWS = 4
#: Spreads from the expected value at which a day becomes unusual.
UNUSUAL_SPREADS = 5
#: Exact numbers, so that no rounding decides at the bound.
EXACT = "decimal(30,6)"


def lower_median(values: Column) -> Column:
    """The middle value of an array, or the lower of the middle two."""
    middle = F.floor((F.size(values) + 1) / 2).cast("int")
    return F.element_at(F.array_sort(values), middle)


def unusual_days(summary: DataFrame) -> DataFrame:
    """Days whose KPIs lie far from the site's earlier days of the same weekday.

    The expected value and the spread around it are medians, which a few outages
    and peaks of the past cannot move.  Rates are rounded to six places.
    """
    kpis = F.array(*[F.struct(
        F.lit(kpi).alias("kpi"), F.round(F.col(kpi).cast("double"), 6)
        .cast(EXACT).alias("_value")) for kpi in KPIS])
    earlier = (Window.partitionBy("property_id", "kpi", F.dayofweek("report_date"))
               .orderBy("report_date").rowsBetween(Window.unboundedPreceding, -1))
    distances = F.transform("_baseline", lambda x: F.abs(x - F.col("_expected")))
    distance = F.abs(F.col("_value") - F.col("_expected"))
    return (summary.select("property_id", "report_date", F.inline(kpis))
            .withColumn("_baseline", F.collect_list("_value").over(earlier))
            .where(F.size("_baseline") >= BASELINE_ROWS)
            .withColumn("_expected", lower_median(F.col("_baseline")))
            .withColumn("_spread", lower_median(distances))
            .select("property_id", "report_date", "kpi",
                    *[F.col(f"_{c}").cast("double").alias(c)
                      for c in ("value", "expected", "spread")],
                    (distance > F.col("_spread") * UNUSUAL_SPREADS)
                    .alias("is_unusual")))


def late_data_profile(events: DataFrame) -> DataFrame:
    """Share of a site's events and daily visitors known after each further day.

    A visitor of a date is known with the first of their events of that date.
    Sites without known visitors have a NULL ``visitors_share``.
    """
    own = utc_date("ts")
    after = F.greatest(F.datediff(utc_date("received_at"), own), F.lit(0))
    known = distinct_events(events, ["property_id", "user_id", "ts",
                                     "received_at"]).select(
        "property_id", "user_id", own.alias("_date"), after.alias("days_after"))
    key = ["property_id", "days_after"]
    arrived = known.groupBy(*key).agg(F.count("*").alias("_events"))
    visitors = (known.where(F.col("user_id").isNotNull())
                .groupBy("property_id", "user_id", "_date")
                .agg(F.min("days_after").alias("days_after"))
                .groupBy(*key).agg(F.count("*").alias("_visitors")))
    grid = arrived.groupBy("property_id").agg(F.max("days_after").alias("_last")) \
        .select("property_id", F.explode(F.sequence(F.lit(0), "_last"))
                .alias("days_after"))
    site = Window.partitionBy("property_id")
    so_far = site.orderBy("days_after")

    def share(column: str) -> Column:
        return (F.coalesce(F.sum(column).over(so_far), F.lit(0))
                / F.sum(column).over(site))

    return (grid.join(arrived, key, "left").join(visitors, key, "left")
            .select(*key, share("_events").alias("events_share"),
                    share("_visitors").alias("visitors_share")))
