"""Who visits a site, comes back and buys: audience measures of the event log."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteledger.functions import utc_date

VISITOR = ["property_id", "user_id"]
ACTIVE_DAYS = (1, 7, 28)
FUNNEL = {"view_item": "viewed", "add_to_cart": "added_to_cart",
          "begin_checkout": "began_checkout", "purchase": "purchased"}


def active_users(events: DataFrame,
                 days: tuple[int, ...] = ACTIVE_DAYS) -> DataFrame:
    """Exact active visitors per site and date over the last 1, 7 and 28 days.

    A visitor active on some date counts in a window of n days from that date
    until n days later, or until their next active date, which counts them
    anew.  So each active date adds one and takes away one later, and the
    running sum of these changes is the number of distinct visitors, without
    repeating a visitor for every date of a window.  Dates without events
    between a site's first and last are included.
    """
    daily = events.select("property_id", "user_id",
                          utc_date("ts").alias("report_date")).distinct()
    after = F.lead("report_date").over(
        Window.partitionBy(*VISITOR).orderBy("report_date"))
    known = (daily.where(F.col("user_id").isNotNull())
             .withColumn("_next", after))

    def change(date: Column, n: int, by: int) -> Column:
        return F.struct(date.alias("report_date"),
                        *[F.lit(by if m == n else 0).alias(f"_{m}")
                          for m in days])

    steps = []
    for n in days:
        ends = F.least(F.date_add("report_date", n), "_next")
        steps += [change(F.col("report_date"), n, 1), change(ends, n, -1)]
    changes = (known.select("property_id", F.inline(F.array(*steps)))
               .groupBy("property_id", "report_date")
               .agg(*[F.sum(f"_{n}").alias(f"_{n}") for n in days]))
    calendar = (daily.groupBy("property_id")
                .agg(F.min("report_date").alias("_from"),
                     F.max("report_date").alias("_to"))
                .select("property_id", F.explode(F.sequence("_from", "_to"))
                        .alias("report_date")))
    so_far = Window.partitionBy("property_id").orderBy("report_date")
    return (calendar.join(changes, ["property_id", "report_date"], "left")
            .select("property_id", "report_date",
                    *[F.coalesce(F.sum(f"_{n}").over(so_far), F.lit(0))
                      .alias(f"users_{n}d") for n in days]))


def _week(date: str) -> Column:
    return F.trunc(date, "week")


def user_retention(sessions: DataFrame, last_date: dt.date) -> DataFrame:
    """Share of the new visitors of each week who start a visit in later weeks.

    Weeks begin on Monday.  There is a row for each following week up to that
    of ``last_date``, also where nobody returns.
    """
    weeks = sessions.select(*VISITOR, _week("report_date").alias("_week")) \
        .distinct()
    cohort = F.min("_week").over(Window.partitionBy(*VISITOR))
    counts = (weeks.withColumn("cohort_week", cohort)
              .groupBy("property_id", "cohort_week",
                       (F.datediff("_week", "cohort_week") / 7).cast("int")
                       .alias("week_number"))
              .agg(F.count(F.lit(1)).alias("_visitors")))
    last = F.trunc(F.lit(last_date), "week")
    following = (F.datediff(last, "cohort_week") / 7).cast("int")
    grid = (counts.where((F.col("week_number") == 0) & (following > 0))
            .select("property_id", "cohort_week",
                    F.col("_visitors").alias("new_visitors"),
                    F.explode(F.sequence(F.lit(1), following))
                    .alias("week_number")))
    returning = F.coalesce("_visitors", F.lit(0))
    return (grid.join(counts, ["property_id", "cohort_week", "week_number"],
                      "left")
            .select("property_id", "cohort_week", "week_number",
                    "new_visitors", returning.alias("returning_visitors"),
                    (returning / F.col("new_visitors")).alias("return_rate")))


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Visitors who go from viewing an item to cart, checkout and purchase.

    A visitor takes each step with their first such event after the step
    before (by ``ts``, then ``event_id``), on whatever date; all are counted on
    the date of their first item view.  That first event is looked for among
    the first events of later dates and among all events of the same date, so
    no join brings a very active visitor's whole history together.  Copies of
    an event cannot change which is first.
    """
    at = F.struct("ts", "event_id")
    known = events.where(F.col("user_id").isNotNull()).select(
        *VISITOR, "event_name", at.alias("_at"), utc_date("ts").alias("_date"))
    first, *rest = FUNNEL
    reached = [known.where(F.col("event_name") == first).groupBy(*VISITOR)
               .agg(F.min("_at").alias("_from"))
               .withColumn("entry_date", utc_date("_from.ts"))]
    for step in rest:
        taken = known.where(F.col("event_name") == step)
        before = reached[-1].withColumn("_date", utc_date("_from.ts"))
        same_date = (taken.join(before, [*VISITOR, "_date"])
                     .where(F.col("_at") > F.col("_from")))
        firsts = taken.groupBy(*VISITOR, "_date").agg(F.min("_at").alias("_at"))
        later = (firsts.join(before.withColumnRenamed("_date", "_since"),
                             VISITOR)
                 .where(F.col("_date") > F.col("_since")))
        columns = [*VISITOR, "entry_date", "_at"]
        reached.append(same_date.select(*columns)
                       .union(later.select(*columns))
                       .groupBy(*VISITOR, "entry_date")
                       .agg(F.min("_at").alias("_from")))
    visitors = reduce(DataFrame.union, [
        rows.select("property_id", "entry_date", F.lit(name).alias("_step"))
        for name, rows in zip(FUNNEL.values(), reached)])
    return (visitors.groupBy("property_id", "entry_date")
            .agg(*[F.count_if(F.col("_step") == name).alias(name)
                   for name in FUNNEL.values()])
            .withColumn("completion_rate",
                        F.col("purchased") / F.col("viewed")))


def reconcile_traffic(stored: DataFrame, sessions: DataFrame,
                      properties: DataFrame) -> DataFrame:
    """Stored traffic beside the event log's sessions, per site and day.

    The log's days are cut in each site's ``time_zone``, as the stored ones
    are, or in UTC where no known zone is named.  A side without the day is
    NULL.  ``sessions_gap`` is negative where the log has fewer sessions.
    """
    key = ["property_id", "report_date"]
    days = stored.groupBy(*key).agg(
        F.sum("sessions").alias("stored_sessions"),
        F.sum("new_users").alias("stored_new_users"),
        F.sum("screen_page_views").alias("stored_page_views"))
    # Midnight falls on a quarter of an hour in every zone, so sessions are
    # summed up by those before the join with the list of sites.
    quarter = F.timestamp_seconds(
        F.floor(F.unix_seconds("session_start") / 900) * 900)
    quarters = sessions.groupBy("property_id", quarter.alias("_start")).agg(
        F.count(F.lit(1)).alias("_sessions"),
        F.count_if(F.col("is_first_session")).alias("_new"),
        F.sum("page_views").alias("_views"))
    known = stored.sparkSession.sparkContext._jvm.java.time.ZoneId \
        .getAvailableZoneIds()
    zone = F.when(F.col("time_zone").isin(list(known)), F.col("time_zone")) \
        .otherwise(F.lit("UTC"))
    local_date = utc_date(F.from_utc_timestamp("_start", zone))
    log = (quarters.join(properties.select("property_id", "time_zone"),
                         "property_id", "left")
           .groupBy("property_id", local_date.alias("report_date"))
           .agg(F.sum("_sessions").alias("log_sessions"),
                F.sum("_new").alias("log_new_users"),
                F.sum("_views").alias("log_page_views")))
    gap = ((F.col("log_sessions") - F.col("stored_sessions"))
           / F.nullif(F.col("stored_sessions"), F.lit(0)))
    return days.join(log, key, "full").select(
        *key, "stored_sessions", "log_sessions", "stored_new_users",
        "log_new_users", "stored_page_views", "log_page_views",
        gap.alias("sessions_gap"))
