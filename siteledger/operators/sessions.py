"""Visits (sessions) built from the raw event log.

A visitor's events, ordered by ``ts`` then ``event_id``, start a new session
after a gap of more than 30 minutes.  One window over each visitor's events
would put every event of a very active visitor (a monitoring robot can send a
third of all traffic) into a single task.  Events are therefore first summed
up in buckets of time as wide as the gap:

1. two events in one bucket are never further apart than the gap, so they
   always share a session; an aggregation that combines map-side reduces the
   events of each ``(property_id, user_id, bucket)`` to one row;
2. the gap rule is applied between the buckets of a visitor, of which there
   are under 18,000 a year however many events they hold;
3. sessions are sums over buckets.  Only jobs that need single events
   (attribution, conversions) join them back, on the bucket key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteledger.functions import utc_date
from siteledger.sources.events import distinct_events

SESSION_GAP_MINUTES = 30
ENGAGED_SECONDS = 10
ENGAGED_PAGE_VIEWS = 2
DIMENSIONS = ["source", "medium", "campaign", "device_category", "country"]
VISITOR = ["property_id", "user_id"]
BUCKET = [*VISITOR, "_bucket"]

SESSION_COLUMNS = ["property_id", "user_id", "session_start", "session_end",
                   "report_date", *DIMENSIONS, "events", "duration_us",
                   "page_views", "is_engaged", "is_first_session"]
ATTRIBUTION_COLUMNS = ["event_id", "property_id", "user_id", "ts",
                       "event_name", "session_start", "session_source",
                       "session_medium", "session_campaign",
                       "session_device_category", "session_country"]


def _bucket(gap_minutes: int) -> Column:
    return F.floor(F.unix_micros("ts") / F.lit(gap_minutes * 60_000_000))


def _gathered(events: DataFrame, columns: list[str],
              gap_minutes: int) -> DataFrame:
    """Distinct events of known visitors, those of a time bucket in one task.

    Copies of an event share its visitor and ``ts``, so dealing the events out by
    bucket once brings copies together as well, and neither the removal of copies
    nor a grouping or join by bucket has to move the events again.
    """
    known = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return distinct_events(
        known.withColumn("_bucket", _bucket(gap_minutes)).repartition(*BUCKET),
        [*columns, "_bucket"])


def active_buckets(events: DataFrame,
                   gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """First and last event time of known visitors by time bucket.

    Copies of an event do not change these, so events are summed up before any
    of them is moved.  This is all that it takes to tell visits apart.
    """
    return (events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
            .groupBy(*VISITOR, _bucket(gap_minutes).alias("_bucket"))
            .agg(F.struct(F.min("ts").alias("ts")).alias("_first"),
                 F.max("ts").alias("_last_ts")))


def summed_buckets(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES,
                   revenue: bool = False, landing: bool = True,
                   dimensions: list[str] | None = None) -> DataFrame:
    """Distinct events of known visitors, summed up by time bucket.

    Summaries of different events of a bucket add up.  Who needs no landing page,
    or some of the traffic dimensions only, spares moving the others.
    """
    dimensions = DIMENSIONS if dimensions is None else dimensions
    known = _gathered(
        events, [*VISITOR, "ts", *dimensions, "is_page_view",
                 *["page_path"] * landing, "conversion_credit",
                 *["revenue"] * revenue], gap_minutes)
    return (known.groupBy(*BUCKET).agg(
        F.min(F.struct("ts", "event_id", *dimensions)).alias("_first"),
        F.max("ts").alias("_last_ts"),
        F.count(F.lit(1)).alias("_events"),
        F.count_if(F.col("is_page_view")).alias("_page_views"),
        F.sum("conversion_credit").alias("_credit"),
        F.count_if(F.col("conversion_credit") > 0).alias("_conversions"),
        *[F.min(F.when(F.col("is_page_view"),
                       F.struct("ts", "event_id", "page_path")))
          .alias("_landing") for _ in range(landing)],
        *[F.sum("revenue").alias("_revenue")] * revenue))


def visit_buckets(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES,
                  landing: bool = True) -> DataFrame:
    """One row per visitor and time bucket with events, and its session.

    ``session_start`` and ``session_<dimension>`` come from the session's
    first event, NULLs and text kept exactly; ``is_first_session`` marks the
    visitor's first session on the site within the given log.  The other
    columns sum up the bucket.  Events with a NULL ``user_id`` or ``ts`` are
    left out.
    """
    return buckets_with_sessions(
        summed_buckets(events, gap_minutes, landing=landing), gap_minutes)


def buckets_with_sessions(buckets: DataFrame,
                          gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Attach to each of a visitor's buckets the session it belongs to."""
    known = buckets.schema["_first"].dataType.names
    in_order = Window.partitionBy(*VISITOR).orderBy("_bucket")
    previous = F.lag("_last_ts").over(in_order)
    idle = F.unix_micros("_first.ts") - F.unix_micros(previous)
    opens = previous.isNull() | (idle > gap_minutes * 60_000_000)
    return (buckets.withColumn("_opens", opens)
            .withColumn("_session", F.last(
                F.when(F.col("_opens"), F.col("_first")), ignorenulls=True)
                .over(in_order))
            .withColumn("is_first_session",
                        F.count_if(F.col("_opens")).over(in_order) == 1)
            .select(*BUCKET, F.col("_session.ts").alias("session_start"),
                    *[F.col(f"_session.{d}").alias(f"session_{d}")
                      for d in DIMENSIONS if d in known],
                    "is_first_session",
                    *[c for c in buckets.columns if c not in BUCKET
                      and c != "_first"]))


def attribute_sessions(events: DataFrame, buckets: DataFrame,
                       columns: list[str],
                       gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Distinct events of known visitors with their session attached.

    ``buckets`` is ``visit_buckets`` of the whole log with the same gap;
    ``events`` may be a selection of it.  Returns ``event_id``, ``columns``
    (which include the visitor and ``ts``), ``session_start`` and those
    ``session_<dimension>`` that the buckets have.
    """
    sessions = buckets.select(*BUCKET, "session_start",
                              *[f"session_{d}" for d in DIMENSIONS
                                if f"session_{d}" in buckets.columns])
    return (_gathered(events, columns, gap_minutes)
            .join(sessions, BUCKET).drop("_bucket"))


def session_attribution(events: DataFrame,
                        gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """One row per distinct event of a known visitor with its session's
    start and traffic dimensions."""
    return attribute_sessions(
        events, visit_buckets(events, gap_minutes),
        [*VISITOR, "ts", "event_name"], gap_minutes) \
        .select(*ATTRIBUTION_COLUMNS)


def sessions_from_buckets(buckets: DataFrame) -> DataFrame:
    """Sum buckets up to one row per session.

    ``landing_page`` is the path of the session's first page view (by ``ts``
    then ``event_id``), NULL when the session has none, and left out when the
    buckets were summed up without landing pages; ``is_converted`` says
    whether an event of the session has a positive conversion credit.  Queries
    that do not select them pay nothing: the optimizer drops unused aggregates.
    """
    landing = "_landing" in buckets.columns
    agg = buckets.groupBy(*VISITOR, "session_start",
                          *[f"session_{d}" for d in DIMENSIONS],
                          "is_first_session").agg(
        F.max("_last_ts").alias("session_end"),
        F.sum("_events").alias("events"),
        F.sum("_page_views").alias("page_views"),
        F.sum("_credit").alias("_credit"),
        F.sum("_conversions").alias("_conversions"),
        *[F.min("_landing").alias("_landing")] * landing)
    duration = F.unix_micros("session_end") - F.unix_micros("session_start")
    engaged = ((duration > ENGAGED_SECONDS * 1_000_000)
               | (F.col("page_views") >= ENGAGED_PAGE_VIEWS)
               | (F.coalesce(F.col("_credit"), F.lit(0)) > 0))
    return agg.select(
        "property_id", "user_id", "session_start", "session_end",
        utc_date("session_start").alias("report_date"),
        *[F.col(f"session_{d}").alias(d) for d in DIMENSIONS],
        "events", duration.alias("duration_us"), "page_views",
        engaged.alias("is_engaged"), "is_first_session",
        (F.col("_conversions") > 0).alias("is_converted"),
        *[F.col("_landing.page_path").alias("landing_page")] * landing)


def sessionize(events: DataFrame,
               gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """One row per session of the log (see module notes)."""
    return sessions_from_buckets(visit_buckets(events, gap_minutes))


def user_first_seen(events: DataFrame) -> DataFrame:
    """First-seen time per site and known visitor over the given log.

    Redeliveries count once; ``received_at`` plays no part, so a late first
    event still sets ``first_seen``.  Both aggregates combine map-side, so a
    very active visitor does not overload a task.
    """
    return (events.where(F.col("user_id").isNotNull())
            .groupBy("property_id", "user_id")
            .agg(F.min("ts").alias("first_seen"),
                 F.count_distinct("event_id").alias("events"))
            .select("property_id", "user_id", "first_seen",
                    utc_date("first_seen").alias("first_date"),
                    F.col("events").cast("long").alias("events")))
