"""Daily reports computed from the event log.

``run_report`` takes report dimensions and metrics by their API names and
computes them with one ``groupBy``.  Session metrics are computed at session
grain (over ``sessionize``), event metrics at event grain (over distinct
events, or over attributed events when a session dimension is asked for).
The four daily reports are presets of it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.functions import (ratio_or_zero, round2_half_even,
                                  truncate_toward_zero, utc_date)
from siteledger.operators.sessions import (attribute_sessions,
                                           sessions_from_buckets,
                                           visit_buckets)
from siteledger.sources.events import between_dates, distinct_events
from siteledger.sources.tables import scan_table

# API dimension name -> output column.
DIMENSIONS = {
    "date": "report_date",
    "sessionSource": "source",
    "sessionMedium": "medium",
    "sessionCampaignName": "campaign",
    "deviceCategory": "device_category",
    "country": "country",
    "eventName": "event_name",
    "pagePath": "page_path",
    "landingPage": "landing_page",
}
SESSION_DIMENSIONS = {"sessionSource", "sessionMedium", "sessionCampaignName",
                      "deviceCategory", "country"}
EVENT_ONLY_DIMENSIONS = {"eventName", "pagePath"}
# Dimensions that exist only once a visit is complete.
SESSION_ONLY_DIMENSIONS = {"landingPage"}

# Session-grain metrics: name -> (output column, partial aggregates, final).
_SESSION_PARTS = {
    "sessions": lambda: F.count(F.lit(1)),
    "users": lambda: F.count_distinct("user_id"),
    "new": lambda: F.count_if(F.col("is_first_session")),
    "engaged": lambda: F.count_if(F.col("is_engaged")),
    "duration": lambda: F.sum("duration_us"),
    "views": lambda: F.sum("page_views"),
}


def _n(name: str) -> Column:
    return F.col(f"_p_{name}")


SESSION_METRICS = {
    "sessions": ("sessions", ["sessions"],
                 lambda: _n("sessions").cast("long")),
    "totalUsers": ("total_users", ["users"],
                   lambda: _n("users").cast("long")),
    "newUsers": ("new_users", ["new"], lambda: _n("new").cast("long")),
    "engagedSessions": ("engaged_sessions", ["engaged"],
                        lambda: _n("engaged").cast("long")),
    "engagementRate": ("engagement_rate", ["engaged", "sessions"],
                       lambda: ratio_or_zero(_n("engaged"), _n("sessions"))),
    "averageSessionDuration": (
        "avg_session_duration", ["duration", "sessions"],
        lambda: ratio_or_zero(_n("duration").cast("double") / F.lit(1e6),
                              _n("sessions"))),
    "bounceRate": ("bounce_rate", ["engaged", "sessions"],
                   lambda: ratio_or_zero(_n("sessions") - _n("engaged"),
                                         _n("sessions"))),
    "screenPageViews": ("screen_page_views", ["views"],
                        lambda: F.coalesce(_n("views"), F.lit(0))
                        .cast("long")),
}

_EVENT_PARTS = {
    "events": lambda: F.count(F.lit(1)),
    "users": lambda: F.count_distinct("user_id"),
    "views": lambda: F.count_if(F.col("is_page_view")),
    "engagement_ms": lambda: F.sum(F.coalesce(F.col("engagement_ms"),
                                              F.lit(0))),
    "credit": lambda: F.sum("conversion_credit"),
    "revenue": lambda: F.sum(F.coalesce(F.col("revenue"),
                                        F.lit(0).cast("decimal(18,2)"))),
}

# The event column that a partial aggregate reads.
_EVENT_INPUT = {"views": "is_page_view", "engagement_ms": "engagement_ms",
                "credit": "conversion_credit", "revenue": "revenue"}

EVENT_METRICS = {
    "eventCount": ("event_count", ["events"],
                   lambda: _n("events").cast("long")),
    "totalUsers": ("total_users", ["users"],
                   lambda: _n("users").cast("long")),
    "screenPageViews": ("screen_page_views", ["views"],
                        lambda: _n("views").cast("long")),
    "userEngagementDuration": (
        "user_engagement_duration", ["engagement_ms"],
        lambda: _n("engagement_ms").cast("double") / F.lit(1000.0)),
    "conversions": ("conversions", ["credit"], lambda: _n("credit")),
    "totalRevenue": ("total_revenue", ["revenue"],
                     lambda: _n("revenue").cast("double")),
}


def _grain(metrics: list[str], dimensions: list[str]) -> str:
    session_only = set(SESSION_METRICS) - set(EVENT_METRICS)
    event_only = set(EVENT_METRICS) - set(SESSION_METRICS)
    wants_session = (any(m in session_only for m in metrics)
                     or any(d in SESSION_ONLY_DIMENSIONS for d in dimensions))
    wants_event = (any(m in event_only for m in metrics)
                   or any(d in EVENT_ONLY_DIMENSIONS for d in dimensions))
    if wants_session and wants_event:
        raise ValueError("session metrics and landingPage cannot be mixed "
                         "with event metrics, eventName or pagePath")
    unknown = [m for m in metrics
               if m not in SESSION_METRICS and m not in EVENT_METRICS]
    unknown += [d for d in dimensions if d not in DIMENSIONS]
    if unknown:
        raise ValueError(f"unknown report fields: {unknown}")
    return "session" if wants_session else "event"


def _event_rows(events: DataFrame, dimensions: list[str], parts: list[str],
                buckets: DataFrame | None) -> DataFrame:
    """Distinct events with report_date and the columns a report needs.

    Session dimensions are those of the event's session.  Otherwise events are dealt
    out once by visitor and date, those of unknown visitors by ``_deal`` as well, and
    copies meet there.
    """
    columns = {"property_id", "user_id", "ts", *(_EVENT_INPUT[p] for p in parts
                                                 if p in _EVENT_INPUT)}
    columns |= {DIMENSIONS[d] for d in dimensions if d in EVENT_ONLY_DIMENSIONS}
    if any(d in SESSION_DIMENSIONS for d in dimensions):
        rows = attribute_sessions(events, buckets, sorted(columns))
        rows = rows.withColumnsRenamed({f"session_{DIMENSIONS[d]}": DIMENSIONS[d]
                                        for d in SESSION_DIMENSIONS})
        return rows.withColumn("report_date", utc_date("ts"))
    dealt = ["property_id", "user_id", "report_date", "_deal"]
    deal = F.when(F.col("user_id").isNull(), F.col("event_id") % 1000)
    return distinct_events(
        events.withColumn("report_date", utc_date("ts")).withColumn("_deal", deal)
        .repartition(*dealt), sorted(columns - {"ts"} | set(dealt)))


def _summed(rows: DataFrame, keys: list[str],
            partials: dict[str, Callable[[], Column]]) -> DataFrame:
    """The partial aggregates ``_p_<name>`` of each group.

    Rows are first summed up for each visitor, whose rows mostly lie in one task
    already.  Visitors then need only be counted, and few rows move.
    """
    within = [c for c in ("report_date", "_deal") if c in rows.columns]
    by_visitor = rows.groupBy(*dict.fromkeys([*keys, "user_id", *within])).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[part().alias(f"_p_{name}") for name, part in partials.items()
          if name != "users"])
    once = set(within) <= {*keys, "_deal"}
    users = F.count("user_id") if once else F.count_distinct("user_id")
    kinds = {f.name: f.dataType for f in by_visitor.schema}
    return by_visitor.groupBy(*keys).agg(*[
        users.alias("_p_users") if name == "users" else
        F.sum(f"_p_{name}").cast(kinds[f"_p_{name}"]).alias(f"_p_{name}")
        for name in partials])


def run_report(events: DataFrame, dimensions: list[str], metrics: list[str],
               date_from=None, date_to=None, where: Column | None = None,
               buckets: DataFrame | None = None) -> DataFrame:
    """Named metrics by named dimensions, per site, over a date range.

    ``date`` is the session's start date for session metrics and the event's
    UTC date otherwise.  The range, when given, is inclusive.  Sessions are
    always built from the whole log, so a range edge never splits one; events
    are selected at the scan, before copies are removed.  ``where`` filters
    the sessions or the events that are counted.  ``buckets`` may hold
    ``visit_buckets(events)``, so that several reports share it.
    """
    grain = _grain(metrics, dimensions)
    catalogue, partials = ((SESSION_METRICS, _SESSION_PARTS)
                           if grain == "session"
                           else (EVENT_METRICS, _EVENT_PARTS))
    needed = list(dict.fromkeys(p for m in metrics for p in catalogue[m][1]))
    buckets = visit_buckets(events) if buckets is None else buckets
    if grain == "session":
        rows = scan_table(sessions_from_buckets(buckets), date_from, date_to)
        rows = rows if where is None else rows.where(where)
    else:
        counted = between_dates(events, date_from, date_to)
        counted = counted if where is None else counted.where(where)
        rows = _event_rows(counted, dimensions, needed, buckets)
    keys = ["property_id"] + [DIMENSIONS[d] for d in dimensions]
    agg = _summed(rows, keys, {p: partials[p] for p in needed})
    return agg.select(*keys, *[catalogue[m][2]().alias(catalogue[m][0])
                               for m in metrics])


TRAFFIC_DIMENSIONS = ["date", "sessionSource", "sessionMedium",
                      "sessionCampaignName", "deviceCategory", "country"]
TRAFFIC_METRIC_NAMES = ["sessions", "totalUsers", "newUsers",
                        "engagedSessions", "engagementRate",
                        "averageSessionDuration", "bounceRate",
                        "screenPageViews"]


def traffic_report(events: DataFrame, date_from=None, date_to=None,
                   buckets: DataFrame | None = None) -> DataFrame:
    """Eight session metrics by date and the five traffic dimensions."""
    return run_report(events, TRAFFIC_DIMENSIONS, TRAFFIC_METRIC_NAMES,
                      date_from, date_to, buckets=buckets)


def sessions_by_device(events: DataFrame, date_from=None, date_to=None,
                       buckets: DataFrame | None = None) -> DataFrame:
    """Sessions, engaged sessions and engagement rate by date and device."""
    return run_report(events, ["date", "deviceCategory"],
                      ["sessions", "engagedSessions", "engagementRate"],
                      date_from, date_to, buckets=buckets)


def landing_pages_report(events: DataFrame, date_from=None, date_to=None,
                         buckets: DataFrame | None = None) -> DataFrame:
    """Sessions, engaged sessions and bounce rate by date and landing page.

    The landing page is the path of a visit's first page view; visits
    without a page view fall under a NULL landing page.
    """
    return run_report(events, ["date", "landingPage"],
                      ["sessions", "engagedSessions", "bounceRate"],
                      date_from, date_to, buckets=buckets)


def events_report(events: DataFrame, date_from=None,
                  date_to=None) -> DataFrame:
    """Event count and distinct known visitors by date and event name."""
    return run_report(events, ["date", "eventName"],
                      ["eventCount", "totalUsers"], date_from, date_to)


def pages_report(events: DataFrame, date_from=None,
                 date_to=None) -> DataFrame:
    """Page views, visitors and engagement seconds per visitor by path.

    The average is rounded to two places, half to even on the exact binary
    value, and is 0 when the path has no known visitor.
    """
    raw = run_report(events, ["date", "pagePath"],
                     ["screenPageViews", "totalUsers",
                      "userEngagementDuration"], date_from, date_to)
    return raw.select(
        "property_id", "report_date", "page_path", "screen_page_views",
        "total_users",
        round2_half_even(ratio_or_zero(F.col("user_engagement_duration"),
                                       F.col("total_users")))
        .alias("avg_engagement_time"))


def conversions_report(events: DataFrame, date_from=None, date_to=None,
                       buckets: DataFrame | None = None) -> DataFrame:
    """Conversions and revenue by event and the session's source and medium.

    Only events with a nonzero credit count.  The credit sum is truncated
    toward zero and groups where that is 0 are dropped with their revenue.
    """
    raw = run_report(events, ["date", "eventName", "sessionSource",
                              "sessionMedium"],
                     ["conversions", "totalRevenue"], date_from, date_to,
                     where=F.col("conversion_credit") != 0,
                     buckets=buckets)
    return (raw.select(
        "property_id", "report_date",
        F.col("event_name").alias("conversion_event"), "source", "medium",
        truncate_toward_zero(F.col("conversions")).alias("conversions"),
        "total_revenue")
        .where(F.col("conversions") != 0))


def approx_daily_users(events: DataFrame, relative_sd: float = 0.01
                       ) -> DataFrame:
    """Approximate distinct known visitors per site and day, exact events.

    ``approx_count_distinct`` keeps a fixed-size sketch per group instead of
    every visitor id; redelivered rows repeat ids and so cannot move either
    value.
    """
    return (distinct_events(events, ["property_id", "user_id", "ts"])
            .withColumn("report_date", utc_date("ts"))
            .groupBy("property_id", "report_date")
            .agg(F.approx_count_distinct("user_id", relative_sd)
                 .cast("double").alias("users_estimate"),
                 F.count(F.lit(1)).alias("events"))
            .select("property_id", "report_date", "users_estimate",
                    F.col("events").cast("long").alias("events")))
