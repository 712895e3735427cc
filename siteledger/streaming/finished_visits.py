"""Visits published from the live event stream as soon as they are final.

An event may arrive up to three days late.  Once the newest event is more than that,
and the gap that ends a visit, past a visit's last event, nothing can join the visit
any more.  That is when the watermark passes the end of its session window, so the
visit is added to the stored table once and its state is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siteledger.operators.sessions import (DIMENSIONS, ENGAGED_PAGE_VIEWS,
                                           ENGAGED_SECONDS,
                                           SESSION_GAP_MINUTES, VISITOR)

LATENESS_DAYS = 3
COLUMNS = [*VISITOR, "session_start", "session_end", *DIMENSIONS, "events",
           "page_views", "is_engaged"]
FINISHED_VISITS = ("property_id long, user_id long, session_start timestamp, "
                   "session_end timestamp, source string, medium string, "
                   "campaign string, device_category string, country string, "
                   "events long, page_views long, is_engaged boolean")


def accepted(lateness_days: int = LATENESS_DAYS) -> Column:
    """Events of known visitors that arrive in time, and not before they happen."""
    delay = F.col("received_at") - F.col("ts")
    return (F.col("user_id").isNotNull()
            & delay.between(F.expr("INTERVAL '0' DAY"),
                            F.make_dt_interval(F.lit(lateness_days))))


def finished_visits(events: DataFrame, lateness_days: int = LATENESS_DAYS,
                    gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """One row per visit of an event stream that can no longer change.

    A session window ends just before its gap is over, so a microsecond is added
    for events that come exactly a gap apart.  Redeliveries are told by event_id
    among the events that may still change a visit.
    """
    known = (events.where(accepted(lateness_days))
             .withWatermark("ts", f"{lateness_days} days")
             .dropDuplicates(["event_id", "ts"]))
    visits = known.groupBy(
        *VISITOR, F.session_window(
            "ts", f"{gap_minutes} minutes 1 microsecond").alias("_window")).agg(
        F.min(F.struct("ts", "event_id", *DIMENSIONS)).alias("_first"),
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("is_page_view")).alias("page_views"),
        F.sum("conversion_credit").alias("_credit"))
    duration = F.unix_micros("session_end") - F.unix_micros("_first.ts")
    engaged = ((duration > ENGAGED_SECONDS * 1_000_000)
               | (F.col("page_views") >= ENGAGED_PAGE_VIEWS)
               | (F.coalesce(F.col("_credit"), F.lit(0)) > 0))
    return visits.select(
        *VISITOR, F.col("_first.ts").alias("session_start"), "session_end",
        *[F.col(f"_first.{d}").alias(d) for d in DIMENSIONS], "events",
        "page_views", engaged.alias("is_engaged"))


def run_finished_visits(events: DataFrame, target: str,
                        checkpoint: str) -> StreamingQuery:
    """Add finished visits to the table at ``target``, until all landed data is read.

    The file sink records which files each batch has written, so a restart from
    the checkpoint neither loses nor repeats a visit.
    """
    return (finished_visits(events).writeStream.format("parquet")
            .outputMode("append").option("path", target)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_finished_visits(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(FINISHED_VISITS).parquet(target)
