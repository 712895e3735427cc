"""The raw web event log: reading, selecting and landing it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions import utc_date
from siteledger.schemas import WEB_EVENTS

EVENT_COLUMNS = [f.name for f in WEB_EVENTS.fields]


def read_web_events(spark: SparkSession, path: str) -> DataFrame:
    """The event log with its declared schema (Parquet file or folder)."""
    return spark.read.schema(WEB_EVENTS).parquet(path)


def midnight(d, days: int = 0) -> dt.datetime:
    """The start of a date, or of the date some days later, in UTC."""
    date = d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))
    return dt.datetime.combine(date + dt.timedelta(days=days), dt.time(0),
                               tzinfo=dt.timezone.utc)


def between_dates(events: DataFrame, date_from=None,
                  date_to=None) -> DataFrame:
    """Events with ``ts`` within inclusive UTC dates; either bound optional.

    The bounds are literals on the raw column, so Parquet row groups outside
    the range are skipped (the filter shows in ``PushedFilters``).
    """
    if date_from is not None:
        events = events.where(F.col("ts") >= F.lit(midnight(date_from)))
    if date_to is not None:
        events = events.where(F.col("ts") < F.lit(midnight(date_to, 1)))
    return events


def scan_events(events: DataFrame, property_id: int, date_from,
                date_to) -> DataFrame:
    """One site's events with ``ts`` in ``[date_from, date_to + 1 day)``.

    Redelivered rows are kept as often as they occur.
    """
    return between_dates(events.where(F.col("property_id")
                                      == F.lit(property_id)),
                         date_from, date_to)


def distinct_events(events: DataFrame,
                    columns: list[str] | None = None) -> DataFrame:
    """One row per event_id; a redelivery repeats the whole row.

    With ``columns``, only ``event_id`` and these are kept.  Copies are then
    equal in all that is left, so a plain ``distinct`` removes them, which
    needs no sort.
    """
    if columns is None:
        return events.dropDuplicates(["event_id"])
    return events.select("event_id", *columns).distinct()


def ingest_events(events: DataFrame, target: str) -> DataFrame:
    """Land the log as a clean table partitioned by site and UTC event date.

    Redeliveries are removed, nothing else is touched.  Partitions are
    overwritten dynamically, so rerunning or resuming after a stop rewrites
    the same partitions with the same rows instead of appending duplicates.
    Rows are gathered by partition before the write, and Spark splits a
    partition that is too large for one task.  Returns the landed table read
    back.
    """
    landed = (distinct_events(events)
              .withColumn("event_date", utc_date("ts"))
              .hint("rebalance", F.col("property_id"), F.col("event_date")))
    (landed.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("property_id", "event_date")
     .parquet(target))
    spark = events.sparkSession
    return read_web_events(spark, target).select(*EVENT_COLUMNS)
