"""The daily events report kept current from the event stream.

An event belongs to the UTC date of its ``ts`` and is accepted only when it
reached the collector (``received_at``) at most three days after the end of
that date.  The rule is decided per row, so the result never depends on how
the stream was cut into micro-batches.

Two sinks are offered:

* ``run_daily_events`` keeps exact numbers of events and visitors.  A second
  ledger holds the visitors counted so far for each report key.
* ``run_daily_events_approx`` keeps, per report key, an exact event count and a
  fixed-size HyperLogLog sketch of visitors.

Each micro-batch adds what it brings to the stored rows of the dates it touched;
a date already stamped with the batch id is skipped, which makes a replayed
batch a no-op.  No report is counted again from all events of a date.

Both count an event once, however late its copies land: a ledger holds the ids
counted so far, partitioned by date and batch.  A batch looks its ids up in the
dates it touches and writes only its own new ones, so no earlier file is
rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, DateType, LongType, StringType,
                               StructField, StructType)

from siteledger.functions import utc_date
from siteledger.operators.upsert import touched_dates
from siteledger.sources.tables import (holds_data, read_table, table_exists,
                                       write_dates)

LATE_DAYS = 3
REPORT_KEY = ["property_id", "report_date", "event_name"]
# Sketch precision: 2**14 registers, a relative standard error near 0.8 %.
SKETCH_LG_K = 14

LEDGER = StructType([
    StructField("property_id", LongType()),
    StructField("report_date", DateType()),
    StructField("event_name", StringType()),
    StructField("event_id", LongType()),
    StructField("user_id", LongType()),
    StructField("batch_id", LongType()),
])

VISITORS = StructType([f for f in LEDGER.fields if f.name != "event_id"])

EVENTS_REPORT = StructType([
    StructField("property_id", LongType()),
    StructField("report_date", DateType()),
    StructField("event_name", StringType()),
    StructField("event_count", LongType()),
    StructField("total_users", LongType()),
])

STORED_REPORT = StructType(EVENTS_REPORT.fields
                           + [StructField("batch_id", LongType())])

SKETCHES = StructType([
    StructField("property_id", LongType()),
    StructField("report_date", DateType()),
    StructField("event_name", StringType()),
    StructField("event_count", LongType()),
    StructField("users_sketch", BinaryType()),
    StructField("batch_id", LongType()),
])


def accepted_events(events: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Events received at most ``late_days`` after the end of their UTC date,
    with that date as ``report_date``."""
    report_date = utc_date("ts")
    deadline = F.timestamp_seconds(
        F.unix_date(F.date_add(report_date, late_days + 1)).cast("long")
        * F.lit(86_400))
    return (events.withColumn("report_date", report_date)
            .where(F.col("received_at") <= deadline))


def enter_new(spark: SparkSession, rows: DataFrame, batch_id: int, path: str,
              schema: StructType, key: list[str]) -> DataFrame:
    """Enter those of a micro-batch's rows in a ledger whose key no earlier batch
    has entered; returns the rows entered.

    A batch replayed after a failure enters the same rows again in the same
    partitions.
    """
    dates = touched_dates(rows)
    if not dates:
        return spark.createDataFrame([], schema)
    here = F.col("report_date").isin(dates)
    if holds_data(spark, path):
        entered = (read_table(spark, path, schema)
                   .where(here & (F.col("batch_id") != batch_id))
                   .select(*[F.col(c).alias(f"_{c}") for c in key]))
        rows = rows.join(entered, [F.col(c).eqNullSafe(F.col(f"_{c}"))
                                   for c in key], "left_anti")
    (rows.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("report_date", "batch_id").parquet(path))
    if not holds_data(spark, path):
        return spark.createDataFrame([], schema)
    return (read_table(spark, path, schema)
            .where(here & (F.col("batch_id") == batch_id)))


def count_once(spark: SparkSession, batch: DataFrame, batch_id: int,
               ledger_path: str, late_days: int = LATE_DAYS) -> DataFrame:
    """Enter a micro-batch's accepted events in the ledger, those of earlier
    batches excepted; returns the rows entered."""
    fresh = (accepted_events(batch, late_days)
             .withColumn("batch_id", F.lit(batch_id).cast("long"))
             .select(*[f.name for f in LEDGER.fields])
             .dropDuplicates(["event_id"]))
    return enter_new(spark, fresh, batch_id, ledger_path, LEDGER,
                     ["report_date", "event_id"])


def apply_event_batch(spark: SparkSession, batch: DataFrame, batch_id: int,
                      ledger_path: str, visitors_path: str, report_path: str,
                      late_days: int = LATE_DAYS) -> None:
    """Add one micro-batch's events, and the visitors that are new to a report
    key, to the stored rows."""
    events = count_once(spark, batch, batch_id, ledger_path, late_days)
    visitors = enter_new(
        spark, events.where(F.col("user_id").isNotNull())
        .select(*[f.name for f in VISITORS.fields]).distinct(),
        batch_id, visitors_path, VISITORS, [*REPORT_KEY, "user_id"])
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    brought = (events.select(*REPORT_KEY, one.alias("event_count"),
                             none.alias("total_users"))
               .union(visitors.select(*REPORT_KEY, none, one)))
    add_to_stored(spark, brought, batch_id, report_path, STORED_REPORT, {
        "event_count": F.sum("event_count"),
        "total_users": F.sum("total_users")})


def add_to_stored(spark: SparkSession, brought: DataFrame, batch_id: int,
                  path: str, schema: StructType, merged: dict[str, Column]
                  ) -> None:
    """Merge what a micro-batch brought into the stored rows of its dates.

    ``merged`` says how each value of a report key is made from the values of
    stored and new rows.  Dates that the batch has reached before are left alone.
    """
    values = [F.col(c) for c in [*REPORT_KEY, *merged]]
    fresh = (brought.groupBy(*REPORT_KEY)
             .agg(*[how.alias(name) for name, how in merged.items()])
             .persist())
    try:
        dates = touched_dates(fresh)
        if not dates:
            return
        rows = fresh
        if table_exists(spark, path):
            stored = (read_table(spark, path, schema)
                      .where(F.col("report_date").isin(dates)))
            applied = (stored.where(F.col("batch_id") >= batch_id)
                       .select("report_date").distinct())
            rows = (stored.select(*values).union(fresh.select(*values))
                    .join(applied, "report_date", "left_anti"))
        write_dates(rows.groupBy(*REPORT_KEY)
                    .agg(*[how.alias(name) for name, how in merged.items()])
                    .withColumn("batch_id", F.lit(batch_id).cast("long")), path)
    finally:
        fresh.unpersist()


def run_daily_events(spark: SparkSession, stream: DataFrame, root: str,
                     checkpoint: str, available_now: bool = True,
                     late_days: int = LATE_DAYS):
    """Start the exact stream into ``root/daily_events``; returns the query.

    With ``available_now`` the query processes what has landed and stops.
    """
    ledger_path = f"{root.rstrip('/')}/event_ledger"
    visitors_path = f"{root.rstrip('/')}/event_visitors"
    report_path = f"{root.rstrip('/')}/daily_events"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_event_batch(spark, batch, batch_id, ledger_path, visitors_path,
                          report_path, late_days)

    writer = (stream.writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime="1 minute"))
    return writer.start()


def read_daily_events(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root.rstrip('/')}/daily_events"
    if not table_exists(spark, path):
        return spark.createDataFrame([], EVENTS_REPORT)
    return read_table(spark, path, STORED_REPORT).select(
        *[f.name for f in EVENTS_REPORT.fields])


def apply_sketch_batch(spark: SparkSession, batch: DataFrame, batch_id: int,
                       path: str) -> None:
    """Add one micro-batch's counts and sketches to the stored rows."""
    brought = batch.groupBy(*REPORT_KEY).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.hll_sketch_agg("user_id", SKETCH_LG_K).alias("users_sketch"))
    add_to_stored(spark, brought, batch_id, path, SKETCHES, {
        "event_count": F.sum("event_count"),
        "users_sketch": F.hll_union_agg("users_sketch", True)})


def run_daily_events_approx(spark: SparkSession, stream: DataFrame, root: str,
                            checkpoint: str, available_now: bool = True,
                            late_days: int = LATE_DAYS):
    """Start the approximate stream into ``root/daily_event_sketches``."""
    path = f"{root.rstrip('/')}/daily_event_sketches"
    ledger_path = f"{root.rstrip('/')}/event_ledger"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = count_once(spark, batch, batch_id, ledger_path, late_days)
        apply_sketch_batch(spark, fresh, batch_id, path)

    writer = (stream.writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime="1 minute"))
    return writer.start()


def read_daily_events_approx(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root.rstrip('/')}/daily_event_sketches"
    out = ["property_id", "report_date", "event_name", "event_count",
           "users_estimate"]
    if not table_exists(spark, path):
        return spark.createDataFrame(
            [], "property_id bigint, report_date date, event_name string, "
                "event_count bigint, users_estimate double")
    return (read_table(spark, path, SKETCHES)
            .select(*REPORT_KEY, "event_count",
                    F.hll_sketch_estimate("users_sketch").cast("double")
                    .alias("users_estimate"))
            .select(*out))


def read_event_sketches(spark: SparkSession, root: str) -> DataFrame:
    """The stored per-day rows of the approximate stream, sketches included."""
    path = f"{root.rstrip('/')}/daily_event_sketches"
    if not table_exists(spark, path):
        return spark.createDataFrame([], SKETCHES)
    return read_table(spark, path, SKETCHES).select(
        *[f.name for f in SKETCHES.fields])


def merge_sketches(sketches: DataFrame, start=None, end=None) -> DataFrame:
    """Events and approximate distinct visitors per site and event name over
    the dates from ``start`` to ``end`` (both inclusive, open when None).

    Visitors seen on several days count once: the per-day sketches are
    unioned, not their estimates added.  The union is a mergeable aggregate,
    so each task combines its own rows before the shuffle on (site, event
    name) and a site holding most of the rows still sends one sketch per task.
    The date bounds filter on the partition column and prune stored dates.
    """
    rows = sketches
    if start is not None:
        rows = rows.where(F.col("report_date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("report_date") <= F.lit(end).cast("date"))
    return (rows.groupBy("property_id", "event_name")
            .agg(F.min("report_date").alias("first_date"),
                 F.max("report_date").alias("last_date"),
                 F.count(F.lit(1)).alias("days"),
                 F.sum("event_count").alias("event_count"),
                 F.hll_union_agg("users_sketch", True).alias("_users"))
            .select("property_id", "event_name", "first_date", "last_date",
                    F.col("days").cast("long").alias("days"),
                    F.col("event_count").cast("long").alias("event_count"),
                    F.hll_sketch_estimate("_users").cast("long")
                    .alias("users_estimate")))
