"""Keyed upserts into stored, date-partitioned tables.

A store is a Parquet folder partitioned by ``report_date``.  An upsert reads
only the dates its batch touches (partition pruning), merges them with the
batch, and rewrites just those partitions with dynamic partition overwrite;
every other date is left as it is.  A batch is cached once; finding its
dates and counting its rows is one pass that fills the cache, and the merge reads
it again.  Who knows the rows of each date beforehand can spare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siteledger.operators.merge import merge_latest, replace_rows
from siteledger.schemas import STORES, SUMMARY, SUMMARY_KEY
from siteledger.sources.tables import (holds_data, read_table, table_exists,
                                       write_dates)


def touched_dates(batch: DataFrame) -> list[dt.date]:
    """The distinct report dates of a batch (see ``rows_by_date``)."""
    return _dates(rows_by_date(batch))


def rows_by_date(batch: DataFrame) -> dict[dt.date, int]:
    """The rows of a batch for each of its report dates.

    The dates are bounded by the calendar, not by the data, so they are safe to
    bring to the driver; they drive partition pruning of the stored side.
    """
    return {r[0]: r[1] for r in batch.groupBy("report_date").count().collect()}


def stored_rows(spark: SparkSession, path: str, schema: StructType,
                dates: list[dt.date] | None = None) -> DataFrame:
    """Stored rows of the given dates (all when None); empty if no table."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = read_table(spark, path, schema)
    if dates is not None:
        df = df.where(F.col("report_date").isin(dates))
    return df


def _write_merged(merged: DataFrame, path: str, schema: StructType) -> None:
    write_dates(merged.select(*[f.name for f in schema.fields]), path)


def upsert_report(spark: SparkSession, path: str, batch: DataFrame,
                  report: str, by_date: dict[dt.date, int] | None = None) -> int:
    """Merge typed rows of one report into its store; returns rows submitted.

    ``batch`` carries the store's key and metrics plus ``fetched_at`` and
    ``response_id``.  Per key the newest of the stored row and the batch rows
    wins (see ``merge_latest``); metrics are replaced, never added.  An empty
    batch writes nothing and returns 0.  Applying a batch twice gives the
    same table.  ``by_date`` may hold ``rows_by_date(batch)``.
    """
    _, key, metrics, schema = STORES[report]
    known = by_date is not None
    if not known:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        by_date = by_date if known else rows_by_date(batch)
        if by_date:
            stored = stored_rows(spark, path, schema, _dates(by_date))
            _write_merged(merge_latest(stored, batch, key, metrics), path,
                          schema)
        return sum(by_date.values())
    finally:
        if not known:
            batch.unpersist()


def replace_report_dates(spark: SparkSession, path: str, rows: DataFrame,
                         report: str, date_from, date_to,
                         properties: DataFrame | None, run_ts) -> int:
    """Replace a date range of a store with freshly computed report rows.

    ``ingested_at`` becomes ``run_ts``; see ``replace_dates``.
    """
    schema = STORES[report][3]
    stamped = rows.withColumn("ingested_at", F.lit(run_ts).cast("timestamp"))
    return replace_dates(spark, path, stamped, schema, date_from, date_to,
                         properties)


def replace_dates(spark: SparkSession, path: str, rows: DataFrame,
                  schema: StructType, date_from, date_to,
                  properties: DataFrame | None = None) -> int:
    """Replace a date range of a table for some sites; returns the new rows.

    For every date in ``date_from..date_to`` and every site in
    ``properties`` (all sites when None), stored rows are dropped and ``rows``
    take their place, so stored keys the new rows lack disappear, also where a
    date ends with no row at all; rows of other sites stay.  If ``properties``
    has a report_date, only that date of the site is replaced.
    """
    lo, hi = _date(date_from), _date(date_to)
    dates = [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
    fresh = (rows.where(F.col("report_date").between(F.lit(lo), F.lit(hi)))
             .select(*[f.name for f in schema.fields])
             .withColumn("_fresh", F.lit(1)))
    merged = fresh
    if properties is not None:
        place = [c for c in SUMMARY_KEY if c in properties.columns]
        kept = stored_rows(spark, path, schema, dates).join(
            properties.select(*place).distinct(), place,
            "left_anti").withColumn("_fresh", F.lit(0))
        merged = kept.unionByName(fresh)
    seen = Observation("replaced dates")
    merged = merged.observe(
        seen, F.sum("_fresh").alias("rows"),
        F.collect_set(F.col("report_date").cast("string")).alias("dates"))
    _write_merged(merged, path, schema)
    # A partitioned write leaves dates without rows alone: empty those.
    none = spark.createDataFrame([], schema).drop("report_date")
    for date in set(map(str, dates)) - set(seen.get["dates"]):
        partition = f"{path}/report_date={date}"
        if holds_data(spark, partition):
            none.write.mode("overwrite").parquet(partition)
    return int(seen.get["rows"] or 0)


def upsert_summary(spark: SparkSession, path: str,
                   summary_rows: DataFrame) -> int:
    """Upsert summary rows on (property_id, report_date); returns the count.

    A batch row replaces every value of the stored row with its key, or is
    inserted; rows of other keys stay.  ``updated_at`` comes with the batch,
    so it is stamped on insert and on update alike.
    """
    batch = summary_rows.select(*[f.name for f in SUMMARY.fields]) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        by_date = rows_by_date(batch)
        if by_date:
            stored = stored_rows(spark, path, SUMMARY, _dates(by_date))
            _write_merged(replace_rows(stored, batch, SUMMARY_KEY), path,
                          SUMMARY)
        return sum(by_date.values())
    finally:
        batch.unpersist()


def _dates(by_date: dict[dt.date, int]) -> list[dt.date]:
    return sorted(date for date in by_date if date is not None)


def _date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def seed_store(spark: SparkSession, source: DataFrame, path: str,
               schema: StructType) -> None:
    """Write a store's starting contents, partitioned by report date."""
    write_dates(source.select(*[f.name for f in schema.fields]), path,
                replace_all=True)
