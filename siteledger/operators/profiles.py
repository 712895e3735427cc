"""One row per visitor, brought up to date from newly arrived events.

A late event can begin an earlier visit or join two visits into one, however old
they are.  So runs keep each visitor's events summed up in time buckets, from which
visits can be built again.  A run adds the buckets of its arrivals, and rebuilds the
profiles of the visitors among them only.  Both tables grow by one partition a run,
which a repeated run overwrites.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siteledger.operators.sessions import (BUCKET, VISITOR,
                                           buckets_with_sessions,
                                           summed_buckets)
from siteledger.sources.tables import holds_data

PROFILE = ["property_id", "user_id", "first_visit", "first_source",
           "latest_visit", "latest_source", "visits", "page_views",
           "total_revenue"]
PROFILES = ("property_id long, user_id long, first_visit timestamp, "
            "first_source string, latest_visit timestamp, latest_source string, "
            "visits long, page_views long, total_revenue double, run_date date")
#: Parts into which the kept buckets of each date are dealt out by visitor.
FOLDS = 32


def added_up(buckets: DataFrame) -> DataFrame:
    """Buckets that several runs have added to, as if their events came at once."""
    return buckets.groupBy(*BUCKET).agg(
        F.min("_first").alias("_first"), F.max("_last_ts").alias("_last_ts"),
        F.sum("_page_views").alias("_page_views"),
        F.sum("_revenue").alias("_revenue"))


def visitor_profiles(buckets: DataFrame) -> DataFrame:
    """First and latest visit, visits, page views and revenue per visitor."""
    visit = F.struct("session_start", "session_source")
    return (buckets_with_sessions(buckets).groupBy(*VISITOR).agg(
        F.min(visit).alias("_first"), F.max(visit).alias("_latest"),
        F.count_distinct("session_start").alias("visits"),
        F.sum("_page_views").alias("page_views"),
        F.coalesce(F.sum("_revenue").cast("double"), F.lit(0.0))
        .alias("total_revenue"))
        .select(*VISITOR, F.col("_first.session_start").alias("first_visit"),
                F.col("_first.session_source").alias("first_source"),
                F.col("_latest.session_start").alias("latest_visit"),
                F.col("_latest.session_source").alias("latest_source"),
                "visits", "page_views", "total_revenue"))


@contextmanager
def kept_buckets(spark: SparkSession, path: str,
                 rows: StructType) -> Iterator[str]:
    """Name of the table of all buckets, for as long as a run needs it.

    A visitor's rows always lie in the same of ``FOLDS`` parts of each date, so that
    Spark joins and groups them by visitor without moving them.  The files stay when
    the name is given up.
    """
    name = f"visitor_buckets_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows)
    spark.sql(f"CREATE TABLE {name} ({columns}, run_date date) USING parquet "
              "PARTITIONED BY (run_date) CLUSTERED BY (property_id, user_id) "
              f"INTO {FOLDS} BUCKETS LOCATION '{path}'")
    try:
        if holds_data(spark, path):
            spark.catalog.recoverPartitions(name)
        yield name
    finally:
        spark.sql(f"DROP TABLE {name}")


def update_profiles(spark: SparkSession, root: str, arrivals: DataFrame,
                    run_date: dt.date) -> None:
    """Take in the events received on a date."""
    news = summed_buckets(arrivals, revenue=True, landing=False,
                          dimensions=["source"]).select(
        *BUCKET, "_first", "_last_ts", "_page_views", "_revenue")
    with kept_buckets(spark, f"{root}/visitor_buckets", news.schema) as kept:
        # A named partition leaves all others alone, whatever the session's settings.
        spark.sql(f"INSERT OVERWRITE TABLE {kept} PARTITION (run_date = DATE '{run_date}') "
                  "SELECT * FROM {news}", news=news.repartition(FOLDS, *VISITOR))
        # Runs come in date order, so later partitions only exist in a new replay.
        known = spark.table(kept).where(F.col("run_date") <= F.lit(run_date))
        seen = spark.table(kept).where(F.col("run_date") == F.lit(run_date)) \
            .select(*VISITOR).distinct()
        theirs = known.join(seen.hint("shuffle_hash"), VISITOR, "left_semi")
        (visitor_profiles(added_up(theirs)).write.mode("overwrite")
         .parquet(f"{root}/profiles/run_date={run_date}"))


def read_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each visitor's row as the last run that saw the visitor has left it."""
    path = f"{root}/profiles"
    if not holds_data(spark, path):
        return spark.createDataFrame([], PROFILES).drop("run_date")
    newest = Window.partitionBy(*VISITOR).orderBy(F.desc("run_date"))
    return (spark.read.schema(PROFILES).parquet(path)
            .withColumn("_age", F.row_number().over(newest))
            .where(F.col("_age") == 1).select(*PROFILE))
