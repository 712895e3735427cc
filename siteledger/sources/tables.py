"""Stored daily report tables: reading, date-range scans, partitioned writes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, path: str,
               schema: StructType | None = None) -> DataFrame:
    """A stored table (Parquet file, folder, or date-partitioned folder)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if schema is not None:
        df = df.select(*[f.name for f in schema.fields])
    return df


def _as_date(d):
    if d is None or isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def scan_table(table: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Rows with ``report_date`` in an inclusive range; either bound optional.

    On a table partitioned by ``report_date`` the predicate prunes partitions.
    """
    cond = F.lit(True)
    lo, hi = _as_date(date_from), _as_date(date_to)
    if lo is not None:
        cond = cond & (F.col("report_date") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("report_date") <= F.lit(hi))
    return table.where(cond)


def window_bounds(as_of, lookback: int = 3):
    """The restatement window: ``as_of - lookback`` through ``as_of``."""
    end = _as_date(as_of)
    if end is None:
        raise ValueError("as_of is required; it is never taken from the clock")
    return end - dt.timedelta(days=lookback), end


def rolling_window(table: DataFrame, as_of, lookback: int = 3) -> DataFrame:
    """Rows of the run date and the ``lookback`` dates before it."""
    lo, hi = window_bounds(as_of, lookback)
    return scan_table(table, lo, hi)


def input_path(data_dir: str, name: str) -> str:
    """Where a named input table lives under a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def write_dates(df: DataFrame, path: str, partition_col: str = "report_date",
                replace_all: bool = False) -> None:
    """Write a table partitioned by date, rewriting only the dates present.

    Dynamic partition overwrite replaces the partitions the frame holds and
    leaves all other dates alone.  ``replace_all`` rewrites the whole table, as
    the first write does, which also marks the table as committed.
    Rows are gathered by date first, so a date gets few files however many
    tasks computed it; Spark splits a date that is too large for one task.
    """
    writer = (df.hint("rebalance", F.col(partition_col)).write
              .mode("overwrite").partitionBy(partition_col))
    if not replace_all and table_exists(df.sparkSession, path):
        writer = writer.option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.option("partitionOverwriteMode", "static")
    writer.parquet(path)


def _visible_names(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(jpath)]


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a write of the table at ``path`` has been committed.

    A write that was stopped, even while committing, leaves no success mark.
    """
    return "_SUCCESS" in _visible_names(spark, path)


def holds_data(spark: SparkSession, path: str) -> bool:
    """True when a folder holds data or partitions, as one of a table's
    partitions does; temporary files begin with an underscore or a dot."""
    return any(name[0] not in "_." for name in _visible_names(spark, path))
