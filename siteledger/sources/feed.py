"""The summary feed: date-ordered JSON rows a dashboard reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteledger.schemas import SUMMARY

FEED_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}


def export_feed(summary: DataFrame, path: str) -> None:
    """Write summary rows as JSON lines, ordered by site, then date.

    Every summary column is a field and NULLs are written as explicit
    nulls.  The global sort is a range-partitioned shuffle, so the part
    files follow one another in (property_id, report_date) order.
    """
    (summary.select(*[f.name for f in SUMMARY.fields])
     .orderBy("property_id", "report_date")
     .write.mode("overwrite").options(**FEED_OPTIONS).json(path))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The feed read back with the summary's declared schema."""
    return spark.read.schema(SUMMARY).options(**FEED_OPTIONS).json(path)
