"""Streaming readers with declared schemas.

The file source watches a folder.  A table stored as one Parquet file is
watched through a glob that matches exactly that file, so the same reader
serves a landing folder and a single file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from siteledger.schemas import REPORT_RESPONSES, WEB_EVENTS


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


def watch_path(spark: SparkSession, path: str) -> str:
    """``path`` itself for a folder; for a single file, a glob matching it."""
    path = path.rstrip("/")
    if _is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_parquet_stream(spark: SparkSession, path: str, schema: StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(watch_path(spark, path))


def event_stream(spark: SparkSession, path: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw event log as a stream."""
    return read_parquet_stream(spark, path, WEB_EVENTS, max_files_per_trigger)


def response_stream(spark: SparkSession, path: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed report responses as a stream."""
    return read_parquet_stream(spark, path, REPORT_RESPONSES,
                               max_files_per_trigger)
