"""Landed responses of the daily reporting API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.schemas import REPORT_RESPONSES


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Landed responses with their declared schema (Parquet file or folder)."""
    return spark.read.schema(REPORT_RESPONSES).parquet(path)


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id; a replayed file repeats the whole row."""
    return responses.dropDuplicates(["response_id"])


def decode_report(responses: DataFrame, deduplicate: bool = True) -> DataFrame:
    """One row per report row with its dimension and metric strings.

    Values stay text, in their original order and length; a NULL value stays
    NULL.  Responses whose ``rows`` are NULL or empty yield nothing.
    ``row_index`` is the 1-based position in ``rows``.
    """
    src = distinct_responses(responses) if deduplicate else responses
    exploded = src.select(
        "response_id", "property_id", "report", "date_from", "date_to",
        "fetched_at", F.posexplode("rows").alias("pos", "row"))
    return exploded.select(
        "response_id", "property_id", "report", "fetched_at",
        (F.col("pos") + 1).cast("int").alias("row_index"),
        F.transform("row.dimension_values", lambda v: v["value"])
        .alias("dimension_values"),
        F.transform("row.metric_values", lambda v: v["value"])
        .alias("metric_values"),
        "date_from", "date_to")


DECODED_COLUMNS = ["response_id", "property_id", "report", "fetched_at",
                   "row_index", "dimension_values", "metric_values"]
