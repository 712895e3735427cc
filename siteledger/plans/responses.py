"""Jobs over landed report responses and the stored report tables.

Responses are read with their declared schema, replayed files count once,
and a response with any malformed row or a repeated key is quarantined
whole.  The upsert jobs copy the given stores into a fresh working folder
under the session's shared checkpoint folder, merge the typed rows of all
landed responses into that copy (rewriting only the dates the batch
touches), and return the final table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteledger.operators import merge, parse
from siteledger.operators.upsert import seed_store, upsert_report
from siteledger.schemas import STORES
from siteledger.session import workspace_dir
from siteledger.sources.responses import decode_report as decode
from siteledger.sources.responses import DECODED_COLUMNS, read_responses
from siteledger.sources.tables import input_path, read_table


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses with their declared schema."""
    return read_responses(spark, input_path(data_dir, "report_responses"))


def store(spark: SparkSession, data_dir: str, report: str) -> DataFrame:
    """A given stored report table with its declared schema."""
    name, _, _, schema = STORES[report]
    return read_table(spark, input_path(data_dir, name), schema)


def decode_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per report row with its dimension and metric strings."""
    return decode(responses(spark, data_dir)).select(*DECODED_COLUMNS)


def parse_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of accepted traffic responses."""
    return parse.parse_traffic(responses(spark, data_dir))


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of accepted events responses."""
    return parse.parse_events(responses(spark, data_dir))


def parse_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of accepted pages responses, engagement per visitor."""
    return parse.parse_pages(responses(spark, data_dir))


def parse_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of accepted conversions responses, zeros kept."""
    return parse.parse_conversions(responses(spark, data_dir))


def nonzero_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed conversion rows whose truncated count is not zero."""
    return parse.nonzero_conversions(parse_conversions(spark, data_dir))


def validate_responses(spark: SparkSession, data_dir: str,
                       quarantine: str | None = None) -> DataFrame:
    """Every malformed row with its reason, written apart from typed rows.

    The quarantine table is written to ``quarantine`` (a fresh working
    folder by default) and returned read back.
    """
    target = quarantine or workspace_dir(spark, "quarantine")
    bad = parse.validate_responses(responses(spark, data_dir))
    bad.write.mode("overwrite").partitionBy("report").parquet(target)
    return spark.read.parquet(target).select(
        "response_id", "property_id", "report", "fetched_at", "row_index",
        "reason")


def latest_snapshot_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per traffic key, the typed values of its newest snapshot."""
    return parse.latest_snapshot_per_key(parse_traffic(spark, data_dir))


def restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot count and first and final sessions per traffic key."""
    return merge.restatement_audit(store(spark, data_dir, "traffic"),
                                   parse_traffic(spark, data_dir))


def _upsert_all(spark: SparkSession, data_dir: str, report: str,
                workdir: str | None = None) -> DataFrame:
    name, _, _, schema = STORES[report]
    root = workdir or workspace_dir(spark, f"upsert_{report}")
    path = f"{root}/{name}"
    seed_store(spark, store(spark, data_dir, report), path, schema)
    upsert_report(spark, path, parse.typed_batch(responses(spark, data_dir),
                                                 report), report)
    return read_table(spark, path, schema)


def upsert_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The traffic store after merging all landed traffic rows."""
    return _upsert_all(spark, data_dir, "traffic")


def upsert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events store after merging all landed events rows."""
    return _upsert_all(spark, data_dir, "events")


def upsert_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages store after merging all landed pages rows."""
    return _upsert_all(spark, data_dir, "pages")


def upsert_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conversions store after merging all nonzero landed rows."""
    return _upsert_all(spark, data_dir, "conversions")


def final_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conversions store as the default merge leaves it, unwritten."""
    _, key, metrics, _ = STORES["conversions"]
    batch = parse.nonzero_conversions(parse_conversions(spark, data_dir))
    return merge.merge_latest(store(spark, data_dir, "conversions"), batch,
                              key, metrics)


def upsert_conversions_replace(spark: SparkSession,
                               data_dir: str) -> DataFrame:
    """Conversions where each response replaces its dates whole.

    The result is written as a fresh store, partitioned by date, and read
    back.
    """
    name, _, _, schema = STORES["conversions"]
    resp = responses(spark, data_dir)
    decoded = decode(resp)
    final = merge.replace_dates_conversions(
        store(spark, data_dir, "conversions"),
        parse.parse_conversions(resp, decoded),
        parse.accepted_responses(resp, "conversions", decoded))
    path = f"{workspace_dir(spark, 'upsert_conversions_replace')}/{name}"
    seed_store(spark, final, path, schema)
    return read_table(spark, path, schema)


def stale_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys restated to zero whose older nonzero count is still stored."""
    return merge.stale_conversions(parse_conversions(spark, data_dir),
                                   final_conversions(spark, data_dir))
