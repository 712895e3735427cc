"""Keyed merges of typed batches into stored tables, and their audits.

A merge never adds metrics: per key the row with the latest time wins among
the stored row (its ``ingested_at``) and the batch rows (their
``fetched_at``); a batch row beats a stored row of equal time and, between
batch rows of equal time, the greater ``response_id`` wins.  The winner is
found with ``max`` over a struct led by the ordering fields, an aggregation
that combines map-side, so neither a hot key nor a large batch needs a sort.
Keys compare NULL-safe, as ``groupBy`` treats NULLs as one value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.schemas import STORES


def _candidates(stored: DataFrame, batch: DataFrame, key, metrics):
    s = stored.select(*key, *metrics, F.col("ingested_at").alias("_t"),
                      F.lit(0).alias("_src"),
                      F.lit(None).cast("long").alias("_rid"))
    b = batch.select(*key, *metrics, F.col("fetched_at").alias("_t"),
                     F.lit(1).alias("_src"),
                     F.col("response_id").cast("long").alias("_rid"))
    return s.unionByName(b)


def merge_latest(stored: DataFrame, batch: DataFrame, key: list[str],
                 metrics: list[str]) -> DataFrame:
    """Final table of a keyed upsert of ``batch`` into ``stored``."""
    cand = _candidates(stored, batch, key, metrics)
    best = cand.groupBy(*key).agg(
        F.max(F.struct("_t", "_src", "_rid", *metrics)).alias("_w"))
    return best.select(*key, *[F.col(f"_w.{m}").alias(m) for m in metrics],
                       F.col("_w._t").alias("ingested_at"))


def merge_report(stored: DataFrame, batch: DataFrame,
                 report: str) -> DataFrame:
    """``merge_latest`` with a report's own key and metrics."""
    _, key, metrics, _ = STORES[report]
    return merge_latest(stored, batch, key, metrics)


def replace_rows(stored: DataFrame, batch: DataFrame,
                 key: list[str]) -> DataFrame:
    """Batch rows replace stored rows of the same key; others stay."""
    cols = [c for c in stored.columns if c not in key]
    s = stored.select(*key, F.lit(0).alias("_src"), *cols)
    b = batch.select(*key, F.lit(1).alias("_src"), *cols)
    best = s.unionByName(b).groupBy(*key).agg(
        F.max(F.struct("_src", *cols)).alias("_w"))
    return best.select(*key, *[F.col(f"_w.{c}").alias(c) for c in cols])


def replace_dates_conversions(stored: DataFrame, parsed: DataFrame,
                              responses: DataFrame) -> DataFrame:
    """Opt-in merge where each accepted response is the whole truth for its
    dates.

    Applying responses one by one in ``(fetched_at, response_id)`` order,
    each deleting its site's rows in ``date_from..date_to`` and inserting its
    nonzero rows, is equivalent to this set form: for every site and date,
    find the last response covering it; a candidate row (stored, or inserted
    by any response) survives only if it comes from that last response, and
    rows of dates no response covers stay as stored.  ``parsed`` holds the
    typed rows (``parse_conversions``) and ``responses`` every accepted
    response, empty ones included (``accepted_responses``), since an empty
    answer still clears its dates.
    """
    _, key, metrics, _ = STORES["conversions"]
    order = F.struct("fetched_at", "response_id")
    cover = (responses
             .select("property_id",
                     F.explode(F.sequence("date_from", "date_to"))
                     .alias("report_date"),
                     order.alias("_order"))
             .groupBy("property_id", "report_date")
             .agg(F.max("_order").alias("_cover")))
    s = stored.select(*key, *metrics, "ingested_at",
                      F.lit(None).cast(
                          "struct<fetched_at:timestamp,response_id:bigint>")
                      .alias("_order"))
    b = (parsed.where(F.col("conversions") != 0)
         .select(*key, *metrics, F.col("fetched_at").alias("ingested_at"),
                 order.alias("_order")))
    cand = s.unionByName(b).join(cover, ["property_id", "report_date"],
                                 "left")
    alive = cand.where(F.col("_cover").isNull()
                       | (F.col("_order").isNotNull()
                          & (F.col("_order") >= F.col("_cover"))))
    best = alive.groupBy(*key).agg(
        F.max(F.struct(F.col("_order.fetched_at").alias("_f"),
                       F.col("_order.response_id").alias("_r"),
                       *metrics, "ingested_at")).alias("_w"))
    return best.select(*key, *[F.col(f"_w.{m}").alias(m) for m in metrics],
                       F.col("_w.ingested_at").alias("ingested_at"))


TRAFFIC_KEY = STORES["traffic"][1]


def restatement_audit(stored_traffic: DataFrame,
                      parsed_traffic: DataFrame) -> DataFrame:
    """Per traffic key: snapshot count, first and last time and sessions,
    and whether sessions ever changed.  The stored row is one snapshot
    (time ``ingested_at``); at equal times the greater response id is the
    chosen snapshot and a stored row counts as lowest."""
    s = stored_traffic.select(*TRAFFIC_KEY, "sessions",
                              F.col("ingested_at").alias("_t"),
                              F.lit(0).alias("_src"),
                              F.lit(0).cast("long").alias("_rid"))
    b = parsed_traffic.select(*TRAFFIC_KEY, "sessions",
                              F.col("fetched_at").alias("_t"),
                              F.lit(1).alias("_src"),
                              F.col("response_id").alias("_rid"))
    u = s.unionByName(b)
    agg = u.groupBy(*TRAFFIC_KEY).agg(
        F.count(F.lit(1)).cast("long").alias("snapshots"),
        F.min("_t").alias("first_at"), F.max("_t").alias("last_at"),
        F.min(F.struct("_t", (-F.col("_src")).alias("_s"),
                       (-F.col("_rid")).alias("_r"), "sessions"))
        .alias("_first"),
        F.max(F.struct("_t", "_src", "_rid", "sessions")).alias("_last"),
        (F.min("sessions") != F.max("sessions")).alias("changed"))
    return agg.select(*TRAFFIC_KEY, "snapshots", "first_at", "last_at",
                      F.col("_first.sessions").alias("first_sessions"),
                      F.col("_last.sessions").alias("last_sessions"),
                      "changed")


def stale_conversions(parsed_conversions: DataFrame,
                      final_conversions: DataFrame) -> DataFrame:
    """Keys whose newest snapshot says 0 while the table keeps an older
    nonzero count (a zero never reaches the table)."""
    _, key, _, _ = STORES["conversions"]
    latest = parsed_conversions.groupBy(*key).agg(
        F.max(F.struct("fetched_at", "response_id", "conversions"))
        .alias("_w"))
    zero = (latest.where(F.col("_w.conversions") == 0)
            .select(*key, F.col("_w.fetched_at").alias("zero_fetched_at")))
    kept = final_conversions.where(F.col("conversions") != 0) \
        .select(*key, "conversions", "ingested_at")
    return kept.join(zero, key, "inner").select(
        *key, "conversions", "ingested_at", "zero_fetched_at")


def load_counts(properties: DataFrame,
                tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, days and first/last date per stored table and site, zeros for
    sites a table lacks."""
    per_table = None
    for name, df in tables.items():
        agg = df.groupBy("property_id").agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.count_distinct("report_date").cast("long").alias("days"),
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date")) \
            .withColumn("table_name", F.lit(name))
        per_table = agg if per_table is None else per_table.unionByName(agg)
    names = F.array(*[F.lit(n) for n in tables])
    grid = properties.select("property_id",
                             F.explode(names).alias("table_name"))
    joined = grid.join(per_table, ["table_name", "property_id"], "left")
    return joined.select(
        "table_name", "property_id",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("days", F.lit(0)).cast("long").alias("days"),
        "first_date", "last_date")
