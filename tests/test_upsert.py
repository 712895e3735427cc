"""Keyed upserts: replace never add, stamps move, zeros filtered before the
merge keep old values, reruns change nothing, empty batches write nothing,
and the replace-dates variant removes keys the newer answer lacks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from siteledger.operators import merge, upsert
from siteledger.operators.parse import nonzero_conversions
from siteledger.operators.upsert import replace_dates
from siteledger.sources.tables import write_dates
from siteledger.schemas import CONVERSION_STORE, STORES

from helpers import d

T1 = dt.datetime(2024, 3, 4, 6, 0)
T2 = dt.datetime(2024, 3, 5, 6, 0)
BATCH = ("property_id bigint, report_date date, conversion_event string, "
         "source string, medium string, conversions bigint, "
         "total_revenue double, fetched_at timestamp, response_id bigint")


def _load(spark, at, rid, rows):
    return spark.createDataFrame(
        [(1, d(day), ev, "search", "cpc", n, float(n), at, rid)
         for day, ev, n in rows], BATCH)


def _table(spark, path):
    return {(r["report_date"], r["conversion_event"]):
            (r["conversions"], r["ingested_at"])
            for r in spark.read.schema(CONVERSION_STORE).parquet(path).collect()}


def test_two_loads(spark, scratch):
    path = f"{scratch}/conversion_store"
    load1 = _load(spark, T1, 1, [("2024-03-01", "purchase", 1),
                                 ("2024-03-02", "purchase", 2),
                                 ("2024-03-02", "signup", 3),
                                 ("2024-03-02", "lead", 4)])
    load2 = _load(spark, T2, 2, [("2024-03-02", "purchase", 5),
                                 ("2024-03-02", "signup", 3),
                                 ("2024-03-02", "lead", 0),
                                 ("2024-03-03", "purchase", 6)])
    assert upsert.upsert_report(spark, path, nonzero_conversions(load1),
                                "conversions") == 4
    assert upsert.upsert_report(spark, path, nonzero_conversions(load2),
                                "conversions") == 3
    expected = {
        (d("2024-03-01"), "purchase"): (1, T1),
        (d("2024-03-02"), "purchase"): (5, T2),
        (d("2024-03-02"), "signup"): (3, T2),
        (d("2024-03-02"), "lead"): (4, T1),
        (d("2024-03-03"), "purchase"): (6, T2),
    }
    assert _table(spark, path) == expected
    upsert.upsert_report(spark, path, nonzero_conversions(load2), "conversions")
    assert _table(spark, path) == expected
    empty = _load(spark, T2, 3, [])
    assert upsert.upsert_report(spark, path, empty, "conversions") == 0
    assert _table(spark, path) == expected


def test_older_snapshot_never_wins(spark, scratch):
    path = f"{scratch}/conversion_store"
    newer = _load(spark, T2, 2, [("2024-03-02", "purchase", 5)])
    older = _load(spark, T1, 9, [("2024-03-02", "purchase", 2)])
    upsert.upsert_report(spark, path, newer, "conversions")
    upsert.upsert_report(spark, path, older, "conversions")
    assert _table(spark, path) == {(d("2024-03-02"), "purchase"): (5, T2)}


def test_equal_time_greater_response_wins(spark):
    stored = spark.createDataFrame([], CONVERSION_STORE)
    batch = (_load(spark, T1, 7, [("2024-03-02", "purchase", 1)])
             .unionByName(_load(spark, T1, 8, [("2024-03-02", "purchase", 9)])))
    rows = merge.merge_report(stored, batch, "conversions").collect()
    assert [(r["conversions"], r["ingested_at"]) for r in rows] == [(9, T1)]


def test_batch_beats_stored_row_of_equal_time(spark):
    stored = spark.createDataFrame(
        [(1, d("2024-03-02"), "purchase", "search", "cpc", 4, 4.0, T1)],
        CONVERSION_STORE)
    batch = _load(spark, T1, 1, [("2024-03-02", "purchase", 2)])
    rows = merge.merge_report(stored, batch, "conversions").collect()
    assert [r["conversions"] for r in rows] == [2]


def test_replace_dates_removes_keys_the_answer_lacks(spark):
    stored = spark.createDataFrame(
        [(1, d("2024-03-02"), "lead", "search", "cpc", 4, 4.0, T1),
         (1, d("2024-03-01"), "lead", "search", "cpc", 1, 1.0, T1)],
        CONVERSION_STORE)
    parsed = _load(spark, T2, 2, [("2024-03-02", "purchase", 5),
                                  ("2024-03-02", "lead", 0)])
    answers = spark.createDataFrame(
        [(2, T2, 1, d("2024-03-02"), d("2024-03-03"))],
        "response_id bigint, fetched_at timestamp, property_id bigint, "
        "date_from date, date_to date")
    rows = merge.replace_dates_conversions(stored, parsed, answers).collect()
    assert sorted((r["report_date"], r["conversion_event"], r["conversions"])
                  for r in rows) == [(d("2024-03-01"), "lead", 1),
                                     (d("2024-03-02"), "purchase", 5)]


@pytest.mark.parametrize("report", ["traffic", "events", "pages"])
def test_other_stores_replace_values_and_times(spark, scratch, report):
    """A stored key takes all metrics and the time of its newest response, a new one is added, others stay."""
    _, key, metrics, schema = STORES[report]
    names = key[2:]

    def row(name, date, value, at):
        values = dict.fromkeys(names, "same") | {names[0]: name, "property_id": 1, "report_date": d(date)}
        values |= {m: float(value) if schema[m].dataType.typeName() == "double" else value for m in metrics}
        return values | {"ingested_at": at}

    def table(rows):
        return spark.createDataFrame([tuple(r[f.name] for f in schema) for r in rows], schema)

    stored = [row("kept", "2024-03-01", 1, T1), row("old", "2024-03-02", 2, T1), row("kept", "2024-03-02", 3, T1)]
    batch = [row("old", "2024-03-02", 9, T2), row("new", "2024-03-02", 8, T2), row("new", "2024-03-03", 7, T2)]
    write_dates(table(stored), scratch, replace_all=True)
    landed = table(batch).withColumnRenamed("ingested_at", "fetched_at").withColumn("response_id", F.lit(5))
    for _ in range(2):
        assert upsert.upsert_report(spark, scratch, landed, report) == 3
        found = spark.read.schema(schema).parquet(scratch).select(*schema.names).collect()
        assert sorted(map(str, found)) == sorted(map(str, table([stored[0], stored[2], *batch]).collect()))


def test_replaced_dates_may_end_empty(spark, scratch):
    """A date for which a site has no row any more is cleared; other sites' rows stay."""
    columns = "property_id bigint, report_date date, updated string"
    old = spark.createDataFrame([(1, d("2024-03-01"), "old"), (1, d("2024-03-02"), "old"),
                                 (2, d("2024-03-02"), "old"), (1, d("2024-02-28"), "old")], columns)
    write_dates(old, scratch, replace_all=True)
    new = spark.createDataFrame([(1, d("2024-03-03"), "new")], columns)
    for _ in range(2):
        assert replace_dates(spark, scratch, new, old.schema, "2024-03-01", "2024-03-03",
                             spark.createDataFrame([(1,)], "property_id bigint")) == 1
        found = spark.read.schema(old.schema).parquet(scratch).select(*old.columns)
        assert sorted(map(tuple, found.collect())) == [
            (1, d("2024-02-28"), "old"), (1, d("2024-03-03"), "new"), (2, d("2024-03-02"), "old")]
