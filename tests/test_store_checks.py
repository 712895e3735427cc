"""Checks on stored tables and the published feed, on hand-made rows."""

import datetime as dt
import json

from siteledger.operators import kpis, merge
from siteledger.schemas import (CONVERSION_STORE, PROPERTIES, SUMMARY,
                                TRAFFIC_KEY, TRAFFIC_STORE)
from siteledger.sources.feed import export_feed, read_feed

from helpers import d, ts


def _frame(spark, schema, rows, **extra):
    kinds = [*((f.name, f.dataType.simpleString()) for f in schema), *extra.items()]
    return spark.createDataFrame([tuple(row.get(name) for name, _ in kinds) for row in rows],
                                 ", ".join(f"{name} {kind}" for name, kind in kinds))


def _sites(spark):
    return _frame(spark, PROPERTIES, [{"property_id": 1}, {"property_id": 2}])


def test_load_counts_show_sites_without_rows(spark):
    day = lambda site, date: {"property_id": site, "report_date": d(date)}
    tables = {"a": _frame(spark, TRAFFIC_STORE, [day(1, "2024-03-01"), day(1, "2024-03-01"), day(1, "2024-03-04")]),
              "b": _frame(spark, CONVERSION_STORE, [day(2, "2024-03-02")])}
    got = {tuple(r) for r in merge.load_counts(_sites(spark), tables).collect()}
    assert got == {("a", 1, 3, 2, d("2024-03-01"), d("2024-03-04")), ("a", 2, 0, 0, None, None),
                   ("b", 1, 0, 0, None, None), ("b", 2, 1, 1, d("2024-03-02"), d("2024-03-02"))}


def test_audit_counts_snapshots_from_first_to_last(spark):
    key = {c: "x" for c in TRAFFIC_KEY} | {"property_id": 1, "report_date": d("2024-03-01")}
    other = key | {"source": "y"}
    stored = _frame(spark, TRAFFIC_STORE, [key | {"sessions": 5, "ingested_at": ts("2024-03-02 00:00:00")}])
    parsed = _frame(spark, TRAFFIC_STORE, [
        key | {"sessions": 9, "fetched_at": ts("2024-03-04 00:00:00"), "response_id": 2},
        key | {"sessions": 7, "fetched_at": ts("2024-03-03 00:00:00"), "response_id": 1},
        other | {"sessions": 3, "fetched_at": ts("2024-03-03 00:00:00"), "response_id": 1},
    ], fetched_at="timestamp", response_id="bigint")
    got = {r["source"]: (r["snapshots"], r["first_sessions"], r["last_sessions"], r["changed"])
           for r in merge.restatement_audit(stored, parsed).collect()}
    assert got == {"x": (3, 5, 9, True), "y": (1, 3, 3, False)}


def test_only_counts_restated_to_zero_are_stale(spark):
    def row(event, count, **when):
        return {"property_id": 1, "report_date": d("2024-03-01"), "conversion_event": event, "source": "s",
                "medium": "m", "conversions": count} | when
    early, late = ts("2024-03-02 00:00:00"), ts("2024-03-03 00:00:00")
    final = _frame(spark, CONVERSION_STORE, [row(e, 4, ingested_at=early) for e in ("zeroed", "restored", "alone")])
    parsed = _frame(spark, CONVERSION_STORE, [
        row("zeroed", 4, fetched_at=early, response_id=1), row("zeroed", 0, fetched_at=late, response_id=2),
        row("restored", 0, fetched_at=early, response_id=1), row("restored", 4, fetched_at=late, response_id=2),
    ], fetched_at="timestamp", response_id="bigint")
    got = merge.stale_conversions(parsed, final).collect()
    assert [(r["conversion_event"], r["conversions"]) for r in got] == [("zeroed", 4)]


def test_later_response_adds_rows_outside_its_own_dates(spark):
    row = {"property_id": 1, "report_date": d("2024-03-05"), "conversion_event": "purchase", "source": "s",
           "medium": "m", "conversions": 2, "fetched_at": ts("2024-03-08 00:00:00"), "response_id": 2}
    parsed = _frame(spark, CONVERSION_STORE, [row], fetched_at="timestamp", response_id="bigint")
    answers = spark.createDataFrame(
        [(1, ts("2024-03-06 00:00:00"), 1, d("2024-03-03"), d("2024-03-06")),
         (2, ts("2024-03-08 00:00:00"), 1, d("2024-03-06"), d("2024-03-08"))],
        "response_id long, fetched_at timestamp, property_id long, date_from date, date_to date")
    final = merge.replace_dates_conversions(_frame(spark, CONVERSION_STORE, []), parsed, answers)
    assert [r["conversions"] for r in final.collect()] == [2]


def test_feed_is_ordered_and_keeps_nulls(spark, scratch):
    rows = [{"property_id": 1, "report_date": d("2024-03-01") + dt.timedelta(days=i), "sessions": i}
            for i in (2, 0, 1)]
    summary = _frame(spark, SUMMARY, rows)
    export_feed(summary, scratch)
    lines = [json.loads(r.value) for r in spark.read.text(scratch).collect()]
    assert all(set(line) == {f.name for f in SUMMARY} and line["top_source"] is None for line in lines)
    assert sorted(map(tuple, read_feed(spark, scratch).collect()), key=str) == \
        sorted(map(tuple, summary.collect()), key=str)
    views = kpis.dashboard_views(read_feed(spark, scratch), _sites(spark))
    assert [r["property_id"] for r in views["no_data"].collect()] == [2]
    assert [r["sessions"] for r in views["sessions_series"].collect()] == [0, 1, 2]
