"""KPI change, trend and label text, and the dashboard readouts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from siteledger.functions import change_label, change_pct, change_trend
from siteledger.operators import kpis
from siteledger.schemas import SUMMARY

from helpers import d

CASES = [
    (None, 10.0, None, "flat", "—"),
    (0.0, 10.0, None, "flat", "—"),
    (200.0, 200.0, 0.0, "flat", "0.0%"),
    (200.0, 201.0, 0.5, "flat", "+0.5%"),
    (200.0, 199.0, -0.5, "flat", "-0.5%"),
    (200.0, 202.0, 1.0, "up", "+1.0%"),
    (400.0, 401.0, 0.25, "flat", "+0.3%"),
    (0.5, 0.25, -50.0, "down", "-50.0%"),
    (10.0, None, -100.0, "down", "-100.0%"),
]


def test_change_labels(spark):
    df = spark.createDataFrame([(p, c) for p, c, *_ in CASES],
                               "prev double, curr double")
    out = (df.withColumn("change", change_pct("curr", "prev"))
           .select("prev", "curr", "change",
                   change_trend("change").alias("trend"),
                   change_label("change").alias("label"))).collect()
    for row, (_, _, change, trend, label) in zip(out, CASES):
        if change is None:
            assert row["change"] is None
        else:
            assert row["change"] == pytest.approx(change)
        assert (row["trend"], row["label"]) == (trend, label)


def test_latest_readout_compares_previous_row(spark):
    t = dt.datetime(2024, 3, 6, tzinfo=dt.timezone.utc)
    summary = spark.createDataFrame([
        (1, d("2024-03-02"), 100, 90, 5, 0.5, 0, 0.0, "search", t),
        (1, d("2024-03-04"), 0, 0, 0, 0.0, 2, 0.0, "search", t),
        (2, d("2024-03-04"), 1234, None, 0, None, 0, 0.0, "", t),
    ], SUMMARY)
    got = {r["property_id"]: r for r in kpis.latest_kpis(summary).collect()}
    one = got[1]
    assert one["prev_date"] == d("2024-03-02")
    assert (one["sessions_delta"], one["users_delta"],
            one["engagement_delta"], one["conversions_delta"]) == (
        "-100.0%", "-100.0%", "-100.0%", "—")
    two = got[2]
    assert (two["sessions_text"], two["users_text"],
            two["engagement_text"]) == ("1,234", "0", "0.0%")
    detail = kpis.daily_detail(summary).where(F.col("property_id") == 2)
    assert detail.collect()[0]["source_text"] == "—"
