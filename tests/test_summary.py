"""The daily summary over stored tables: unweighted engagement, no fan-out,
top source by total with a code-point tie-break, zero denominators."""

import datetime as dt

import pytest

from siteledger.operators import summary
from siteledger.schemas import CONVERSION_STORE, TRAFFIC_STORE

from helpers import d

T0 = dt.datetime(2024, 3, 6, tzinfo=dt.timezone.utc)


def _traffic(spark, rows):
    return spark.createDataFrame(
        [(1, d(day), src, "organic", "(not set)", dev, "X", s, u, n, 0, rate,
          0.0, 0.0, 0, T0) for day, src, dev, s, u, n, rate in rows],
        TRAFFIC_STORE)


def _conversions(spark, rows):
    return spark.createDataFrame(
        [(1, d(day), ev, src, "cpc", c, 0.0, T0) for day, ev, src, c in rows],
        CONVERSION_STORE)


@pytest.fixture(scope="module")
def stores(spark):
    traffic = _traffic(spark, [
        ("2024-03-01", "search", "desktop", 90, 80, 10, 0.9),
        ("2024-03-01", "social", "mobile", 10, 10, 5, 0.1),
        ("2024-03-02", "search", "desktop", 30, 30, 3, 0.5),
        ("2024-03-02", "search", "mobile", 30, 20, 2, 0.5),
        ("2024-03-02", "social", "desktop", 40, 40, 0, 0.5),
        ("2024-03-04", "social", "desktop", 0, 0, 0, 0.0),
        ("2024-03-04", "search", "desktop", 0, 0, 0, 0.0),
        ("2024-03-05", "social", "desktop", 4, 4, 1, 0.25),
    ])
    conversions = _conversions(spark, [
        ("2024-03-01", "purchase", "search", 3),
        ("2024-03-01", "signup", "social", 2),
        ("2024-03-03", "purchase", "search", 7),
        ("2024-03-04", "purchase", "search", 2),
        ("2024-03-05", "purchase", "social", 6),
    ])
    return traffic, conversions


def test_summary_rows(stores):
    traffic, conversions = stores
    got = {r["report_date"]: r for r in
           summary.daily_summary(traffic, conversions, run_ts=T0).collect()}
    expected = {
        d("2024-03-01"): (100, 90, 15, 0.5, 5, 0.05, "search"),
        d("2024-03-02"): (100, 90, 5, 0.5, 0, 0.0, "search"),
        d("2024-03-04"): (0, 0, 0, 0.0, 2, 0.0, "search"),
        d("2024-03-05"): (4, 4, 1, 0.25, 6, 1.5, "social"),
    }
    assert set(got) == set(expected)
    for day, vals in expected.items():
        r = got[day]
        assert (r["sessions"], r["total_users"], r["new_users"]) == vals[:3]
        assert r["engagement_rate"] == pytest.approx(vals[3])
        assert r["conversions"] == vals[4]
        assert r["conversion_rate"] == pytest.approx(vals[5])
        assert r["top_source"] == vals[6]
        assert r["updated_at"] == T0.replace(tzinfo=None)


def test_summary_date_range(stores):
    traffic, conversions = stores
    rows = summary.daily_summary(traffic, conversions, "2024-03-02",
                                 "2024-03-04", T0).collect()
    assert sorted(r["report_date"] for r in rows) == [d("2024-03-02"),
                                                      d("2024-03-04")]


def test_top_source_tie_and_exact_text(spark):
    traffic = _traffic(spark, [
        ("2024-03-01", "searchly", "desktop", 5, 5, 0, 0.0),
        ("2024-03-01", "Searchly", "desktop", 5, 5, 0, 0.0),
        ("2024-03-01", "searchly ", "desktop", 5, 5, 0, 0.0),
        ("2024-03-01", "", "desktop", 5, 5, 0, 0.0),
    ])
    rows = summary.top_source(traffic).collect()
    assert [(r["top_source"], r["sessions"]) for r in rows] == [("", 5)]
    assert summary.sessions_by_source(traffic).count() == 4
