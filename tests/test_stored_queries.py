"""Queries of the stored tables on hand-made rows."""

import datetime as dt

import pytest

from siteledger.plans import dashboard, stores
from siteledger.schemas import CONVERSION_STORE, TRAFFIC_STORE

from helpers import d

AT = dt.datetime(2024, 3, 9, 6, 0)


@pytest.fixture(scope="module")
def tables(spark):
    """A folder with five days of traffic on two sites, and one day with conversions."""
    from siteledger.session import workspace_dir
    folder = workspace_dir(spark, "test")
    rows = [(site, d(f"2024-03-0{day}"), "search", "organic", "x", "desktop", "PE", 10 * day + site, 5, day, 4, 0.5,
             1.0, 0.5, 9, AT) for site in (1, 2) for day in range(1, 6)]
    spark.createDataFrame(rows, TRAFFIC_STORE).write.parquet(f"{folder}/traffic_store.parquet")
    sales = [(1, d("2024-03-03"), "buy", "search", "organic", 3, 9.5, AT)]
    spark.createDataFrame(sales, CONVERSION_STORE).write.parquet(f"{folder}/conversion_store.parquet")
    return folder


def days(table):
    return sorted((r["property_id"], r["report_date"].day) for r in table.collect())


def test_date_ranges_are_inclusive_and_open_ends_allowed(spark, tables):
    assert days(stores.scan_table(spark, tables, "2024-03-02", "2024-03-03")) == [(1, 2), (1, 3), (2, 2), (2, 3)]
    assert len(days(stores.scan_table(spark, tables, None, None))) == 10
    assert days(stores.scan_table(spark, tables, "2024-03-05", None)) == [(1, 5), (2, 5)]
    assert days(stores.scan_table(spark, tables, None, None, "conversions")) == [(1, 3)]


def test_the_window_has_four_dates(spark, tables):
    assert days(stores.rolling_window(spark, tables, "2024-03-05")) == [(s, i) for s in (1, 2) for i in (2, 3, 4, 5)]
    assert days(stores.rolling_window(spark, tables, "2024-03-07", 2)) == [(1, 5), (2, 5)]


def test_users_series_runs_from_the_oldest_day(spark, tables):
    rows = [tuple(r) for r in dashboard.users_series(spark, tables).collect()]
    assert [(r[0], r[1], r[2].day, *r[4:]) for r in rows] == [(s, i, i, i, 5) for s in (1, 2) for i in range(1, 6)]


def test_refresh_leaves_other_dates_untouched(spark, tables, scratch):
    early, later = AT, AT + dt.timedelta(days=1)
    stores.refresh_summary(spark, tables, "2024-03-01", "2024-03-04", scratch, early)
    renewed = stores.refresh_summary(spark, tables, "2024-03-03", "2024-03-05", scratch, later)
    assert {r["updated_at"] for r in renewed.collect()} == {later}
    found = {(r["property_id"], r["report_date"].day): (r["sessions"], r["conversions"], r["updated_at"])
             for r in spark.read.parquet(scratch).collect()}
    assert found == {(s, i): (10 * i + s, 3 * ((s, i) == (1, 3)), early if i < 3 else later)
                     for s in (1, 2) for i in range(1, 6)}


def test_overlapping_batches_keep_the_later_time(spark, tables):
    table = stores.upsert_summary(spark, tables, (("2024-03-01", "2024-03-03"), ("2024-03-03", "2024-03-04")))
    times = {(r["property_id"], r["report_date"].day): r["updated_at"] for r in table.collect()}
    assert len(times) == 8
    first, second = sorted(set(times.values()))
    assert {key for key, at in times.items() if at == second} == {(1, 3), (1, 4), (2, 3), (2, 4)} and first < second
