"""Queries over the sample tables: results equal the reference SQL run by
DuckDB, the odd tables (NULLs, repeated rows and keys) go through every job
family, and plans keep filters at the scan and Python out of the hot path."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from siteledger.operators import reports
from siteledger.plans import event_log, responses, stores
from siteledger.reference_sql import REFERENCE_SQL

QUERIES = {
    "daily_traffic_totals": stores.daily_traffic_totals,
    "daily_conversion_totals": stores.daily_conversion_totals,
    "sessions_by_source": stores.sessions_by_source,
    "top_source": stores.top_source,
    "join_conversions": stores.join_conversions,
    "join_top_source": stores.join_top_source,
    "events_report": event_log.events_report,
}
TABLES = ["web_events", "traffic_store", "conversion_store"]


def _normalise(rows):
    out = []
    for r in rows:
        out.append(tuple(round(v, 9) if isinstance(v, float) else v
                         for v in r))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM "
                    f"read_parquet('{sf001}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, sf001, duck, name):
    df = QUERIES[name](spark, sf001)
    expected = duck.execute(REFERENCE_SQL[name]).fetchall()
    cols = [c[0] for c in duck.description]
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert _normalise(got) == _normalise(expected)


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_odd_tables_through_each_job_family(spark, odd):
    summary = stores.daily_summary(spark, odd)
    assert summary.groupBy("property_id", "report_date").count() \
        .where(F.col("count") > 1).count() == 0
    assert event_log.traffic_report(spark, odd).count() > 0
    parsed = responses.parse_traffic(spark, odd)
    dup = parsed.groupBy("response_id", "report_date", "source", "medium",
                         "campaign", "device_category", "country").count()
    assert dup.where(F.col("count") > 1).count() == 0
    upserted = responses.upsert_traffic(spark, odd)
    assert upserted.groupBy(*upserted.columns[:7]).count() \
        .where(F.col("count") > 1).count() == 0


def _plan(df):
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")


def test_event_scan_pushes_filters(spark, sf001):
    plan = _plan(event_log.scan_events(spark, sf001, property_id=1))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and "EqualTo(property_id,1)" in pushed[0]
    assert "GreaterThanOrEqual(ts," in pushed[0] and "LessThan(ts," in pushed[0]


def test_reports_select_dates_before_removing_copies(spark, sf001):
    log = event_log.web_events(spark, sf001)
    for report in (reports.events_report, reports.pages_report):
        scans = [line for line in _plan(report(log, "2026-03-01", "2026-03-04"))
                 .splitlines() if "PushedFilters" in line]
        assert len(scans) == 1
        assert "GreaterThanOrEqual(ts," in scans[0] and "LessThan(ts," in scans[0]


def test_visits_scan_the_log_once(spark, sf001):
    plan = _plan(event_log.sessionize(spark, sf001))
    assert plan.count("PushedFilters") == 1


def test_typing_reads_only_its_report(spark, sf001):
    scans = [line for line in _plan(responses.parse_traffic(spark, sf001))
             .splitlines() if "PushedFilters" in line]
    assert scans and all("EqualTo(report,traffic)" in line for line in scans)


def test_no_python_in_report_plans(spark, sf001):
    for fn in (event_log.traffic_report, event_log.conversions_report,
               stores.daily_summary):
        plan = _plan(fn(spark, sf001))
        assert "BatchEvalPython" not in plan
        assert "ArrowEvalPython" not in plan


def test_landed_log_has_declared_types(spark, scratch):
    from helpers import events_frame
    from siteledger.schemas import WEB_EVENTS
    from siteledger.sources.events import ingest_events
    rows = [(i, f"2024-03-0{1 + i % 3} 10:00:00", i, "view", None, "/", 0, 0, 0) for i in (1, 2, 3, 3)]
    for _ in range(2):
        landed = ingest_events(events_frame(spark, rows), scratch)
        assert [(f.name, f.dataType) for f in landed.schema] == [(f.name, f.dataType) for f in WEB_EVENTS]
        assert sorted(r.event_id for r in landed.collect()) == [1, 2, 3]


def test_a_stopped_write_is_no_table(spark, scratch):
    from siteledger.sources.tables import table_exists
    spark.range(1).write.parquet(f"{scratch}/_temporary/0")
    assert not table_exists(spark, scratch)
    # Stopped while committing: one date is in place, the success mark isn't.
    spark.range(1).write.parquet(f"{scratch}/report_date=2024-03-01")
    assert not table_exists(spark, scratch)
    spark.range(1).write.parquet(f"{scratch}-whole")
    assert table_exists(spark, f"{scratch}-whole")
