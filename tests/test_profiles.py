"""Visitor profiles kept by daily runs, against one walk over the whole log."""

import datetime as dt

import pytest

from siteledger.operators.profiles import (added_up, kept_buckets,
                                           read_profiles, update_profiles,
                                           visitor_profiles)
from siteledger.plans import runs

from visits import frame, random_log, visits_of


def test_kept_profiles_equal_those_of_the_whole_log(spark, scratch, monkeypatch):
    rows = random_log(41, count=400, days=4)
    expected = {}
    for visit in visits_of(rows):
        row = expected.setdefault((visit["site"], visit["user"]), [visit["start"], visit["source"], None, None, 0, 0, 0.0])
        row[2:4] = visit["start"], visit["source"]
        row[4] += 1
        row[5] += sum(e["is_page_view"] for e in visit["events"])
        row[6] += float(sum(e["revenue"] or 0 for e in visit["events"]))
    events, update, done = frame(spark, rows).checkpoint(), runs.update_profiles, []

    def stopped(*args):
        if len(done) == 3:
            raise RuntimeError("stopped")
        done.append(args[3])
        update(*args)

    monkeypatch.setattr(runs, "update_profiles", stopped)
    with pytest.raises(RuntimeError):
        runs.replay_profile_runs(spark, events, scratch)
    monkeypatch.undo()
    found = {}
    for r in runs.replay_profile_runs(spark, events, scratch).collect():
        values = [v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in r[2:]]
        found[r[0], r[1]] = [*values[:6], pytest.approx(values[6])]
    assert found == expected


def test_kept_buckets_are_not_moved_again(spark, scratch):
    update_profiles(spark, scratch, frame(spark, random_log(42, count=60)), dt.date(2024, 3, 9))
    path = f"{scratch}/visitor_buckets"
    rows = spark.read.parquet(path).drop("run_date").schema
    with kept_buckets(spark, path, rows) as kept:
        found = visitor_profiles(added_up(spark.table(kept)))
        assert found.count() > 0
        assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert not spark.catalog.tableExists(kept)


def test_runs_keep_earlier_dates_whatever_the_session_overwrites(spark, scratch):
    setting = "spark.sql.sources.partitionOverwriteMode"
    before, rows = spark.conf.get(setting), random_log(43, count=2)[:1]
    spark.conf.set(setting, "static")
    try:
        for day in (1, 2, 2):
            event = rows[0] | {"event_id": day, "user_id": 5, "ts": rows[0]["ts"].replace(day=day)}
            update_profiles(spark, scratch, frame(spark, [event]), dt.date(2024, 3, day))
        assert [r.visits for r in read_profiles(spark, scratch).collect()] == [2]
    finally:
        spark.conf.set(setting, before)
