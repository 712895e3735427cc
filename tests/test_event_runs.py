"""Daily runs on the event log: what was known when, and what runs carry on."""

import datetime as dt

from pyspark.sql import functions as F

from siteledger.operators.reports import conversions_report, traffic_report
from siteledger.operators.sessions import sessionize, visit_buckets
from siteledger.operators.summary import daily_summary
from siteledger.plans import runs
from siteledger.sources.events import midnight

from visits import START, frame, random_log

AT = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def rows_of(table):
    return sorted(map(str, table.collect()))


def test_each_date_ends_as_its_last_run_knew_it(spark, scratch):
    events = frame(spark, random_log(5, count=250, days=3, late_days=6)).checkpoint()
    found = {tuple(r[:9]) for r in runs.replay_event_runs(spark, events, scratch, AT).collect()}
    expected = set()
    for day in range(3):
        date = START.date() + dt.timedelta(days=day)
        known = events.where(F.col("received_at") < F.lit(midnight(date, 4)))
        rows = daily_summary(traffic_report(known, date, date), conversions_report(known, date, date), date, date, AT)
        expected |= {tuple(r[:9]) for r in rows.collect()}
    assert found == expected and found
    assert sessionize(events).where(F.col("report_date") == START.date()).count() > 0


def test_replay_goes_on_with_the_first_run_not_completed(spark, scratch, monkeypatch):
    events = frame(spark, random_log(6, count=60, days=1)).checkpoint()
    done, run = [], runs.run_events

    def stopped(*args):
        if len(done) == 2:
            raise RuntimeError("stopped")
        run(*args)
        done.append(args[3])

    monkeypatch.setattr(runs, "run_events", stopped)
    try:
        runs.replay_event_runs(spark, events, scratch, AT)
    except RuntimeError:
        pass
    monkeypatch.setattr(runs, "run_events", lambda *args: (run(*args), done.append(args[3])))
    resumed = rows_of(runs.replay_event_runs(spark, events, scratch, AT))
    assert done == [START.date() + dt.timedelta(days=i) for i in range(4)]
    monkeypatch.undo()
    assert resumed == rows_of(runs.replay_event_runs(spark, events, f"{scratch}/again", AT))
