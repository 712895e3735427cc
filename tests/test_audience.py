"""Audience measures against plain walks over small, random event logs with
copies, equal times and events of unknown visitors."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from siteledger.operators import audience
from siteledger.operators.sessions import sessionize
from siteledger.schemas import PROPERTIES, TRAFFIC_STORE

from helpers import d, events_frame, ts

STEPS = list(audience.FUNNEL)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    start = dt.datetime(2024, 2, 28, 22)
    out = [(i, (start + dt.timedelta(hours=draw.choice(range(0, 1100, 5)))).isoformat(" "),
            draw.choice([None, *range(1, 25)]), draw.choice([*STEPS, "Purchase"]),
            "search", "/", 0, 0, 0) for i in range(1, 320)]
    # Steps of one visitor at one time, in and out of the order of their ids.
    out += [(400 + i, "2024-03-05 10:00:00", 50, s, None, "/", 0, 0, 0) for i, s in enumerate(STEPS)]
    out += [(500 - i, "2024-03-05 10:00:00", 51, s, None, "/", 0, 0, 0) for i, s in enumerate(STEPS)]
    return out + out[::7]


def _date(row):
    return dt.date.fromisoformat(row[1][:10])


def test_active_users_equal_sets_of_each_window(spark, rows):
    got = {r["report_date"]: (r["users_1d"], r["users_7d"], r["users_28d"])
           for r in audience.active_users(events_frame(spark, rows)).collect()}
    first, last = min(map(_date, rows)), max(map(_date, rows))
    dates = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    assert got == {day: tuple(len({r[2] for r in rows if r[2] is not None
                                   and 0 <= (day - _date(r)).days < n}) for n in (1, 7, 28))
                   for day in dates}


def test_funnel_equals_a_walk_in_order(spark, rows):
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for user in {r[2] for r in rows} - {None}:
        step, entry = 0, None
        for row in sorted({r for r in rows if r[2] == user}, key=lambda r: (r[1], r[0])):
            if step < 4 and row[3] == STEPS[step]:
                entry = entry or _date(row)
                expected[entry][step] += 1
                step += 1
    got = {r["entry_date"]: [r[c] for c in audience.FUNNEL.values()]
           for r in audience.purchase_funnel(events_frame(spark, rows)).collect()}
    assert got == dict(expected)
    assert any(counts[3] for counts in got.values())


def test_retention_equals_sets_of_weeks(spark, rows):
    monday = lambda date: date - dt.timedelta(days=date.weekday())
    weeks = defaultdict(set)
    for r in rows:  # all events stand five hours apart or more, or share their time
        if r[2] is not None:
            weeks[r[2]].add(monday(_date(r)))
    last = max(map(_date, rows))
    expected = {}
    for cohort in {min(w) for w in weeks.values()}:
        members = [w for w in weeks.values() if min(w) == cohort]
        for n in range(1, (monday(last) - cohort).days // 7 + 1):
            back = sum(cohort + dt.timedelta(weeks=n) in w for w in members)
            expected[cohort, n] = (len(members), back, back / len(members))
    got = {(r["cohort_week"], r["week_number"]): (r["new_visitors"], r["returning_visitors"], r["return_rate"])
           for r in audience.user_retention(sessionize(events_frame(spark, rows)), last).collect()}
    assert got == expected


@pytest.mark.parametrize("zone, day", [("America/Sao_Paulo", "2024-03-01"), ("Nowhere/At_All", "2024-03-02"),
                                       (None, "2024-03-02")])
def test_reconciled_days_follow_the_zone_of_the_site(spark, zone, day):
    events = events_frame(spark, [(1, "2024-03-02 02:30:00", 1, "view", None, "/", 0, 0, 0)])
    sites = spark.createDataFrame([(1, "a", "USD", zone, ts("2024-01-01 00:00:00"))], PROPERTIES)
    values = {"property_id": 1, "report_date": d("2024-03-01"), "sessions": 4, "new_users": 2,
              "screen_page_views": 9}
    stored = spark.createDataFrame([tuple(values.get(f.name) for f in TRAFFIC_STORE)],
                                   "struct<" + ",".join(f"{f.name}:{f.dataType.simpleString()}"
                                                        for f in TRAFFIC_STORE) + ">")
    got = {r["report_date"]: r for r in audience.reconcile_traffic(stored, sessionize(events), sites).collect()}
    assert got[d(day)]["log_sessions"] == got[d(day)]["log_new_users"] == 1
    assert got[d("2024-03-01")]["stored_sessions"] == 4
    assert got[d("2024-03-01")]["sessions_gap"] == (-0.75 if day == "2024-03-01" else None)
    assert len(got) == (1 if day == "2024-03-01" else 2)
