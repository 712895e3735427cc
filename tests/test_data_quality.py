"""Unusual days and late data against plain versions."""

import datetime as dt
import random

import pytest

from siteledger.operators.data_quality import late_data_profile, unusual_days

from visits import frame, random_log

SUMMARY = ("property_id long, report_date date, sessions long, total_users long, engagement_rate double, "
           "conversions long")


def median(values):
    return sorted(values)[(len(values) - 1) // 2]


def test_unusual_days_equal_a_walk_over_earlier_weeks(spark):
    draw = random.Random(4)
    rows = []
    for site in (1, 2):
        for day in range(80):
            if draw.random() < 0.9:
                peak = draw.choice([1] * 8 + [0, 9])
                rows.append((site, dt.date(2024, 1, 1) + dt.timedelta(days=day), peak * draw.randint(90, 110),
                             5 if site == 1 else peak * draw.randint(40, 60), draw.choice([0.1, 0.2, 0.3, 0.7000004]), 0))
    expected = {}
    for site, date, *values in rows:
        for i, kpi in enumerate(("sessions", "total_users", "engagement_rate", "conversions")):
            earlier = [round(r[2 + i], 6) for r in rows
                       if r[0] == site and r[1] < date and r[1].weekday() == date.weekday()]
            if len(earlier) >= 4:
                value, middle = round(values[i], 6), median(earlier)
                spread = median([round(abs(x - middle), 6) for x in earlier])
                expected[site, date, kpi] = (value, middle, spread,
                                             round(abs(value - middle), 6) > round(5 * spread, 6))
    found = unusual_days(spark.createDataFrame(rows, SUMMARY)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected
    assert 5 < sum(r["is_unusual"] for r in found) < len(found)


def test_the_given_example(spark):
    rows = [(1, dt.date(2024, 1, 1) + dt.timedelta(days=7 * i), n, 1, 0.5, 1)
            for i, n in enumerate([90, 100, 110, 400, 40])]
    found = unusual_days(spark.createDataFrame(rows, SUMMARY)).where("kpi = 'sessions'").first()
    assert tuple(found)[3:] == (40, 100, 10, True)


def test_late_data_profile_counts_each_event_and_visitor_once(spark):
    rows = random_log(31, count=500) + [r | {"property_id": 3, "user_id": None, "event_id": r["event_id"] + 10_000}
                                        for r in random_log(32, count=30)]
    expected = {}
    for site in (1, 2, 3):
        own = {r["event_id"]: r for r in rows if r["property_id"] == site}.values()
        after = lambda r: max((r["received_at"].date() - r["ts"].date()).days, 0)
        visitors = {}
        for r in own:
            if r["user_id"] is not None:
                key = r["user_id"], r["ts"].date()
                visitors[key] = min(visitors.get(key, 99), after(r))
        for k in range(max(map(after, own)) + 1):
            expected[site, k] = (
                sum(after(r) <= k for r in own) / len(own),
                sum(v <= k for v in visitors.values()) / len(visitors) if visitors else None)
    found = {(r[0], r[1]): (r[2], r[3]) for r in late_data_profile(frame(spark, rows)).collect()}
    assert found.keys() == expected.keys()
    for key, shares in expected.items():
        assert found[key] == pytest.approx(shares)
