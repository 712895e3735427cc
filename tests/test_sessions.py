"""Visits and the four event-log reports on hand-checked edge cases:
a gap of exactly 30 minutes, a visit across midnight, a redelivered row and
a first visit that is first in the visitor's whole history."""

import datetime as dt

import pytest

from siteledger.operators import reports, sessions
from siteledger.operators.summary import daily_summary

from helpers import as_dicts, d, events_frame

ROWS = [
    (1, "2024-03-01 10:00:00", 1, "view", "search", "/a", 0, 0, 4000),
    (2, "2024-03-01 10:30:00", 1, "purchase", "social", "/b", 1, 20, 1000),
    (2, "2024-03-01 10:30:00", 1, "purchase", "social", "/b", 1, 20, 1000),
    (3, "2024-03-01 11:00:01", 1, "view", "social", "/a", 0, 0, 1000),
    (4, "2024-03-01 23:59:58", 2, "view", "search", "/a", 0, 0, 350),
    (5, "2024-03-02 00:00:03", 2, "click", "search", "/a", 0, 0, 0),
    (6, "2024-03-02 09:00:00", 1, "signup", "search", "/b", 0.5, 0, 125),
]


@pytest.fixture(scope="module")
def events(spark):
    return events_frame(spark, ROWS)


def test_sessions_split_on_gaps_over_30_minutes(events):
    visits = sessions.sessionize(events).collect()
    starts = sorted((v["user_id"], str(v["session_start"])) for v in visits)
    assert len(visits) == 4
    assert [s[0] for s in starts] == [1, 1, 1, 2]
    by_events = sorted((v["events"], v["duration_us"]) for v in visits)
    assert by_events == [(1, 0), (1, 0), (2, 5_000_000), (2, 1_800_000_000)]
    firsts = [v for v in visits if v["is_first_session"]]
    assert len(firsts) == 2


def test_attribution_takes_first_event_source(events):
    rows = {r["event_id"]: r for r in
            sessions.session_attribution(events).collect()}
    assert len(rows) == 6
    assert rows[2]["session_source"] == "search"
    assert rows[3]["session_source"] == "social"
    assert rows[5]["session_start"] == rows[4]["ts"]


def test_traffic_report(events):
    got = as_dicts(reports.traffic_report(events), ["report_date", "source"])
    metrics = ["sessions", "total_users", "new_users", "engaged_sessions",
               "engagement_rate", "avg_session_duration", "bounce_rate",
               "screen_page_views"]
    expected = {
        (d("2024-03-01"), "search"): (2, 2, 2, 1, 0.5, 902.5, 0.5, 2),
        (d("2024-03-01"), "social"): (1, 1, 0, 0, 0.0, 0.0, 1.0, 1),
        (d("2024-03-02"), "search"): (1, 1, 0, 1, 1.0, 0.0, 0.0, 0),
    }
    assert set(got) == set(expected)
    for k, vals in expected.items():
        assert tuple(got[k][m] for m in metrics) == pytest.approx(vals)


def test_events_report(events):
    got = as_dicts(reports.events_report(events), ["report_date", "event_name"])
    assert {k: (v["event_count"], v["total_users"]) for k, v in got.items()} == {
        (d("2024-03-01"), "view"): (3, 2),
        (d("2024-03-01"), "purchase"): (1, 1),
        (d("2024-03-02"), "click"): (1, 1),
        (d("2024-03-02"), "signup"): (1, 1),
    }


def test_pages_report_rounds_average_per_user(events):
    got = as_dicts(reports.pages_report(events), ["report_date", "page_path"])
    assert {k: (v["screen_page_views"], v["total_users"],
                v["avg_engagement_time"]) for k, v in got.items()} == {
        (d("2024-03-01"), "/a"): (3, 2, 2.67),
        (d("2024-03-01"), "/b"): (0, 1, 1.0),
        (d("2024-03-02"), "/a"): (0, 1, 0.0),
        (d("2024-03-02"), "/b"): (0, 1, 0.12),
    }


def test_conversions_credit_the_session_source(events):
    got = reports.conversions_report(events).collect()
    assert [(r["report_date"], r["conversion_event"], r["source"],
             r["conversions"], r["total_revenue"]) for r in got] == [
        (d("2024-03-01"), "purchase", "search", 1, 20.0)]


def test_summary_from_event_reports(events):
    summary = daily_summary(reports.traffic_report(events),
                            reports.conversions_report(events))
    got = as_dicts(summary, ["report_date"])
    one = got[(d("2024-03-01"),)]
    assert (one["sessions"], one["total_users"], one["new_users"],
            one["conversions"], one["top_source"]) == (3, 3, 2, 1, "search")
    assert one["engagement_rate"] == pytest.approx(0.25)
    assert one["conversion_rate"] == pytest.approx(1 / 3)
    two = got[(d("2024-03-02"),)]
    assert (two["sessions"], two["engagement_rate"], two["conversions"],
            two["conversion_rate"]) == (1, 1.0, 0, 0.0)


def test_null_visitor_counts_as_event_not_user(spark):
    ev = events_frame(spark, [
        (10, "2024-03-05 08:00:00", None, "view", None, "/a", 0, 0, None),
        (11, "2024-03-05 08:01:00", 7, "view", None, "/a", 0, 0, None),
    ])
    row = reports.events_report(ev).collect()[0]
    assert (row["event_count"], row["total_users"]) == (2, 1)
    assert sessions.sessionize(ev).count() == 1


def test_long_visit_across_many_days_stays_one_session(spark):
    # A visitor active every 20 minutes for three days: one session, cut
    # into time buckets internally and stitched back together.
    rows = []
    for i in range(3 * 72):
        stamp = (dt.datetime(2024, 3, 1) + dt.timedelta(minutes=20 * i)
                 ).isoformat(sep=" ")
        rows.append((100 + i, stamp, 9, "scroll", "search" if i == 0 else None,
                     "/x", 0, 0, 10))
    ev = events_frame(spark, rows)
    visits = sessions.sessionize(ev).collect()
    assert len(visits) == 1
    assert visits[0]["events"] == 216
    assert visits[0]["source"] == "search"


def _brute_force_visits(rows, gap_minutes=30):
    """Sessions of (user, start, events) by walking each visitor's sorted,
    de-duplicated events in plain Python."""
    seen, by_user = set(), {}
    for r in rows:
        if r[2] is None or r[0] in seen:
            continue
        seen.add(r[0])
        by_user.setdefault(r[2], []).append((dt.datetime.fromisoformat(r[1]),
                                             r[0]))
    out = set()
    for uid, evs in by_user.items():
        evs.sort()
        start, prev, n = evs[0][0], evs[0][0], 0
        for t, _ in evs:
            if (t - prev).total_seconds() > gap_minutes * 60:
                out.add((uid, start, n))
                start, n = t, 0
            prev, n = t, n + 1
        out.add((uid, start, n))
    return out


@pytest.mark.parametrize("gap_minutes", [1, 7, 30, 60, 1440])
def test_visits_equal_a_walk_for_any_gap(spark, gap_minutes):
    # Irregular activity: bursts, gaps just under and over 30 minutes, a
    # copy of a row, a visitor without id, and visits across bucket edges.
    import random
    rnd = random.Random(5)
    rows, eid = [], 0
    for uid in [1, 2, 3, None]:
        t = dt.datetime(2024, 3, 1, 23, 10)
        for _ in range(60):
            t += dt.timedelta(seconds=rnd.choice([5, 61, 1799, 1800, 1801,
                                                  3600, 40]))
            eid += 1
            rows.append((eid, t.isoformat(sep=" "), uid, "view", "search",
                         "/a", 0, 0, 1))
    rows.append(rows[10])
    got = {(r["user_id"], r["session_start"].replace(tzinfo=None),
            r["events"])
           for r in sessions.sessionize(events_frame(spark, rows),
                                        gap_minutes=gap_minutes)
           .collect()}
    assert got == _brute_force_visits(rows, gap_minutes)


def test_events_are_dealt_out_once_to_build_buckets(spark, capsys):
    events = events_frame(spark, [(1, "2024-03-02 10:00:00", 1, "view", "search", "/a", 0, 0, 5)])
    sessions.summed_buckets(events).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
