"""Device and landing-page breakdowns against a brute-force walk of each
visitor's events in plain Python.

The rows are random but seeded, with odd rows mixed in: redelivered copies,
equal timestamps ordered by event id, visits with no page view, a page view
with a NULL path, NULL devices and events of an unknown visitor.
"""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

import visits
from siteledger.operators import reports
from siteledger.schemas import WEB_EVENTS

UTC = dt.timezone.utc
START = dt.datetime(2024, 3, 1, 22, 0, tzinfo=UTC)
DEVICES = ["desktop", "mobile", "tablet", None]
PATHS = ["/", "/a", "/b", None]
GAP = dt.timedelta(minutes=30)


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    rows = []
    for eid in range(1, n + 1):
        site = rnd.choice([1, 2])
        user = rnd.choice([None, 1, 2, 3, 4, 5, 6])
        t = START + dt.timedelta(minutes=rnd.choice(range(0, 300, 7)),
                                 seconds=rnd.choice([0, 0, 5, 30]))
        view = rnd.random() < 0.5
        credit = Decimal("1") if rnd.random() < 0.05 else Decimal("0")
        rows.append((eid, site, t, t, user,
                     "page_view" if view else "click", "search", "organic",
                     "(not set)", rnd.choice(DEVICES), "X",
                     rnd.choice(PATHS), view, credit, Decimal("0"), 0))
    # Redelivered copies repeat the whole row.
    rows += [rows[i] for i in range(0, n, 9)]
    return rows


def _brute_sessions(rows):
    events = {}
    for r in rows:
        if r[4] is not None:
            events[r[0]] = r
    by_user = defaultdict(list)
    for r in events.values():
        by_user[(r[1], r[4])].append(r)
    out = []
    for evs in by_user.values():
        evs.sort(key=lambda r: (r[2], r[0]))
        cur = []
        for r in evs:
            if cur and r[2] - cur[-1][2] > GAP:
                out.append(cur)
                cur = []
            cur.append(r)
        out.append(cur)
    visits = []
    for s in out:
        first, last = s[0], s[-1]
        views = [r for r in s if r[12]]
        engaged = ((last[2] - first[2]).total_seconds() > 10
                   or len(views) >= 2 or sum(r[13] for r in s) > 0)
        visits.append({"site": first[1], "date": first[2].date(),
                       "device": first[9], "engaged": engaged,
                       "landing": views[0][11] if views else None})
    return visits


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(_rows(), WEB_EVENTS)


def _expected(key):
    groups = defaultdict(lambda: [0, 0])
    for v in _brute_sessions(_rows()):
        g = groups[(v["site"], v["date"], v[key])]
        g[0] += 1
        g[1] += v["engaged"]
    return groups


def test_sessions_by_device_matches_brute_force(frame):
    got = {(r["property_id"], r["report_date"], r["device_category"]):
           (r["sessions"], r["engaged_sessions"], r["engagement_rate"])
           for r in reports.sessions_by_device(frame).collect()}
    want = {k: (s, e, e / s) for k, (s, e) in _expected("device").items()}
    assert set(got) == set(want)
    for k, (s, e, rate) in want.items():
        assert got[k][:2] == (s, e)
        assert got[k][2] == pytest.approx(rate)


def test_landing_pages_match_brute_force(frame):
    got = {(r["property_id"], r["report_date"], r["landing_page"]):
           (r["sessions"], r["engaged_sessions"], r["bounce_rate"])
           for r in reports.landing_pages_report(frame).collect()}
    want = {k: (s, e, (s - e) / s)
            for k, (s, e) in _expected("landing").items()}
    assert set(got) == set(want)
    assert any(k[2] is None for k in want)
    for k, (s, e, rate) in want.items():
        assert got[k][:2] == (s, e)
        assert got[k][2] == pytest.approx(rate)


def test_landing_page_cannot_mix_with_event_metrics(frame):
    with pytest.raises(ValueError):
        reports.run_report(frame, ["landingPage"], ["eventCount"])


def test_visitors_are_counted_where_their_events_lie(spark):
    for report in (reports.events_report, reports.pages_report):
        plan = report(visits.frame(spark, visits.random_log(5, count=30)))._jdf.queryExecution().executedPlan().toString()
        # Events move once, and then the sums of each group.
        assert plan.split("Initial Plan")[-1].count("Exchange hashpartitioning") == 2
