"""Reach, overlap and durations over date ranges, from stored summaries only."""

import datetime as dt
from itertools import combinations

import pytest

from siteledger.operators import date_summaries
from siteledger.operators.sessions import sessionize

from visits import frame, random_log, visits_of

FROM, TO = dt.date(2024, 3, 2), dt.date(2024, 3, 5)


@pytest.fixture(scope="module")
def log():
    return random_log(11, count=3000, users=400)


@pytest.fixture(scope="module")
def inside(log):
    return [v for v in visits_of(log) if FROM <= v["start"].date() <= TO]


def stored(spark, log, scratch, store):
    store(sessionize(frame(spark, log)), scratch)
    return spark.read.parquet(scratch)


def grouped(visits, *keys):
    groups = {}
    for visit in visits:
        groups.setdefault(tuple(visit[k] for k in keys), []).append(visit)
    return groups


@pytest.mark.parametrize("visitors_a_bitmap", [16_384, 50])
def test_reach_counts_each_visitor_once(spark, log, inside, scratch, monkeypatch, visitors_a_bitmap):
    monkeypatch.setattr(date_summaries, "VISITORS_A_BITMAP", visitors_a_bitmap)
    table = stored(spark, log, scratch, date_summaries.store_reach)
    found = {tuple(r) for r in date_summaries.campaign_reach(table, FROM, TO).collect()}
    site = {s: len({v["user"] for v in vs}) for (s,), vs in grouped(inside, "site").items()}
    assert found == {(*key, len(vs), len({v["user"] for v in vs}), site[key[0]])
                     for key, vs in grouped(inside, "site", "source", "medium", "campaign").items()}


def test_overlap_of_each_two_sources(spark, log, inside, scratch):
    table = stored(spark, log, scratch, date_summaries.store_source_sketches)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in date_summaries.audience_overlap(table, FROM, TO).collect()}
    users = {key: {v["user"] for v in vs} for key, vs in grouped(inside, "site", "source").items()}
    expected = {}
    for site in (1, 2):
        own = sorted((s for i, s in users if i == site), key=lambda s: (s is None, s or ""))
        for a, b in combinations(own, 2):
            one, other = users[site, a], users[site, b]
            expected[site, a, b] = len(one), len(other), len(one & other)
    # So few visitors fit into a sketch whole, which makes the estimates exact.
    assert found == expected


def test_durations_lie_near_their_ranks(spark, log, inside, scratch):
    table = stored(spark, log, scratch, date_summaries.store_source_sketches)
    found = date_summaries.visit_durations(table, FROM, TO).collect()
    groups = grouped(inside, "site", "source")
    assert {tuple(r)[:2] for r in found} == set(groups)
    for site, source, visits, *quantiles in found:
        durations = [(v["events"][-1]["ts"] - v["start"]) // dt.timedelta(microseconds=1)
                     for v in groups[site, source]]
        assert visits == len(durations) and quantiles == sorted(quantiles)
        for share, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in durations
            assert sum(d < value for d in durations) <= (share + 0.02) * visits
            assert sum(d <= value for d in durations) >= (share - 0.02) * visits
