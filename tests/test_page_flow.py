"""Frequent routes and page weights against plain versions."""

import numpy as np
import pytest

from siteledger.operators.page_flow import (frequent_page_paths,
                                            page_importance, viewed_pages)

from visits import frame, random_log, visits_of


def pages_of(rows):
    """Pages of each visit with a page view, by site."""
    sites = {}
    for visit in visits_of(rows):
        pages = [e["page_path"] for e in visit["events"] if e["is_page_view"]]
        if pages:
            sites.setdefault(visit["site"], []).append(pages)
    return sites


def test_page_views_move_without_traffic_dimensions(spark, scratch):
    frame(spark, random_log(3, count=30)).write.parquet(scratch)
    events = spark.read.parquet(scratch)
    plan = viewed_pages(events)._jdf.queryExecution().executedPlan().toString()
    assert "page_path" in plan and "campaign" not in plan and "country" not in plan


def test_paths_of_long_visits_are_whole_and_count_once(spark):
    rows = random_log(23, count=300)
    # A made-up robot walks the same long route on two days.
    rows += [rows[0] | {"event_id": 7000 + 100 * day + i, "user_id": 77, "is_page_view": True, "property_id": 1,
                        "page_path": f"/{i % 3}", "ts": rows[0]["ts"].replace(day=2 + day, hour=3, minute=i)}
             for day in range(2) for i in range(9)]
    events = frame(spark, rows).checkpoint()
    whole, cut = ({(r["property_id"], tuple(r["path"]), r["visits"], r["share"])
                   for r in frequent_page_paths(events, piece=piece).collect()} for piece in (200, 2))
    assert cut == whole and max(len(path) for _, path, *_ in cut) == 9


@pytest.mark.parametrize("share", [0.001, 0.01])
def test_frequent_paths_equal_a_count_of_all_runs(spark, share):
    rows = random_log(21, count=900, users=8)
    # A made-up robot walks the same long route twice.
    at = rows[0]["ts"]
    rows += [rows[0] | {"event_id": 7000 + 100 * day + i, "user_id": 77, "is_page_view": True, "property_id": 1,
                        "page_path": f"/{i % 7}", "ts": at.replace(day=2 + day, hour=3, minute=i)}
             for day in range(2) for i in range(12)]
    expected = {}
    for site, visits in pages_of(rows).items():
        counts = {}
        for pages in visits:
            once = [p for i, p in enumerate(pages) if i == 0 or pages[i - 1] != p]
            for path in {tuple(once[i:j]) for i in range(len(once)) for j in range(i + 2, len(once) + 1)}:
                counts[path] = counts.get(path, 0) + 1
        expected |= {(site, path): (n, n / len(visits)) for path, n in counts.items()
                     if n >= 2 and n / len(visits) >= share}
    found = frequent_page_paths(frame(spark, rows), share).collect()
    assert len(found) == len(expected) > 3
    assert {(r["property_id"], tuple(r["path"])): (r["visits"], r["share"]) for r in found} == expected


def test_no_views_have_no_paths_and_no_pages(spark):
    rows = [r | {"is_page_view": False} for r in random_log(2, count=30)]
    assert frequent_page_paths(frame(spark, rows)).count() == 0
    assert page_importance(frame(spark, rows)).count() == 0


def test_importance_solves_its_equations(spark):
    rows = random_log(22, count=700)
    # A site with a single page, and a page that no move leaves.
    rows += [rows[0] | {"event_id": 8000, "property_id": 3, "user_id": 1, "is_page_view": True, "page_path": "/only"},
             rows[0] | {"event_id": 8001, "property_id": 1, "user_id": 98, "is_page_view": True, "page_path": "/end"}]
    found = {(r["property_id"], r["page_path"]): (r["page_views"], r["importance"])
             for r in page_importance(frame(spark, rows)).collect()}
    for site, visits in pages_of(rows).items():
        pages = sorted({p for visit in visits for p in visit}, key=str)
        n, moves = len(pages), np.zeros((len(pages), len(pages)))
        for visit in visits:
            for a, b in zip(visit, visit[1:]):
                moves[pages.index(a), pages.index(b)] += a != b
        out = moves.sum(axis=1, keepdims=True)
        share = np.where(out > 0, moves / np.maximum(out, 1), 1 / n)
        solution = np.linalg.solve(np.eye(n) - 0.85 * share.T, np.full(n, 0.15 / n))
        assert sum(found[site, p][1] for p in pages) == pytest.approx(1)
        for page, importance in zip(pages, solution):
            views, value = found.pop((site, page))
            assert views == sum(visit.count(page) for visit in visits)
            assert value == pytest.approx(importance, rel=0.001)
    assert not found
