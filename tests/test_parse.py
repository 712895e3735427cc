"""Typing and quarantine of landed report responses."""

import pytest

from siteledger.operators import parse

from helpers import d, response, responses_frame

T = "2024-03-05 06:00:00"


@pytest.fixture(scope="module")
def landed(spark):
    return responses_frame(spark, [
        response(1, "traffic", T, [
            (["20240229", "search", "organic", "(not set)", "desktop", "PE"],
             ["10", "8", "3", "6", "0.6", "42.5", "0.4", "25"]),
            (["20240301extra", "", "cpc", "brand", "mobile", "(not set)"],
             ["-2", "0", "0", "0", "1e-3", ".5", "0", "0"])]),
        response(1, "traffic", T, [
            (["20240229", "search", "organic", "(not set)", "desktop", "PE"],
             ["10", "8", "3", "6", "0.6", "42.5", "0.4", "25"])]),
        response(2, "events", T, [(["20240301", "view"], ["3.0", "2"])]),
        response(3, "events", T, [(["20240301", "view"], ["3"])]),
        response(4, "events", T, [(["20240301", "view"], ["3", "2"]),
                                  (["20240301", "View"], ["1", "1"])]),
        response(5, "events", T, [(["20240301", "view"], ["3", "2"]),
                                  (["20240301", "view"], ["1", "1"])]),
        response(6, "pages", T, [(["20240301", "/a"], ["9", "3", "10"]),
                                 (["20240301", "/b"], ["9", "0", "10"]),
                                 (["20240301", "/c"], ["50", "40", "107"])]),
        response(7, "conversions", T, [
            (["20240301", "purchase", "search", "cpc"], ["2.9", "10.5"]),
            (["20240301", "signup", "search", "cpc"], ["0.9", "99"]),
            (["20240301", "refund", "search", "cpc"], ["-1.2", "-5"])]),
        response(8, "events", T, None),
        response(9, "events", T, []),
        response(10, "pages", T, [(["2024-03-01", "/a"], ["1", "1", "1"])]),
        response(11, "traffic", T, [
            (["20240301", "a", "b", "c", "d", "e"],
             ["12.0", "1", "1", "1", "0.1", "1", "0.1", "1"])]),
    ])


def test_traffic_typed_and_replay_counted_once(landed):
    rows = parse.parse_traffic(landed).collect()
    assert len(rows) == 2
    first = [r for r in rows if r["source"] == "search"][0]
    assert first["report_date"] == d("2024-02-29")
    assert (first["sessions"], first["total_users"], first["new_users"],
            first["engaged_sessions"], first["screen_page_views"]) == (10, 8, 3, 6, 25)
    assert (first["engagement_rate"], first["avg_session_duration"],
            first["bounce_rate"]) == (0.6, 42.5, 0.4)
    second = [r for r in rows if r["source"] == ""][0]
    assert second["report_date"] == d("2024-03-01")
    assert second["sessions"] == -2
    assert second["avg_session_duration"] == 0.5


def test_events_reject_whole_response(landed):
    rows = parse.parse_events(landed).collect()
    assert sorted((r["response_id"], r["event_name"], r["event_count"])
                  for r in rows) == [(4, "View", 1), (4, "view", 3)]


def test_pages_average_per_user(landed):
    got = {r["page_path"]: r["avg_engagement_time"]
           for r in parse.parse_pages(landed).collect()}
    assert got == {"/a": 3.33, "/b": 0.0, "/c": 2.67}


def test_conversions_truncate_then_drop_zero(landed):
    parsed = parse.parse_conversions(landed)
    got = {r["conversion_event"]: (r["conversions"], r["total_revenue"])
           for r in parsed.collect()}
    assert got == {"purchase": (2, 10.5), "signup": (0, 99.0),
                   "refund": (-1, -5.0)}
    kept = {r["conversion_event"]
            for r in parse.nonzero_conversions(parsed).collect()}
    assert kept == {"purchase", "refund"}


def test_quarantine_reasons(landed):
    got = sorted((r["response_id"], r["row_index"], r["reason"])
                 for r in parse.validate_responses(landed).collect())
    assert got == [(2, 1, "bad_integer"), (3, 1, "missing_metric"),
                   (5, 1, "duplicate_key"), (5, 2, "duplicate_key"),
                   (10, 1, "bad_date"), (11, 1, "bad_integer")]


def test_responses_are_checked_without_comparing_them_whole(spark):
    twice = response(1, "events", T, [(["20240301", "view"], ["3", "2"]), (["20240301", "view"], ["1", "1"]),
                                      (["20240302", "view"], ["x", "1"]), (["20240303", "view"], ["1", "1"])])
    found = parse.validate_responses(responses_frame(spark, [twice, twice]))
    assert sorted((r.row_index, r.reason) for r in found.collect()) == [
        (1, "duplicate_key"), (2, "duplicate_key"), (3, "bad_integer")]
    assert "first(rows" not in found._jdf.queryExecution().executedPlan().toString()
