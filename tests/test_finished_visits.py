"""Finished visits, whatever batches the stream is cut into."""

import datetime as dt

import pytest

from siteledger.plans.streams import stream_finished_visits

from visits import GAP, frame, random_log, visits_of

LATE = dt.timedelta(days=3)


def expected_visits(rows):
    taken = [r for r in rows if r["user_id"] is not None and dt.timedelta(0) <= r["received_at"] - r["ts"] <= LATE]
    newest = max(r["ts"] for r in taken)
    found = set()
    for visit in visits_of(taken):
        events = visit["events"]
        end, views = events[-1]["ts"], sum(e["is_page_view"] for e in events)
        if newest - end > LATE + GAP:
            engaged = (end - visit["start"] > dt.timedelta(seconds=10) or views > 1
                       or sum(e["conversion_credit"] for e in events) > 0)
            found.add((visit["site"], visit["user"], visit["start"], end, visit["source"], visit["medium"],
                       visit["campaign"], len(events), views, engaged))
    return found


def results(table):
    rows = [(r["property_id"], r["user_id"], *(r[c].astimezone(dt.timezone.utc) for c in ("session_start", "session_end")),
             r["source"], r["medium"], r["campaign"], r["events"], r["page_views"], r["is_engaged"])
            for r in table.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("batches", [1, 4])
def test_visits_are_published_once_when_final(spark, scratch, batches):
    rows = sorted(random_log(8, count=500), key=lambda r: r["received_at"])
    # Some made-up clocks run ahead, so their events arrive before they happen.
    rows += [r | {"event_id": 9000 + i, "received_at": r["ts"] - dt.timedelta(hours=1)} for i, r in enumerate(rows[:5])]
    rows.sort(key=lambda r: r["received_at"])
    size = -(-len(rows) // batches)
    # A restart after each batch goes on from the checkpoint.
    for i in range(batches):
        (frame(spark, rows[i * size:(i + 1) * size]).coalesce(1).write.mode("append")
         .parquet(f"{scratch}/web_events.parquet"))
        found = results(stream_finished_visits(spark, scratch, f"{scratch}/stream"))
    assert found == expected_visits(rows) and len(found) > 30
    assert results(stream_finished_visits(spark, scratch, f"{scratch}/stream")) == found
