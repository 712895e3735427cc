"""Random small event logs, and their visits built by a plain walk."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from siteledger.schemas import WEB_EVENTS

UTC = dt.timezone.utc
START = dt.datetime(2024, 3, 1, tzinfo=UTC)
GAP = dt.timedelta(minutes=30)
FIELDS = [f.name for f in WEB_EVENTS.fields]


def random_log(seed: int, count: int = 400, days: int = 8, users: int = 12,
               late_days: float = 4.0) -> list[dict]:
    """Made-up events of two sites: bursts of clicks, gaps of exactly 30
    minutes, events without a visitor, late arrivals and redelivered rows."""
    draw = random.Random(seed)
    rows, at = [], START
    for i in range(count):
        step = draw.choice([1, 5, 30, 30, 31, 200, 900])
        at = START + (at - START + dt.timedelta(minutes=step)) % dt.timedelta(days=days)
        late = draw.choice([0, 0, 0.001, 0.1, 1.2, late_days]) * draw.random()
        view = draw.random() < 0.6
        rows.append(dict(
            event_id=i, property_id=draw.choice([1, 1, 2]), ts=at,
            received_at=at + dt.timedelta(days=late),
            user_id=draw.choice([None, *range(users)]),
            event_name="view" if view else draw.choice(["buy", "scroll"]),
            source=draw.choice([None, "", "a", "A", "b ", "c"]),
            medium=draw.choice(["x", None]), campaign=draw.choice(["k", "l"]),
            device_category="desktop", country=draw.choice(["X", "Y"]),
            page_path=draw.choice(["/", "/a", "/b", None]), is_page_view=view,
            conversion_credit=Decimal(draw.choice(["0"] * 12 + ["1", "0.5", "-1"])),
            revenue=draw.choice([None, Decimal("0.00"), Decimal("7.25")]),
            engagement_ms=draw.choice([None, 0, 1500])))
    return rows + draw.sample(rows, count // 20)


def frame(spark, rows):
    return spark.createDataFrame([tuple(r[f] for f in FIELDS) for r in rows], WEB_EVENTS)


def visits_of(rows) -> list[dict]:
    """Visits of known visitors, each with its events in order."""
    by_visitor: dict[tuple, list[dict]] = {}
    for row in {r["event_id"]: r for r in rows if r["user_id"] is not None}.values():
        by_visitor.setdefault((row["property_id"], row["user_id"]), []).append(row)
    visits = []
    for (site, user), events in sorted(by_visitor.items()):
        events.sort(key=lambda r: (r["ts"], r["event_id"]))
        for i, event in enumerate(events):
            if i == 0 or event["ts"] - events[i - 1]["ts"] > GAP:
                visits.append(dict(site=site, user=user, start=event["ts"], source=event["source"],
                                   medium=event["medium"], campaign=event["campaign"], first=i == 0,
                                   events=[]))
            visits[-1]["events"].append(event)
    return visits
