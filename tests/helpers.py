"""Builders for small hand-made inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from siteledger.schemas import REPORT_RESPONSES, WEB_EVENTS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def events_frame(spark, rows):
    """Rows of (event_id, ts, user_id, event_name, source, page_path,
    credit, revenue, engagement_ms[, received_at]) on site 1; medium,
    campaign, device and country are constant; views are page views."""
    out = []
    for r in rows:
        eid, t, uid, name, src, path, credit, rev, eng = r[:9]
        received = ts(r[9]) if len(r) > 9 else ts(t)
        out.append((eid, 1, ts(t), received, uid, name, src, "organic",
                    "(not set)", "desktop", "X", path, name == "view",
                    Decimal(str(credit)), Decimal(str(rev)), eng))
    return spark.createDataFrame(out, WEB_EVENTS)


def response(rid, report, fetched, dims_mets, date_from="2024-03-01",
             date_to="2024-03-04", site=1):
    """One landed response; ``dims_mets`` is a list of (dims, metrics)
    string lists, or None for a NULL ``rows``."""
    rows = None if dims_mets is None else [
        ([(v,) for v in dims], [(v,) for v in mets]) for dims, mets in dims_mets]
    return (rid, site, report, d(date_from), d(date_to), ts(fetched),
            None if rows is None else len(rows), rows)


def responses_frame(spark, rows):
    return spark.createDataFrame(rows, REPORT_RESPONSES)


def as_dicts(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}
