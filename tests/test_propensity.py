"""Chances to convert, judged by what visitors then did."""

import datetime as dt
import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from siteledger.operators.propensity import likely_converters
from siteledger.plans.audience import likely_converters as of_table
from siteledger.plans.event_log import web_events

from visits import frame, random_log

AS_OF = dt.datetime(2026, 3, 18, tzinfo=dt.timezone.utc)


def test_chances_rank_and_add_up(spark, data_root):
    folder = f"{data_root}/sf0.01"
    chances = {tuple(r)[:2]: r[2] for r in of_table(spark, folder).collect()}
    later = web_events(spark, folder).where(
        (F.col("conversion_credit") > 0) & (F.col("ts") >= F.lit(AS_OF))
        & (F.col("ts") < F.lit(AS_OF + dt.timedelta(days=14)))).select("property_id", "user_id").distinct()
    converted = {tuple(r) for r in later.collect()} & set(chances)
    yes, no = ([p for v, p in chances.items() if (v in converted) == side] for side in (True, False))
    ranked = sum((a > b) + (a == b) / 2 for a in yes for b in no) / len(yes) / len(no)
    assert ranked >= 0.6 and 0.5 * len(yes) <= sum(chances.values()) <= 2 * len(yes)


def test_later_events_play_no_part(spark):
    # A session that has observed a job can't be sent to tasks.
    spark.range(3).observe(Observation(), F.count("*").alias("rows")).collect()
    rows, as_of = random_log(61, count=300, days=20), dt.datetime(2024, 3, 16, tzinfo=dt.timezone.utc)
    changed = [r if r["received_at"] < as_of else r | {"user_id": random.Random(r["event_id"]).randint(0, 99)}
               for r in rows]
    one, other = ({tuple(r)[:2]: r[2] for r in likely_converters(frame(spark, log), as_of).collect()}
                  for log in (rows, changed))
    assert one == pytest.approx(other) and all(0 <= p <= 1 for p in one.values())


def test_without_past_conversions_all_are_alike(spark):
    rows = random_log(62, count=40, days=2)
    found = likely_converters(frame(spark, rows), dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)).collect()
    assert len({r["conversion_probability"] for r in found}) == 1
