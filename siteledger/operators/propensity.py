"""How likely each known visitor is to convert in the days after a given time.

A logistic model learns from the recent past: visitors as they were known one period
before the given time, and whether they converted in that period.  Measures look back
over fixed spans, so that they mean the same at both times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.sources.events import distinct_events

VISITOR = ["property_id", "user_id"]
PERIOD_DAYS = 14
SPANS = (3, 7, 28)
BUYING = ("view_item", "add_to_cart", "begin_checkout")


def known_events(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Distinct events of known visitors received before a time."""
    known = events.where(F.col("user_id").isNotNull()
                         & (F.col("received_at") < F.lit(as_of)))
    return distinct_events(known, [*VISITOR, "ts", "received_at", "event_name",
                                   "is_page_view", "conversion_credit"])


def visitor_measures(known: DataFrame, as_of: dt.datetime) -> DataFrame:
    """What visitors did in the last days, and how long ago they came last."""
    age = (F.lit(as_of).cast("double") - F.col("ts").cast("double")) / 86_400
    rows = known.withColumn("_age", age)

    def count(condition: Column, name: str) -> Column:
        return F.log1p(F.count_if(condition).cast("double")).alias(name)

    counts = []
    for days in SPANS:
        recent = F.col("_age") <= days
        counts += [count(recent, f"events_{days}"),
                   count(recent & F.col("is_page_view"), f"views_{days}"),
                   count(recent & F.lower("event_name").isin(*BUYING),
                         f"buying_{days}"),
                   count(recent & (F.col("conversion_credit") > 0),
                         f"conversions_{days}")]
    newest = F.greatest(F.least(F.min("_age"), F.lit(float(SPANS[-1]))),
                        F.lit(0.0))
    return rows.groupBy(*VISITOR).agg(*counts, F.log1p(newest).alias("newest"))


def likely_converters(events: DataFrame, as_of: dt.datetime,
                      days: int = PERIOD_DAYS) -> DataFrame:
    """Chance of each known visitor to convert in the ``days`` from ``as_of`` on.

    Only events received before ``as_of`` play a part.  Where the past period has no
    conversion, or nothing but, everyone gets the same chance.
    """
    known = known_events(events, as_of)
    before = as_of - dt.timedelta(days=days)
    converted = (known.where((F.col("conversion_credit") > 0)
                             & (F.col("ts") >= F.lit(before))
                             & (F.col("ts") < F.lit(as_of)))
                 .select(*VISITOR).distinct().withColumn("label", F.lit(1.0)))
    past = visitor_measures(known.where(F.col("received_at") < F.lit(before)),
                            before)
    names = [c for c in past.columns if c not in VISITOR]
    gather = VectorAssembler(inputCols=names, outputCol="features")
    examples = gather.transform(
        past.join(converted, VISITOR, "left").fillna(0.0, ["label"])) \
        .select("features", "label").checkpoint()
    total, positive = examples.agg(F.count("*"), F.sum("label")).first()
    visitors = visitor_measures(known, as_of)
    if not positive or positive == total:
        chance = ((positive or 0) + 1) / (total + 2)
        return visitors.select(*VISITOR, F.lit(chance)
                               .alias("conversion_probability"))
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(examples)
    # Plain expressions: a fitted model holds on to its session, which can't always
    # be sent to tasks.
    margin = F.lit(float(model.intercept))
    for name, weight in zip(names, model.coefficients.toArray()):
        margin += F.col(name) * F.lit(float(weight))
    return visitors.select(*VISITOR, (1 / (1 + F.exp(-margin)))
                           .alias("conversion_probability"))
