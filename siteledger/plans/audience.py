"""Audience jobs over the event log: reach, retention, funnel, source credit,
overlap and durations, and a check of the stored traffic against the log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions import utc_date
from siteledger.operators import (attribution, audience, date_summaries,
                                  propensity)
from siteledger.operators.sessions import sessionize
from siteledger.plans.event_log import web_events
from siteledger.plans.responses import upsert_traffic
from siteledger.schemas import PROPERTIES
from siteledger.session import workspace_dir
from siteledger.sources.tables import input_path, read_table


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active visitors per site and date over the last 1, 7 and 28 days."""
    return audience.active_users(web_events(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each week's new visitors who return in later weeks."""
    events = web_events(spark, data_dir)
    last_date = events.agg(utc_date(F.max("ts"))).first()[0]
    return audience.user_retention(sessionize(events), last_date)


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors who reach each step towards a purchase, by entry date."""
    return audience.purchase_funnel(web_events(spark, data_dir))


def reconcile_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored traffic after all landed responses beside the log's sessions."""
    properties = read_table(spark, input_path(data_dir, "properties"),
                            PROPERTIES)
    return audience.reconcile_traffic(upsert_traffic(spark, data_dir),
                                      sessionize(web_events(spark, data_dir)),
                                      properties)


def data_driven_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converting visitors credited to the sources that their paths depend on."""
    return attribution.data_driven_attribution(
        sessionize(web_events(spark, data_dir)))


def _stored(spark: SparkSession, data_dir: str, name: str,
            store) -> DataFrame:
    """Visits of the whole log, summed up date by date in a stored table."""
    path = workspace_dir(spark, name)
    store(sessionize(web_events(spark, data_dir)), path)
    return spark.read.parquet(path)


def campaign_reach(spark: SparkSession, data_dir: str, date_from="2026-03-01",
                   date_to="2026-03-31") -> DataFrame:
    """Exact distinct visitors per campaign over a date range."""
    stored = _stored(spark, data_dir, "reach", date_summaries.store_reach)
    return date_summaries.campaign_reach(stored, date_from, date_to)


def audience_overlap(spark: SparkSession, data_dir: str,
                     date_from="2026-03-01", date_to="2026-03-31") -> DataFrame:
    """Estimated visitors that each two sources share over a date range."""
    stored = _stored(spark, data_dir, "source-sketches",
                     date_summaries.store_source_sketches)
    return date_summaries.audience_overlap(stored, date_from, date_to)


def visit_durations(spark: SparkSession, data_dir: str,
                    date_from="2026-03-01", date_to="2026-03-31") -> DataFrame:
    """Typical and long visit durations per source over a date range."""
    stored = _stored(spark, data_dir, "source-sketches",
                     date_summaries.store_source_sketches)
    return date_summaries.visit_durations(stored, date_from, date_to)


def likely_converters(spark: SparkSession, data_dir: str,
                      as_of=dt.datetime(2026, 3, 18, tzinfo=dt.timezone.utc)
                      ) -> DataFrame:
    """Chance of each known visitor to convert in the two weeks after a time."""
    return propensity.likely_converters(web_events(spark, data_dir), as_of)
