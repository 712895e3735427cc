"""Streaming jobs over the input tables, run until all landed data is read.

Each job starts from a fresh working folder under the shared checkpoint
folder (stores seeded from the given tables where it updates them), runs its
stream with an available-now trigger, and returns the final table.  Run with
the same working folder again, a job resumes from its checkpoint and applies
only files it has not yet processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteledger.operators.restate import REPORTS, read_store, seed_stores
from siteledger.plans.responses import store
from siteledger.session import workspace_dir
from siteledger.sources.tables import input_path
from siteledger.streaming import daily_events, finished_visits, restatements
from siteledger.streaming.sources import event_stream, response_stream


def stream_restatements(spark: SparkSession, data_dir: str,
                        root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply every landed response as a stream; the final traffic store."""
    root = root or workspace_dir(spark, "stream_restatements")
    seed_stores(spark, root, {r: store(spark, data_dir, r) for r in REPORTS})
    stream = response_stream(spark, input_path(data_dir, "report_responses"),
                             max_files_per_trigger)
    restatements.run_restatements(spark, stream, root,
                                  f"{root}/_checkpoint").awaitTermination()
    return read_store(spark, root, "traffic")


def stream_daily_events(spark: SparkSession, data_dir: str,
                        root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The exact daily events report kept by the event stream."""
    root = root or workspace_dir(spark, "stream_daily_events")
    stream = event_stream(spark, input_path(data_dir, "web_events"),
                          max_files_per_trigger)
    daily_events.run_daily_events(spark, stream, root,
                                  f"{root}/_checkpoint").awaitTermination()
    return daily_events.read_daily_events(spark, root)


def stream_daily_events_approx(spark: SparkSession, data_dir: str,
                               root: str | None = None,
                               max_files_per_trigger: int | None = None
                               ) -> DataFrame:
    """The daily events report with approximate visitors, by stream."""
    root = root or workspace_dir(spark, "stream_daily_events_approx")
    stream = event_stream(spark, input_path(data_dir, "web_events"),
                          max_files_per_trigger)
    daily_events.run_daily_events_approx(
        spark, stream, root, f"{root}/_checkpoint").awaitTermination()
    return daily_events.read_daily_events_approx(spark, root)


def merge_event_sketches(spark: SparkSession, data_dir: str,
                         root: str | None = None, start=None,
                         end=None) -> DataFrame:
    """Events and approximate visitors per site and event name over a date
    range, from the approximate stream's stored per-day sketches.

    The stream folds the event log into its sketch table first (resuming when
    ``root`` already holds it); the range is then answered from the stored
    sketches alone, without reading events again.  Both bounds open means
    every stored date.
    """
    root = root or workspace_dir(spark, "merge_event_sketches")
    stream = event_stream(spark, input_path(data_dir, "web_events"))
    daily_events.run_daily_events_approx(
        spark, stream, root, f"{root}/_checkpoint").awaitTermination()
    return daily_events.merge_sketches(
        daily_events.read_event_sketches(spark, root), start, end)


def stream_finished_visits(spark: SparkSession, data_dir: str,
                           root: str | None = None,
                           max_files_per_trigger: int | None = None
                           ) -> DataFrame:
    """Every visit of the event stream that can no longer change."""
    root = root or workspace_dir(spark, "stream_finished_visits")
    stream = event_stream(spark, input_path(data_dir, "web_events"),
                          max_files_per_trigger)
    finished_visits.run_finished_visits(
        stream, f"{root}/visits", f"{root}/_checkpoint").awaitTermination()
    return finished_visits.read_finished_visits(spark, f"{root}/visits")
