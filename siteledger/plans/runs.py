"""Daily runs and backfills.

Each job copies the given stores into a fresh working folder under the
session's shared checkpoint folder and updates that copy in place, exactly
as a scheduled run updates the production stores.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions import utc_date
from siteledger.operators import parse, reports, sessions
from siteledger.operators.profiles import read_profiles, update_profiles
from siteledger.operators.restate import (REPORTS, apply_responses,
                                          read_store, read_summary,
                                          seed_stores, store_path,
                                          summary_path, upsert_typed)
from siteledger.operators.summary import daily_summary
from siteledger.operators.upsert import (replace_dates, replace_report_dates,
                                         seed_store)
from siteledger.operators.window_visits import (carried_first_seen,
                                                carry_first_seen, first_seen,
                                                mark_first_visits,
                                                window_buckets)
from siteledger.plans.event_log import web_events
from siteledger.plans.responses import responses, store
from siteledger.schemas import LOAD_LOG, STORES, SUMMARY
from siteledger.session import workspace_dir
from siteledger.sources.events import midnight
from siteledger.sources.responses import decode_report
from siteledger.sources.tables import (read_table, scan_table, table_exists,
                                       window_bounds, write_dates)


def _seed_given_stores(spark: SparkSession, data_dir: str, root: str) -> None:
    seed_stores(spark, root, {r: store(spark, data_dir, r) for r in REPORTS})


def latest_run_date(batch_source: DataFrame) -> dt.date:
    """The newest requested end date among landed responses."""
    return batch_source.agg(F.max("date_to")).first()[0]


def rolling_refresh(spark: SparkSession, data_dir: str, as_of=None,
                    root: str | None = None, run_ts=None) -> DataFrame:
    """The daily run on landed responses for run date ``as_of``.

    The batch is every response whose range ends on ``as_of`` (default: the
    newest).  It is typed and quarantined, upserted into the four stores,
    and the summary is restated for ``as_of`` minus 3 through ``as_of``.
    Returns those summary rows.
    """
    resp = responses(spark, data_dir)
    as_of = as_of or latest_run_date(resp)
    if root is None:
        root = workspace_dir(spark, "rolling_refresh")
        _seed_given_stores(spark, data_dir, root)
    lo, hi = window_bounds(as_of)
    batch = resp.where(F.col("date_to") == F.lit(as_of))
    apply_responses(spark, root, batch, str(as_of), lo, hi, run_ts)
    return scan_table(read_summary(spark, root), lo, hi)


def _all_visits(events: DataFrame) -> DataFrame:
    """Visits of the whole log, built and stored once."""
    buckets = sessions.visit_buckets(events, landing=False)
    path = workspace_dir(events.sparkSession, "visits")
    buckets.write.parquet(path)
    return events.sparkSession.read.schema(buckets.schema).parquet(path)


def window_reports(events: DataFrame, buckets: DataFrame, lo=None, hi=None
                   ) -> dict[str, Callable[[], DataFrame]]:
    """The four reports over shared visits, each planned when it is called for."""
    return {
        "traffic": lambda: reports.traffic_report(events, lo, hi, buckets),
        "events": lambda: reports.events_report(events, lo, hi),
        "pages": lambda: reports.pages_report(events, lo, hi),
        "conversions": lambda: reports.conversions_report(events, lo, hi,
                                                          buckets),
    }


def each_report(write, reports: dict[str, Callable[[], DataFrame]]) -> None:
    """Plan and write the four report tables as concurrent Spark jobs.

    The writes are independent, so submitting them from separate threads
    lets the scheduler overlap their stages instead of running four jobs in
    turn; the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=len(reports)) as pool:
        for future in [pool.submit(lambda r=r, plan=plan: write(r, plan()))
                       for r, plan in reports.items()]:
            future.result()


def rolling_refresh_events(spark: SparkSession, data_dir: str,
                           as_of="2026-03-31", root: str | None = None,
                           run_ts=None) -> DataFrame:
    """The daily run on the raw event log for run date ``as_of``.

    Visits are built from the events around the four-date window, and are
    those of the whole log (see ``window_buckets``).  The four reports replace
    the window's dates in the stores for every site present in the log.  The
    summary is restated from the new rows.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    if root is None:
        root = workspace_dir(spark, "rolling_refresh_events")
        _seed_given_stores(spark, data_dir, root)
    lo, hi = window_bounds(as_of)
    events = web_events(spark, data_dir)
    sites = events.select("property_id").distinct().checkpoint()
    each_report(lambda report, rows: replace_report_dates(
        spark, store_path(root, report), rows, report, lo, hi, sites, run_ts),
        window_reports(events, mark_first_visits(window_buckets(events, lo, hi),
                                           first_seen(events)), lo, hi))
    traffic = read_store(spark, root, "traffic").join(sites, "property_id",
                                                      "left_semi")
    conversions = read_store(spark, root, "conversions").join(
        sites, "property_id", "left_semi")
    replace_dates(spark, summary_path(root),
                  daily_summary(traffic, conversions, lo, hi, run_ts), SUMMARY,
                  lo, hi, sites)
    return scan_table(read_summary(spark, root), lo, hi).join(
        sites, "property_id", "left_semi")


def full_rebuild_events(spark: SparkSession, data_dir: str,
                        root: str | None = None, run_ts=None) -> DataFrame:
    """Backfill every report table and the summary from the whole log.

    The four report tables and the summary are written partitioned by
    report date, replacing any previous contents.  Returns the summary.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    root = root or workspace_dir(spark, "full_rebuild_events")
    events = web_events(spark, data_dir)
    visits = _all_visits(events)
    # A visitor's visits in one task are summed up there before anything moves.
    by_visitor = visits.repartition(*sessions.VISITOR)
    each_report(lambda report, rows: seed_store(
        spark, rows.withColumn("ingested_at", F.lit(run_ts).cast("timestamp")),
        store_path(root, report), STORES[report][3]),
        window_reports(events, visits) | {
            "traffic": lambda: reports.traffic_report(events, buckets=by_visitor)})
    summary = daily_summary(read_store(spark, root, "traffic"),
                            read_store(spark, root, "conversions"),
                            run_ts=run_ts)
    seed_store(spark, summary, summary_path(root), SUMMARY)
    return read_summary(spark, root)


def _typed_by_run(spark: SparkSession, resp: DataFrame, root: str) -> None:
    """Type every landed response once, stored by run date (``date_to``).

    Acceptance is decided per response, so typing all responses up front
    gives each run exactly the rows it would type itself.  The quarantine is
    written last; its presence marks the typing as complete.
    """
    decoded = decode_report(resp).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        each_report(lambda report, typed: write_dates(
            typed, f"{root}/typed/{report}", "date_to", replace_all=True),
            {r: lambda r=r: parse.typed_batch(resp, r, decoded, keep=["date_to"])
             for r in REPORTS})
        (parse.validate_responses(resp, decoded).write.mode("overwrite")
         .parquet(f"{root}/quarantine"))
    finally:
        decoded.unpersist()


def _rows_by_run(typed: dict[str, DataFrame]
                 ) -> dict[dt.date, dict[str, dict[dt.date, int]]]:
    """Typed rows per run date, report and report date, counted in one pass.

    Like the dates, the counts are bounded by the calendar.
    """
    counts = reduce(DataFrame.union, [
        rows.groupBy("date_to", F.lit(report), "report_date").count()
        for report, rows in typed.items()])
    found = defaultdict(lambda: {report: {} for report in typed})
    for run_date, report, date, rows in counts.collect():
        found[run_date][report][date] = rows
    return found


def read_load_log(spark: SparkSession, root: str) -> DataFrame:
    """Rows submitted per run date and table; empty before the first run."""
    path = f"{root}/load_log"
    if not table_exists(spark, path):
        return spark.createDataFrame([], LOAD_LOG)
    return read_table(spark, path, LOAD_LOG)


def replay_runs(spark: SparkSession, resp: DataFrame, root: str,
                run_ts=None) -> DataFrame:
    """Run the daily refresh for every landed run date, in date order.

    Runs read the stores the previous run left.  The last step of a run
    writes, in one file, how many rows it submitted to each table to
    ``root/load_log``; calling again after a stop skips the logged runs and
    resumes with the first one not completed (a run cut short is simply
    redone, as upserts are idempotent).  Returns the final summary table.
    """
    run_dates = sorted(r[0] for r in resp.select("date_to").distinct()
                       .collect())
    if not table_exists(spark, f"{root}/quarantine"):
        _typed_by_run(spark, resp, root)
    schemas = {r: parse.typed_batch(resp.limit(0), r, keep=["date_to"]).schema
               for r in REPORTS}
    done = {r[0] for r in read_load_log(spark, root).select("run_date")
            .distinct().collect()}
    typed = {r: read_table(spark, f"{root}/typed/{r}", schemas[r])
             for r in REPORTS}
    by_run = _rows_by_run(typed)
    for run_date in run_dates:
        if run_date in done:
            continue
        batch = {r: rows.where(F.col("date_to") == F.lit(run_date))
                 for r, rows in typed.items()}
        loaded = {STORES[r][0]: n for r, n in
                  upsert_typed(spark, root, batch, by_run[run_date]).items()}
        lo, hi = window_bounds(run_date)
        # Stored traffic never loses a site's date, so no summary row is lost here.
        loaded["daily_summary"] = replace_dates(
            spark, summary_path(root), daily_summary(
                read_store(spark, root, "traffic"),
                read_store(spark, root, "conversions"), lo, hi,
                run_ts or dt.datetime.now(dt.timezone.utc)), SUMMARY, lo, hi)
        (spark.createDataFrame([(run_date, table, rows)
                                for table, rows in loaded.items()], LOAD_LOG)
         .coalesce(1).write.mode("append").parquet(f"{root}/load_log"))
    return read_summary(spark, root)


def daily_run_replay(spark: SparkSession, data_dir: str,
                     root: str | None = None) -> DataFrame:
    """Replay every landed run date from the given stores; final summary."""
    root = root or workspace_dir(spark, "daily_run_replay")
    _seed_given_stores(spark, data_dir, root)
    return replay_runs(spark, responses(spark, data_dir), root)


def run_events(spark: SparkSession, events: DataFrame, root: str,
               run_date: dt.date, since: dt.date | None, run_ts) -> None:
    """The daily run of one date, with what the runs before it have kept.

    Known are the events received until the end of the run date.  Those received
    after the end of ``since``, the date of the last run, update the table of
    first-seen times; else only the events around the window are read.
    """
    known = events.where(F.col("received_at") < F.lit(midnight(run_date, 1)))
    arrivals = known if since is None else known.where(
        F.col("received_at") >= F.lit(midnight(since, 1)))
    seen = f"{root}/first_seen"
    lo, hi = window_bounds(run_date)
    with ThreadPoolExecutor(max_workers=2) as pool:
        carried = pool.submit(carry_first_seen, spark, seen, arrivals, run_date)
        visits = pool.submit(window_buckets, known, lo, hi)
        carried.result()
    buckets = mark_first_visits(visits.result(),
                                carried_first_seen(spark, seen, run_date))
    each_report(lambda report, rows: replace_report_dates(
        spark, store_path(root, report), rows, report, lo, hi, None, run_ts),
        window_reports(known, buckets, lo, hi))
    summary = daily_summary(read_store(spark, root, "traffic"),
                            read_store(spark, root, "conversions"), lo, hi,
                            run_ts)
    replace_dates(spark, summary_path(root), summary, SUMMARY, lo, hi)


def replay_event_runs(spark: SparkSession, events: DataFrame, root: str,
                      run_ts=None) -> DataFrame:
    """Run every date of the log and the three after it, in date order.

    Each finished run leaves a mark, so that a replay that was stopped goes on
    with the first run not completed.  Returns the final summary.
    """
    first, last = events.agg(F.min("ts"), F.max("ts")).first()
    if first is None:
        return read_summary(spark, root)
    first, last = (t.astimezone(dt.timezone.utc).date() for t in (first, last))
    dates = [first + dt.timedelta(days=i)
             for i in range((last - first).days + 4)]
    since = None
    for run_date in dates:
        mark = f"{root}/finished_runs/run_date={run_date}"
        if not table_exists(spark, mark):
            run_events(spark, events, root, run_date, since,
                       run_ts or dt.datetime.now(dt.timezone.utc))
            spark.range(1).coalesce(1).write.mode("overwrite").parquet(mark)
        since = run_date
    return read_summary(spark, root)


def event_run_replay(spark: SparkSession, data_dir: str,
                     root: str | None = None) -> DataFrame:
    """The summary as daily runs on the event log would have left it."""
    root = root or workspace_dir(spark, "event_run_replay")
    return replay_event_runs(spark, web_events(spark, data_dir), root)


def replay_profile_runs(spark: SparkSession, events: DataFrame,
                        root: str) -> DataFrame:
    """Take in each date's arrivals in date order; the final visitor table.

    A date is done once its profiles are written, so a replay that was stopped
    goes on with the first date that lacks them.
    """
    arrived = utc_date("received_at")
    dates = sorted(r[0] for r in events.select(arrived).distinct().collect()
                   if r[0] is not None)
    for date in dates:
        if not table_exists(spark, f"{root}/profiles/run_date={date}"):
            arrivals = events.where(
                (F.col("received_at") >= F.lit(midnight(date)))
                & (F.col("received_at") < F.lit(midnight(date, 1))))
            update_profiles(spark, root, arrivals, date)
    return read_profiles(spark, root)


def visitor_profiles(spark: SparkSession, data_dir: str,
                     root: str | None = None) -> DataFrame:
    """One row per visitor, kept by daily runs on newly arrived events."""
    root = root or workspace_dir(spark, "visitor_profiles")
    return replay_profile_runs(spark, web_events(spark, data_dir), root)


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that each run of the replay submitted to each stored table."""
    root = workspace_dir(spark, "load_log")
    daily_run_replay(spark, data_dir, root)
    return read_load_log(spark, root)
