"""Typing and validation of landed report rows.

Values arrive as text by position.  A response is accepted whole or rejected
whole: one malformed row, or one key occurring twice, quarantines all of its
rows.  Checks and typing are native column expressions; rejected response
ids are removed with an anti join rather than a per-response window, so one
very large response never lands in a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteledger.functions import (compact_date, fits_whole_number,
                                  is_compact_date,
                                  is_decimal_text, is_integer_text,
                                  ratio_or_zero, round2_half_even,
                                  truncate_toward_zero)
from siteledger.sources.responses import decode_report, distinct_responses

INT, FLOAT = "integer", "float"

# Report -> (dimension columns after the date, metrics as (name, kind)).
# Positions follow the report requests: the date comes first.
REPORTS = {
    "traffic": (["source", "medium", "campaign", "device_category",
                 "country"],
                [("sessions", INT), ("total_users", INT), ("new_users", INT),
                 ("engaged_sessions", INT), ("engagement_rate", FLOAT),
                 ("avg_session_duration", FLOAT), ("bounce_rate", FLOAT),
                 ("screen_page_views", INT)]),
    "events": (["event_name"],
               [("event_count", INT), ("total_users", INT)]),
    "pages": (["page_path"],
              [("screen_page_views", INT), ("total_users", INT),
               ("engagement_seconds", FLOAT)]),
    "conversions": (["conversion_event", "source", "medium"],
                    [("conversions", FLOAT), ("total_revenue", FLOAT)]),
}

REASONS = ["missing_dimension", "missing_metric", "bad_date", "bad_integer",
           "bad_number", "duplicate_key"]


def _value(arr: str, i: int) -> Column:
    return F.try_element_at(F.col(arr), F.lit(i))


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def classify(decoded: DataFrame, report: str) -> DataFrame:
    """Decoded rows of one report with typed key columns and ``reason``.

    ``reason`` is NULL for a valid row, else the first failing check in
    ``REASONS`` order.  ``duplicate_key`` marks every row whose key (typed
    date plus dimension text) occurs more than once in its response.
    """
    dims, metrics = REPORTS[report]
    n_dims, n_mets = len(dims) + 1, len(metrics)
    rows = decoded.where(F.col("report") == F.lit(report))
    missing_dim = F.coalesce(F.size("dimension_values"), F.lit(-1)) < n_dims
    missing_met = F.coalesce(F.size("metric_values"), F.lit(-1)) < n_mets
    date_text = _value("dimension_values", 1)
    bad_date = ~is_compact_date(date_text)
    mets = {name: _value("metric_values", i + 1)
            for i, (name, _) in enumerate(metrics)}
    bad_int = _any([~is_integer_text(mets[n]) for n, k in metrics if k == INT])
    bad_num = _any([~is_decimal_text(mets[n]) for n, k in metrics
                    if k == FLOAT]
                   + [~fits_whole_number(mets[n]) for n, _ in metrics
                      if n == "conversions"])
    typed = rows.select(
        "*",
        compact_date(date_text).alias("report_date"),
        *[_value("dimension_values", i + 2).alias(d)
          for i, d in enumerate(dims)],
        *[mets[n].alias(f"_text_{n}") for n, _ in metrics],
        missing_dim.alias("_missing_dim"), missing_met.alias("_missing_met"),
        (~missing_dim & bad_date).alias("_bad_date"),
        bad_int.alias("_bad_int"), bad_num.alias("_bad_num"))
    keyed = ~F.col("_missing_dim") & ~F.col("_bad_date")
    key_window = Window.partitionBy("response_id", "report_date", *dims)
    # Rows of one response differ in their index, copies of a response do not.
    index = F.when(keyed, F.col("row_index"))
    dup = keyed & (F.min(index).over(key_window) < F.max(index).over(key_window))
    reason = (F.when(F.col("_missing_dim"), F.lit("missing_dimension"))
              .when(F.col("_missing_met"), F.lit("missing_metric"))
              .when(F.col("_bad_date"), F.lit("bad_date"))
              .when(F.col("_bad_int"), F.lit("bad_integer"))
              .when(F.col("_bad_num"), F.lit("bad_number"))
              .when(dup, F.lit("duplicate_key")))
    return typed.withColumn("reason", reason)


def _typed_metric(name: str, kind: str, report: str) -> Column:
    text = F.col(f"_text_{name}")
    if report == "conversions" and name == "conversions":
        return truncate_toward_zero(text)
    return text.cast("long") if kind == INT else text.cast("double")


def accepted_rows(responses: DataFrame, report: str,
                  decoded: DataFrame | None = None) -> DataFrame:
    """Typed rows of every accepted response of one report.

    Carries ``response_id``, ``fetched_at``, ``property_id``, ``date_from``
    and ``date_to`` of the response with the typed columns.
    """
    dims, metrics = REPORTS[report]
    src = decoded if decoded is not None else decode_report(
        responses.where(F.col("report") == F.lit(report)))
    rows = classify(src, report)
    rejected = (rows.where(F.col("reason").isNotNull())
                .select("response_id").distinct())
    good = rows.where(F.col("reason").isNull()).join(
        rejected, "response_id", "left_anti")
    return good.select(
        "response_id", "fetched_at", "property_id", "date_from", "date_to",
        "report_date", *dims,
        *[_typed_metric(n, k, report).alias(n) for n, k in metrics])


def accepted_responses(responses: DataFrame, report: str,
                       decoded: DataFrame | None = None) -> DataFrame:
    """Every accepted response of a report, empty answers included.

    One row per response_id with its site, fetch time and requested range.
    """
    responses = responses.where(F.col("report") == F.lit(report))
    src = decoded if decoded is not None else decode_report(responses)
    rejected = (classify(src, report).where(F.col("reason").isNotNull())
                .select("response_id").distinct())
    return (distinct_responses(responses)
            .join(rejected, "response_id", "left_anti")
            .select("response_id", "fetched_at", "property_id", "date_from",
                    "date_to"))


PARSED_COLUMNS = {
    "traffic": ["response_id", "fetched_at", "property_id", "report_date",
                "source", "medium", "campaign", "device_category", "country",
                "sessions", "total_users", "new_users", "engaged_sessions",
                "engagement_rate", "avg_session_duration", "bounce_rate",
                "screen_page_views"],
    "events": ["response_id", "fetched_at", "property_id", "report_date",
               "event_name", "event_count", "total_users"],
    "pages": ["response_id", "fetched_at", "property_id", "report_date",
              "page_path", "screen_page_views", "total_users",
              "avg_engagement_time"],
    "conversions": ["response_id", "fetched_at", "property_id", "report_date",
                    "conversion_event", "source", "medium", "conversions",
                    "total_revenue"],
}


def parse_traffic(responses: DataFrame, decoded=None, keep=()) -> DataFrame:
    """Typed traffic rows: date, five dimensions, five integer and three
    float metrics."""
    return accepted_rows(responses, "traffic", decoded) \
        .select(*PARSED_COLUMNS["traffic"], *keep)


def parse_events(responses: DataFrame, decoded=None, keep=()) -> DataFrame:
    """Typed events rows: date, event name, event count and users."""
    return accepted_rows(responses, "events", decoded) \
        .select(*PARSED_COLUMNS["events"], *keep)


def with_page_average(rows: DataFrame) -> DataFrame:
    """Replace total engagement seconds with seconds per user, rounded to
    two places half to even on the exact binary value (0 without users)."""
    return rows.withColumn(
        "avg_engagement_time",
        round2_half_even(ratio_or_zero(F.col("engagement_seconds"),
                                       F.col("total_users"))))


def parse_pages(responses: DataFrame, decoded=None, keep=()) -> DataFrame:
    """Typed pages rows with the per-user average engagement time."""
    return with_page_average(accepted_rows(responses, "pages", decoded)) \
        .select(*PARSED_COLUMNS["pages"], *keep)


def parse_conversions(responses: DataFrame, decoded=None, keep=()) -> DataFrame:
    """Typed conversions rows, counts truncated toward zero (zeros kept)."""
    return accepted_rows(responses, "conversions", decoded) \
        .select(*PARSED_COLUMNS["conversions"], *keep)


def nonzero_conversions(parsed: DataFrame) -> DataFrame:
    """Conversion rows whose truncated count is not 0; negatives stay."""
    return parsed.where(F.col("conversions") != 0)


def typed_batch(responses: DataFrame, report: str,
                decoded: DataFrame | None = None, keep=()) -> DataFrame:
    """The rows a report contributes to its store, in parse form.

    ``keep`` names extra response columns to carry (such as ``date_to``).
    """
    if report == "traffic":
        return parse_traffic(responses, decoded, keep)
    if report == "events":
        return parse_events(responses, decoded, keep)
    if report == "pages":
        return parse_pages(responses, decoded, keep)
    return nonzero_conversions(parse_conversions(responses, decoded, keep))


def validate_responses(responses: DataFrame,
                       decoded: DataFrame | None = None) -> DataFrame:
    """Every malformed row of the landed responses with its reason.

    Copies of a response are checked like others, and only their malformed rows are
    removed.  So no task has to hold whole responses in order to compare them.
    """
    src = decoded if decoded is not None else decode_report(
        responses, deduplicate=False)
    parts = [classify(src, r).where(F.col("reason").isNotNull())
             .select("response_id", "property_id", "report", "fetched_at",
                     "row_index", "reason")
             for r in REPORTS]
    found = reduce(DataFrame.unionByName, parts)
    return found if decoded is not None else found.distinct()


def latest_snapshot_per_key(parsed_traffic: DataFrame) -> DataFrame:
    """Per traffic key, the typed row of the newest response.

    ``max`` over a struct led by ``(fetched_at, response_id)`` picks the
    winner in one map-side-combined aggregation.
    """
    key = ["property_id", "report_date", "source", "medium", "campaign",
           "device_category", "country"]
    metrics = ["sessions", "total_users", "new_users", "engaged_sessions",
               "engagement_rate", "avg_session_duration", "bounce_rate",
               "screen_page_views"]
    best = parsed_traffic.groupBy(*key).agg(
        F.max(F.struct("fetched_at", "response_id", *metrics)).alias("_w"))
    return best.select(*key, *[F.col(f"_w.{m}").alias(m) for m in metrics],
                       F.col("_w.fetched_at").alias("fetched_at"),
                       F.col("_w.response_id").alias("response_id"))
