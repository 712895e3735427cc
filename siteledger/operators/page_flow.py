"""How visitors move between pages: frequent routes and the weight of pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteledger.operators.sessions import (VISITOR, active_buckets,
                                           attribute_sessions,
                                           buckets_with_sessions)
from siteledger.session import workspace_dir

VISIT = [*VISITOR, "session_start"]
#: A route is frequent from this share of a site's visits on, and two visits.
FREQUENT_SHARE = 0.001
#: Chance that a visitor goes on from a page instead of starting anew.
DAMPING = 0.85
#: Page views of a visit that are kept in one row; longer visits take several.
PIECE = 200


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared folder and read them back."""
    path = workspace_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def viewed_pages(events: DataFrame) -> DataFrame:
    """Page views of known visitors with their visit.

    ``page`` is the path behind an equals sign, or ``none``, so that a NULL path
    is a page like any other.
    """
    views = attribute_sessions(events.where("is_page_view"),
                               buckets_with_sessions(active_buckets(events)),
                               [*VISITOR, "ts", "page_path"])
    page = F.coalesce(F.concat(F.lit("="), "page_path"), F.lit("none"))
    return views.select(*VISIT, "ts", "event_id", page.alias("page"))


def page_path(page: Column) -> Column:
    return F.when(page != "none", F.substring(page, 2, 2 ** 31 - 1))


def visited_pages(places: DataFrame, piece: int) -> DataFrame:
    """The pages of each visit in order, in rows of ``piece`` places.

    A row of a long visit goes on with the pages of the next one, so that every path
    of up to ``piece + 1`` pages lies whole in the row in which it begins.  ``visit``
    tells the rows of a long visit, and is NULL where a visit has one row only.
    """
    number = F.floor((F.col("place") - 1) / piece)
    rows = F.when(number > 0, F.array(number - 1, number)).otherwise(F.array(number))
    pages = F.transform(F.array_sort(F.collect_list(F.struct("place", "page"))),
                        lambda view: view["page"])
    return (places.withColumn("piece", F.explode(rows))
            .groupBy(*VISIT, "piece").agg(pages.alias("pages"))
            .select("property_id", "piece", "pages", F.when(
                (F.col("piece") > 0) | (F.size("pages") > piece),
                F.struct("user_id", "session_start")).alias("visit")))


def frequent_page_paths(events: DataFrame, share: float = FREQUENT_SHARE,
                        piece: int = PIECE) -> DataFrame:
    """Runs of pages that many visits view one after another.

    Paths grow level by level.  A path can only be frequent if the paths without
    its first and without its last page are, so each level counts only such paths.
    Visits are stored with their pages in order, and counts add up where the visits
    are read: only counts move between tasks.  The frequent paths of one length are
    sent to every task; a site has at most its page views per visit, divided by
    ``share``, of them.
    """
    in_order = Window.partitionBy(*VISIT).orderBy("ts", "event_id")
    changed = F.coalesce(F.lag("page").over(in_order) != F.col("page"),
                         F.lit(True))
    places = (viewed_pages(events).withColumn("_changed", changed)
              .where("_changed")
              .withColumn("place", F.row_number().over(in_order))
              .select(*VISIT, "place", "page"))
    visits = _stored(visited_pages(places, piece), "visited-pages")
    totals = visits.where("piece = 0").groupBy("property_id").agg(
        F.count(F.lit(1)).alias("_visits"))

    def frequent(length: int, shorter: DataFrame | None) -> DataFrame:
        starts = F.sequence(F.lit(1), F.least(
            F.lit(piece), F.size("pages") - (length - 1)))
        rows = visits.where(F.size("pages") >= length).select(
            "property_id", "visit", F.explode(F.array_distinct(F.transform(
                starts, lambda at: F.slice("pages", at, length)))).alias("path"))
        if shorter is not None:
            for first in (1, 2):
                rows = rows.withColumn("part", F.slice("path", first, length - 1)) \
                    .join(F.broadcast(shorter.select(
                        "property_id", F.col("path").alias("part"))),
                        ["property_id", "part"], "left_semi").drop("part")
        count = F.count_if(F.col("visit").isNull()) + F.count_distinct("visit")
        found = (rows.groupBy("property_id", "path").agg(count.alias("visits"))
                 .where("visits >= 2").join(totals, "property_id")
                 .withColumn("share", F.col("visits") / F.col("_visits"))
                 .where(F.col("share") >= share).drop("_visits"))
        return _stored(found, "frequent-paths")

    paths, length = frequent(1, None), 1
    result = paths.where(F.lit(False))
    while not paths.isEmpty():
        length += 1
        if length > piece + 1:
            piece *= 2
            visits = _stored(visited_pages(places, piece), "visited-pages")
        paths = frequent(length, paths)
        result = result.union(paths)
    return result.select("property_id", F.transform("path", page_path).alias("path"),
                         "visits", "share")


def page_importance(events: DataFrame, damping: float = DAMPING,
                    precision: float = 0.0005) -> DataFrame:
    """Weight of each page by the moves that lead to it, directly or not.

    A page passes its importance on in proportion to the moves out of it; one that
    none leads out of, to all pages of its site.  Rounds go on until no page can
    be off by more than ``precision`` of its importance.  They know pages by number.
    """
    following = F.lead("page").over(
        Window.partitionBy(*VISIT).orderBy("ts", "event_id"))
    steps = _stored(viewed_pages(events).withColumn("to", following)
                    .groupBy("property_id", "page", "to").count(), "page-moves")
    leads = F.coalesce(F.col("to") != F.col("page"), F.lit(False))
    named = steps.groupBy("property_id", "page").agg(
        F.sum("count").alias("page_views"),
        F.sum(F.when(leads, F.col("count"))).alias("_out"))
    named = _stored(named.withColumn("id", F.monotonically_increasing_id()), "pages")
    size = named.groupBy("property_id").agg(F.count("*").alias("_pages"))
    moves = (steps.where(leads)
             .join(named.select("property_id", "page", "id", "_out"),
                   ["property_id", "page"])
             .join(named.select("property_id", F.col("page").alias("to"),
                                F.col("id").alias("to_id")), ["property_id", "to"])
             .select("id", "to_id", (F.col("count") / F.col("_out")).alias("share"))
             .repartition("id").checkpoint())
    pages = (named.join(size, "property_id")
             .select("property_id", "id", "_pages",
                     F.col("_out").isNotNull().alias("_leads"))
             .repartition("id").checkpoint())
    weights = pages.withColumn("importance", 1 / F.col("_pages"))
    while True:
        given = (weights.join(moves, "id").groupBy(F.col("to_id").alias("id"))
                 .agg(F.sum(F.col("importance") * F.col("share"))
                      .alias("_given")))
        ends = weights.groupBy("property_id").agg(
            F.sum(F.when(~F.col("_leads"), F.col("importance"))
                  .otherwise(0.0)).alias("_ends"))
        importance = ((1 - damping) / F.col("_pages") + damping * (
            F.coalesce("_given", F.lit(0.0)) + F.col("_ends") / F.col("_pages")))
        weights = (weights.withColumnRenamed("importance", "_before")
                   .join(given, "id", "left")
                   .join(ends, "property_id")
                   .withColumn("importance", importance)
                   .select(*pages.columns, "importance",
                           F.abs(F.col("importance") - F.col("_before"))
                           .alias("_change")).checkpoint())
        # What all later rounds can still change, over the least importance.
        left = (weights.groupBy("property_id").agg(
            (F.sum("_change") * damping / (1 - damping)
             / F.min("importance")).alias("left"))
            .agg(F.max("left")).first()[0])
        weights = weights.drop("_change")
        if left is None or left <= precision:
            return (weights.select("id", "importance").join(named, "id")
                    .select("property_id",
                            page_path(F.col("page")).alias("page_path"),
                            "page_views", "importance"))
