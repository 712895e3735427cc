"""Stored summaries of each date's visits that add up over any date range.

Distinct visitors and quantiles of single dates cannot be added up.  So each date
keeps a summary that merges with those of other dates: a bitmap of numbered visitors
for exact reach, a sketch of visitors for the overlap of audiences, and a sketch of
durations for quantiles.  A date range is then answered from the stored summaries
alone, whose number grows with dates, sites and sources and not with events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteledger.sources.tables import scan_table, write_dates

VISITOR = ["property_id", "user_id"]
CAMPAIGN = ["source", "medium", "campaign"]
#: Visitors that share a bitmap on average; one holds 32,768.
VISITORS_A_BITMAP = 16_384
#: Sizes of the sketches: overlap errs by 1 %, quantiles by half a percent.
THETA_LOG_SIZE, KLL_SIZE = 14, 800
PERCENTILES = (50, 90, 99)


def numbered_visitors(sessions: DataFrame) -> DataFrame:
    """A number for each visitor of a site, dense within blocks of visitors.

    Blocks are dealt by a hash of the visitor and numbered by themselves, so no
    task holds all visitors of a site.
    """
    visitors = sessions.select(*VISITOR).distinct()
    blocks = visitors.groupBy("property_id").agg(
        F.ceil(F.count("*") / VISITORS_A_BITMAP).alias("_blocks"))
    block = F.pmod(F.xxhash64("user_id"), F.col("_blocks"))
    place = F.row_number().over(
        Window.partitionBy("property_id", "_block").orderBy("user_id"))
    return (visitors.join(blocks, "property_id").withColumn("_block", block)
            .select(*VISITOR, (F.shiftleft("_block", 32) + place)
                    .alias("number")))


def store_reach(sessions: DataFrame, path: str) -> None:
    """Store the visitors of each date and campaign as bitmaps."""
    numbered = sessions.join(numbered_visitors(sessions), VISITOR)
    write_dates(
        numbered.groupBy("report_date", "property_id", *CAMPAIGN,
                         F.bitmap_bucket_number("number").alias("bitmap"))
        .agg(F.count("*").alias("sessions"),
             F.bitmap_construct_agg(F.bitmap_bit_position("number"))
             .alias("visitors")), path, replace_all=True)


def campaign_reach(stored: DataFrame, date_from, date_to) -> DataFrame:
    """Sessions and exact distinct visitors per site and campaign in a range.

    ``site_visitors`` are those of all campaigns of the site together.
    """
    dates = scan_table(stored, date_from, date_to)
    merged = F.bitmap_or_agg("visitors").alias("visitors")
    count = F.sum(F.bitmap_count("visitors"))
    site = (dates.groupBy("property_id", "bitmap").agg(merged)
            .groupBy("property_id").agg(count.alias("site_visitors")))
    return (dates.groupBy("property_id", *CAMPAIGN, "bitmap")
            .agg(F.sum("sessions").alias("sessions"), merged)
            .groupBy("property_id", *CAMPAIGN)
            .agg(F.sum("sessions").alias("sessions"), count.alias("visitors"))
            .join(site, "property_id"))


def store_source_sketches(sessions: DataFrame, path: str) -> None:
    """Store sketches of each date's visitors and durations per source."""
    write_dates(
        sessions.groupBy("report_date", "property_id", "source")
        .agg(F.count("*").alias("visits"),
             F.theta_sketch_agg("user_id", THETA_LOG_SIZE).alias("visitors"),
             F.kll_sketch_agg_bigint("duration_us", KLL_SIZE)
             .alias("durations")), path, replace_all=True)


def audience_overlap(stored: DataFrame, date_from, date_to) -> DataFrame:
    """Estimated visitors that each two sources of a site share in a range.

    ``source_a`` comes before ``source_b`` in code-point order, NULL last.
    """
    sources = (scan_table(stored, date_from, date_to)
               .groupBy("property_id", "source")
               .agg(F.theta_union_agg("visitors", THETA_LOG_SIZE)
                    .alias("visitors")))

    def side(name: str) -> DataFrame:
        return sources.select("property_id", F.col("source").alias(f"source_{name}"),
                              F.col("visitors").alias(f"_{name}"))

    def estimate(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch).cast("double")

    in_order = (F.col("source_a") < F.col("source_b")) | (
        F.col("source_a").isNotNull() & F.col("source_b").isNull())
    return (side("a").join(side("b"), "property_id").where(in_order)
            .select("property_id", "source_a", "source_b",
                    estimate(F.col("_a")).alias("visitors_a"),
                    estimate(F.col("_b")).alias("visitors_b"),
                    estimate(F.theta_intersection("_a", "_b"))
                    .alias("shared_visitors")))


def visit_durations(stored: DataFrame, date_from, date_to) -> DataFrame:
    """Visits and estimated quantiles of their durations per source in a range."""
    merged = (scan_table(stored, date_from, date_to)
              .groupBy("property_id", "source")
              .agg(F.sum("visits").alias("visits"),
                   F.kll_merge_agg_bigint("durations", KLL_SIZE)
                   .alias("_durations")))
    return merged.select("property_id", "source", "visits", *[
        F.kll_sketch_get_quantile_bigint("_durations", F.lit(p / 100))
        .alias(f"p{p}_us") for p in PERCENTILES])
