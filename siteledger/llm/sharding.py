"""Cut a table of documents into contiguous shards of nearly equal bytes.

Rows are range-partitioned by a global order.  The totals of the partitions
give each one its offset, a running sum inside the partition gives each row its
place, and the shards are cut where that place passes equal targets.  The texts
themselves are never moved, only their sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteledger.llm.text import with_results


def assign_shards(rows: DataFrame, size: Column, order: list[Column], shards: int,
                  partitions: int = 200) -> DataFrame:
    """Add ``size``, ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    ``size`` gives each row's bytes, at least 1.  A row belongs to the shard in
    which its middle byte falls, so a shard misses its target by half a row at
    either end at most.  Rows that ``order`` leaves tied are told apart by
    their place in their partition; null order values come first.  Rows must be
    narrow: select ids and digests, not texts.  An empty table gives an empty
    result.  Incoming columns named like the new ones are replaced.
    """
    keys = {f"__key{i}": key for i, key in enumerate(order)}
    # Range bounds are sampled anew by every job, so the partitions are fixed here.
    dealt = (rows.withColumns({"__size": size.cast("long"), **keys})
             .repartitionByRange(partitions, *keys)
             .withColumns({"__part": F.spark_partition_id(),
                           "__row": F.monotonically_increasing_id()})
             .checkpoint())
    totals = dealt.groupBy("__part").agg(F.sum("__size").alias("n")).orderBy("__part").collect()
    offsets, whole = [], 0
    for row in totals:
        offsets.append((row["__part"], whole))
        whole += row["n"]
    running = Window.partitionBy("__part").orderBy(*keys, "__row")
    place = F.col("__offset") + F.sum("__size").over(running) - F.col("__size") / 2
    starts = rows.sparkSession.createDataFrame(offsets, "__part int, __offset long")
    cut = dealt.join(starts, "__part").withColumn(
        "__shard", F.least(F.floor(place * shards / max(whole, 1)), F.lit(shards - 1)).cast("int"))

    # A shard is a stretch of partitions: number its rows from counts of each piece.
    counts = cut.groupBy("__shard", "__part").agg(F.count("*").alias("__n"))
    earlier = (Window.partitionBy("__shard").orderBy("__part")
               .rowsBetween(Window.unboundedPreceding, -1))
    firsts = counts.select("__shard", "__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0))
                           .alias("__first"))
    in_piece = Window.partitionBy("__shard", "__part").orderBy(*keys, "__row")
    numbered = cut.join(firsts, ["__shard", "__part"]).withColumn(
        "__slot", F.col("__first") + F.row_number().over(in_piece) - 1)
    return with_results(numbered, rows.columns, size=F.col("__size"), shard=F.col("__shard"),
                        slot=F.col("__slot").cast("long"))


def text_bytes(text: Column, overhead: int = 16) -> Column:
    """Stored size of a document: the UTF-8 bytes of its text (null: none) plus a record header."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + F.lit(overhead)
