"""Mix sources of documents to target weights.

Each source's documents are laid end to end in a pseudo-random order and the
stream is cut into blocks of equally many words.  A source gives as many
blocks as its target asks for, going through its stream again where the
target exceeds it.  A splitting tree deals these exact block quotas out to the
output shards: at each node a multivariate hypergeometric draw divides the
blocks of all sources between two halves, so that every shard is a fair sample
of the whole mix.  Each shard then takes its own stretch of a permutation of
each source's blocks, and is shuffled by itself.

Only one row per source passes through the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteledger.llm.text import with_results, word_count

#: Blocks of a mix.  A larger mix has longer blocks, as draws are exact up to twice this number.
MOST_BLOCKS = 500_000_000
#: Documents that share a piece number.  The stream of a source is ordered and summed up piece
#: by piece, so that no task sorts more than these, however large the source is.
PIECE_ROWS = 5_000
#: Numbers (sources times shards) of a plan that is small enough to be sent to every task.
SMALL_PLAN = 500_000


def target_words(sizes: list[int], weights: list[float], total: float,
                 max_repeats: float) -> list[float]:
    """Words to take of each source: by weight, but at most ``max_repeats`` times its size.

    What a source cannot give is shared out among the others by weight, until
    none is above its limit.
    """
    targets = [0.0] * len(sizes)
    open_sources = [i for i, size in enumerate(sizes) if size > 0]
    while open_sources:
        share = total / sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if weights[i] * share > max_repeats * sizes[i]]
        for i in full:
            targets[i] = max_repeats * sizes[i]
            total -= targets[i]
        if not full:
            for i in open_sources:
                targets[i] = weights[i] * share
            break
        open_sources = [i for i in open_sources if i not in full]
    return targets


def split_quotas(quotas: np.ndarray, shards: int, draw: np.random.Generator) -> np.ndarray:
    """Deal the blocks of each source out to shards of equal size; shape (shards, sources)."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    taken = np.zeros_like(quotas)
    rest_of_draw, rest = int(quotas.sum()) * left // shards, int(quotas.sum())
    for i, quota in enumerate(quotas):
        rest -= int(quota)
        if rest_of_draw and quota:
            taken[i] = draw.hypergeometric(int(quota), rest, rest_of_draw)
        rest_of_draw -= int(taken[i])
    return np.vstack([split_quotas(taken, left, draw),
                      split_quotas(quotas - taken, shards - left, draw)])


def _permutation_step(n: int) -> int:
    """A step near the golden section of n that visits all of 0..n-1 before it repeats."""
    step = max(1, round(n * 0.6180339887))
    while math.gcd(step, n) != 1:
        step += 1
    return step


def place_in_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                 max_repeats: float = 2.0, shards: int = 64, block_words: int = 4096,
                 whole_documents: bool = False, seed: int = 17) -> DataFrame:
    """Say for each document how often, how much of it and where the mix takes it.

    ``docs`` has doc_id, text and source.  Sources in order of code point, null
    last, get ``weights`` in turn; together they give ``share`` times all words.
    Adds ``size`` (words), ``source_size``, ``target`` (words to take of the
    source) and ``placements``: an array of (copy, shard, place, words), one for
    each time the document is taken.  The last document that a source gives
    is cut to meet the target exactly; with ``whole_documents`` it is taken or
    left as a whole, whichever comes nearer.

    Null and empty texts have size 0 and are never taken.  Documents with
    equal ids and texts may swap placements among themselves, nothing else
    depends on the order of the input.  An empty table gives an empty result.
    Incoming columns named like the new ones are replaced.
    """
    spark = docs.sparkSession
    piece_count = 1 + docs.count() // PIECE_ROWS
    keyed = docs.withColumns({
        "__size": word_count(F.col("text")),
        "__source": F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")),
        "__order": F.xxhash64(F.lit(seed), F.col("doc_id")),
    }).withColumn("__piece", F.pmod(F.shiftrightunsigned("__order", 20), F.lit(piece_count)))
    pieces = (keyed.groupBy("__source", "__piece").agg(F.sum("__size").alias("__words"))
              .checkpoint())
    totals = {row["__source"]: row["n"] for row in
              pieces.groupBy("__source").agg(F.sum("__words").alias("n")).collect()}

    sources = sorted(totals, key=lambda s: (s == "", s))
    sizes = [totals[s] for s in sources]
    targets = target_words(sizes, [weights[i % len(weights)] for i in range(len(sources))],
                           share * sum(sizes), max_repeats)
    words = [round(t) for t in targets]
    block_words = max(block_words, -(-sum(words) // MOST_BLOCKS))
    quotas = np.array([-(-w // block_words) for w in words], dtype=np.int64)
    ends = np.cumsum(split_quotas(quotas, shards, np.random.default_rng(seed)), axis=0)
    plan = spark.createDataFrame(
        [(s, sizes[i], targets[i], words[i], int(quotas[i]), _permutation_step(int(quotas[i])),
          [int(e) for e in ends[:, i]]) for i, s in enumerate(sources)],
        "__source string, __source_size long, __target double, __take long, __blocks long, "
        "__step long, __ends array<long>")
    if len(sources) * shards <= SMALL_PLAN:
        plan = F.broadcast(plan)

    before = Window.partitionBy("__source").orderBy("__piece").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = pieces.select("__source", "__piece",
                           F.coalesce(F.sum("__words").over(before), F.lit(0)).alias("__base"))
    within = (Window.partitionBy("__source", "__piece").orderBy("__order", "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (keyed.join(starts, ["__source", "__piece"])
              .withColumn("__start", F.col("__base") + F.coalesce(F.sum("__size").over(within), F.lit(0)))
              .join(plan, "__source"))

    def placement(copy):
        at = copy * F.col("__source_size") + F.col("__start")
        left = F.col("__take") - at
        taken = (F.when(2 * left >= F.col("__size"), F.col("__size")).otherwise(F.lit(0))
                 if whole_documents else F.greatest(F.least(F.col("__size"), left), F.lit(0)))
        block = F.least(F.floor(at / block_words), F.col("__blocks") - 1)
        place = F.pmod(block * F.col("__step"), F.greatest(F.col("__blocks"), F.lit(1)))
        shard = F.size(F.filter("__ends", lambda end: end <= place))
        return F.struct(copy.cast("int").alias("copy"), shard.alias("shard"),
                        F.xxhash64(F.lit(seed), copy, F.col("__order")).alias("place"),
                        taken.cast("long").alias("words"))

    copies = F.sequence(F.lit(0), F.lit(max(0, math.ceil(max_repeats) - 1)))
    placements = F.filter(F.transform(copies, placement), lambda p: p["words"] > 0)
    return with_results(placed, docs.columns, size=F.col("__size"),
                        source_size=F.col("__source_size"), target=F.col("__target"),
                        placements=placements)


def draw_mix(docs: DataFrame, shards: int = 64, **options) -> DataFrame:
    """The mix itself: whole documents with their own columns, one row for each time taken.

    Rows come shard by shard, shuffled within each.  Options and odd rows: see
    ``place_in_mix``.
    """
    placed = place_in_mix(docs, shards=shards, whole_documents=True, **options)
    rows = placed.select(*(F.col(f"`{c}`") for c in docs.columns if c in placed.columns),
                         F.explode("placements").alias("__at"))
    return (rows.repartitionByRange(shards, "__at.shard", "__at.place")
            .sortWithinPartitions("__at.shard", "__at.place").drop("__at"))
