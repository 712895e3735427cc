"""Hard negatives for contrastive training: near vectors of other labels.

An anchor's positives are its nearest rows of the same label; the hard negatives of
a positive are rows of other labels that come almost as near.  Both are searched by
joins with a threshold: the postings of a block of vectors leave out the dimensions
that cannot lift a row above the threshold, partial scores are added up dimension by
dimension, and a row is given up once what remains of it is too short.  Thresholds
begin high and are lowered until an anchor has enough rows.

Anchors and vectors are cut into blocks that meet pair by pair, whatever their labels
are, so no task grows with the tables or with one label.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteledger.llm.text import saved

#: Dimensions that are added to the partial scores at once.
STEP = 16
#: Queries that are scored together.
TOGETHER = 64
#: How far thresholds are lowered, from the highest score that counts (0) to the lowest (1).
LOWERED = (0.25, 0.5, 1.0)
#: Scores are whole numbers, so this allows for rounding in the norms.
SLACK = 2.0


def remaining_norms(vectors: np.ndarray) -> np.ndarray:
    """Norm of each vector from each dimension on; 0 behind the last."""
    squares = np.cumsum(vectors[:, ::-1] ** 2, axis=1)[:, ::-1]
    return np.sqrt(np.hstack([squares, np.zeros((len(vectors), 1))]))


class Postings:
    """The dimensions of each vector that a score of ``lowest`` with some query may need."""

    def __init__(self, vectors: np.ndarray, longest_query: float, lowest: float):
        # Dimensions that hold most come first, so that little remains after them.
        self.order = np.argsort(-(vectors ** 2).sum(axis=0), kind="stable")
        self.vectors = vectors[:, self.order]
        self.rest = remaining_norms(self.vectors)
        self.depth = (self.rest[:, :-1] * longest_query >= lowest - SLACK).sum(axis=1)

    def search(self, queries: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs that score at least the query's threshold: query, row and score."""
        queries = queries[:, self.order]
        rest, found = remaining_norms(queries), []
        rows = np.flatnonzero(self.depth)
        partial = np.zeros((len(queries), len(rows)))
        for start in range(0, queries.shape[1], STEP):
            end = min(start + STEP, queries.shape[1])
            partial += queries[:, start:end] @ self.vectors[rows, start:end].T
            possible = partial + rest[:, end, None] * self.rest[rows, end] >= thresholds[:, None] - SLACK
            listed = self.depth[rows] > end
            query, at = np.nonzero(possible & ~listed)
            omitted = (queries[query, end:] * self.vectors[rows[at], end:]).sum(axis=1)
            found.append((query, rows[at], partial[query, at] + omitted))
            alive = listed & possible.any(axis=0)
            rows, partial = rows[alive], partial[:, alive]
        query, row, score = (np.concatenate(part) for part in zip(*found))
        enough = score >= thresholds[query]
        return query[enough], row[enough], score[enough]


def lower_until_full(queries: np.ndarray, highest: np.ndarray, lowest: np.ndarray, vectors: np.ndarray,
                     choose: Callable[[int, np.ndarray, np.ndarray, bool], bool]) -> None:
    """Hand each query's rows to ``choose`` under ever lower thresholds until it has enough.

    ``choose(query, rows, scores, last)`` returns whether the rows suffice.
    """
    missing = np.arange(len(queries))
    length = np.linalg.norm(queries, axis=1)
    for share in LOWERED:
        if not len(missing):
            return
        thresholds = highest + (lowest - highest) * share
        postings = Postings(vectors, length[missing].max(), thresholds[missing].min())
        left = []
        for at in range(0, len(missing), TOGETHER):
            some = missing[at:at + TOGETHER]
            query, row, score = postings.search(queries[some], thresholds[some])
            by_query = np.argsort(query, kind="stable")
            bounds = np.searchsorted(query[by_query], np.arange(len(some) + 1))
            for i, (start, end) in enumerate(zip(bounds, bounds[1:])):
                own = by_query[start:end]
                if not choose(some[i], row[own], score[own], share == LOWERED[-1]):
                    left.append(some[i])
        missing = np.array(left, dtype=np.int64)


def first(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Positions of the highest scores, ties by id."""
    return np.lexsort((ids, -scores))[:count]


def nearest_alike(anchors: dict[str, np.ndarray], block: dict[str, np.ndarray], count: int) -> list[tuple]:
    """The nearest other rows of each anchor's label in a block: anchor, row, score."""
    found = []
    for label in np.unique(anchors["label"]):
        own, same = np.flatnonzero(anchors["label"] == label), np.flatnonzero(block["label"] == label)
        if not len(same):
            continue
        queries, vectors = anchors["vector"][own], block["vector"][same]
        most = np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max() + SLACK

        def choose(i: int, rows: np.ndarray, scores: np.ndarray, last: bool) -> bool:
            anchor, ids = anchors["id"][own[i]], block["id"][same[rows]]
            others = ids != anchor
            if others.sum() < count and not last:
                return False
            ids, scores = ids[others], scores[others]
            found.extend((anchor, ids[j], scores[j]) for j in first(ids, scores, count))
            return True

        lower_until_full(queries, most, -most, vectors, choose)
    return found


def nearest_unlike(anchors: dict[str, np.ndarray], positives: list[list[dict]], block: dict[str, np.ndarray],
                   count: int, least: int, most: int) -> list[tuple]:
    """The first rows of other labels within each positive's window: anchor, positive, row and both scores."""
    found = []
    scores_of = [np.array([p["score"] for p in own], dtype=np.int64) for own in positives]
    # The window of a negative score is empty, as its lower end lies above its upper one.
    asked = np.array([i for i, own in enumerate(scores_of) if (own >= 0).any()], dtype=np.int64)
    if not len(asked):
        return found
    highest = np.array([scores_of[i].max() * most / 100 for i in asked])
    lowest = np.array([scores_of[i][scores_of[i] >= 0].min() * least / 100 for i in asked])

    def choose(i: int, rows: np.ndarray, scores: np.ndarray, last: bool) -> bool:
        anchor = asked[i]
        other = block["label"][rows] != anchors["label"][anchor]
        ids, scores = block["id"][rows[other]], scores[other].astype(np.int64)
        windows = [np.flatnonzero((least * p <= 100 * scores) & (100 * scores <= most * p))
                   for p in scores_of[anchor]]
        if not last and any(len(w) < count for w, p in zip(windows, scores_of[anchor]) if p >= 0):
            return False
        for positive, window in zip(positives[anchor], windows):
            found.extend((anchors["id"][anchor], positive["id"], ids[j], positive["score"], scores[j])
                         for j in window[first(ids[window], scores[window], count)])
        return True

    lower_until_full(anchors["vector"][asked], highest, lowest, block["vector"], choose)
    return found


def _columns(table: pa.Table, dimension: int, scale: int) -> dict[str, np.ndarray]:
    numbers = table.column("embedding").combine_chunks().flatten().to_numpy()
    return {"id": table.column("vec_id").to_numpy(), "label": table.column("label").to_numpy(),
            "vector": np.floor(scale * numbers.astype(np.float64)).reshape(-1, dimension)}


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.table({name: pa.array([int(v) for v in column], pa.int64()) for name, column in zip(names, columns)})


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        least: int = 80, most: int = 100, scale: int = 256, anchor_block: int = 4096,
                        block_numbers: int = 2_000_000) -> DataFrame:
    """For each anchor and positive, the nearest rows of other labels that are almost as near.

    ``vectors`` has vec_id, label (a whole number) and embedding.  Each component becomes
    floor(``scale`` * component), so that scores, the inner products with the anchor, are
    exact whole numbers; higher ones come first, ties go by vec_id.  The positives of an
    anchor are its first ``positives`` other rows of its label.  Their negatives are the
    first ``negatives`` rows of other labels that score between ``least`` and ``most``
    percent of the positive.  Returns anchor_id, positive_id, ``rank`` from 1, negative_id,
    positive_score and negative_score.

    Rows with a null in any of the three columns, with a null or non-finite component, with
    another than the commonest length, or too long for exact scores (a scaled norm of 2**26
    and more) take no part.  A repeated vec_id counts once.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    norm = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(x.cast("double") * scale, F.lit(2.0)))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (norm < 2.0 ** 52)
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                    "embedding", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")))
    sizes = rows.groupBy(F.size("embedding").alias("d")).agg(
        F.count("*").alias("n"), F.count_if("is_anchor").alias("anchors")).orderBy(F.desc("n"), "d").first()
    if sizes is None or not sizes["d"]:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    dimension = sizes["d"]
    rows = saved(rows.where(F.size("embedding") == dimension).dropDuplicates(["vec_id"]), "labelled-vectors")
    anchor_blocks = max(1, -(-sizes["anchors"] // anchor_block))
    vector_blocks = max(1, -(-sizes["n"] * dimension // block_numbers))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    anchors = rows.where("is_anchor").drop("is_anchor").withColumn("a", block(anchor_blocks))
    blocks = rows.drop("is_anchor").withColumn("v", block(vector_blocks)).withColumn(
        "a", every(anchor_blocks)).groupBy("a", "v")

    def alike(left: pa.Table, right: pa.Table) -> pa.Table:
        found = nearest_alike(_columns(left, dimension, scale), _columns(right, dimension, scale),
                              positives) if len(left) and len(right) else []
        return _table(found, ["anchor_id", "positive_id", "score"])

    def unlike(left: pa.Table, right: pa.Table) -> pa.Table:
        found = nearest_unlike(_columns(left, dimension, scale), left.column("positives").to_pylist(),
                               _columns(right, dimension, scale), negatives, least,
                               most) if len(left) and len(right) else []
        return _table(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    def first_of(found: DataFrame, groups: list[str], score: str, row: str, count: int) -> DataFrame:
        order = Window.partitionBy(*groups).orderBy(F.desc(score), row)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    near = first_of(anchors.withColumn("v", every(vector_blocks)).groupBy("a", "v").cogroup(blocks).applyInArrow(
        alike, "anchor_id long, positive_id long, score long"), ["anchor_id"], "score", "positive_id", positives)
    listed = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), "score")).alias("positives"))
    asked = anchors.toDF(*anchors.columns).join(listed, "vec_id").withColumn("v", every(vector_blocks))
    found = asked.groupBy("a", "v").cogroup(blocks).applyInArrow(
        unlike, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return first_of(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
