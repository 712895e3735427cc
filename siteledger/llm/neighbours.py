"""Nearest vectors by inner product, screened by one-bit codes.

Each vector is taken relative to the nearest of some centres and randomly
rotated; the signs of its coordinates, packed into bits, are its code.  With two
numbers for each code, the length of the difference and how well the signs
follow it, inner products are estimated from the bits, along with a bound on the
error.  Only vectors that may be among the nearest by that bound are compared in
full.  Queries and vectors are cut into blocks that meet pair by pair, so no task
grows with the tables.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Standard deviations of the estimate that the error bound allows for.
MARGIN = 3.0


def centres_of(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of a sample by k-means."""
    draw = np.random.default_rng(2)
    centres = sample[draw.permutation(len(sample))[:count]]
    for _ in range(rounds):
        near = ((sample ** 2).sum(1)[:, None] - 2 * sample @ centres.T + (centres ** 2).sum(1)).argmin(axis=1)
        centres = np.array([sample[near == i].mean(axis=0) if (near == i).any() else c
                            for i, c in enumerate(centres)])
    return centres


def rotation(dimension: int, bits: int) -> np.ndarray:
    """The first columns of a random rotation of ``bits`` dimensions."""
    return np.linalg.qr(np.random.default_rng(4).standard_normal((bits, dimension)))[0]


def encode(vectors: np.ndarray, centres: np.ndarray, turn: np.ndarray) -> dict[str, np.ndarray]:
    """Codes as rows of bytes, with the ``centre``, ``length`` and ``fit`` of each vector."""
    near = ((centres ** 2).sum(1) - 2 * vectors @ centres.T).argmin(axis=1)
    rest = vectors - centres[near]
    length = np.linalg.norm(rest, axis=1)
    turned = rest @ turn.T
    fit = np.abs(turned).sum(axis=1) / np.maximum(length, 1e-300) / np.sqrt(len(turn))
    return {"code": np.packbits(turned > 0, axis=1), "centre": near, "length": length,
            "fit": np.where(length > 0, fit, 1.0)}


def estimate(queries: np.ndarray, codes: dict[str, np.ndarray], centres: np.ndarray,
             turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products (query, vector), and the bound on their errors."""
    signs = np.unpackbits(codes["code"], axis=1, count=len(turn)).astype(np.float32) * 2 - 1
    scale = codes["length"] / codes["fit"] / np.sqrt(len(turn))
    guess = (queries @ turn.T).astype(np.float32) @ signs.T * scale + (queries @ centres.T)[:, codes["centre"]]
    spread = codes["length"] * np.sqrt(np.maximum(1 / codes["fit"] ** 2 - 1, 0) / (len(turn) - 1))
    return guess, MARGIN * np.linalg.norm(queries, axis=1)[:, None] * spread + 1e-6


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
           codes: dict[str, np.ndarray], centres: np.ndarray, turn: np.ndarray, k: int):
    """The k nearest of the vectors for each query: arrays of query ids, ids and scores."""
    found = [(query_ids[:0], ids[:0], np.zeros(0))]
    for at in range(0, len(queries), 256):
        guess, error = estimate(queries[at:at + 256], codes, centres, turn)
        own = query_ids[at:at + 256, None] == ids
        lowest = np.where(own, -np.inf, guess - error)
        kth = np.partition(lowest, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(guess), -np.inf)
        maybe = (guess + error >= kth[:, None]) & ~own
        for i in range(len(guess)):
            near = np.flatnonzero(maybe[i])
            score = (vectors[near] * queries[at + i]).sum(axis=1)
            best = np.lexsort((ids[near], -score))[:k]
            found.append((np.full(len(best), query_ids[at + i]), ids[near[best]], score[best]))
    return tuple(np.concatenate(part) for part in zip(*found))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, bits: int = 256,
                       centres: int = 64, sample_rows: int = 4096, query_block: int = 4096,
                       vector_block: int = 8192) -> DataFrame:
    """The ``k`` vectors of largest inner product for each query, the query itself left out.

    ``vectors`` has vec_id and embedding.  Returns query_id, ``rank`` from 1, vec_id
    and ``score`` in double precision; equal scores go by vec_id.  Vectors that are
    null, zero, hold a null or non-finite number or have not the commonest length take
    no part, nor do rows without an id.  A repeated vec_id counts once.  Only the centres come from a
    sample; every vector is searched.
    """
    spark = vectors.sparkSession
    numbers = F.col("embedding").cast("array<double>")
    usable = F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(
        numbers, lambda x: x != 0)
    rows = (vectors.where(F.col("vec_id").isNotNull() & usable)
            .select("vec_id", numbers.alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("is_query")))
    sizes = rows.groupBy(F.size("embedding").alias("d")).agg(
        F.count("*").alias("n"), F.count_if("is_query").alias("queries")).orderBy(F.desc("n"), "d").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == sizes["d"]).dropDuplicates(["vec_id"])
    sample = np.array([r[0] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows)
                       .select("embedding").collect()])
    middle = centres_of(sample, centres)
    turn = rotation(sizes["d"], max(bits, -(-sizes["d"] // 8) * 8))

    def vectors_of(column) -> np.ndarray:
        return np.asarray(column.combine_chunks().flatten()).reshape(-1, sizes["d"])

    def add_codes(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            codes = encode(vectors_of(table.column("embedding")), middle, turn)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([c.tobytes() for c in codes["code"]], pa.binary()),
                 *(pa.array(codes[f].astype(float)) for f in ("centre", "length", "fit"))],
                names=["vec_id", "embedding", "code", "centre", "length", "fit"])

    query_blocks = max(1, -(-sizes["queries"] // query_block))
    vector_blocks = max(1, -(-sizes["n"] // vector_block))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = rows.where("is_query").select("vec_id", "embedding", block(query_blocks).alias("q"),
                                          every(vector_blocks).alias("v"))
    coded = (rows.select("vec_id", "embedding").mapInArrow(
        add_codes, "vec_id long, embedding array<double>, code binary, centre double, length double, fit double")
        .select("*", every(query_blocks).alias("q"), block(vector_blocks).alias("v")))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        result = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        if len(left) and len(right):
            number = lambda name: right.column(name).to_numpy()
            codes = {"code": np.frombuffer(b"".join(right.column("code").to_pylist()), np.uint8)
                     .reshape(len(right), -1), "centre": number("centre").astype(np.int64),
                     "length": number("length"), "fit": number("fit")}
            result = search(vectors_of(left.column("embedding")), left.column("vec_id").to_numpy(),
                            vectors_of(right.column("embedding")), number("vec_id"), codes, middle, turn, k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), result)))

    found = asked.groupBy("q", "v").cogroup(coded.groupBy("q", "v")).applyInArrow(
        meet, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
