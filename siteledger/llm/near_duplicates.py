"""Find near-duplicate texts by 64-bit fingerprints that differ in a few bits.

The fingerprint of a text takes, bit by bit, the majority of the hashes of its
word shingles.  Two fingerprints at most ``max_bits`` apart, cut into
max_bits // 2 + 1 segments, have a segment in which they differ by one bit at
most.  So each fingerprint is indexed under every one of its segments with one
bit left out: an equality join on these variants meets every such pair, and
counting the bits that differ settles it.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.llm.components import connected_components
from siteledger.llm.text import map_texts, saved

#: Shingle hashes whose bits are counted at once.
CHUNK = 65_536


def fingerprint(text: bytes, width: int) -> int:
    """Majority of the bits of the XXH64 hashes (seed 42) of all shingles of ``width`` words.

    A shorter text is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(words) - width + 1)
    ends = ends[-n:]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, CHUNK):
        part = zip(starts[at:min(at + CHUNK, n)].tolist(), ends[at:at + CHUNK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in part], dtype=np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """Replace the text of each row by its ``fingerprint`` (a long that holds the 64 bits)."""
    def run(texts: list[bytes]) -> dict[str, np.ndarray]:
        found = np.array([fingerprint(text, width) for text in texts], dtype=np.uint64)
        return {"fingerprint": found.view(np.int64)}

    return map_texts(docs, run, "fingerprint long")


def _signed(bits: int) -> Column:
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def close_pairs(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs (a, b) of different fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has distinct longs in ``fingerprint``.  A pair that shares several
    variants is returned for the first only.
    """
    count = max_bits // 2 + 1
    bounds = [round(i * 64 / count) for i in range(count + 1)]
    segments = [sum(1 << bit for bit in range(lo, hi)) for lo, hi in zip(bounds, bounds[1:])]
    variants = [segment ^ 1 << bit for segment, lo, hi in zip(segments, bounds, bounds[1:])
                for bit in range(lo, hi)]
    keyed = prints.select("fingerprint", F.posexplode(F.transform(
        F.array(*map(_signed, variants)), lambda mask: F.col("fingerprint").bitwiseAND(mask)))
        .alias("variant", "rest"))

    a, b = keyed.alias("a"), keyed.alias("b")
    variant = F.col("a.variant")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    in_segment = lambda i: differing.bitwiseAND(_signed(segments[i]))
    first = F.lit(False)
    for i, lo in enumerate(bounds[:-1]):
        here = variant.between(lo, bounds[i + 1] - 1)
        for earlier in range(i):
            here &= F.bit_count(in_segment(earlier)) > 1
        # Equal segments share all their variants: take the one of the lowest bit.
        first |= here & ((in_segment(i) != 0) | (variant == lo))
    return (a.join(b, (variant == F.col("b.variant")) & (F.col("a.rest") == F.col("b.rest"))
                   & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                   & (F.bit_count(differing) <= max_bits) & first)
            .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")))


def near_duplicates(docs: DataFrame, width: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``docs`` has doc_id and text.  Returns for each row doc_id, ``fingerprint``
    (16 hexadecimal digits) and ``component_id``, the smallest doc_id of its
    group.  Texts without words, null ones too, all have fingerprint 0 and
    are linked like any others.  Repeated rows come back each time.  A null
    doc_id counts only where the whole group has no other.  An empty table gives
    an empty result.
    """
    found = fingerprints(docs.select("doc_id", "text"), width).checkpoint()
    groups = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(close_pairs(groups.select("fingerprint"), max_bits))
    groups = (groups.join(roots, groups["fingerprint"] == roots["vertex"], "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    firsts = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    named = groups.join(firsts, "root").select("fingerprint", "component_id")
    return found.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest doc_id.

    Groups depend on texts alone: copies without a doc_id are dropped too, and rows
    that share a doc_id but not a text all stay.  A row without a doc_id is kept
    only where the whole group has none.
    """
    # Numbers are saved with their rows, as they could differ when computed again.
    rows = saved(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-rows")
    key = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.col("__row").alias("row"))
    kept = near_duplicates(rows.select(key.alias("doc_id"), "text"), width, max_bits)
    return rows.join(kept.select(F.col("component_id.row").alias("__row")).distinct(), "__row",
                     "left_semi").select(*(F.col(f"`{c}`") for c in docs.columns))
