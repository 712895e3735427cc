"""Reject documents by fixed quality rules and by an isolation forest on their statistics.

Each tree of the forest splits a small sample of clean documents at random places
until its rows stand alone.  Documents unlike the clean ones leave the trees
early.  How early is too early is calibrated on all labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm.text import map_texts, saved

WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL, _SPACE, _UPPER, _DIGIT = (np.isin(np.arange(256), list(chars)) for chars in (
    b"#*$%&|<>", b" \t\n\r\v\f", range(ord("A"), ord("Z") + 1), b"0123456789"))
_MIX = np.random.default_rng(3).integers(1 << 62, size=WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a window of five words found twice or more in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    windows = sum(ids[j:j + n] * _MIX[j] for j in range(WINDOW))
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    twice = order[np.append(same, False) | np.append(False, same)]
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, twice, 1)
    np.add.at(edges, twice + WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def statistics(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ``COUNTS`` of each text, and the shares by which the forest tells texts apart."""
    counts, shares = np.zeros((len(texts), len(COUNTS)), np.int64), np.zeros((len(texts), 7))
    for i, text in enumerate(texts):
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        bytes_of = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
        chars = int(bytes_of[~_SPACE].sum() - bytes_of[0x80:0xC0].sum())
        repeated = repeated_words(words)
        duplicates = len(lines) - len(set(lines))
        symbols = int(bytes_of[_SYMBOL].sum())
        counts[i] = len(words), chars, symbols, duplicates, repeated
        n = max(len(words), 1)
        shares[i] = (chars / n, symbols / n, duplicates / max(len(lines), 1), repeated / n,
                     bytes_of[_UPPER].sum() / max(chars, 1), bytes_of[_DIGIT].sum() / max(chars, 1),
                     bytes_of[ord("!")] / n)
    return counts, shares


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Too few words, or more than a fifth of them in repeated passages."""
    return (counts[:, 0] < 10) | (100 * counts[:, 4] > 20 * counts[:, 0])


def _average_path(n: np.ndarray) -> np.ndarray:
    """Mean depth at which one of n rows stands alone."""
    n = np.maximum(n, 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, n - 1.0)


class Forest:
    """Trees as tables of nodes: feature (-1: leaf), bound, first child and rows; and the ranges seen."""

    def __init__(self, rows: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.trees = [self._grow(rows[draw.permutation(len(rows))[:sample]], draw) for _ in range(trees)]
        self.usual = float(_average_path(np.array(min(sample, len(rows)))))

    def _grow(self, rows: np.ndarray, draw: np.random.Generator) -> tuple[np.ndarray, ...]:
        deepest = max(1, int(np.ceil(np.log2(max(len(rows), 2)))))
        nodes, ranges, todo = [], [], [(rows, 0)]
        while todo:
            here, depth = todo.pop(0)
            low, high = here.min(axis=0), here.max(axis=0)
            ranges.append((low, high))
            open_features = np.flatnonzero(high > low)
            if depth == deepest or not len(open_features):
                nodes.append((-1, 0, 0, len(here)))
                continue
            f = draw.choice(open_features)
            bound = draw.uniform(low[f], high[f])
            nodes.append((f, bound, len(nodes) + len(todo) + 1, len(here)))
            todo += [(here[here[:, f] <= bound], depth + 1), (here[here[:, f] > bound], depth + 1)]
        low, high = (np.array(side) for side in zip(*ranges))
        return np.array(nodes, dtype=float), low, high

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; higher for rows that leave the trees early.

        A row beyond what a node has seen, in any feature, stands alone from there on.
        """
        total = np.zeros(len(rows))
        for nodes, low, high in self.trees:
            at, live = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
            while len(live):
                here, values = at[live], rows[live]
                f, bound, child, n = nodes[here].T
                alone = ((values < low[here]) | (values > high[here])).any(axis=1)
                leaf = (f < 0) & ~alone
                total[live[leaf]] += _average_path(n[leaf])
                total[live[~leaf]] += 1
                on = ~leaf & ~alone
                above = values[np.arange(len(live)), np.maximum(f, 0).astype(np.int64)] > bound
                at[live] = child.astype(np.int64) + above
                live = live[on]
        return 2.0 ** (-total / len(self.trees) / max(self.usual, 1e-9))


def calibrate(scores: DataFrame, lost: float = 0.002) -> float:
    """The bound above which documents go, from the ``score`` and ``label`` of all labelled ones:
    at most a share ``lost`` of the clean ones, and below all that no further rejected document asks for."""
    clean, rejected = scores.where("label = 1"), scores.where("label = 0")
    if clean.isEmpty() or rejected.isEmpty():
        return 1.0
    bound = clean.orderBy(F.desc("score")).offset(int(lost * clean.count())).first()["score"]
    above = rejected.where(F.col("score") > bound).agg(F.min("score")).first()[0]
    return float(clean.agg(F.max("score")).first()[0] if above is None else (bound + above) / 2)


def train_rules(docs: DataFrame, labels: DataFrame, label: str = "quality",
                trees: int = 100, sample: int = 256) -> tuple[Forest, float] | None:
    """The forest and its bound, from all labelled documents; None without clean ones.

    Each tree draws ``sample`` clean documents, as isolation forests do, so only as many as all
    trees can hold are gathered, by a hash of their id.  The bound is that of every labelled document.
    """
    def run(texts: list[bytes]) -> dict[str, list]:
        counts, shares = statistics(texts)
        return {"shares": shares.tolist(), "failed": base_failed(counts)}

    known = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
             .select("doc_id", F.col(label).cast("int").alias("label")).distinct())
    # Texts stay where they are: only their statistics meet the labels.
    table = saved(map_texts(docs.select("doc_id", "text"), run, "shares array<double>, failed boolean")
                  .where("not failed").join(known, "doc_id").select("doc_id", "label", "shares"), "labelled-statistics")
    drawn = (table.where("label = 1").orderBy(F.xxhash64("doc_id"), "doc_id", "shares")
             .limit(trees * sample).select("shares").toPandas())
    if drawn.empty:
        return None
    rows = np.array(drawn["shares"].tolist())
    forest = Forest(rows[np.lexsort(rows.T)], trees, sample)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shares = np.array(batch["shares"].tolist()).reshape(len(batch), -1)
            yield pd.DataFrame({"label": batch["label"], "score": forest.anomaly(shares)})

    return forest, calibrate(saved(table.select("label", "shares").mapInPandas(score, "label int, score double"),
                                   "anomalies"))


def judge_documents(docs: DataFrame, rules: tuple[Forest, float] | None) -> DataFrame:
    """Replace the text of each row by its ``COUNTS``, ``base_failed``, ``anomaly`` and ``kept``.

    ``kept`` is false for texts that fail the fixed rules or are more anomalous
    than the calibrated bound.  Null and empty texts have no words and fail.
    Repeated rows are judged alike; an empty table stays empty.
    """
    def run(texts: list[bytes]) -> dict[str, object]:
        counts, shares = statistics(texts)
        failed = base_failed(counts)
        anomaly = rules[0].anomaly(shares) if rules else np.zeros(len(texts))
        return {**dict(zip(COUNTS, counts.T)), "base_failed": failed, "anomaly": anomaly,
                "kept": ~failed & (anomaly <= rules[1] if rules else True)}

    return map_texts(docs, run, ", ".join(f"{c} long" for c in COUNTS)
                     + ", base_failed boolean, anomaly double, kept boolean")
