"""Classify documents by quality with naive Bayes support vectors.

A text is read twice: as lower-case words, and as a row of word patterns (letters
in lower or upper case, digits and marks, with repeats of a character run together,
and whether the word repeats the one before).  The features are indicators of
words, of patterns and of neighbouring patterns, scaled by the log ratio of their
counts in the two classes.  A linear model with hinge loss is fitted to them by dual
coordinate descent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm.text import map_texts

_PATTERN = np.arange(256, dtype=np.uint8)
_PATTERN[ord("a"):ord("z") + 1] = ord("a")
_PATTERN[0x80:] = ord("a")
_PATTERN[ord("A"):ord("Z") + 1] = ord("A")
_PATTERN[ord("0"):ord("9") + 1] = ord("0")
_PATTERN[9:14] = 32


def features(text: bytes) -> np.ndarray:
    """Numbers of the distinct words, patterns and pairs of patterns of a text, in order."""
    words = text.split()
    if not words:
        return np.zeros(0, dtype=np.int64)
    data = _PATTERN[np.frombuffer(b" ".join(words), dtype=np.uint8)]
    shapes = data[np.append(True, data[1:] != data[:-1])].tobytes().split()
    shapes = [shape + b"=" if word == last else shape
              for shape, word, last in zip(shapes, words, [b"", *words])]
    found = set(shapes)
    found.update(map(b" ".join, zip(shapes, shapes[1:])))
    # No pattern begins with a space, so no word is taken for one.
    found.update(b" " + word for word in set(text.lower().split()))
    return np.sort(np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found)) >> np.uint64(1)
                   ).view(np.int64)


def frequent(values: np.ndarray, least: int) -> np.ndarray:
    """Which values occur at least ``least`` times."""
    ordered = np.sort(values)
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])
    known = ordered[first[np.diff(np.append(first, len(ordered))) >= least]]
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts and labels (0 or 1) of up to ``rows`` labelled documents, chosen by a hash of their id.

    The sample of ids is bounded, so it is sent to the documents, which stay where they are.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).cast("int").alias("label")).distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


class Model:
    """Feature numbers in order with their log-count ratios and weights, and a bias."""

    def __init__(self, known: np.ndarray, ratio: np.ndarray, weights: np.ndarray, bias: float):
        self.known, self.ratio, self.weights, self.bias = known, ratio, weights, bias

    def margin(self, found: np.ndarray) -> float:
        if not len(self.known):
            return self.bias
        at = np.minimum(np.searchsorted(self.known, found), len(self.known) - 1)
        at = at[self.known[at] == found]
        scaled = self.ratio[at]
        return self.bias + float(self.weights[at] @ scaled) / max(float(np.linalg.norm(scaled)), 1e-9)


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, rounds: int = 20) -> Model:
    """Fit the classifier to feature rows; with one class only it always answers that class."""
    if len(set(labels.tolist())) < 2:
        return Model(np.zeros(0, np.int64), np.zeros(0), np.zeros(0),
                     float(labels.mean() * 2 - 1) if len(labels) else 0.0)
    known, where = np.unique(np.concatenate(rows), return_inverse=True)
    ends = np.cumsum([len(r) for r in rows])
    rows = [where[end - len(r):end] for r, end in zip(rows, ends)]
    counts = [np.bincount(np.concatenate([r for r, y in zip(rows, labels) if y == c] or [where[:0]]),
                          minlength=len(known)) + 1.0 for c in (0, 1)]
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())

    # Rows have unit length, so that long texts do not outweigh short ones; the bias is a last feature.
    values = [ratio[r] / max(np.linalg.norm(ratio[r]), 1e-9) for r in rows]
    sign = np.where(labels == 1, 1.0, -1.0)
    limit = cost * len(labels) / (2 * np.where(labels == 1, (labels == 1).sum(), (labels == 0).sum()))
    weights, bias, dual = np.zeros(len(known)), 0.0, np.zeros(len(rows))
    draw = np.random.default_rng(1)
    for _ in range(rounds):
        for i in draw.permutation(len(rows)):
            slope = sign[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - slope / 2, 0.0), limit[i])
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[rows[i]] += step * values[i]
                bias += step
                dual[i] = new
    return Model(known, ratio, weights, bias)


def train_classifier(docs: DataFrame, labels: DataFrame, label: str = "quality",
                     sample_rows: int = 20_000, least_rows: int = 3) -> Model:
    """Fit the classifier on up to ``sample_rows`` labelled documents.

    ``labels`` has doc_id and the label; rows with a null in either are left out.
    Features of fewer than ``least_rows`` of the documents tell nothing and are left out.
    """
    sample = labelled_sample(docs, labels, label, sample_rows)
    found = map_texts(sample, lambda texts: {"features": [features(t) for t in texts]},
                      "features array<long>").toArrow()
    lists = pa.concat_arrays(found.column("features").chunks) if len(found) else pa.array([], pa.list_(pa.int64()))
    values = lists.flatten().to_numpy()
    kept = frequent(values, least_rows)
    ends = np.append(0, np.cumsum(kept))[np.append(0, np.cumsum(lists.value_lengths().to_numpy()))]
    values = values[kept]
    rows = [values[start:end] for start, end in zip(ends, ends[1:])]
    labels_of = found.column("label").to_numpy()
    order = sorted(range(len(rows)), key=lambda i: (int(labels_of[i]), rows[i].tobytes()))
    return fit([rows[i] for i in order], labels_of[order])


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """Replace the text of each row by ``score``: 0 to 1, above 0.5 where label 1 is likelier.

    Only the text counts.  Null and empty texts get the score of a text without
    known patterns.  Repeated rows get equal scores; an empty table stays empty.
    """
    def run(texts: list[bytes]) -> dict[str, np.ndarray]:
        margins = np.array([model.margin(features(t)) for t in texts])
        return {"score": 1 / (1 + np.exp(-np.clip(4 * margins, -50, 50)))}

    return map_texts(docs, run, "score double")
