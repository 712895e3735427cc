"""Score texts with a byte n-gram model held in Elias-Fano tries.

Texts are read as lower-case words joined by single spaces and closed by an end
mark.  The model predicts each byte from the five before it, so it also knows
words that it has never seen.

- Counting: every partition sums up its own n-grams, Spark adds them up.  All
  that occur in training are kept, so the model grows with the corpus.
- Tries: n-grams are dealt out by the two bytes before the last one, so all that
  the longer contexts of a byte need lies in one part.  A task builds the trie of
  its part: contexts read backwards, one byte a level, each with its successors,
  their quantised log probabilities and a back-off weight.  Monotone pointers,
  coded after Elias and Fano, say where the entries of each context begin.
- Smoothing: Witten-Bell; what the successors of a context leave over goes to the
  next shorter context.  Contexts of one byte and of none fit a table of
  256 x 256 probabilities, which every task gets.

Counts of words and scores of n-grams never meet in one place: documents are
dealt into blocks, each block asks for its distinct words and n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.llm.elias_fano import encode, get
from siteledger.llm.text import BATCH_ROWS, raw_texts, saved

ORDER = 6
#: Bytes that UTF-8 never uses: what stands before a text, and its end.
BEFORE, END = 0xFF, 0xFE
#: Steps of the quantised log10 probabilities: 0 to -12.75.
STEP = 0.05
#: Bytes of text whose n-grams a task sorts at once; a longer text is one stretch.
CHUNK = 4_000_000
#: Distinct n-grams that share a trie, on average.
TRIE_NGRAMS = 100_000

_SPACE = 32
_NORMAL = np.arange(256, dtype=np.uint8)
_NORMAL[ord("A"):ord("Z") + 1] += 32
_NORMAL[9:14] = _SPACE
#: Words are told apart by sum(_CODE[byte] * _FACTOR ** place), modulo 2 ** 64.
_CODE = np.random.default_rng(5).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2)
_CODE += np.uint64(1)
_CODE[[_SPACE, BEFORE]] = 0
_FACTOR = 0x9E3779B97F4A7C15


def _stretches(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Texts one after the other as lower-case words, each word closed by one space."""
    group, size = [], 0
    for i, text in enumerate(texts, 1):
        group.append(text)
        size += len(text)
        if size >= CHUNK or i == len(texts):
            lead, end = bytes([BEFORE] * (ORDER - 1)), bytes([_SPACE, END])
            raw = np.frombuffer(lead + (end + lead).join(group) + end, dtype=np.uint8)
            data = _NORMAL[raw]
            keep = data != _SPACE
            keep[1:] |= (data[:-1] != _SPACE) & (data[:-1] != BEFORE)
            yield data[keep]
            group, size = [], 0


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each token of a stretch, and which token each text begins with."""
    gap = (data == _SPACE) | (data == BEFORE)
    starts = np.flatnonzero(~gap & np.append(True, gap[:-1]))
    power = np.full(len(data), _FACTOR, dtype=np.uint64)
    np.cumprod(power, out=power)
    codes = _CODE[data]
    codes *= power
    sums = np.add.reduceat(codes, starts)
    del codes
    power.fill(pow(_FACTOR, -1, 1 << 64))
    np.cumprod(power, out=power)
    ends = np.flatnonzero(data[starts] == END)
    return (sums * power[starts]).view(np.int64), np.append(0, ends[:-1] + 1)


def _ngrams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last ORDER bytes at each byte of a stretch as a number, and where each text begins."""
    keys = np.zeros(len(data) - ORDER + 1, dtype=np.uint64)
    for j in range(ORDER):
        keys <<= np.uint64(8)
        keys |= data[j:len(keys) + j]
    keys = keys[data[ORDER - 1:] != BEFORE]
    ends = np.flatnonzero(keys.astype(np.uint8) == END)
    return keys, np.append(0, ends[:-1] + 1)


def count_texts(texts: DataFrame) -> DataFrame:
    """Counts over the columns text and held_out: (is_word boolean, item long, n long).

    Items are the longest n-grams, and hashes of the words and ends.  Those of
    held-out texts are listed too, but add nothing to ``n``.
    """
    def run(batches):
        counts = {True: [], False: []}
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(start, BATCH_ROWS)
                held_out = batch.column("held_out")
                for weight, rows in ((0, held_out), (1, pc.invert(held_out))):
                    for data in _stretches(raw_texts(batch.column("text").filter(rows))):
                        _add(counts[True], _words(data)[0], weight)
                        _add(counts[False], _ngrams(data)[0].view(np.int64), weight)
            for is_word, parts in counts.items():
                merged = _merge(parts)
                parts[:] = [merged]
                if len(merged[0]) > CHUNK:
                    yield _rows(is_word, *merged)
                    parts.clear()
        for is_word, parts in counts.items():
            yield _rows(is_word, *_merge(parts))

    return (texts.mapInArrow(run, "is_word boolean, item long, n long")
            .groupBy("is_word", "item").agg(F.sum("n").alias("n")))


def _distinct(items: np.ndarray) -> np.ndarray:
    items = np.sort(items)
    return items[np.append(True, items[1:] != items[:-1])[:len(items)]]


def _add(parts: list[tuple[np.ndarray, np.ndarray]], items: np.ndarray, weight: int) -> None:
    found, n = np.unique(items, return_counts=True)
    parts.append((found, n * weight))


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return _sum_equal(*(np.concatenate([p[i] for p in parts]) for i in (0, 1)))


def _rows(is_word: bool, items: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(items), is_word)), pa.array(items), pa.array(counts)],
        names=["is_word", "item", "n"])


def _sum_equal(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def byte_pairs(counts: DataFrame) -> np.ndarray:
    """Smoothed probability of each byte (column) after each byte (row)."""
    pair = F.col("item").bitwiseAND(F.lit(0xFFFF)).alias("pair")
    found = counts.where("not is_word and n > 0").groupBy(pair).agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(1 << 16)
    n[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    n = n.reshape(256, 256)
    return _smooth(n, _smooth(n.sum(axis=0), np.full(256, 1 / 256)))


def _smooth(n: np.ndarray, lower: np.ndarray) -> np.ndarray:
    kinds = (n > 0).sum(axis=-1, keepdims=True)
    weight = n.sum(axis=-1, keepdims=True) + kinds
    return np.where(weight > 0, (n + kinds * lower) / np.maximum(weight, 1), lower)


def _turn(ngrams: np.ndarray) -> np.ndarray:
    """Put the context of each n-gram backwards, the last byte stays last."""
    turned = ngrams & 255
    for j in range(1, ORDER):
        turned |= (ngrams >> 8 * j & 255) << 8 * (ORDER - j)
    return turned


def _shorter(turned: np.ndarray) -> np.ndarray:
    """Leave out the farthest byte of each context."""
    return turned >> 16 << 8 | turned & 255


def build_trie(turned: np.ndarray, n: np.ndarray, pairs: np.ndarray) -> dict[str, np.ndarray]:
    """Smooth and pack the counts of turned n-grams.

    Wherever one n-gram is given, all with the same two bytes before the last must be.
    """
    levels = [_sum_equal(turned, n)]
    while len(levels) < ORDER - 2:
        levels.append(_sum_equal(_shorter(levels[-1][0]), levels[-1][1]))
    trie: dict[str, np.ndarray] = {}
    above = _distinct(levels[-1][0] >> 16)
    _link(trie, "context1", above, np.zeros(len(above), np.int64), 1)
    known = probability = None
    for k, (keys, n) in enumerate(reversed(levels), 2):
        contexts = _distinct(keys >> 8)
        _link(trie, f"context{k}", contexts, np.searchsorted(above, contexts >> 8), len(above))
        parent = np.searchsorted(contexts, keys >> 8)
        kinds = _link(trie, f"next{k}", keys, parent, len(contexts))
        weight = np.bincount(parent, weights=n, minlength=len(contexts)) + kinds
        lower = (pairs[keys >> 16, keys & 255] if k == 2
                 else probability[np.searchsorted(known, _shorter(keys))])
        known, probability, above = keys, (n + kinds[parent] * lower) / weight[parent], contexts
        trie[f"probability{k}"], trie[f"backoff{k}"] = _quantise(probability), _quantise(kinds / weight)
    return trie


def _link(trie: dict[str, np.ndarray], name: str, keys: np.ndarray, parent: np.ndarray,
          parents: int) -> np.ndarray:
    """Store the last bytes of sorted keys under their parents; returns how many each parent has."""
    kinds = np.bincount(parent, minlength=parents)
    trie[name] = (keys & 255).astype(np.uint8)
    for part, array in encode(np.append(0, np.cumsum(kinds))).items():
        trie[f"{name}.{part}"] = array
    return kinds


def _quantise(probability: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-np.log10(np.maximum(probability, 1e-30)) / STEP), 0, 255).astype(np.uint8)


def find(trie: dict[str, np.ndarray], name: str, parent: np.ndarray, byte: np.ndarray) -> np.ndarray:
    """Place of each byte among the entries ``name`` of its parent; -1 where it has none."""
    found = np.full(len(parent), -1, dtype=np.int64)
    live = np.flatnonzero(parent >= 0)
    if not len(live) or not len(trie[name]):
        return found
    pointer = {part: trie[f"{name}.{part}"] for part in ("bits", "low", "high", "rank")}
    low, high = get(pointer, parent[live]), get(pointer, parent[live] + 1)
    end, successors, wanted = high.copy(), trie[name], byte[live]
    for _ in range(9):  # at most 256 successors, in order
        middle = np.minimum((low + high) >> 1, len(successors) - 1)
        less = (successors[middle] < wanted) & (low < high)
        low, high = np.where(less, middle + 1, low), np.where(less, high, np.minimum(middle, high))
    hit = (low < end) & (successors[np.minimum(low, len(successors) - 1)] == wanted)
    found[live[hit]] = low[hit]
    return found


def log_probability(trie: dict[str, np.ndarray], turned: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of each turned n-gram after its context."""
    last = turned & 255
    result = np.log10(pairs[turned >> 8 * (ORDER - 1), last])
    context = np.zeros(len(turned), dtype=np.int64)
    for k in range(1, ORDER):
        context = find(trie, f"context{k}", context, turned >> 8 * (ORDER - k) & 255)
        if k > 1:
            # The longest context that knows the byte decides; longer ones add their back-off.
            known = np.flatnonzero(context >= 0)
            result[known] -= STEP * trie[f"backoff{k}"][context[known]]
            at = find(trie, f"next{k}", context, last)
            hit = np.flatnonzero(at >= 0)
            result[hit] = -STEP * trie[f"probability{k}"][at[hit]]
    return result


def score_ngrams(counts: DataFrame, trie_ngrams: int = TRIE_NGRAMS) -> DataFrame:
    """log10 probability of each n-gram that ``count_texts`` lists: (is_word, item, value)."""
    pairs = byte_pairs(counts)
    ngrams = counts.where(~F.col("is_word"))
    tries = 1 + ngrams.count() // trie_ngrams

    def score(part: pa.Table) -> pa.Table:
        item, n = part.column("item").to_numpy(), part.column("n").to_numpy()
        turned, seen = _turn(item), n > 0
        trie = build_trie(turned[seen], n[seen], pairs)
        value = log_probability(trie, turned, pairs).astype(np.float32)  # moves in fewer bytes
        return pa.table({"is_word": np.zeros(len(item), dtype=bool), "item": item,
                         "value": value.astype(np.float64)})

    ending = F.col("item").bitwiseAND(F.lit(0xFFFF00))
    return (ngrams.select(F.pmod(F.xxhash64(ending), F.lit(tries)).alias("trie"), "item", "n")
            .groupBy("trie").applyInArrow(score, "is_word boolean, item long, value double"))


def score_documents(docs: DataFrame, held_out: Column, block_bytes: int = 16_000_000) -> DataFrame:
    """Score every text by a model of the texts that are not held out.

    ``docs`` has doc_id and text.  Returns doc_id, ``held_out``, ``n_tokens``
    (words and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under single words with 0.1 added to each
    count) and ``score`` (log10 probability under the n-gram model).

    Null and empty texts consist of their end.  Repeated rows are scored, and
    counted, each time.  With nothing to train on every byte is equally likely.
    An empty table gives an empty result.
    """
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = saved(count_texts(rows.select("text", "held_out")), "text-counts")
    words = counts.where("is_word").select("is_word", "item", F.col("n").cast("double").alias("value"))
    vocabulary = (counts.where("is_word and n > 0")
                  .agg(F.count("*").alias("kinds"), F.sum("n").alias("tokens")).first())
    tokens = vocabulary["tokens"] or 0
    per_token = float(np.log10(tokens + 0.1 * (vocabulary["kinds"] + 1)))

    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    dealt = (rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
             .repartition(min(blocks, 100_000), "block"))
    # Both sides read all columns of the dealt rows, so that Spark moves the texts once.
    answered = (dealt.mapInArrow(_ask, "block int, is_word boolean, item long")
                .join(words.union(score_ngrams(counts)), ["is_word", "item"])
                .select("block", "is_word", "item", "value"))

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        (word, n), (ngram, value) = (_sorted_answers(answers.filter(rows)) for rows in (
            answers.column("is_word"), pc.invert(answers.column("is_word"))))
        parts = []
        for start in range(0, texts.num_rows, BATCH_ROWS):
            column = texts.column("text").slice(start, BATCH_ROWS).combine_chunks()
            for data in _stretches(raw_texts(column)):
                tokens_of, first = _words(data)
                seen = n[np.searchsorted(word, tokens_of)]
                n_tokens = np.diff(np.append(first, len(seen)))
                base = np.add.reduceat(np.log10(seen + 0.1), first) - n_tokens * per_token
                parts.append((n_tokens, np.add.reduceat(seen > 0, first, dtype=np.int64), base,
                              _text_scores(ngram, value, data)))
        join = lambda i: np.concatenate([p[i] for p in parts])
        return pa.table({
            "doc_id": texts.column("doc_id"), "held_out": texts.column("held_out"),
            "n_tokens": join(0), "n_known": join(1),
            "train_tokens": np.full(texts.num_rows, tokens, dtype=np.int64),
            "base_score": join(2), "score": join(3)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (dealt.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, "
               "train_tokens long, base_score double, score double"))


def _sorted_answers(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    item, value = answers.column("item").to_numpy(), answers.column("value").to_numpy()
    order = np.argsort(item)
    return item[order], value[order]


def _text_scores(ngram: np.ndarray, value: np.ndarray, data: np.ndarray) -> np.ndarray:
    keys, first = _ngrams(data)
    keys = keys.view(np.int64)
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    each = value[np.searchsorted(ngram, ordered[new])].astype(np.float32)
    values = np.empty(len(keys), dtype=np.float32)
    values[order] = np.repeat(each, np.diff(np.append(np.flatnonzero(new), len(keys))))
    return np.add.reduceat(values, first, dtype=np.float64)


def _ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words and n-grams of each block: (block, is_word, item)."""
    items: dict[tuple[int, bool], list[np.ndarray]] = {}
    for batch in batches:
        block = batch.column("block").to_numpy()
        for b in np.unique(block):
            texts = batch.column("text").filter(pa.array(block == b))
            for start in range(0, len(texts), BATCH_ROWS):
                for data in _stretches(raw_texts(texts[start:start + BATCH_ROWS])):
                    items.setdefault((b, True), []).append(_distinct(_words(data)[0]))
                    items.setdefault((b, False), []).append(_distinct(_ngrams(data)[0].view(np.int64)))
    for (b, is_word), parts in items.items():
        found = _distinct(np.concatenate(parts))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(found), b, dtype=np.int32)), pa.array(np.full(len(found), is_word)),
             pa.array(found)], names=["block", "is_word", "item"])
