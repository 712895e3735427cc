"""Passages of benchmark items inside documents.

Questions and answers are cut into windows of some consecutive words.  One
Aho-Corasick automaton holds the windows of all items as sequences of word numbers,
so a document is scanned once, however many items there are.  Words are lower-cased
runs of letters and digits; hits lead back to places in the original text.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable
from itertools import repeat

import ahocorasick
import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm.text import map_texts, raw_texts, saved

#: Bytes to plain text: A-Z in lower case, and a space for each ASCII mark, white space and control.
PLAIN = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
#: Words that are scanned in one step, so that a very long text needs little more than itself.
STEP = 1_000_000
#: Letters with which word numbers are written.  With few, the automaton's states have few branches.
LETTERS = 16


class ItemWindows:
    """The automaton over the windows of some items; one is made in each Python worker."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        cut = [(item, text.translate(PLAIN).split()) for item, text in items]
        self.written = written_numbers({word for _, words in cut for word in words})
        self.automaton = ahocorasick.Automaton()
        held: dict[tuple[bytes, ...], set[str]] = {}
        for item, words in cut:
            for at in range(max(len(words) - window, 0) + 1 if words else 0):
                held.setdefault(tuple(words[at:at + window]), set()).update([item] if item is not None else [])
        self.items = [frozenset(found) for found in held.values()]
        for place, key in enumerate(held):
            self.automaton.add_word("".join(map(self.written.__getitem__, key)), (place, len(key)))
        if held:
            self.automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[np.ndarray, set[str]]:
        """For each word whether it is hit, and the items with occurring windows."""
        words = text.translate(PLAIN).split()
        hit, found = bytearray(len(words)), set()
        if not self.items or not words:
            return np.frombuffer(hit, np.uint8), set()
        search, unknown = self.automaton.iter(""), self.written[b""]
        for start in range(0, len(words), STEP):
            # The search goes on in the state that the words before left it in.
            search.set("".join(map(self.written.get, words[start:start + STEP], repeat(unknown))), start == 0)
            for letter, (place, length) in search:
                end = (letter + 1) // len(unknown)
                hit[end - length:end] = b"\1" * length
                found.add(place)
        return np.frombuffer(hit, np.uint8), set().union(*(self.items[place] for place in found))


def written_numbers(words: set[bytes]) -> dict[bytes, str]:
    """A number for each word, written with as many letters for all; b"" stands for other words.

    Each place has letters of its own, so that no number is found across two others.
    """
    size = 1
    while LETTERS ** size < len(words) + 1:
        size += 1
    return {word: "".join(chr(0x100 * (place + 1) + number // LETTERS ** place % LETTERS) for place in range(size))
            for number, word in enumerate([b"", *sorted(words)])}


def passages(text: bytes, hit: np.ndarray) -> list[tuple[int, int]]:
    """Runs of words that are hit, as code points of the text: start, and end after the last."""
    if not hit.any():
        return []
    data = np.frombuffer(text, np.uint8)
    inside = np.frombuffer(text.translate(PLAIN), np.uint8) != 0x20
    edge = np.diff(np.concatenate([[0], inside, [0]]).astype(np.int8))
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    run = np.diff(np.concatenate([[0], hit, [0]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == 1)[run[:-1] == 1], np.flatnonzero(edge == -1)[run[1:] == -1]
    return list(zip(points[starts].tolist(), points[ends].tolist()))


def _windows(key: str, items: list[tuple[str | None, bytes]], window: int) -> ItemWindows:
    """This worker's automaton; batches of one task, and later tasks of a job, share it."""
    made = _windows.__dict__.setdefault("made", {})
    if key not in made:
        made.clear()
        made[key] = ItemWindows(items, window)
    return made[key]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                            part_bytes: int = 4_000_000) -> DataFrame:
    """Put the passages that a document shares with benchmark items in the place of its text.

    ``benchmark`` has item_id and text.  An item with fewer words than a window is one
    window by itself.  Returns ``n_words``; ``n_hit``, the words inside any occurrence of
    a window; ``items``, the sorted ids, as strings, of the items with occurring windows;
    and ``passages``, the runs of hit words as ``start`` and ``end`` in code points.  Null
    texts have no words, and texts of any length are scanned whole.  An item_id that
    repeats counts once; an item without an id hits words, but is not listed.  Columns of
    ``docs`` that share a name with a result give way.

    The automaton of up to ``part_bytes`` of item texts goes to every task.  A larger
    benchmark is cut into parts of that size, whose automata scan the documents in turn.
    """
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string").alias("item"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // part_bytes) or 1
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("n_words", "n_hit", "items", "passages")]
    rows = docs.select(*kept)
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow()
        listed = list(zip(own.column("item").to_pylist(), raw_texts(own.column("text"))))
        shared = docs.sparkSession.sparkContext.broadcast(listed)
        scan = _scan(shared, window, first=part == 0, last=part == parts - 1)
        rows = map_texts(rows, scan, RESULTS if part == parts - 1 else "text binary")
        if part < parts - 1:
            rows = saved(rows, "part-scanned")
    return rows


RESULTS = "n_words long, n_hit long, items array<string>, passages array<struct<start: long, end: long>>"


def _scan(shared: Broadcast, window: int, first: bool, last: bool) -> Callable[[list[bytes]], dict[str, list]]:
    """Scan texts with one automaton; between two of them, texts travel with what was found so far."""
    key = uuid.uuid4().hex

    def run(values: list[bytes]) -> dict[str, list]:
        automaton, rows = _windows(key, shared.value, window), []
        for value in values:
            text, before, listed = (value, 0, set()) if first else pickle.loads(value)
            hit, items = automaton.scan(text)
            rows.append((text, hit | before, items | listed))
        if not last:
            return {"text": [pickle.dumps(row) for row in rows]}
        return {"n_words": [len(hit) for _, hit, _ in rows], "n_hit": [int(hit.sum()) for _, hit, _ in rows],
                "items": [sorted(items) for _, _, items in rows],
                "passages": [[{"start": s, "end": e} for s, e in passages(text, hit)] for text, hit, _ in rows]}

    return run
