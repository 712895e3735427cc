"""Benchmark passages, hard negatives and aligned tokens against plain versions."""

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from siteledger.llm.alignment import align_documents, link_counts, with_link_sums
from siteledger.llm.decontamination import find_benchmark_passages
from siteledger.llm.hard_negatives import mine_hard_negatives


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, sought in items:
        sought = words(sought)
        for i in range(max(len(sought) - window, 0) + 1 if sought else 0):
            part = sought[i:i + window]
            for j in range(len(own) - len(part) + 1):
                if own[j:j + len(part)] == part:
                    hit.update(range(j, j + len(part)))
                    found.add(item)
    return len(own), len(hit), sorted(str(i) for i in found if i is not None)


@pytest.mark.parametrize("part_bytes", [1_000_000, 40])
def test_benchmark_passages_equal_a_plain_search(spark, documents, odd_rows, part_bytes):
    draw = random.Random(3)
    mark = lambda: draw.choice([" ", ", ", "-", "\n", " ", " É"])
    text = lambda n: "".join(draw.choice("abAB3") + mark() for _ in range(n))
    items = [(i, text(draw.randint(1, 7))) for i in range(12)] + [(3, "a b"), (None, "b b a"), (50, None), (51, "--")]
    rows = [*odd_rows, *((100 + i, text(draw.randint(0, 60))) for i in range(40))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_passages(documents(rows), benchmark, window=3, part_bytes=part_bytes).collect()
    expected = sorted((str(r[0]), plain_hits(r[1], items, 3)) for r in rows)
    assert sorted((str(r["doc_id"]), (r["n_words"], r["n_hit"], r["items"])) for r in found) == expected
    texts = dict(r[:2] for r in rows)
    for row in found:
        if row["doc_id"] is not None and row["doc_id"] >= 100:
            inside = " ".join(texts[row["doc_id"]][p["start"]:p["end"]] for p in row["passages"])
            assert len(words(inside)) == row["n_hit"]


def test_no_benchmark_hits_nothing(spark, documents):
    nothing = spark.createDataFrame([], "item_id long, text string")
    found = find_benchmark_passages(documents([(1, "some words")]), nothing).first()
    assert (found["n_words"], found["n_hit"], found["items"], found["passages"]) == (2, 0, [], [])


def plain_negatives(rows, is_anchor, scale=256):
    usable = {i: (label, np.floor(scale * np.array(v))) for i, label, v in rows
              if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    found = set()
    for anchor, (label, vector) in usable.items():
        if not is_anchor(anchor):
            continue
        order = sorted((-int(vector @ v), i) for i, (_, v) in usable.items() if i != anchor)
        for score, positive in [(-s, i) for s, i in order if usable[i][0] == label][:5]:
            near = [(-s, i) for s, i in order if usable[i][0] != label and 80 * score <= -100 * s <= 100 * score]
            found.update((anchor, positive, rank, i, score, s) for rank, (s, i) in enumerate(near[:5], 1))
    return found


@pytest.mark.parametrize("spread, scale", [(1.0, 256), (0.1, 256), (0.02, 3)])
def test_hard_negatives_equal_a_plain_search(spark, spread, scale):
    draw = np.random.default_rng(5)
    middle = draw.standard_normal((4, 24))
    rows = [(i, int(draw.integers(0, 4)) if i % 3 else 0, (middle[i % 4] + spread * draw.standard_normal(24)).tolist())
            for i in range(300)]
    # Made-up odd rows: nulls, a value that is no number, zeros, repeated vectors and a label of its own.
    rows += [(400, None, rows[0][2]), (401, 1, None), (402, 1, [None] * 24), (403, 1, [float("nan")] * 24),
             (404, 1, [0.0] * 24), (405, 2, rows[7][2]), (406, 3, rows[7][2]), (410, 9, rows[8][2])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, scale=scale, anchor_block=9, block_numbers=1500)
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) and found
    assert set(found) == plain_negatives(rows, lambda i: i % 10 == 0, scale)


def test_no_vectors_have_no_negatives(spark):
    nothing = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert mine_hard_negatives(nothing, F.lit(True)).count() == 0


def tokenizer_files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignment(text, byte_level, pieces):
    """Groups and links of a text by a walk over both lists of tokens."""
    whole = (" " + (text or "")).encode()
    symbols = {chr(b): b for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    symbols |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in symbols.values())}
    a = [(i, bytes(symbols[c] for c in byte_level.id_to_token(i)))
         for i in byte_level.encode(" " + (text or ""), add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
         for i, p in ((i, pieces.id_to_piece(i)) for i in pieces.encode(text or ""))]
    if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
        return 0, 0, "", []
    ends = {0}
    for tokens in (a, b):
        at, own = 0, {0}
        for _, token in tokens:
            at += len(token)
            own.add(at)
        ends = own if ends == {0} else ends & own
    groups, links, left = [], [], [a[::-1], b[::-1]]
    for start, end in zip(sorted(ends), sorted(ends)[1:]):
        sides = []
        for tokens in left:
            side, size = [], 0
            while size < end - start:
                i, token = tokens.pop()
                side.append(i)
                size += len(token)
            sides.append(side)
        groups.append("|".join(",".join(map(str, side)) for side in sides))
        links.append((sides[0][-1], sides[1][-1]))
    return len(a), len(b), ";".join(groups), links


@pytest.mark.parametrize("range_bytes", [65536, 20])
def test_alignment_equals_a_plain_walk(spark, documents, odd_rows, range_bytes):
    vocabulary, model = tokenizer_files()
    byte_level = Tokenizer.from_file(vocabulary)
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=model)
    draw = random.Random(7)
    parts = ["token", "izer", "  ", " ", "\n", "é", "字", "漢字", "\U0001f600", "<s>", "<|endoftext|>", "12345", "'s", "don't",
             "aaaa", "0x1F", "-", "unbelievable", "\t", "...", "ﬁ", "　"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 60))) for _ in range(60)]
    rows = [*odd_rows[:6], *odd_rows[7:], (8, "a ▁ b"), (9, "x" * 500), (10, "字" * 300), *enumerate(texts, 100)]
    aligned = align_documents(documents(rows), vocabulary, model, range_bytes).checkpoint()
    expected = [(r[0], *plain_alignment(r[1], byte_level, pieces)) for r in rows]
    assert (sorted((str(r["doc_id"]), r["n_a"], r["n_b"], r["groups"]) for r in aligned.collect())
            == sorted((str(e[0]), *e[1:4]) for e in expected))

    counts, best = {}, {}
    for *_, links in expected:
        for link in links:
            counts[link] = counts.get(link, 0) + 1
    for (_, b), count in counts.items():
        best[b] = max(best.get(b, 0), count)
    found = link_counts(aligned, vocabulary, model).collect()
    assert (sorted((str(r["doc_id"]), r["n_links"], r["n_best"], r["count_sum"]) for r in found)
            == sorted((str(doc), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
                      for doc, *_, links in expected))


def test_link_sums_of_many_texts_take_little_memory():
    links = pa.ListArray.from_arrays(np.arange(0, 5_000_001, 500, dtype=np.int32),
                                     pa.array(np.tile(np.arange(500, dtype=np.int32), 10_000)))
    batch = pa.RecordBatch.from_arrays([pa.array(range(10_000)), links], names=["doc_id", "links"])
    counts = np.arange(500)
    tracemalloc.start()
    for found in with_link_sums(batch, ["doc_id", "n_links", "n_best", "count_sum"], counts, counts < 3):
        assert set(zip(*(found.column(i).to_pylist() for i in (1, 2, 3)))) == {(500, 3, 124_750)}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30_000_000
