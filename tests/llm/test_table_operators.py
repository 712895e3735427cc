"""Mixing, sharding, near duplicates, neighbours and text scores against brute force."""

import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from siteledger.llm import elias_fano, mixing
from siteledger.llm.components import connected_components
from siteledger.llm.language_model import count_texts, score_documents, score_ngrams
from siteledger.llm.mixing import draw_mix, place_in_mix, split_quotas, target_words
from siteledger.llm.near_duplicates import close_pairs, drop_near_duplicates, near_duplicates
from siteledger.llm.neighbours import nearest_neighbours
from siteledger.llm.sharding import assign_shards


def test_targets_share_out_what_a_source_lacks():
    targets = target_words([10, 100, 100, 0], [5, 2, 1, 5], 240, 2)
    assert targets[0] == 20 and targets[3] == 0
    assert math.isclose(sum(targets), 240) and math.isclose(targets[1], 2 * targets[2])


def test_splitting_tree_deals_every_block():
    quotas = np.array([1000, 0, 37, 5])
    shards = split_quotas(quotas, 7, np.random.default_rng(1))
    assert (shards.sum(axis=0) == quotas).all() and (shards >= 0).all()
    assert np.ptp(shards.sum(axis=1)) <= 1


@pytest.mark.parametrize("piece_rows", [20, 5_000])
def test_mix_meets_targets(documents, odd_rows, monkeypatch, piece_rows):
    monkeypatch.setattr(mixing, "PIECE_ROWS", piece_rows)
    draw = random.Random(2)
    rows = odd_rows + [(i, "w " * draw.randint(1, 300), draw.choice(["a", "b", None, "é"]))
                       for i in range(100, 400)]
    placed = place_in_mix(documents(rows), block_words=100, shards=8).collect()
    taken = Counter()
    for r in placed:
        own = sum(p.words for p in r.placements)
        assert own <= 2 * r.size and {p.shard for p in r.placements} <= set(range(8))
        taken[r.source, r.target] += own
    assert len(placed) == len(rows) and all(abs(n - target) <= 0.5 for (_, target), n in taken.items())
    assert placed == place_in_mix(documents(rows), block_words=100, shards=8).collect()
    mix = draw_mix(documents(rows), shards=4)
    assert mix.columns == documents(rows).columns and mix.where("text is null").count() == 0
    assert draw_mix(documents([])).count() == 0


def test_shards_hold_what_the_tree_deals_out(documents):
    """With documents of one word and blocks of one, each shard's words are its blocks."""
    sizes = {"a": 90, "b": 40, "c": 25}
    rows = [(i, "w", s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    placed = place_in_mix(documents(rows), block_words=1, shards=6, seed=5).collect()
    found = Counter((p.shard, r.source) for r in placed for p in r.placements)
    quotas = np.array([next(round(r.target) for r in placed if r.source == s) for s in sizes])
    dealt = split_quotas(quotas, 6, np.random.default_rng(5))
    assert [[found[shard, s] for s in sizes] for shard in range(6)] == dealt.tolist()


def test_shards_are_balanced_and_gapless(spark):
    draw = random.Random(4)
    rows = [(draw.choice([None, 1, 2, i]), draw.randint(1, 50)) for i in range(2000)]
    frame = spark.createDataFrame(rows, "id long, size long")
    shards = {}
    for r in assign_shards(frame, F.col("size"), [F.col("id")], 7, partitions=5).collect():
        shards.setdefault(r.shard, []).append(r)
    assert sorted(shards) == list(range(7)) and sum(map(len, shards.values())) == len(rows)
    for own in shards.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.size for r in own) - sum(n for _, n in rows) / 7) <= 50
    ids = [r.id or -1 for s in sorted(shards) for r in sorted(shards[s], key=lambda r: r.slot)]
    assert ids == sorted(ids)
    assert assign_shards(frame.limit(0), F.col("size"), [F.col("id")], 7).count() == 0


def test_close_pairs_find_every_pair_once(spark):
    draw = random.Random(6)
    prints = {draw.getrandbits(64) for _ in range(40)}
    for base in list(prints):
        for bits in (1, 2, 3, 4, 5):
            prints.add(base ^ sum(1 << b for b in draw.sample(range(64), bits)))
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    expected = sorted((a, b) for i, a in enumerate(signed) for b in signed[i + 1:]
                      if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4)
    found = close_pairs(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    assert sorted(map(tuple, found)) == expected


def test_components(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 101), (101, 102), (200, 100), (7, 7), (5, 4)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(31), 0), **dict.fromkeys((100, 101, 102, 200), 100)}


def test_near_duplicates(documents, odd_rows):
    draw = random.Random(8)
    text = [draw.choice("abcdefghij") * draw.randint(1, 9) for _ in range(2000)]
    near = [*text[:1000], "changed", *text[1001:]]
    rows = [(10, " ".join(text)), (11, " ".join(near)), (12, "\n".join(text).upper()), *odd_rows]
    found = {r.doc_id: r for r in near_duplicates(documents(rows)).collect()}
    assert found[10].component_id == found[11].component_id == found[12].component_id == 10
    assert {found[i].component_id for i in (1, 2, 3)} == {1} and found[7].component_id == 4
    assert found[1].fingerprint == "0" * 16
    assert found[4].fingerprint == f"{xxhash.xxh64_intdigest(b'one two', 42):016x}"
    kept = drop_near_duplicates(documents(rows))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 10]
    assert near_duplicates(documents([])).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(documents):
    rows = [(None, "rain fell on the hills"), (None, "rain fell on the hills"), (5, "a bridge opens today"),
            (5, "snails like wet gardens"), (5, "snails like wet gardens"), (None, "a bridge opens today")]
    kept = drop_near_duplicates(documents(rows)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [
        (0, "rain fell on the hills"), (5, "a bridge opens today"), (5, "snails like wet gardens")]


def test_neighbours_against_full_comparison(spark):
    draw = np.random.default_rng(9)
    vectors = draw.standard_normal((600, 24))
    vectors[300:] = vectors[0] + 0.01 * vectors[300:]
    vectors[400:420] = vectors[400]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [None] * 24), (1004, [1.0]),
           (None, [1.0] * 24), rows[3]]
    found = nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"),
                               F.col("vec_id") % 20 == 0, k=5, vector_block=100, query_block=10).collect()
    wanted = {}
    for q in range(0, 600, 20):
        score = (vectors * vectors[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(600), -score)) if i != q][:5]
        wanted |= {(q, rank): int(i) for rank, i in enumerate(order, 1)}
    got = {(r.query_id, r["rank"]): r.vec_id for r in found}
    assert got.keys() == wanted.keys()
    assert sum(got[k] == wanted[k] for k in got) >= 0.97 * len(got)


def test_elias_fano_round_trip():
    for values in ([0], [0, 0, 3, 9, 9, 1000], np.cumsum(np.random.default_rng(1).integers(0, 90, 5000))):
        code = elias_fano.encode(np.array(values))
        assert (elias_fano.get(code, np.arange(len(values))) == values).all()


def test_text_scores(documents, odd_rows):
    draw = random.Random(10)
    words = ["".join(draw.choices("abcdef", k=4)) for _ in range(50)]
    rows = odd_rows + [(i, " ".join(draw.choices(words, k=40))) for i in range(100, 300)]
    found = score_documents(documents(rows), held_out=F.col("doc_id") % 5 == 0).collect()
    tokens = lambda t: [*"".join(c.lower() if c.isascii() else c for c in t or "").replace("\n", " ")
                        .replace("\t", " ").split(" "), "\n"]
    train = Counter(w for i, t, *_ in rows if i is None or i % 5 for w in tokens(t) if w)
    total, text_of = sum(train.values()), {i: t for i, t, *_ in rows}
    assert len(found) == len(rows)
    for r in found:
        own = [w for w in tokens(text_of[r.doc_id]) if w]
        base = sum(math.log10((train[w] + 0.1) / (total + 0.1 * (len(train) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(train[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9, abs_tol=1e-6) and r.score < 0
    # Text like the training text is likelier than the same letters in disorder.
    mixed = [(i, t if i % 2 else "".join(draw.sample(t, len(t)))) for i, t, *_ in rows if i and i >= 100]
    means = {k: [] for k in (0, 1)}
    for r in score_documents(documents(rows + [(1000 + 5 * i, t) for i, t in mixed]),
                             held_out=F.col("doc_id") >= 1000).collect():
        if (r.doc_id or 0) >= 1000:
            means[(r.doc_id - 1000) // 5 % 2].append(r.score)
    assert np.mean(means[1]) > np.mean(means[0])
    assert score_documents(documents([]), held_out=F.lit(False)).count() == 0


def test_every_counted_ngram_shapes_the_scores(spark):
    # A name that occurs once in six million bytes, and texts that the model has not seen.
    draw = random.Random(11)
    train = {"".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=20_000)): 300, "zyxwvu": 1}
    asked = ["zyxwvu", "zyxwva", "a7b"]
    rows = [(t, False) for t, copies in train.items() for _ in range(copies)] + [(t, True) for t in asked]
    counts = count_texts(spark.createDataFrame(rows, "text string, held_out boolean")).cache()
    found = {r.item: r.value for r in score_ngrams(counts, 5_000).collect()}
    padded = lambda t: b"\xff" * 5 + t.encode() + b" \xfe"
    wanted = {padded(t)[i - 5:i + 1] for t in asked for i in range(5, len(t) + 7)}
    after = {context[i:]: Counter() for context in {w[:5] for w in wanted} for i in range(6)}
    for text, copies in ((padded(t), n) for t, n in train.items()):
        for context, successors in after.items():
            at = text.find(context, 5 - len(context)) if context else -1
            while at >= 0:
                if at + len(context) < len(text):
                    successors[text[at + len(context)]] += copies
                at = text.find(context, at + 1)
        for byte in text[5:]:
            after[b""][byte] += copies

    def probability(context, byte):
        lower = probability(context[1:], byte) if context else 1 / 256
        own = after[context]
        return (own[byte] + len(own) * lower) / (own.total() + len(own)) if own else lower

    for ngram in wanted:
        expected = math.log10(probability(ngram[:5], ngram[5]))
        assert abs(found[int.from_bytes(ngram)] - expected) <= 0.13, ngram
