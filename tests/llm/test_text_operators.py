"""Encoding, personal data, page texts and quality, against plain versions and held-out rows."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from siteledger.llm import anomalies, quality
from siteledger.llm.bpe import encode_documents, round_trip
from siteledger.llm.html_text import extract_pages


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_encoding_equals_whole_texts(documents, odd_rows, vocabulary):
    draw = random.Random(1)
    parts = ["a", "It's", " ", "  ", "\n", "'", "é", "日本", "12", "!?", "<|endoftext|>", "<|", "　"]
    rows = odd_rows + [(100 + i, "".join(draw.choices(parts, k=8))) for i in range(300)]
    whole = Tokenizer.from_file(vocabulary)
    expected = sorted((i or -1, whole.encode(t or "", add_special_tokens=False).ids) for i, t, *_ in rows)
    found = encode_documents(documents(rows), vocabulary).collect()
    assert sorted((r.doc_id or -1, r.ids) for r in found) == expected
    assert found[0].score == "x"


def test_round_trip_of_no_rows(documents, vocabulary):
    assert round_trip(documents([]), vocabulary).count() == 0


def test_page_text(spark):
    page = ("<html><head><title>T</title><script>var x='</p>'</script></head><body><nav><a>Home</a></nav>"
            "<div class=ad>Buy now and save a lot.</div><article><h1>A &amp; B</h1><p>One<b>two</b>\n three."
            "<!-- no --><p>Four.</article><form>Your name</form><footer>&copy; us</footer></body>")
    rows = [(1, page), (2, None), (3, ""), (4, page[:page.index("three")] + "thr<b"), (5, "<nav><a>x</a></nav>")]
    found = {r.id: (r.text, r.n_chars) for r in extract_pages(
        spark.createDataFrame(rows, "id int, html string")).collect()}
    assert found[1] == ("A & B Onetwo three. Four.", 25)
    assert found[4] == ("A & B Onetwo thr", 16)
    assert found[2] == found[3] == found[5] == ("", 0)


def test_names_of_the_page_frame_do_not_hide_the_article(spark):
    text = "<h1>Rain</h1><p>It rained all day and the river rose again.</p>"
    aside = "<div class=sidebar><p>Other people read this story about the old mill and its owner.</p></div>"
    comments = "<div id=comments><article><p>I saw the river rise from my own window last night.</p></article></div>"
    pages = [f"<body class='no-sidebar'><article>{text}</article>{aside}</body>",
             f"<article class='post comments-open'>{text}</article>{comments}",
             f"<div class='layout sidebar'><article>{text}</article>{aside}</div>{comments}",
             f"<form id=login><div class='related'><main class='nav-main'>{text}</main></div></form>{aside}",
             f"<aside><article>{text}</article></aside>"]
    found = extract_pages(spark.createDataFrame(list(enumerate(pages)), "id int, html string")).collect()
    article = "Rain It rained all day and the river rose again."
    assert [r.text for r in sorted(found)] == [article] * 4 + [""]


def _labelled(spark, documents):
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefgh", k=draw.randint(2, 8)))
    clean = [(i, " ".join(word() for _ in range(60)) + ".") for i in range(0, 200, 2)]
    junk = [(i, " ".join(word().upper() + "!!" for _ in range(60))) for i in range(1, 200, 2)]
    labels = [(i, int(i % 2 == 0)) for i in range(200)] + [(0, None), (None, 1)]
    return documents(clean + junk), spark.createDataFrame(labels, "doc_id long, quality int")


def test_quality_on_held_out_rows(spark, documents, odd_rows):
    docs, labels = _labelled(spark, documents)
    model = quality.train_classifier(docs, labels.where("doc_id < 120"))
    scores = quality.score_quality(docs.where("doc_id >= 120"), model).collect()
    assert all((r.score > 0.5) == (r.doc_id % 2 == 0) for r in scores)
    assert all(0 <= r.score <= 1 for r in quality.score_quality(documents(odd_rows), model).collect())
    unlabelled = quality.train_classifier(docs, labels.where("false"))
    assert quality.score_quality(docs, unlabelled).agg({"score": "max"}).first()[0] == 0.5


def test_quality_of_texts_that_differ_only_in_their_words(spark, documents):
    """Invented texts: equal in length, case and marks, with a fifth of the words from one of two lists."""
    draw = random.Random(4)
    common, good, bad = (["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)] for n in (200, 30, 30))
    rows = [(i, " ".join(draw.choices(common, k=40) + draw.choices(good if i % 2 else bad, k=10)))
            for i in range(400)]
    docs = documents(rows)
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.train_classifier(docs, labels)).where("doc_id >= 300").collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scored) >= 95


def test_rules_on_held_out_rows(spark, documents, odd_rows):
    docs, labels = _labelled(spark, documents)
    rules = anomalies.train_rules(docs, labels.where("doc_id < 120"))
    kept = {r.doc_id: r.kept for r in anomalies.judge_documents(docs.where("doc_id >= 120"), rules).collect()}
    assert not any(kept[i] for i in kept if i % 2)
    assert sum(kept[i] for i in kept if i % 2 == 0) >= 36
    assert not any(r.kept for r in anomalies.judge_documents(documents(odd_rows), rules).collect())


def test_statistics_against_a_plain_count():
    draw = random.Random(5)
    for _ in range(200):
        text = "".join(draw.choices(["a", "b", "c ", " ", "\n", "# ", "é "], k=60))
        words = text.split()
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if line.strip()]
        counts, _ = anomalies.statistics([text.encode()])
        assert counts[0].tolist() == [len(words), sum(map(len, words)), text.count("#"),
                                      len(lines) - len(set(lines)), len(repeated)]
    assert np.isfinite(anomalies.statistics([b""])[1]).all()


def test_rule_bound_counts_every_labelled_document(spark):
    # 30,000 clean scores of which 60 may be lost, and one rejected document above them.
    scores = spark.range(30_000).selectExpr("1 AS label", "id / 100000D AS score").union(
        spark.sql("SELECT 0 AS label, 0.5D AS score"))
    assert anomalies.calibrate(scores) == (29_939 / 100_000 + 0.5) / 2
