"""Alignment of the tokens that two vocabularies make of one text.

Where a token of both vocabularies ends at the same byte, the text falls into
groups of tokens that cover the same bytes.  A stretch of text is described by a
``Fragment``: the tokens up to its first common end, the closed groups after that,
and the tokens behind its last common end.  Fragments of neighbouring stretches
join into the fragment of both, in whatever order the joins are made.  So a very
long text is cut into byte ranges that many tasks encode, and their fragments are
joined in a tree.  A range need not begin at a common end: each vocabulary begins
its part of a range where a cut is certain for its own tokens.

The last tokens of a group are linked.  One of two linked tokens always ends with
the other, so the pairs that can ever be linked follow from the vocabularies: some
hundred thousand, however large the corpus is.  Each has a number, and the table of
their counts is small enough for every task.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from sentencepiece import sentencepiece_model_pb2

from siteledger.llm.bpe import FragmentCoder, certain_cuts
from siteledger.llm.text import BATCH_ROWS, map_texts, saved

#: Fragments that are joined in one step of the tree.
FAN = 8
#: Words that a worker remembers before it starts anew.
REMEMBERED = 150_000
#: Texts whose new words are encoded together.
TOGETHER = 50


class Tokens(NamedTuple):
    """Tokens of both vocabularies, with the text offsets at which they end."""
    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def followed_by(self, other: Tokens) -> Tokens:
        return Tokens(*(np.concatenate(pair) for pair in zip(self, other)))

    def between(self, a_from: int, a_to: int, b_from: int, b_to: int) -> Tokens:
        return Tokens(self.a[a_from:a_to], self.a_ends[a_from:a_to],
                      self.b[b_from:b_to], self.b_ends[b_from:b_to])

    def common_ends(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the tokens that end together."""
        if not len(self.b):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.b_ends, self.a_ends), len(self.b) - 1)
        together = self.b_ends[at] == self.a_ends
        return np.flatnonzero(together), at[together]


class Fragment(NamedTuple):
    """A stretch of text: open tokens, closed groups, open tokens.

    Without a common end, all tokens are in ``prefix`` and ``closed`` is false.
    ``faithful`` says that the tokens spell the text.
    """
    prefix: Tokens
    groups: str
    links: np.ndarray
    suffix: Tokens
    closed: bool
    counts: np.ndarray
    faithful: bool

    def packed(self) -> bytes:
        return pickle.dumps(tuple(tuple(part) if isinstance(part, Tokens) else part for part in self))


def unpacked(data: bytes) -> Fragment:
    prefix, groups, links, suffix, *others = pickle.loads(data)
    return Fragment(Tokens(*prefix), groups, links, Tokens(*suffix), *others)


#: Result of a text that is empty or that the tokens do not spell.
NO_TOKENS = (0, 0, "", np.zeros(0, np.int32))


class Aligner:
    """Encodes with both vocabularies and joins fragments; one is made in each Python worker."""

    def __init__(self, vocabulary: str, model: bytes):
        self.coder = FragmentCoder(vocabulary)
        # Special tokens inside a text are plain text here.
        self.coder.special.clear()
        self.coder.known.clear()
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_a = self.coder.bytes_of
        self.bytes_b = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        self.length_a = np.array([len(t) for t in self.bytes_a])
        self.length_b = np.array([len(t) for t in self.bytes_b])
        self.cuts_b = certain_cuts(self.bytes_b)
        # Each id as it is written within a group, at the end of its side, and at the end of a word.
        self.written = [f"{i}{mark}" for size, last in ((len(self.bytes_a), "|"), (len(self.bytes_b), ";"))
                        for i in range(size) for mark in (",", last, last + "\n")]
        self.known: dict[bytes, tuple[str, bytes, int, int] | None] = {}
        self.pairs = self._possible_links()

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        if self.pieces.is_byte(i):
            return bytes([int(piece[1:-1], 16)])
        return b"" if self.pieces.is_control(i) or self.pieces.is_unknown(i) else piece.replace("▁", " ").encode()

    def _possible_links(self) -> np.ndarray:
        """Sorted codes of all pairs of tokens of which one ends with the other."""
        id_a = {token: i for i, token in enumerate(self.bytes_a) if token}
        ids_b: dict[bytes, list[int]] = {}
        for i, token in enumerate(self.bytes_b):
            ids_b.setdefault(token, []).append(i)
        ids_b.pop(b"", None)
        found = {self._code(id_a[token[at:]], i) for i, token in enumerate(self.bytes_b)
                 for at in range(len(token)) if token[at:] in id_a}
        found |= {self._code(i, j) for token, i in id_a.items()
                  for at in range(1, len(token)) for j in ids_b.get(token[at:], ())}
        return np.array(sorted(found), dtype=np.int64)

    @staticmethod
    def _code(a, b):
        return a * (1 << 32) + b

    def tokens(self, text_a: bytes, at_a: int, text_b: bytes, at_b: int) -> tuple[Tokens, bool]:
        """Tokens of two stretches, which begin at the given offsets, and whether they spell them."""
        a = self.coder.encode([text_a])[0]
        b = np.array(self.pieces.encode(text_b.decode()), dtype=np.int32)
        faithful = (b"".join(map(self.bytes_a.__getitem__, a.tolist())) == text_a
                    and b"".join(map(self.bytes_b.__getitem__, b.tolist())) == text_b)
        return Tokens(a, at_a + np.cumsum(self.length_a[a]), b, at_b + np.cumsum(self.length_b[b])), faithful

    def write(self, tokens: Tokens, ends_a: np.ndarray, ends_b: np.ndarray,
              words: np.ndarray | int = 0) -> tuple[str, np.ndarray]:
        """Groups as text, each followed by a semicolon, and their links; the last tokens end together.

        Where ``words`` is 1, a group ends a word and a line.
        """
        group_a = np.zeros(len(tokens.a), np.int64)
        group_a[ends_a[:-1] + 1] = 1
        group_b = np.zeros(len(tokens.b), np.int64)
        group_b[ends_b[:-1] + 1] = 1
        starts_b = np.concatenate([[0], ends_b[:-1] + 1])
        code_a, code_b = tokens.a.astype(np.int64) * 3, (tokens.b.astype(np.int64) + len(self.bytes_a)) * 3
        code_a[ends_a] += 1
        code_b[ends_b] += 1 + words
        merged = np.empty(len(code_a) + len(code_b), np.int64)
        merged[np.arange(len(code_a)) + starts_b[np.cumsum(group_a)]] = code_a
        merged[np.arange(len(code_b)) + ends_a[np.cumsum(group_b)] + 1] = code_b
        links = np.searchsorted(self.pairs, self._code(tokens.a[ends_a].astype(np.int64), tokens.b[ends_b]))
        return "".join(map(self.written.__getitem__, merged.tolist())), links.astype(np.int32)

    def fragment(self, tokens: Tokens, faithful: bool = True, counts: np.ndarray | None = None) -> Fragment:
        """The fragment of some tokens that follow each other."""
        ends_a, ends_b = tokens.common_ends()
        counts = np.array([len(tokens.a), len(tokens.b)]) if counts is None else counts
        none = tokens.between(0, 0, 0, 0)
        if not len(ends_a):
            return Fragment(tokens, "", np.zeros(0, np.int32), none, False, counts, faithful)
        first_a, first_b, last_a, last_b = ends_a[0] + 1, ends_b[0] + 1, ends_a[-1] + 1, ends_b[-1] + 1
        groups, links = "", np.zeros(0, np.int32)
        if len(ends_a) > 1:
            groups, links = self.write(tokens.between(first_a, last_a, first_b, last_b),
                                       ends_a[1:] - first_a, ends_b[1:] - first_b)
        return Fragment(tokens.between(0, first_a, 0, first_b), groups, links,
                        tokens.between(last_a, len(tokens.a), last_b, len(tokens.b)), True, counts, faithful)

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring stretches; this operation is associative."""
        counts, faithful = left.counts + right.counts, left.faithful and right.faithful
        open_left = left.suffix if left.closed else left.prefix
        middle = self.fragment(open_left.followed_by(right.prefix), faithful, counts)
        if left.closed and middle.closed:
            # A common end precedes the middle, so its first tokens are a group of their own.
            first, link = self.write(middle.prefix, *middle.prefix.common_ends())
            middle = middle._replace(prefix=left.prefix, groups=left.groups + first + middle.groups,
                                     links=np.concatenate([left.links, link, middle.links]))
        elif left.closed:
            middle = left._replace(suffix=middle.prefix, counts=counts, faithful=faithful)
        if right.closed:
            middle = middle._replace(groups=middle.groups + right.groups, suffix=right.suffix,
                                     links=np.concatenate([middle.links, right.links]))
        return middle

    def result(self, whole: Fragment) -> tuple[int, int, str, np.ndarray]:
        """Number of tokens, groups and links of a whole text, which begins and ends a group."""
        if not whole.faithful:
            return NO_TOKENS
        first, link = self.write(whole.prefix, *whole.prefix.common_ends())
        return *whole.counts.tolist(), (first + whole.groups)[:-1], np.concatenate([link, whole.links])

    def learn(self, words: list[bytes]) -> None:
        """Align some words, each of which both vocabularies encode by itself."""
        ranks = [self.coder.merger.encode_ordinary(word.decode()) for word in words]
        ids_b = self.pieces.encode([word.decode() for word in words])
        flat_b = np.fromiter(chain.from_iterable(ids_b), np.int32)
        if b"".join(map(self.bytes_b.__getitem__, flat_b.tolist())) != b"".join(words):
            spelt = [b"".join(map(self.bytes_b.__getitem__, ids)) == word for ids, word in zip(ids_b, words)]
            self.known.update((word, None) for word, same in zip(words, spelt) if not same)
            return self.learn([word for word, same in zip(words, spelt) if same])
        flat_a = self.coder.ids[np.fromiter(chain.from_iterable(ranks), np.int64)]
        tokens = Tokens(flat_a, np.cumsum(self.length_a[flat_a]), flat_b, np.cumsum(self.length_b[flat_b]))
        ends_a, ends_b = tokens.common_ends()
        sizes = np.array([len(ids) for ids in ids_b], np.int64)
        ends_word = np.isin(ends_b, np.cumsum(sizes) - 1)
        groups, links = self.write(tokens, ends_a, ends_b, ends_word.astype(np.int64))
        stops = [0, *((np.flatnonzero(ends_word) + 1) * 4).tolist()]
        links = links.tobytes()
        self.known.update(
            (word, (text, links[start:stop], len(rank), size)) for word, text, start, stop, rank, size
            in zip(words, groups.split("\n"), stops, stops[1:], ranks, sizes.tolist()))

    def align(self, texts: list[bytes]) -> dict[str, list]:
        """Result columns of texts; their words are cut where a cut is certain for both vocabularies."""
        rows, cuts = [], self.coder.cuts & self.cuts_b
        for at in range(0, len(texts), TOGETHER):
            cut = [words_of(b" " + text, cuts) if text else [] for text in texts[at:at + TOGETHER]]
            found = set(chain.from_iterable(cut))
            if len(self.known) > REMEMBERED:
                self.known.clear()
            new = [word for word in found if word not in self.known]
            if new:
                self.learn(new)
            for words in cut:
                parts = list(map(self.known.__getitem__, words))
                if not parts or None in parts:
                    rows.append(NO_TOKENS)
                    continue
                groups, links, a, b = zip(*parts)
                rows.append((sum(a), sum(b), "".join(groups)[:-1], np.frombuffer(b"".join(links), np.int32)))
        return dict(zip(("n_a", "n_b", "groups", "links"), map(list, zip(*rows))))

    def ranges(self, text: bytes, size: int) -> list[dict[str, object]]:
        """Ranges of about ``size`` bytes, begun by each vocabulary at a certain cut of its own."""
        text = b" " + text
        data = np.frombuffer(text, np.uint8)
        targets = range(size, len(text), size)
        at_a, at_b = ([0, *(next_cut(data, cuts, at) for at in targets), len(text)]
                      for cuts in (self.coder.cuts, self.cuts_b))
        return [{"at_a": a, "text_a": text[a:next_a], "at_b": b, "text_b": text[b:next_b]}
                for a, next_a, b, next_b in zip(at_a, at_a[1:], at_b, at_b[1:])]


def words_of(text: bytes, cuts: np.ndarray) -> list[bytes]:
    """A text in pieces, cut wherever a cut is certain."""
    data = np.frombuffer(text, np.uint8)
    ends = (np.flatnonzero(cuts[data[:-1], data[1:]]) + 1).tolist()
    return [text[start:end] for start, end in zip([0, *ends], [*ends, len(text)])]


def next_cut(data: np.ndarray, cuts: np.ndarray, start: int, step: int = 4096) -> int:
    """The first certain cut at or after ``start``; the end of the text, if there is none."""
    while start < len(data):
        after = data[start:start + step]
        found = np.flatnonzero(cuts[data[start - 1:start - 1 + len(after)], after])
        if len(found):
            return start + int(found[0])
        start += step
    return len(data)


def _aligner(shared: tuple[str, bytes]) -> Aligner:
    """This worker's aligner; batches of one task, and later tasks, share it."""
    key = hashlib.sha256(shared[0].encode() + shared[1]).hexdigest()
    made = _aligner.__dict__.setdefault("made", {})
    if key not in made:
        made[key] = Aligner(*shared)
    return made[key]


def read_vocabularies(vocabulary_file: str, model_file: str) -> tuple[str, bytes]:
    """Both vocabularies; the sentencepiece one no longer puts a space before each text by itself."""
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    model = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as file:
        model.ParseFromString(file.read())
    model.normalizer_spec.add_dummy_prefix = False
    return vocabulary, model.SerializeToString()


RESULTS = "n_a long, n_b long, groups string, links array<int>"


def align_documents(docs: DataFrame, vocabulary_file: str, model_file: str, range_bytes: int = 65536) -> DataFrame:
    """Put the aligned tokens of two vocabularies in the place of each text.

    Vocabulary a is a byte-level BPE in the JSON format of the tokenizers library,
    b a sentencepiece BPE with byte fallback that keeps text as it is; the session's
    driver reads both files.  Both encode the text behind a space.  ``groups`` holds
    the ids as ``a1,a2|b1;a3|b2,b3``; ``links`` numbers the pair of tokens that ends
    each group (see ``link_counts``).  Texts that are null or empty, or that the tokens
    do not spell (as those with U+2581), have no tokens.  Repeated rows are aligned each;
    columns of ``docs`` that share a name with a result give way.  Texts above
    ``range_bytes`` are cut into ranges, which different tasks encode.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabularies(vocabulary_file, model_file))
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    short = map_texts(docs.where(size <= range_bytes), lambda texts: _aligner(shared.value).align(texts), RESULTS)
    longest = docs.agg(F.max(size)).first()[0] or 0
    if longest <= range_bytes:
        return short

    kept = [c for c in short.columns if c not in ("n_a", "n_b", "groups", "links")]
    rows = docs.where(size > range_bytes).select(
        F.struct(F.lit(0).alias("__one"), *(F.col(f"`{c}`") for c in kept)).alias("row"),
        F.monotonically_increasing_id().alias("doc"), "text")
    cut = map_texts(rows, lambda texts: {"ranges": [_aligner(shared.value).ranges(t, range_bytes) for t in texts]},
                    "ranges array<struct<at_a: long, text_a: binary, at_b: long, text_b: binary>>", batch_rows=1)
    parts = saved(cut.select("doc", "row", F.posexplode("ranges").alias("part", "range"))
                  .select("doc", "part", F.when(F.col("part") == 0, F.col("row")).alias("row"), "range.*"),
                  "text-ranges")

    def encoded(table: pa.Table) -> list[Fragment]:
        columns = (table.column(name).to_pylist() for name in ("text_a", "at_a", "text_b", "at_b"))
        aligner = _aligner(shared.value)
        return [aligner.fragment(*aligner.tokens(*stretch)) for stretch in zip(*columns)]

    def stored(table: pa.Table) -> list[Fragment]:
        return [unpacked(fragment) for fragment in table.column("fragment").to_pylist()]

    def join_by(read, last: bool):
        def join(key: tuple, table: pa.Table) -> pa.Table:
            aligner, table = _aligner(shared.value), table.sort_by("part")
            whole = reduce(aligner.join, read(table))
            row = table.column("row").combine_chunks()[:1]
            if last:
                return pa.table([row, *([value] for value in aligner.result(whole))], schema=result)
            return pa.table([[key[0].as_py()], [key[1].as_py()], row, [whole.packed()]], schema=joined)
        return join

    most, read = -(-(longest + 1) // range_bytes), encoded
    joined_type = T.StructType([parts.schema["doc"], parts.schema["part"], parts.schema["row"],
                                T.StructField("fragment", T.BinaryType())])
    result_type = T.StructType([parts.schema["row"], *T.StructType.fromDDL(RESULTS)])
    joined, result = to_arrow_schema(joined_type), to_arrow_schema(result_type)
    while most > 1:
        most = -(-most // FAN)
        parts = (parts.withColumn("joined", F.floor(F.col("part") / FAN).cast("int")).groupBy("doc", "joined")
                 .applyInArrow(join_by(read, most == 1), result_type if most == 1 else joined_type))
        read = stored
    return short.unionByName(parts.select("row.*", "n_a", "n_b", "groups", "links").drop("__one"))


def with_link_sums(whole: pa.RecordBatch, names: list[str], counts: np.ndarray, best: np.ndarray
                   ) -> Iterator[pa.RecordBatch]:
    """Replace the last column, links, by their number and the sums of ``best`` and ``counts`` over them.

    Texts have hundreds of links each, so few rows are handled at a time.
    """
    for start in range(0, whole.num_rows, BATCH_ROWS):
        batch = whole.slice(start, BATCH_ROWS)
        links = batch.column(batch.num_columns - 1)
        ends = np.concatenate([[0], np.cumsum(links.value_lengths().fill_null(0).to_numpy())])
        pair = links.flatten().to_numpy()
        sums = (np.concatenate([[0], np.cumsum(values[pair], dtype=np.int64)]) for values in (best, counts))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(np.diff(ends)), *(pa.array(np.diff(total[ends])) for total in sums)],
            names=names)


def link_counts(aligned: DataFrame, vocabulary_file: str, model_file: str) -> DataFrame:
    """How often the links of each text occur in the whole corpus.

    ``aligned`` has ``links``, as ``align_documents`` returns them, and is read twice, so
    it should be a stored table.  In the place of ``links`` come ``n_links``; ``n_best``,
    the links whose pair is the commonest of its token in vocabulary b, ties included; and
    ``count_sum``, the sum of the pairs' counts over the links.
    """
    pairs = Aligner(*read_vocabularies(vocabulary_file, model_file)).pairs
    found = aligned.select(F.explode("links").alias("pair")).groupBy("pair").count().toArrow()
    counts = np.zeros(len(pairs), np.int64)
    counts[found.column("pair").to_numpy()] = found.column("count").to_numpy()
    token = pairs % (1 << 32)
    highest = np.zeros(token.max() + 1, np.int64)
    np.maximum.at(highest, token, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((counts, counts == highest[token]))
    others = [c for c in aligned.columns if c not in ("links", "n_links", "n_best", "count_sum")]
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.select(others).schema]

    def look_up(batches):
        for batch in batches:
            yield from with_link_sums(batch, [*others, "n_links", "n_best", "count_sum"], *shared.value)

    return aligned.select(*(F.col(f"`{c}`") for c in others), "links").mapInArrow(
        look_up, ", ".join([*kinds, "n_links long, n_best long, count_sum long"]))
