"""Byte-pair encoding of texts in independent fragments.

Merging never joins two neighbouring bytes that no vocabulary token holds side
by side.  Between such bytes a text can be cut for certain, which turns it into
short fragments, most of them one word with its leading space.  Each fragment is
encoded by itself, once for all its repeats in a task, and a text's ids are
those of its fragments, one after the other.
"""

from __future__ import annotations

import hashlib
import json

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm.text import map_texts

#: Fragments that a worker remembers before it starts anew.
REMEMBERED = 300_000
#: The public pattern by which byte-level vocabularies of this kind split texts into words.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_symbols() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write the 256 bytes."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def certain_cuts(tokens: list[bytes]) -> np.ndarray:
    """cuts[a, b]: a text may be cut between bytes a and b.

    Besides pairs inside a token, cuts are ruled out where the split into words
    that precedes merging could see a difference: within a character, after
    white space, between a white space and what follows, and before an apostrophe.
    """
    cuts = np.ones((256, 256), dtype=bool)
    for token in tokens:
        pairs = np.frombuffer(token, dtype=np.uint8)
        cuts[pairs[:-1], pairs[1:]] = False
    cuts[:, 0x80:0xC0] = False
    cuts[:, ord("'")] = False
    # White space beyond ASCII ends in a continuation byte, so those stay uncut as well.
    cuts[[*range(9, 14), *range(28, 33), *range(0x80, 0xC0)], :] = False
    return cuts


class FragmentCoder:
    """Encodes and decodes texts with one vocabulary; one is made in each Python worker."""

    def __init__(self, vocabulary: str):
        symbols, described = byte_symbols(), json.loads(vocabulary)
        special = {t["content"]: t["id"] for t in described.get("added_tokens", [])}
        as_bytes = lambda token: bytes(map(symbols.__getitem__, token))
        id_of = {as_bytes(t): i for t, i in described["model"]["vocab"].items() if t not in special}
        merged = [as_bytes(a + b) for a, b in described["model"]["merges"]]
        order = dict.fromkeys([*(bytes([b]) for b in range(256)), *merged])
        self.merger = tiktoken.Encoding("fragments", pat_str=WORDS, special_tokens={},
                                        mergeable_ranks={t: i for i, t in enumerate(order)})
        self.ids = np.array([id_of[t] for t in order], dtype=np.int32)
        self.cuts = certain_cuts(list(id_of))
        self.special = {t.encode(): np.int32(i).tobytes() for t, i in special.items()}
        known = {i: t for t, i in id_of.items()} | {i: t.encode() for t, i in special.items()}
        self.bytes_of = [known.get(i, b"") for i in range(max(known) + 1)]
        self.known = dict(self.special)

    def fragments(self, text: bytes) -> list[bytes]:
        data = np.frombuffer(text, dtype=np.uint8)
        cut = np.append(self.cuts[data[:-1], data[1:]], True)
        for token in self.special:  # stands by itself, between two texts
            at = text.find(token)
            while at >= 0:
                cut[max(at - 1, 0)] |= at > 0
                cut[at:at + len(token) - 1] = False
                at += len(token)
                cut[at - 1] = True
                at = text.find(token, at)
        ends = (np.flatnonzero(cut) + 1).tolist()
        return [text[i:j] for i, j in zip([0, *ends], ends)]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text, as encoding it whole would give them."""
        found = []
        for text in texts:
            pieces = self.fragments(text) if text else []
            if len(self.known) > REMEMBERED:
                self.known = dict(self.special)
            for piece in {p for p in pieces if p not in self.known}:
                ranks = self.merger.encode_ordinary(piece.decode())
                self.known[piece] = self.ids[ranks].tobytes()
            found.append(np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), dtype=np.int32))
        return found

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of some ids in UTF-8; bytes that are none read as replacement characters."""
        text = b"".join(map(self.bytes_of.__getitem__, ids.tolist()))
        return text.decode(errors="replace").encode()


def _coder(vocabulary: str) -> FragmentCoder:
    """This worker's coder; batches of one task, and later tasks, share it."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    coders = _coder.__dict__.setdefault("made", {})
    if key not in coders:
        coders[key] = FragmentCoder(vocabulary)
    return coders[key]


def encode_documents(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Add ``ids``, the token ids of each text, in place of the text.

    ``vocabulary_file`` is a byte-level BPE in the JSON format of the tokenizers
    library with its usual split into words; the session's driver reads it.  Null and empty texts have no ids.
    Repeated rows and empty tables need no special care.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    return map_texts(docs, lambda texts: {"ids": _coder(shared.value).encode(texts)}, "ids array<int>")


def round_trip(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Encode each text, decode the ids, and return digests of both in place of the text.

    ``n_tokens``; ``ids_sha256`` of the decimal ids joined by commas; ``decoded_sha256``
    of the decoded text in UTF-8.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(texts: list[bytes]) -> dict[str, list]:
        coder = _coder(shared.value)
        encoded = coder.encode(texts)
        return {"n_tokens": [len(ids) for ids in encoded],
                "ids_sha256": [hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()
                               for ids in encoded],
                "decoded_sha256": [hashlib.sha256(coder.decode(ids)).hexdigest() for ids in encoded]}

    return map_texts(docs, run, "n_tokens long, ids_sha256 string, decoded_sha256 string")
