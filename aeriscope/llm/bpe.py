"""Exact byte-pair encoding without replaying merges over whole texts.

A vocabulary's greedy merging leaves, for every prefix of a piece of text, one
possible last token. An automaton over the vocabulary lists the tokens that
end at each position; the one that merging would leave is the one compatible
with the last token of the prefix before it. Two tokens are compatible if
encoding their joined bytes gives the same two tokens. Following these last
tokens back from the end gives the ids.

Texts are first cut into pieces as byte-level vocabularies do. Pieces repeat a
lot, so each task keeps the codes of pieces that it has seen. Most of them go when
it ends: Spark's workers live on, and later work needs the memory.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeriscope.storage import read_table

#: Contractions, words, numbers, other signs and white space.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same with the classes spelt out, for texts without characters from
#: U+0250 on. It is three times as fast.
LETTER, NUMBER, SPACE = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾", r"\t-\r\x20\x85\xa0"
LATIN_PIECE = re.compile(
    f" ?[{LETTER}]+| ?[{NUMBER}]+|'(?:s|t|re|ve|m|ll|d)| ?[^{SPACE}{LETTER}{NUMBER}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
BEYOND_LATIN = re.compile("[^\x00-ɏ]")
#: Pieces whose codes a task keeps; it starts afresh when there are more.
KEPT_PIECES = 500_000
#: Those that stay for the worker's next task: the first seen, as common ones come early.
COMMON_PIECES = 50_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the rest for the
    characters from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Codec:
    """Encoder and decoder of one byte-level vocabulary file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"])
        self.ranks = {pair: k for k, pair in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = byte_letters()
        self.letters = str.maketrans({b: letters[b] for b in range(256)})
        value = {letter: b for b, letter in enumerate(letters)}
        self.parts = {i: bytes(value[c] for c in token) for token, i in self.ids.items()}
        self.parts |= {i: text.encode() for text, i in self.special.items()}
        self.cut = re.compile("|".join(f"({re.escape(t)})" for t in sorted(self.special, key=len, reverse=True)) or "(?!)")
        self.endings = ahocorasick.Automaton()
        for token in self.ids:
            if self.merged(token) == [token]:
                self.endings.add_word(token, (token, len(token) - 1))
        self.endings.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.seen: dict[str, tuple[str, int, bytes]] = {}

    def merged(self, word: str) -> list[str]:
        """Tokens that merging pairs in rank order leaves; for short strings."""
        parts = list(word)
        while len(parts) > 1:
            rank, at = min((self.ranks.get(p, len(self.ranks)), k) for k, p in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, pair: tuple[str, str]) -> bool:
        """Whether encoding the joined tokens gives them back."""
        if len(self.pairs) >= KEPT_PIECES:
            self.pairs.clear()
        fits = self.pairs[pair] = self.merged(pair[0] + pair[1]) == [*pair]
        return fits

    def tokens(self, word: str) -> list[str]:
        """Tokens of one piece by its prefixes' last tokens."""
        last: list[str | None] = [None] * len(word)
        known, compatible = self.pairs.get, self.compatible
        for end, (token, back) in self.endings.iter(word):
            if last[end] is None:
                if end == back:
                    last[end] = token
                elif before := last[end - back - 1]:
                    pair = before, token
                    fits = known(pair)
                    if compatible(pair) if fits is None else fits:
                        last[end] = token
        out, end = [], len(word)
        while end:
            token = last[end - 1]
            out.append(token)
            end -= len(token)
        return out[::-1]

    def code(self, piece: str) -> tuple[str, int, bytes]:
        """Ids of a piece, joined by commas, their number, and what they decode to."""
        got = self.seen.get(piece)
        if got is None:
            ids = [self.ids[t] for t in self.tokens(piece.encode().decode("latin-1").translate(self.letters))]
            got = ",".join(map(str, ids)), len(ids), b"".join([self.parts[i] for i in ids])
            if len(piece) < 64:
                if len(self.seen) >= KEPT_PIECES:
                    self.seen.clear()
                self.seen[piece] = got
        return got

    def codes(self, text: str) -> list[tuple[str, int, bytes]]:
        """Codes of the pieces of a text, in order."""
        codes, code = [], self.code
        for part in self.cut.split(text) if self.special else [text]:
            if part in self.special:
                codes.append((str(self.special[part]), 1, part.encode()))
            elif part:
                codes += map(code, (PIECE if BEYOND_LATIN.search(part) else LATIN_PIECE).findall(part))
        return codes

    def encode(self, text: str) -> list[int]:
        """Ids of a text."""
        return [int(i) for ids, _, _ in self.codes(text) for i in ids.split(",")]

    def decode(self, ids: list[int]) -> str:
        """Text of a list of ids; broken characters become U+FFFD."""
        return b"".join([self.parts[i] for i in ids]).decode("utf-8", "replace")


@lru_cache(2)
def codec(definition: str) -> Codec:
    return Codec(definition)


@contextmanager
def coding(definition: str) -> Iterator[Codec]:
    """The vocabulary's codec for one task; it forgets all but the common pieces after it."""
    coder = codec(definition)
    try:
        yield coder
    finally:
        coder.pairs = dict(islice(coder.pairs.items(), COMMON_PIECES))
        coder.seen = dict(islice(coder.seen.items(), COMMON_PIECES))


def vocabulary(folder: str | None = None) -> str:
    """Definition of the byte-level vocabulary in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encoded(docs: DataFrame, definition: str, digests: bool = False) -> DataFrame:
    """Replace ``text`` by its codes.

    Adds ``n_tokens`` and ``ids`` (array<int>), or with ``digests`` the
    SHA-256 of the ids joined by commas and of the decoded text. Null texts
    count as empty; rows are coded one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    added = ["n_tokens", *(("ids_sha256", "decoded_sha256") if digests else ("ids",))]
    kept = [c for c in docs.columns if c != "text" and c not in added]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda x: hashlib.sha256(x).hexdigest()
        with coding(shared.value) as coder:
            for whole in batches:
                for at in range(0, whole.num_rows, 500):
                    batch = whole.slice(at, 500)
                    rows = []
                    for text in batch.column("text"):
                        codes = coder.codes(text.as_py() or "")
                        ids = ",".join([c[0] for c in codes])
                        if digests:
                            back = b"".join([c[2] for c in codes]).decode("utf-8", "replace")
                            rows.append((sum([c[1] for c in codes]), sha(ids.encode()), sha(back.encode())))
                        else:
                            rows.append((sum([c[1] for c in codes]), np.array(ids.split(",") if ids else [], np.int32)))
                    made = [pa.array(list(c), k) for c, k in zip(zip(*rows), types)]
                    yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *made], [*kept, *added])

    types = [pa.int64(), *((pa.string(), pa.string()) if digests else (pa.list_(pa.int32()),))]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in kept]
    kinds = ["n_tokens long", *(("ids_sha256 string", "decoded_sha256 string") if digests else ("ids array<int>",))]
    needed = docs.select(*(F.col(f"`{c}`") for c in [*kept, "text"]))
    return needed.mapInArrow(scan, ", ".join(fields + kinds))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as token ids instead of text."""
    return encoded(docs, vocabulary())


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of ids and decoded text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return encoded(docs, vocabulary(), digests=True)
