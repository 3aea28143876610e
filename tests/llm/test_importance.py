"""Importance resampling against a plain version on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from aeriscope.llm import importance, textbytes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [zlib.crc32(w.encode()) % 10000 for w in WORD.findall(lowered)]


def expected(rows, items):
    docs, bench = [(i, buckets(t)) for i, t in rows], [buckets(t) for t in items]
    source, target = Counter(b for _, d in docs for b in d), Counter(b for d in bench for b in d)
    s, t = sum(source.values()), sum(target.values())
    gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * (s + 10000) / ((source[b] + 1) * (t + 10000))))
    out = []
    for i, found in docs:
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        out.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for k, row in enumerate(able[: len(able) // 10]):
        row[4] = k + 1
    return Counter(map(tuple, out))


@pytest.mark.parametrize("slice_bytes", [textbytes.SLICE_BYTES, 300])
def test_scores_and_ranks(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(textbytes, "SLICE_BYTES", slice_bytes)
    pick = random.Random(5)
    vocabulary = [f"w{k}" for k in range(300)] + ["Ünder", "é😀", "The", "x" * 90]
    rows = [(1, None), (2, ""), (None, "none " * 30), (3, "twice " * 25), (3, "twice " * 25), (4, "long-er. " * 20000)]
    rows += [(10 + k, " ".join(pick.choices(vocabulary, k=pick.randint(1, 60)))) for k in range(300)]
    items = [" ".join(pick.choices(vocabulary[:40], k=30)) for _ in range(20)] + [None]
    docs = spark.createDataFrame([(i, t, "kept out", 0) for i, t in rows], "doc_id long, text string, rank string, score int")
    found = importance.resampled(docs.repartition(5), spark.createDataFrame([(t,) for t in items], "text string"))
    assert Counter(map(tuple, found.collect())) == expected(rows, items)


def test_ties_go_to_the_smaller_id(spark):
    scores = spark.createDataFrame([(s, k) for k, s in enumerate([5] * 40 + [-9, 7, 7, 10**12])], "score long, id long")
    assert [importance.cutoff(scores, "score", n) for n in (1, 2, 3, 4, 43, 44)] == [10**12, 7, 7, 5, 5, -9]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resampled(empty, empty).count() == 0
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert importance.resampled(some, empty).first()["rank"] is None
