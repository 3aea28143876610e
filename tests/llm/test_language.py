"""Language identification on made-up languages, by held-out accuracy."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from aeriscope.llm import language

SCHEMA = "doc_id long, text string, lang string"


def test_groups_of_bytes(monkeypatch):
    texts = ["Ab, c", None, "", "x", "é--9 zz", "the end of it"] * 3
    for block in (7, 1 << 19):
        monkeypatch.setattr(language, "BLOCK", block)
        found = [(int(t), int(c).to_bytes(4)) for codes, text in language.groups(pa.array(texts)) for t, c in zip(text, codes)]
        wanted = []
        for k, text in enumerate(texts):
            data = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in (text or "").lower().encode())
            padded = b"   " + data
            wanted += [(k, padded[i : i + 4]) for i in range(len(data)) if padded[i : i + 2] != b"  "]
        assert found == wanted


def made_up_documents(n_languages, n):
    """Each language has its own syllables, half of them shared with the next one."""
    pick = random.Random(9)
    syllables = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyzéüñ", k=3)) for _ in range(20 * n_languages + 20)]
    rows = []
    for k in range(n):
        own = pick.randrange(n_languages)
        words = ["".join(pick.choices(syllables[20 * own : 20 * own + 40], k=pick.randint(1, 3))) for _ in range(pick.randint(8, 60))]
        rows.append((k, " ".join(words).capitalize() + ".", f"l{own}"))
    return rows


def test_held_out_accuracy(spark):
    rows = made_up_documents(11, 1600)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = language.identified(docs.filter("doc_id >= 1000").withColumn("lang_pred", docs["lang"]), language.learned(docs.filter("doc_id < 1000")))
    right = Counter(r["lang_pred"] == rows[r["doc_id"]][2] for r in found.collect())
    assert right[True] >= 0.97 * 600 and right.total() == 600


def test_odd_texts(spark):
    docs = spark.createDataFrame(
        [(1, "good words here", "en"), (2, "gute worte hier", "de"), (2, "gute worte hier", "de"), (3, None, "en"), (4, "12 + 3", None), (None, "漢字", None), (5, "", "xx")],
        SCHEMA,
    )
    filters = language.learned(docs)
    found = sorted(map(tuple, language.identified(docs, filters).select("doc_id", "lang_pred").collect()), key=str)
    assert found == [(1, "en"), (2, "de"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (None, "de")]
    nothing = language.learned(docs.limit(0))
    assert {tuple(r)[1:] for r in language.identified(docs, nothing).collect()} == {("und", 0.0)}
    assert language.identified(docs.limit(0), filters).count() == 0


def test_chance_hits_are_taken_off():
    pick = np.random.default_rng(2)
    filters = language.Filters(["full", "small"], [pick.integers(1 << 26, 1 << 31, 400_000), pick.integers(1 << 26, 1 << 31, 100)])
    text = "".join(map(chr, pick.integers(97, 123, 40_000)))
    assert filters.chance[0] > 0.2
    assert (filters.shares(pa.array([text])) < 0.02).all()
