"""Fill-in-the-middle texts against a plain version, and back to the original."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from aeriscope.llm import infill


def expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text):
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 50:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_rows():
    pick = random.Random(3)
    lines = ["", "é😀 line", "word " * 30, "\r", "x" * 40000, *(f"line {k} " * pick.randint(1, 40) for k in range(60))]
    rows = [(1, None), (2, ""), (3, "\n"), (4, "\n\n"), (None, "a\nb"), (5, "a\nb"), (5, "a\nb"), (6, "has <S>\n in it\n")]
    rows += [(10 + k, "\n".join(pick.choices(lines, k=pick.randint(1, 30)))) for k in range(200)]
    return rows + [(999, "long text\n" * 900_000)]


def test_infilled_texts_and_back(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "kept out", 1) for r in rows], "doc_id long, text string, form string, n int")
    made = infill.infilled(docs.repartition(4)).withColumn("text", infill.restored(F.col("output"), F.col("form"))).collect()
    assert Counter(tuple(r)[:6] for r in made) == Counter(expected(*r) for r in rows)
    assert Counter((r["doc_id"], r["text"]) for r in made) == Counter((i, t or "") for i, t in rows)


def test_some_texts_stay_plain(spark):
    docs = spark.createDataFrame([(k, "a\nb\n") for k in range(400)], "doc_id long, text string")
    forms = Counter(r["form"] for r in infill.infilled(docs, rate=50, spm=0).collect())
    assert set(forms) == {"plain", "psm"} and 150 < forms["psm"] < 250
    assert infill.infilled(docs.limit(0)).count() == 0


def test_shared_passages_share_chunks():
    pick = np.random.default_rng(1)
    passage = pick.integers(97, 123, 60000, np.uint8)
    texts = [np.concatenate([pick.integers(97, 123, n, np.uint8), passage]) for n in (700, 9000)]
    found = []
    for data in texts:
        starts = infill.chunk_starts(data, np.array([0, len(data)]))
        found.append({data[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(data)])})
    assert sum(map(len, found[0] & found[1])) > 45000
