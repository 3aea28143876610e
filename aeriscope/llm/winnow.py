"""Benchmark decontamination by winnowing.

A benchmark item's windows are its runs of thirteen words, or the whole item
where it is shorter. Each window is known by a fingerprint: the least hash
among the word groups inside it. Equal windows have equal fingerprints, and
neighbouring windows mostly share one, so few fingerprints stand for a text.

Document windows whose fingerprint may occur in the benchmark are kept; a
bitmap of fixed size answers that during the scan. They are then joined with
the benchmark by fingerprint and by the whole window, and the hits that
overlap are extended into spans. Every shared run of thirteen words is found.

Null texts have no words. Each row is judged by itself, so repeated rows get
equal results; items with the same text are all reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeriscope.functions.names import quote
from aeriscope.llm.bitmaps import collected, holds, parted
from aeriscope.llm.textbytes import Words, combined, slices
from aeriscope.storage import new_table_path, read_table, write_table

WINDOW = 13
GROUP = 5
#: Bits of the fixed-size bitmap of benchmark fingerprints.
BITS = 1 << 24
#: Bytes of text worked on together. Hashing takes many times as much memory, and
#: Spark's workers keep most of it when a task ends.
TEXT_BYTES = 1 << 18
#: Bytes that separate words once A-Z is lower-cased: ASCII except 0-9 and a-z.
GAPS = np.array([b < 128 and not chr(b).isalnum() or 65 <= b <= 90 for b in range(256)])


def _windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, fingerprint and hash of every window of ``n`` words."""
    whole, fits = words.runs(n)
    prints = combined(words.hashes, min(n, GROUP))
    least = prints.copy()
    for k in range(1, n - min(n, GROUP) + 1):
        np.minimum(least[: len(least) - k], prints[k:], out=least[: len(least) - k])
    at = np.flatnonzero(fits)
    return at, least[at].view(np.int64), whole[at].view(np.int64)


def _texts_of(words: Words, at: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.first, at, side="right") - 1


def benchmark_windows(items: DataFrame) -> DataFrame:
    """Distinct windows of the items: n, print, window, and the items with it."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=TEXT_BYTES):
            words = Words(batch.column("text"), GAPS)
            counts = words.counts
            for n in np.unique(np.minimum(counts[counts > 0], WINDOW)):
                at, prints, whole = _windows(words, int(n))
                text = _texts_of(words, at)
                own = (counts[text] == n) | (n == WINDOW)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(own.sum(), n, np.int32)),
                        pa.array(prints[own]),
                        pa.array(whole[own]),
                        batch.column("item_id").take(pa.array(text[own])),
                    ],
                    ["n", "print", "window", "item_id"],
                )

    found = items.select(F.col("item_id").cast("string"), "text").mapInArrow(
        scan, "n int, print long, window long, item_id string"
    )
    return found.groupBy("n", "print", "window").agg(F.collect_set("item_id").alias("items"))


def near_windows(batches: Iterator[pa.RecordBatch], lengths: list[int], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each row with its number of words and the windows that may be hits, instead of its text."""
    for batch in slices(batches, size=TEXT_BYTES):
        words = Words(batch.column("text"), GAPS)
        found = []
        for n in lengths:
            at, prints, whole = _windows(words, n)
            hit = holds(bits, prints)
            found.append((np.full(hit.sum(), n, np.int32), at[hit], prints[hit], whole[hit]))
        n, at, prints, whole = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 4
        order = np.argsort(at, kind="stable")
        text = _texts_of(words, at[order])
        ends = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
        start = (at[order] - words.first[text]).astype(np.int32)
        spans = pa.StructArray.from_arrays(
            [pa.array(n[order].astype(np.int32)), pa.array(start), pa.array(prints[order]), pa.array(whole[order])],
            ["n", "start", "print", "window"],
        )
        kept = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(c) for c in kept),
                pa.array(words.counts.astype(np.int64)),
                pa.ListArray.from_arrays(pa.array(ends), spans),
            ],
            [*kept, "n_words", "_near"],
        )


def scanned(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Per document row: ``_row``, ``n_words`` and the windows that may be hits."""
    lengths = sorted(r["n"] for r in windows.select("n").distinct().collect())
    shared = docs.sparkSession.sparkContext.broadcast(collected(windows, "print", BITS))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.mapInArrow(
        lambda batches: near_windows(batches, lengths, shared.value),
        f"{fields}, n_words long, _near array<struct<n:int, start:int, print:long, window:long>>",
    )


def hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): _row, doc_id, n_words, n_hit and items.

    ``_row`` numbers the rows as the table is read. The narrow scan result is
    written once, as it feeds both the join and the final table.
    """
    spark = docs.sparkSession
    windows = write_table(benchmark_windows(items), new_table_path(spark, "benchmark-windows"))
    numbered = docs.select("doc_id", "text").withColumn("_row", F.monotonically_increasing_id())
    texts = write_table(scanned(numbered, windows), new_table_path(spark, "benchmark-scan"))
    near = texts.filter(F.size("_near") > 0).select("_row", F.inline("_near"))
    matched = (
        near.join(windows, ["n", "print", "window"])
        .groupBy("_row")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "n"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s["start"] + s["n"] - F.greatest(a["end"], s["start"]))).alias("n"),
            F.greatest(a["end"], s["start"] + s["n"]).alias("end"),
        ),
        lambda a: a["n"].cast("long"),
    )
    matched = matched.select("_row", covered.alias("n_hit"), "items")
    return (
        texts.select("_row", "doc_id", "n_words")
        .join(matched, "_row", "left")
        .withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("long")))
        .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without those of which a twentieth or more is benchmark text.

    Texts decide, not ids, so rows that share an id or have none are judged each
    by its own text. Only texts that may be bad are shuffled.
    """
    found = hits(docs.select(F.md5("text").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    bad = found.filter("contaminated").select(F.col("doc_id").alias("key")).distinct()
    bad = write_table(bad, new_table_path(spark, "contaminated-texts"))
    rows = docs.select(F.struct(*[F.col(quote(c)) for c in docs.columns]).alias("row"), F.md5("text").alias("key"))
    near, clean = parted(rows, "key", bad)
    return clean.unionByName(near.join(bad, "key", "left_anti")).select("row.*")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and which items."""
    found = hits(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
