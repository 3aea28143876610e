"""Fill-in-the-middle transformation at line boundaries.

A document is cut into prefix, middle and suffix, and written so that a model
that reads from left to right sees the suffix before it writes the middle. Both
cuts and the layout follow from the seed and doc_id alone.

Texts are split into chunks where a rolling hash of the last sixteen bytes says
so, so passages that documents share mostly become the same chunks. Each task
keeps summaries of the chunks it met: their line breaks and characters. A chunk
is looked up by its whole content, never by a hash alone. Adding the summaries
up gives a document's number of lines and the chunk that holds a cut.

Null and empty texts, and texts that contain a marker, stay as they are. Each
row is transformed by itself, so repeated rows get equal results, and a null id
acts as an empty one. Extra columns are ignored; an empty table stays empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeriscope.llm.textbytes import buffers, slices
from aeriscope.storage import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SEED = 7
#: Chunks end where this many bits of the rolling hash are zero: every 2 KB on average.
CHUNK_BITS = 11
LONGEST_CHUNK = 1 << 14
#: Bytes of chunks whose summaries a task keeps.
REMEMBERED = 1 << 25
SCHEMA = "n long, form string, prefix_chars long, middle_chars long, output string"

_ROLL = np.random.default_rng(20240307).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunk_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where chunks begin: by content, at each text's start, and inside overlong ones."""
    found = [texts[:-1]]
    for at in range(0, len(data), 1 << 22):
        roll = _ROLL[data[max(at - 15, 0) : at + (1 << 22)]]
        for k in (1, 2, 4, 8):  # after each step the hash covers twice as many bytes
            roll[k:] += roll[:-k] << np.uint32(k)
        found.append(np.flatnonzero(roll >> np.uint32(32 - CHUNK_BITS) == 0)[at > 0 :] + max(at - 15, 0) + 1)
    starts = np.unique(np.concatenate(found))
    starts = starts[starts < len(data)]
    pieces = -(-np.diff(np.append(starts, len(data))) // LONGEST_CHUNK)
    first = np.cumsum(pieces) - pieces
    return np.repeat(starts, pieces) + (np.arange(pieces.sum()) - np.repeat(first, pieces)) * LONGEST_CHUNK


class Summaries:
    """Line breaks (their places) and number of characters of chunks met before."""

    def __init__(self) -> None:
        self.known: dict[bytes, tuple[np.ndarray, int]] = {}
        self.held = 0

    def of(self, chunk: bytes) -> tuple[np.ndarray, int]:
        found = self.known.get(chunk)
        if found is None:
            data = np.frombuffer(chunk, np.uint8)
            found = np.flatnonzero(data == 10).astype(np.int32), characters(data)
            if self.held > REMEMBERED:
                self.known.clear()
                self.held = 0
            self.known[chunk] = found
            self.held += len(chunk)
        return found


def characters(data: np.ndarray) -> int:
    """Code points that start in UTF-8 bytes."""
    return int(np.count_nonzero(data & 0xC0 != 0x80))


def transformed(text: bytes, edges: np.ndarray, summaries: Summaries, draws: list[int], rate: int, spm: int) -> tuple:
    """n, form, prefix_chars, middle_chars and output of one text cut at ``edges``."""
    parts = [summaries.of(text[a:b]) for a, b in zip(edges, edges[1:])]
    lines = np.cumsum([0] + [len(breaks) for breaks, _ in parts])
    chars = np.cumsum([0] + [count for _, count in parts])
    n = int(lines[-1]) + (not text.endswith(b"\n") and text != b"")
    if not text or draws[2] % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text

    def place(line: int) -> tuple[int, int]:
        """Bytes and characters before the end of the given line."""
        if line in (0, n):
            return (0, 0) if line == 0 else (len(text), int(chars[-1]))
        part = int(np.searchsorted(lines, line)) - 1
        start = int(edges[part])
        end = start + int(parts[part][0][line - lines[part] - 1]) + 1
        return end, int(chars[part]) + characters(np.frombuffer(text[start:end], np.uint8))

    (a, before), (b, upto) = sorted(place(draw % (n + 1)) for draw in draws[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < spm:
        return n, "spm", before, upto - before, b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return n, "psm", before, upto - before, b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def infilled(docs: DataFrame, seed: int = SEED, rate: int = 100, spm: int = 50) -> DataFrame:
    """doc_id, n (lines), form, prefix_chars, middle_chars and output of every row.

    ``rate`` per cent of the texts are transformed, ``spm`` per cent of those with
    the suffix first (``spm``), the others with the prefix first (``psm``).
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = Summaries()
        for batch in slices(batches):
            data, ends = buffers(batch.column("text"))
            starts = chunk_starts(data, ends)
            own = np.searchsorted(starts, ends)
            rows = []
            for k, name in enumerate(batch.column("doc_id").to_pylist()):
                digest = hashlib.sha256(f"{seed}:{'' if name is None else name}".encode()).digest()
                draws = [int.from_bytes(digest[i : i + 4]) for i in (0, 4, 8, 12)]
                edges = np.append(starts[own[k] : own[k + 1]], ends[k + 1]) - ends[k]
                rows.append(transformed(data[ends[k] : ends[k + 1]].tobytes(), edges, summaries, draws, rate, spm))
            n, form, prefix, middle, output = map(list, zip(*rows))
            made = [pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64())]
            text = pa.array(output, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *made, text], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, {SCHEMA}")


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`infilled` made ``output`` from."""
    parts = F.split(output, "<[PSM]>", -1)
    first, second, last = parts[1], parts[2], parts[3]
    return F.when(form == "psm", F.concat(first, last, second)).when(form == "spm", F.concat(second, last, first)).otherwise(output)


def infill_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How every document was cut, with digests of the output and of the text rebuilt from it."""
    made = infilled(read_table(spark, sf_dir, "documents"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
