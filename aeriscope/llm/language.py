"""Language identification with Bloom filters that answer for all languages at once.

1. Texts with a known language are cut into groups of four bytes: lower-cased,
   with everything but letters as a space. Spark counts them per language.
   A language's filter holds the groups that make up at least one in 50,000 of
   its own, so it holds at most 50,000, however large the corpus.
2. The filters are sliced by bit: each slot holds one bit for every language, so
   one look at a group's slots returns all languages that have it.
3. A text's hits are counted per language and corrected for the hits that the
   filter would give by chance. The language with the highest share wins.

Texts that are null or have no letter are ``und``, as are all texts if nothing
could be learned. Ties go to the language with more training text. Each row is
judged by itself; extra columns are ignored and an empty table stays empty. A
null id counts as empty when held-out texts are chosen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeriscope.llm.textbytes import buffers, mixed, slices
from aeriscope.storage import read_table

UNKNOWN = "und"
GROUP = 4
LEAST_SHARE = 1 / 50_000
SLOTS = 1 << 20
PROBES = 3
#: Groups looked up together.
BLOCK = 1 << 19

_LETTER = np.full(256, ord(" "), np.uint32)
_LETTER[128:] = np.arange(128, 256)
_LETTER[ord("a") : ord("z") + 1] = _LETTER[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def groups(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of four bytes, as numbers, and the number of the text of each.

    Texts begin with spaces; groups that start with two spaces are left out.
    """
    data, ends = buffers(column)
    for at in range(0, len(data), BLOCK):
        part = _LETTER[data[max(at - GROUP + 1, 0) : at + BLOCK]]
        part = np.append(np.full(GROUP - 1 - min(at, GROUP - 1), ord(" "), np.uint32), part)
        place = np.arange(at, min(at + BLOCK, len(data)))
        text = np.searchsorted(ends, place, side="right") - 1
        place -= ends[text]
        codes = part[GROUP - 1 :].copy()
        for k in range(1, GROUP):
            codes |= np.where(place >= k, part[GROUP - 1 - k : len(part) - k], np.uint32(ord(" "))) << np.uint32(8 * k)
        kept = codes >> np.uint32(16) != 0x2020
        yield codes[kept], text[kept]


def slots(codes: np.ndarray) -> np.ndarray:
    """The slots of each group, one row per probe."""
    h = mixed(codes.astype(np.uint64) + np.uint64(1))
    return np.array([(h >> np.uint64(20 * k)) & np.uint64(SLOTS - 1) for k in range(PROBES)], np.int64)


class Filters:
    """One Bloom filter per language, as a table of slots with a bit for each."""

    def __init__(self, names: list[str], members: list[np.ndarray]):
        self.names = names
        self.table = np.zeros((SLOTS, -(-len(names) // 8)), np.uint8)
        for k, codes in enumerate(members):
            self.table[np.unique(slots(codes)), k // 8] |= np.uint8(128 >> k % 8)
        full = np.array([np.count_nonzero(self.table[:, k // 8] & (128 >> k % 8)) for k in range(len(names))])
        self.chance = (full / SLOTS) ** PROBES

    def shares(self, column: pa.Array) -> np.ndarray:
        """For each text and language, the share of groups found, less chance hits."""
        hits, total = np.zeros((len(column), len(self.names))), np.zeros((len(column), 1))
        for codes, text in groups(column):
            if not len(codes):
                continue
            found = np.bitwise_and.reduce([self.table[at] for at in slots(codes)])
            first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
            for k in range(len(self.names)):
                hits[text[first], k] += np.add.reduceat((found[:, k // 8] >> (7 - k % 8)) & 1, first, dtype=np.int64)
            total[text[first], 0] += np.diff(np.append(first, len(text)))
        return np.clip((hits / np.maximum(total, 1) - self.chance) / (1 - self.chance), 0, 1)


def learned(docs: DataFrame) -> Filters:
    """Filters of the languages in ``lang``, from every row with a text and a language."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names = batch.column("lang").dictionary_encode()
            lang = names.indices.to_numpy().astype(np.uint64) << np.uint64(32)
            found = [lang[text] | codes for codes, text in groups(batch.column("text"))]
            keys, n = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            own = names.dictionary.take(pa.array((keys >> np.uint64(32)).astype(np.int64)))
            yield pa.RecordBatch.from_arrays([own, pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(n)], ["lang", "code", "n"])

    known = docs.filter("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    counts = known.mapInArrow(scan, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    # Counts over all texts of a language come first, then its frequent groups.
    counts = counts.persist()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    often = counts.join(F.broadcast(totals), "lang").filter(F.col("n") >= LEAST_SHARE * F.col("total"))
    order = totals.orderBy(F.desc("total"), "lang").collect()
    members = often.select("lang", "code").toArrow().to_pandas().groupby("lang")["code"]
    counts.unpersist()
    codes = {name: found.to_numpy() for name, found in members}
    names = [row["lang"] for row in order]
    return Filters(names, [codes.get(name, np.zeros(0, np.int64)) for name in names])


def identified(docs: DataFrame, filters: Filters) -> DataFrame:
    """doc_id, lang_pred and score, the winner's share of groups, of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches):
            names = np.full(batch.num_rows, UNKNOWN, object)
            score = np.zeros(batch.num_rows)
            able = batch.column("has_letter").to_numpy(zero_copy_only=False)
            if known.names:
                shares = known.shares(batch.column("text"))
                names[able] = np.array(known.names, object)[shares.argmax(axis=1)][able]
                score[able] = shares.max(axis=1)[able]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    return docs.select("doc_id", "text", letter).mapInArrow(scan, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that name theirs."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    found = identified(docs, learned(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
