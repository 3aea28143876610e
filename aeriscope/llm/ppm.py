"""Document scores by prediction by partial matching, and by word counts.

The model is a trie of byte contexts. A byte is predicted from the longest
context in which it was seen. Where it was not, the model pays for an escape
and tries the context that is one byte shorter, leaving out the bytes that the
longer context has already ruled out (symbol exclusion). Escapes are as likely
as a context has different successors. Each text starts from a fixed mark and
ends with one, so that the model is a distribution over texts.

The model is trained on the whole corpus but for held-out documents, and keeps
every context. A byte seen in a context was also seen in every shorter one, so
what an escape excludes only depends on the context that it leaves. The score
of a byte therefore only depends on it and the bytes before it, and is worked
out once for each distinct gram of the corpus, with joins of count tables.

The word score adds one to every count. Words and grams frequent enough for a
bounded table are looked up during the scan, the many rare ones are joined with
their written weights.

Null texts count as empty. Held out are documents whose id as text has a CRC-32
of 2 modulo 7; a null id counts as empty text there. Each row is scored by
itself, so repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeriscope.llm.textbytes import Words, buffers, mixed, slices
from aeriscope.storage import new_table_path, read_table, write_table

#: Bytes of the longest context.
ORDER = 4
#: Least share of all words, or of all grams, of one that is looked up during the scan.
LEAST_SHARE = 2.0**-20
#: Marks both ends of a text; never part of UTF-8.
MARK = 0xFF
#: Stands for the end of a text among the word hashes.
END_WORD = np.uint64(0x1D8AF066E3C5A1B7)


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every byte and end of a text: it and the ORDER bytes before it.

    The bytes are packed into an integer, the newest lowest. Also returns where
    each text's grams start.
    """
    mark = pa.scalar(bytes([MARK]) * ORDER, pa.large_binary())
    texts = column.cast(pa.large_binary()).fill_null(b"")
    data, ends = buffers(pc.binary_join_element_wise(mark, texts, pa.scalar(bytes([MARK]), pa.large_binary()), pa.scalar(b"", pa.large_binary())))
    packed = np.zeros(len(data), np.int64)
    for k in range(ORDER + 1):
        packed[k:] |= data[: len(data) - k].astype(np.int64) << (8 * k)
    real = np.ones(len(data), bool)
    real[(ends[:-1, None] + np.arange(ORDER)).ravel()] = False
    return packed[real], ends - ORDER * np.arange(len(ends))


def counts(docs: DataFrame) -> DataFrame:
    """How often words and byte grams occur: kind, key, n.

    Kind 0 are words and kind 1 grams of the training texts, kind 2 are grams
    of the texts held out.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: list[list[tuple[np.ndarray, np.ndarray]]] = [[], [], []]
            for piece in slices(iter([batch.filter(batch.column("held_out"))])):
                parts[2].append(np.unique(_grams(piece.column("text"))[0], return_counts=True))
            for piece in slices(iter([batch.filter(pc.invert(batch.column("held_out")))])):
                words = Words(piece.column("text")).hashes.view(np.int64)
                ends = np.array([END_WORD]).view(np.int64), np.array([piece.num_rows])
                parts[0] += [np.unique(words, return_counts=True), ends]
                parts[1].append(np.unique(_grams(piece.column("text"))[0], return_counts=True))
            for kind, found in enumerate(parts):
                if found:
                    keys, n = summed(*(np.concatenate(x) for x in zip(*found)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), kind, np.int8)), pa.array(keys), pa.array(n)], ["kind", "key", "n"]
                    )

    return docs.select("text", "held_out").mapInArrow(scan, "kind tinyint, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with the sum of their counts."""
    order = np.argsort(keys)
    keys, n = keys[order], n[order].astype(np.int64)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(n, first) if len(first) else n


class Table:
    """Numbers by 64-bit key, found by hashing and stepping on."""

    def __init__(self, keys: np.ndarray):
        self.bits = max(4, int(len(keys) * 2).bit_length())
        size = 1 << self.bits
        self.keys, self.at = np.full(size, -1, np.int64), np.full(size, -1, np.int32)
        left, slot = np.arange(len(keys)), self._slot(keys)
        while len(left):
            free = self.at[slot] < 0
            self.at[slot[free]] = left[free]
            placed = self.at[slot] == left
            self.keys[slot[placed]] = keys[left[placed]]
            left, slot = left[~placed], (slot[~placed] + 1) & (size - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key among those given at the start, or -1."""
        slot = self._slot(keys)
        out = self.at[slot]
        left = np.flatnonzero((self.keys[slot] != keys) & (out >= 0))
        slot = slot[left]
        while len(left):
            slot = (slot + 1) & (len(self.at) - 1)
            out[left] = self.at[slot]
            more = (self.keys[slot] != keys[left]) & (self.at[slot] >= 0)
            left, slot = left[more], slot[more]
        return out


def _newest(key: str, size: str) -> str:
    """SQL for the newest ``size`` bytes of a packed gram."""
    return f"({key} & (shiftleft(1L, 8 * ({size})) - 1))"


def contexts(nodes: DataFrame) -> DataFrame:
    """What each context weighs, from the counts of all grams of up to ORDER + 1 bytes.

    ``first`` is the logarithm of the denominator when a context is the first
    one tried, ``first_escape`` that of the chance of an escape. ``next`` and
    ``next_escape`` are the same for the context that is one byte shorter, when
    it follows an escape from this one. No join key has more than 256 rows.
    """
    shorter = nodes.select((F.col("size") + 1).alias("size"), F.col("key").alias("newest"), F.col("n").alias("n_shorter"))
    found = (
        nodes.filter("size > 0")
        .withColumn("newest", F.expr(_newest("key", "size - 1")))
        .join(shorter, ["size", "newest"])
        .groupBy((F.col("size") - 1).alias("size"), F.shiftright("key", 8).alias("key"))
        .agg(F.sum("n").alias("total"), F.count("n").alias("kinds"), F.sum("n_shorter").alias("ruled_out"))
    )
    below = found.select(
        (F.col("size") + 1).alias("size"), F.col("key").alias("newest"), F.col("total").alias("total_below"), F.col("kinds").alias("kinds_below")
    )
    rest, rest_kinds = F.col("total_below") - F.col("ruled_out"), F.col("kinds_below") - F.col("kinds")
    first, next_ = F.log10(F.col("total") + F.col("kinds")), F.log10(rest + rest_kinds)
    return (
        found.withColumn("newest", F.expr(_newest("key", "size - 1")))
        .join(below, ["size", "newest"], "left")
        .select(
            "size",
            "key",
            "kinds",
            first.alias("first"),
            (F.log10("kinds") - first).alias("first_escape"),
            next_.alias("next"),
            F.when(rest_kinds > 0, F.log10(rest_kinds) - next_).otherwise(0.0).alias("next_escape"),
        )
    )


def gram_scores(known: DataFrame) -> DataFrame:
    """log10 probability of each gram's newest byte after the others: key, times, weight.

    ``known`` has the counts of :func:`counts`; ``times`` is how often the gram
    occurs in all texts.
    """
    spark = known.sparkSession
    grams = (
        known.filter("kind > 0").groupBy("key").agg(F.sum(F.when(F.col("kind") == 1, F.col("n")).otherwise(0)).alias("n"), F.sum("n").alias("times"))
    )
    suffixes = F.array(*(F.expr(_newest("key", str(k))) for k in range(ORDER + 2)))
    nodes = known.filter("kind = 1").select(F.posexplode(suffixes).alias("size", "key"), "n").groupBy("size", "key").agg(F.sum("n").alias("n"))
    nodes = write_table(nodes, new_table_path(spark, "corpus-grams"))
    around = write_table(contexts(nodes), new_table_path(spark, "corpus-contexts"))

    longest = around.filter(F.col("size") == ORDER).select(F.col("key").alias("context"), "first")
    seen = (
        grams.filter("n > 0")
        .withColumn("context", F.shiftright("key", 8))
        .join(longest, "context")
        .select("key", "times", (F.log10("n") - F.col("first")).alias("weight"))
    )
    new = grams.filter("n = 0").select("key", "times")
    for k in range(ORDER, -1, -1):
        context = around.filter(F.col("size") == k).select(
            F.col("key").alias(f"context{k}"), *(F.col(c).alias(f"{c}{k}") for c in ("kinds", "first", "first_escape", "next", "next_escape"))
        )
        node = nodes.filter(F.col("size") == k + 1).select(F.col("key").alias(f"node{k}"), F.col("n").alias(f"n{k}"))
        if k < 2:  # at most 2 ** 16 rows, each met by many grams
            context, node = F.broadcast(context), F.broadcast(node)
        new = new.withColumn(f"context{k}", F.expr(_newest("shiftright(key, 8)", str(k)))).join(context, f"context{k}", "left")
        new = new.withColumn(f"node{k}", F.expr(_newest("key", str(k + 1)))).join(node, f"node{k}", "left")

    def escaped(k: int) -> Column:
        """Score from the context of ``k`` bytes on, after an escape from a longer one."""
        if k < 0:  # bytes never seen share what the empty context leaves
            return -F.log10(F.greatest(F.lit(1), 256 - F.col("kinds0")))
        return F.when(F.col(f"n{k}") > 0, F.log10(f"n{k}") - F.col(f"next{k + 1}")).otherwise(F.col(f"next_escape{k + 1}") + escaped(k - 1))

    weight = F.lit(-float(np.log10(256)))
    for k in range(ORDER + 1):
        here = F.when(F.col(f"n{k}") > 0, F.log10(f"n{k}") - F.col(f"first{k}")).otherwise(F.col(f"first_escape{k}") + escaped(k - 1))
        weight = F.when(F.col(f"kinds{k}") > 0, here).otherwise(weight)
    return write_table(seen.unionByName(new.select("key", "times", weight.alias("weight"))), new_table_path(spark, "corpus-gram-scores"))


def scored(docs: DataFrame) -> DataFrame:
    """Scores per row of ``docs`` (doc_id, text)."""
    spark = docs.sparkSession
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    known = write_table(counts(docs), new_table_path(spark, "corpus-counts"))
    total = known.filter("kind = 0").agg(F.sum("n").alias("n"), F.count("key").alias("v")).first()
    n_words, n_kinds = total["n"] or 0, total["v"]
    words = known.filter("kind = 0").select("key", F.col("n").alias("times"), F.log10(F.col("n") + 1).alias("weight"))
    grams = gram_scores(known)
    n_grams = grams.agg(F.sum("times")).first()[0] or 0
    # At or above the share are at most 1 / LEAST_SHARE words, and as many grams.
    often = lambda table, n: table.filter(F.col("times") >= LEAST_SHARE * n).select("key", "weight").toArrow()
    shared = spark.sparkContext.broadcast(
        [(t.column("key").to_numpy(), t.column("weight").to_numpy()) for t in (often(words, n_words), often(grams, n_grams))]
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (word_table, word_weight), (gram_table, gram_weight) = ((Table(keys), np.append(weight, 0.0)) for keys, weight in shared.value)
        for batch in slices(batches):
            grams, edges = _grams(batch.column("text"))
            found = gram_table.find(grams)
            running = np.concatenate([[0], np.cumsum(gram_weight[found])])
            rare_gram = found < 0
            gram_ends = np.concatenate([[0], np.cumsum(rare_gram)])[edges].astype(np.int32)
            words = Words(batch.column("text"))
            at = word_table.find(words.hashes.view(np.int64))
            row = np.repeat(np.arange(batch.num_rows), words.counts)
            rare = at < 0
            ends = np.searchsorted(row[rare], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("_row", "doc_id", "held_out")),
                    pa.array(words.counts + 1),
                    pa.array(np.bincount(row, ~rare, batch.num_rows).astype(np.int64)),
                    pa.array(np.bincount(row, word_weight[at], batch.num_rows)),
                    pa.array(running[edges[1:]] - running[edges[:-1]]),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(words.hashes[rare].view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(gram_ends), pa.array(grams[rare_gram])),
                ],
                ["_row", "doc_id", "held_out", "n_tokens", "n_frequent", "frequent", "score", "rare_words", "rare_grams"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"_row long, doc_id {id_type}, held_out boolean, n_tokens long, n_frequent long, frequent double, score double, rare_words array<long>, rare_grams array<long>"
    texts = write_table(
        docs.withColumn("_row", F.monotonically_increasing_id()).mapInArrow(scan, schema), new_table_path(spark, "corpus-scores")
    )
    listed = lambda kind, column: texts.select("_row", F.lit(kind).alias("kind"), F.explode(column).alias("key"))
    seldom = lambda kind, table, n: table.filter(F.col("times") < LEAST_SHARE * n).select(F.lit(kind).alias("kind"), "key", "weight")
    of = lambda kind: F.when(F.col("kind") == kind, F.col("weight"))
    rare = (
        listed(0, "rare_words")
        .union(listed(1, "rare_grams"))
        .join(seldom(0, words, n_words).union(seldom(1, grams, n_grams)), ["kind", "key"])
        .groupBy("_row")
        .agg(F.count(of(0)).alias("n_rare"), F.sum(of(0)).alias("rare_weight"), F.sum(of(1)).alias("rare_score"))
    )
    ends = int((words.filter(F.col("key") == int(np.array([END_WORD]).view(np.int64)[0])).first() or [0, 0])[1])
    zero = lambda c, v: F.coalesce(F.col(c), F.lit(v))
    return (
        texts.drop("rare_words", "rare_grams")
        .join(rare, "_row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("n_frequent") + zero("n_rare", 0) + int(ends > 0)).cast("long").alias("n_known"),
            F.lit(n_words).cast("long").alias("train_tokens"),
            (F.col("frequent") + zero("rare_weight", 0.0) + float(np.log10(ends + 1)) - F.col("n_tokens") * float(np.log10(n_words + n_kinds + 1))).alias("base_score"),
            (F.col("score") + zero("rare_score", 0.0)).alias("score"),
        )
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word and byte model scores of every document."""
    return scored(read_table(spark, sf_dir, "documents"))
