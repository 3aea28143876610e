"""Importance resampling: draw the documents that look most like a benchmark.

1. Words are hashed into buckets, and one count of the whole corpus and one of
   the benchmark give every bucket a gain: how much more common its words are in
   the benchmark. The gains are an array of fixed size.
2. A document's weight is the sum of its words' gains. Noise that depends on
   its id alone is added, so that taking the highest scores is a weighted draw
   without replacement, and the same on every run.
3. The scores are written. Count jobs over them narrow down the score at which
   the wanted number of rows is reached, then, among the rows with that very
   score, the id. Only the drawn rows are sorted, in ranges, for their ranks.

Null and empty texts have no words and weigh 0. Rows that repeat a document are
scored and drawn one by one. A null id counts as larger than any other and as
empty in the noise. Extra columns are ignored; an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeriscope.llm.textbytes import crc32s, slices, word_blocks
from aeriscope.llm.winnow import GAPS
from aeriscope.operators.numbering import numbered
from aeriscope.storage import new_table_path, read_table, write_table

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
#: Thresholds that one count job tries.
TRIES = 31


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many words of the ``text`` column fall into each bucket."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            for data, starts, ends, _ in word_blocks(batch.column("text"), GAPS):
                total += np.bincount(crc32s(data, starts, ends) % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(scan, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, rounded down, per bucket."""
    s, t, buckets = source.astype(float), target.astype(float), len(source)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def weighted(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """doc_id, n_features (words) and weight of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in slices(batches):
            words, weight = np.zeros((2, batch.num_rows), np.int64)
            for data, starts, ends, text in word_blocks(batch.column("text"), GAPS):
                words += np.bincount(text, minlength=batch.num_rows)
                worth = gain[crc32s(data, starts, ends) % len(gain)]
                weight += np.bincount(text, worth, batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words), pa.array(weight)], ["doc_id", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, n_features long, weight long")


def cutoff(rows: DataFrame, column: str, wanted: int) -> int:
    """The largest value that at least ``wanted`` rows reach.

    Every job counts all rows exactly, for several thresholds at once.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        tried = sorted({low + -(-(high - low) * k // TRIES) for k in range(1, TRIES + 1)})
        counts = rows.agg(*(F.count_if(F.col(column) >= F.lit(v)).alias(f"n{k}") for k, v in enumerate(tried))).first()
        reached = sum(n >= wanted for n in counts)
        low, high = ([low] + tried)[reached], (tried + [high + 1])[reached] - 1
    return low


def resampled(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED
) -> DataFrame:
    """doc_id, n_features, weight, score and rank (null: not drawn) of every row.

    Of the rows with ``least_words`` words or more, ``percent`` in a hundred are
    drawn, those with equal scores by id.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    scored = weighted(docs, gain).withColumn("score", F.col("weight") + noise)
    scored = write_table(scored, new_table_path(docs.sparkSession, "importance-scores"))
    # Smaller ids have larger keys; no id, the least.
    able = F.col("n_features") >= least_words
    keyed = scored.withColumn("key", F.coalesce(F.bitwise_not(F.col("doc_id").cast("long")), F.lit(-(1 << 63))))
    wanted = percent * keyed.filter(able).count() // 100
    rank = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scored.select("*", rank)
    score = cutoff(keyed.filter(able), "score", wanted)
    above = keyed.filter(able & (F.col("score") > score)).count()
    key = cutoff(keyed.filter(able & (F.col("score") == score)), "key", wanted - above)
    drawn = able & ((F.col("score") > score) | ((F.col("score") == score) & (F.col("key") >= key)))
    order = [F.desc("score"), F.desc("key"), F.asc("n_features"), F.asc("weight")]
    ranked = numbered(keyed.filter(drawn), order, "place")
    # Copies of the last row drawn may exceed the number wanted.
    place = F.when(F.col("place") < wanted, F.col("place") + 1).alias("rank")
    return ranked.select(*scored.columns, place).unionByName(keyed.filter(~drawn).select(*scored.columns, rank))


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark, ranked."""
    return resampled(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
