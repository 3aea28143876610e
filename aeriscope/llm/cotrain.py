"""Document quality and toxicity by co-training two views.

One classifier sees the text (its words, their endings, and words said twice
in a row), the other the page's metadata (language, source, size and layout).
Each is first fitted on labelled documents. Then, over a few rounds, each judges
all other documents, and those that it is sure about teach the other: Spark sums
how often each feature occurs in either class. These sums tell how far a feature
speaks for a class, and the labelled documents how much that counts. Both views
are then calibrated on labelled documents kept aside, and a small model of the
two calibrated views scores every document.

Only the labelled documents are a bounded sample, the ``FIT_ROWS`` with the least
hash of their id. Every other document takes part in every round, and every
document is scored. Null texts count as empty, null metadata is a value of its
own, and rows are scored one by one. Without labels every score is even; without
documents there are no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeriscope.llm.textbytes import Words, buffers, mixed, slices
from aeriscope.storage import read_table

#: Labelled rows that the classifiers are fitted on.
FIT_ROWS = 8000
ROUNDS = 2
#: Logit from which on a view is sure: odds of about 20 to 1.
SURE = 3.0
SIZE = 1 << 18
VIEWS = ("text", "page")
TARGETS = ("quality", "toxic")


def _hashed(values: np.ndarray, salt: int) -> np.ndarray:
    return (mixed(values.astype(np.uint64) + np.uint64(salt * 0x51ED270B1)) >> np.uint64(46)).astype(np.int64)


def features(batch: pa.RecordBatch) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """For each view, row numbers and feature numbers, each pair once."""
    words = Words(batch.column("text"))
    n, counts = batch.num_rows, words.counts
    row = np.repeat(np.arange(n), counts)
    tail = np.zeros(len(row), np.uint64)
    for k in (1, 2, 3):
        at = words.ends - k
        tail = tail * np.uint64(256) + np.where(at >= words.starts, words.data[np.maximum(at, 0)], 0).astype(np.uint64)
    again = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1]))
    rows = [row, row, row[again]]
    numbers = [_hashed(words.hashes, 1), _hashed(tail, 2), np.full(len(again), 7)]
    text = np.unique(np.concatenate(rows) * SIZE + np.concatenate(numbers))

    data, ends = buffers(batch.column("text"))
    size = np.diff(ends)
    marks = np.concatenate([[0], np.cumsum(~np.isin(data, _PLAIN))])
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    level = lambda x: np.floor(2 * np.log2(1 + x)).astype(np.int64)
    per_word = lambda total: level(100 * np.diff(total[ends]) / np.maximum(counts, 1))
    layout = [level(size), level(size / (1 + np.diff(lines[ends]))), per_word(marks), level(size / np.maximum(counts, 1))]
    page = [np.arange(n) * SIZE + _hashed(values, 10 + k) for k, values in enumerate(layout)]
    for k, name in enumerate(("lang", "source")):
        named = Words(pc.fill_null(batch.column(name).cast(pa.string()), "?"), np.zeros(256, bool))
        page.append(np.repeat(np.arange(n), named.counts) * SIZE + _hashed(named.hashes, 20 + k))
    page = np.unique(np.concatenate(page))
    return {"text": (text // SIZE, text % SIZE), "page": (page // SIZE, page % SIZE)}


_PLAIN = np.array([9, 10, 13, 32, 33, 39, 44, 45, 46, 63, *range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])


class Sample:
    """Sparse yes-or-no features of some documents."""

    def __init__(self, lists: list[np.ndarray]):
        self.n = len(lists)
        self.row = np.repeat(np.arange(self.n), [len(x) for x in lists])
        self.number = np.concatenate(lists) if lists else np.zeros(0, np.int64)

    def logits(self, weights: np.ndarray) -> np.ndarray:
        return weights[SIZE] + np.bincount(self.row, weights[self.number], self.n)


def _chance(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def fit(sample: Sample, label: np.ndarray, taught: np.ndarray, steps: int = 150) -> np.ndarray:
    """Logistic regression over the features that tell the classes apart.

    ``label`` is 1, 0 or NaN (not used). ``taught`` has, for both classes, the
    number of documents that the other view is sure about with each feature and,
    last, overall. A feature is used if its shares in the classes differ by four
    standard errors, over labelled and taught documents. One more input sums
    what the shares say about a document's features, as naive Bayes does. The
    last weight is the constant.
    """
    weights = np.zeros(SIZE + 1)
    used = ~np.isnan(label)
    y = np.where(used, label, 0)
    positive, total = y.sum(), used.sum()
    if not 0 < positive < total:
        return weights
    counted = lambda mask: np.append(np.bincount(sample.number, mask[sample.row], SIZE), mask.sum())
    against, for_ = taught[0] + counted(used - y), taught[1] + counted(y)
    seen, documents = (for_ + against)[:-1], for_[-1] + against[-1]
    share = seen / documents
    error = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / for_[-1] + 1 / against[-1]))
    apart = np.abs(for_[:-1] / for_[-1] - against[:-1] / against[-1]) / error
    telling = (apart > 4) & (seen >= 5)
    chosen = np.flatnonzero(telling)
    evidence = np.log((for_[chosen] + 1) / (for_[-1] + 2)) - np.log((against[chosen] + 1) / (against[-1] + 2))
    at = telling[sample.number]
    row, number = sample.row[at], np.searchsorted(chosen, sample.number[at])
    bayes = np.bincount(row, evidence[number], sample.n)
    scale = max(bayes[used].std(), 1e-9)
    bayes, evidence = bayes / scale, evidence / scale
    # Weights of the features, of the naive Bayes input, and the constant.
    few = np.append(np.zeros(len(chosen) + 1), np.log(positive / (total - positive)))
    moved = np.full(len(few), 1e-8)
    for _ in range(steps):
        logits = few[-1] + few[-2] * bayes + np.bincount(row, few[number], sample.n)
        gap = np.where(used, y - _chance(logits), 0)
        slope = np.concatenate([np.bincount(number, gap[row], len(chosen)), [gap @ bayes, gap.sum()]]) / total
        slope[:-1] -= 1e-4 * few[:-1]
        moved += slope * slope
        few += 0.3 * slope / np.sqrt(moved)
    weights[chosen], weights[SIZE] = few[:-2] + few[-2] * evidence, few[-1]
    return weights


def _calibrated(logits: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Weights (one per column of ``logits``, then a constant) that fit labels."""
    x = np.column_stack([logits, np.ones(len(label))])
    weights = np.append(np.full(x.shape[1] - 1, 1 / (x.shape[1] - 1)), 0.0)
    for _ in range(25):
        p = _chance(x @ weights)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
        weights = weights + np.linalg.solve(curve, x.T @ (label - p) - 0.1 * (weights - np.append(weights[:-1] * 0 + 0.5, 0)))
    return weights


def combination(samples: dict[str, Sample], weights: dict[str, np.ndarray], label: np.ndarray) -> np.ndarray:
    """Weights of both views' logits, and a constant, that fit the labels kept aside."""
    judged = ~np.isnan(label)
    if len(np.unique(label[judged])) < 2:
        return np.array([1.0, 1.0, 0.0])
    logits = np.column_stack([np.clip(samples[v].logits(weights[v]), -30, 30) for v in VIEWS])[judged]
    # Each view is put on a common scale first, then both are weighed together.
    alone = [_calibrated(logits[:, k : k + 1], label[judged]) for k in range(2)]
    both = _calibrated(np.column_stack([logits[:, k] * a + b for k, (a, b) in enumerate(alone)]), label[judged])
    return np.array([both[0] * alone[0][0], both[1] * alone[1][0], both[0] * alone[0][1] + both[1] * alone[1][1] + both[2]])


def labelled_sample(docs: DataFrame, chosen: DataFrame) -> tuple[dict[str, Sample], dict[str, np.ndarray]]:
    """Features and labels of the chosen documents."""
    rows = docs.select("doc_id", "lang", "source", "text").join(F.broadcast(chosen), "doc_id")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lists = []
            for row, number in features(batch).values():
                ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
                # As bytes, which pass through Spark much faster than arrays.
                parts = [None, pa.py_buffer(4 * ends), pa.py_buffer(number.astype(np.int32))]
                lists.append(pa.Array.from_buffers(pa.binary(), batch.num_rows, parts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(batch.column(t) for t in TARGETS), *lists], ["doc_id", *TARGETS, *VIEWS]
            )

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = ", ".join([f"{c} {kinds[c]}" for c in ("doc_id", *TARGETS)] + [f"{v} binary" for v in VIEWS])
    table = rows.mapInArrow(scan, schema).toArrow().sort_by("doc_id")
    samples = {v: Sample([np.frombuffer(x.as_py(), np.int32).astype(np.int64) for x in table.column(v)]) for v in VIEWS}
    return samples, {t: table.column(t).cast(pa.float64()).to_numpy() for t in TARGETS}


def lessons(pool: DataFrame, weights: dict[str, dict[str, np.ndarray]], priors: dict[str, float]) -> dict[str, dict[str, np.ndarray]]:
    """What each view learns from the other, for every target: see :func:`fit`.

    A view is sure about a document if the odds and what it adds to the classes'
    overall odds are both beyond :data:`SURE`. Each task adds up its documents;
    what reaches the driver has a fixed size.
    """
    shared = pool.sparkSession.sparkContext.broadcast({t: {v: w.astype(np.float32) for v, w in views.items()} for t, views in weights.items()})
    names = [f"{t}_{value}" for t in TARGETS for value in (0, 1)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(names), len(VIEWS), SIZE + 1), np.int64)
        for batch in slices(batches):
            found = features(batch)
            for k, t in enumerate(TARGETS):
                for taker, giver in enumerate(VIEWS[::-1]):
                    row, number = found[giver]
                    w = shared.value[t][giver]
                    logits = w[SIZE] + np.bincount(row, w[number], batch.num_rows)
                    row, number = found[VIEWS[taker]]
                    for value, sign in enumerate((-1, 1)):
                        sure = (sign * logits > SURE) & (sign * (logits - priors[t]) > SURE)
                        counts[2 * k + value, taker, :SIZE] += np.bincount(number[sure[row]], minlength=SIZE)
                        counts[2 * k + value, taker, SIZE] += sure.sum()
        flat = counts.reshape(len(names), -1)
        slot = np.flatnonzero(flat.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(slot), *(pa.array(c[slot]) for c in flat)], ["slot", *names])

    rows = pool.select("lang", "source", "text").mapInArrow(scan, ", ".join(f"{c} long" for c in ("slot", *names)))
    table = rows.groupBy("slot").agg(*(F.sum(c).alias(c) for c in names)).toArrow()
    counts = np.zeros((len(names), len(VIEWS) * (SIZE + 1)))
    for k, c in enumerate(names):
        counts[k, table.column("slot").to_numpy()] = table.column(c).to_numpy()
    counts = counts.reshape(len(TARGETS), 2, len(VIEWS), SIZE + 1)
    return {t: {v: counts[k, :, j] for j, v in enumerate(VIEWS)} for k, t in enumerate(TARGETS)}


def train(docs: DataFrame, labels: DataFrame) -> dict[str, tuple[dict[str, np.ndarray], np.ndarray]]:
    """Weights of both views and of their combination, for every target."""
    labels = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(*(F.max(t).alias(t) for t in TARGETS))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS)
    samples, label = labelled_sample(docs, chosen)
    aside = np.arange(samples["text"].n) % 4 == 0
    known = {t: np.where(aside, np.nan, y) for t, y in label.items()}
    pool = docs.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_anti")
    taught = {t: {v: np.zeros((2, SIZE + 1)) for v in VIEWS} for t in TARGETS}
    fitted = lambda: {t: {v: fit(samples[v], known[t], taught[t][v]) for v in VIEWS} for t in TARGETS}
    weights = fitted()
    odds = {t: ((y == 1).sum() + 1) / ((y == 0).sum() + 1) for t, y in known.items()}
    for _ in range(ROUNDS):
        if not any(w.any() for views in weights.values() for w in views.values()):
            break  # nothing is labelled
        taught = lessons(pool, weights, {t: float(np.log(x)) for t, x in odds.items()})
        weights = fitted()
    return {t: (weights[t], combination(samples, weights[t], np.where(aside, label[t], np.nan))) for t in TARGETS}


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id with ``quality`` and ``toxic``, both probabilities, for every row."""
    model = train(docs, labels)
    shared = docs.sparkSession.sparkContext.broadcast(
        {t: ({v: w.astype(np.float32) for v, w in views.items()}, mix) for t, (views, mix) in model.items()}
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = features(batch)
            out = []
            for views, mix in shared.value.values():
                logits = [
                    np.clip(views[v][SIZE] + np.bincount(found[v][0], views[v][found[v][1]], batch.num_rows), -30, 30) for v in VIEWS
                ]
                out.append(pa.array(_chance(mix[0] * logits[0] + mix[1] * logits[1] + mix[2])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *out], ["doc_id", *TARGETS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "lang", "source", "text").mapInArrow(scan, f"doc_id {kind}, quality double, toxic double")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality and toxicity of every document, and whether it is worth keeping."""
    found = scored(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return found.withColumn("kept", (F.col("quality") >= 0.5) & (F.col("toxic") < 0.5))
