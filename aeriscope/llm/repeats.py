"""Removal of passages that repeat across documents, byte by byte.

A byte goes if a run of fifty bytes around it also occurs in a document with a
smaller id. Each kept passage thus stays where it first occurred.

Of the documents with one text only the first is searched, as the others go as
a whole. A bitmap of fixed size tells most of them during a scan; the few that it
misses are searched like any other document.

1. Every window of fifty bytes has an anchor: the group of sixteen bytes in it
   with the least hash. Equal windows have equal anchors, so only windows whose
   anchor occurs in two documents can repeat. A bitmap of fixed size, made from
   the anchors of the whole corpus, answers that during the second scan.
2. The stretches of bytes around such anchors meet by anchor. One stretch that many
   documents have stays with the first of them; the others' bytes go at once,
   most of them before the shuffle. So an anchor found everywhere costs one task
   no more memory than its different stretches take.
3. The suffixes of different stretches form a suffix array. A scan of their common
   prefixes with a stack gives the intervals of the common-prefix tree, each of
   which holds all occurrences of a repeat. Where the same byte precedes them all,
   the repeat is part of a longer one and is left out. The rest are maximal.
4. The occurrences outside the first document are joined back to the texts that have
   some.

A stretch has at most 84 bytes, so a longer repeat comes as a row of repeats that
overlap by 49 bytes. :func:`repeat_groups` returns the repeats themselves.

Null texts count as empty. Rows that repeat a document, with the same id, don't
remove each other's bytes. A null id counts as larger than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeriscope.llm.bitmaps import collected, holds, parted
from aeriscope.llm.setjoin import index_lists
from aeriscope.llm.textbytes import between, buffers, hashed, slices, sums
from aeriscope.storage import new_table_path, read_table, write_table

LENGTH = 50
ANCHOR = 16
#: Bytes whose anchors are sought together.
PIECE = 1 << 20
#: Bits of the bitmaps of first texts and of repeated anchors.
BITS = 1 << 27
#: Bits of the latter that one group of anchors fills.
PART = 1 << 17
#: Bits of the bitmap of texts with repeats.
TEXT_BITS = 1 << 26
LAST_ID = (1 << 63) - 1


def anchored(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, first start, last start, anchor hash.

    Starts count from the beginning of all texts' bytes, which come last with
    the texts' ends. Pieces that overlap by a window are worked on one by one, so
    memory doesn't follow a text's length; a run may be cut between two pieces.
    """
    data, ends = buffers(column)
    found = [_anchored_piece(data[at : at + PIECE + LENGTH - 1], ends, at) for at in range(0, max(len(data), 1), PIECE)]
    return *(np.concatenate(x) for x in zip(*found)), data, ends


def _anchored_piece(data: np.ndarray, ends: np.ndarray, offset: int) -> tuple[np.ndarray, ...]:
    running = sums(data)
    at = np.arange(max(len(data) - ANCHOR + 1, 0))
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none
    # The hash above, the place below: the least says both.
    least = (between(running, at, at + ANCHOR) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    span, reach = LENGTH - ANCHOR + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.searchsorted(ends, np.arange(offset, offset + len(place)), side="right") - 1
    start = np.flatnonzero(np.arange(offset + LENGTH, offset + LENGTH + len(place)) <= ends[text + 1])
    if not len(start):
        return none, none, none, none
    place, text = place[start], text[start]
    new = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (text[1:] != text[:-1])))
    last = np.append(new[1:], len(place)) - 1
    anchor = between(running, place[new], place[new] + ANCHOR).view(np.int64)
    return text[new], start[new] + offset, start[last] + offset, anchor


def first_texts(docs: DataFrame) -> np.ndarray:
    """Bitmap over the keys of the rows that have the least id of their text."""
    least = docs.groupBy("text_hash").agg(F.min("doc_id").alias("doc_id"))
    return collected(least.select(F.xxhash64("doc_id", "text_hash").alias("key")), "key", BITS)


def searched(batches: Iterator[pa.RecordBatch], first: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows that aren't copies of a document with a smaller id."""
    for batch in batches:
        yield batch.filter(pa.array(holds(first, batch.column("text_key").to_numpy())))


def repeated_anchors(docs: DataFrame, first: Broadcast) -> np.ndarray:
    """Bitmap over the low bits of the anchors that two documents have.

    An anchor's part of the bitmap and 32 more of its bits tell it from others well
    enough. So anchors are shuffled four bytes each, those of a part side by side.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in searched(batches, first.value):
            found, before = [], 0
            for batch in slices(iter([whole])):
                text, _, _, anchor, _, _ = anchored(batch.column("text"))
                found.append((anchor, text + before))
                before += batch.num_rows
            if found:
                anchor, text = (np.concatenate(x) for x in zip(*found))
                # The part above, then bits that the bitmap doesn't use, then the place in the part.
                name = (anchor & (BITS - 1)) // PART << 32 | (anchor // BITS * PART | anchor & (PART - 1)) & 0xFFFFFFFF
                order = np.argsort(name, kind="stable")
                name, text = name[order], text[order]
                start = np.flatnonzero(np.append(True, name[1:] != name[:-1])[: len(name)])
                last = np.append(start[1:], len(name)) - 1 if len(start) else start
                # An anchor that several of these texts have comes twice.
                name = np.repeat(name[start], 1 + (text[start] != text[last]))
                parts, at = np.unique(name >> 32, return_index=True)
                ends = np.append(at, len(name)).astype(np.int32) * 4
                names = pa.py_buffer(name.astype(np.uint32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts), pa.Array.from_buffers(pa.binary(), len(parts), [None, pa.py_buffer(ends), names])], ["part", "anchors"]
                )

    def marked(table: pa.Table) -> pa.Table:
        names = np.sort(np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table.column("anchors")]))
        bits = np.zeros(PART, bool)
        bits[names[1:][names[1:] == names[:-1]] % PART] = True
        return pa.table({"part": table.column("part")[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    found = docs.select("text_key", "text").mapInArrow(scan, "part long, anchors binary")
    parts = found.groupBy("part").applyInArrow(marked, "part long, bits binary").toArrow()
    out = np.zeros((BITS // PART, PART // 64), np.int64)
    for part, bits in zip(parts.column("part").to_pylist(), parts.column("bits").to_pylist()):
        out[part] = np.frombuffer(bits, np.int64)
    return out.ravel()


def runs(hit: np.ndarray, start: np.ndarray, end: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans that meet or overlap as one: text, start and end. They come in order."""
    text, start, end = text[hit], start[hit], end[hit]
    apart = (text[1:] != text[:-1]) | (start[1:] > end[:-1])
    first, last = np.append(True, apart)[: len(text)], np.append(apart, True)[: len(text)]
    return text[first], start[first], end[last]


def later_copies(stretch: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether a document with a smaller id has the same stretch."""
    _, code = np.unique(stretch, return_inverse=True)
    least = np.full(code.max(initial=-1) + 1, LAST_ID)
    np.minimum.at(least, code, ids)
    return ids > least[code]


def stretches(docs: DataFrame, firsts: Broadcast, every: bool = False) -> DataFrame:
    """Bytes around the anchors that may repeat: anchor, doc_id, text_key, start, end, around.

    Where texts worked on together share a stretch, only the first document's has
    its bytes; the others are told by start and end, side by side ones as one, and
    have ``around`` null. With ``every``, all have their bytes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs, firsts))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in slices(searched(batches, firsts.value)):
            text, first, last, anchor, data, ends = anchored(batch.column("text"))
            hit = holds(bits, anchor)
            text, first, last, anchor = text[hit], first[hit], last[hit] + LENGTH, anchor[hit]
            copy = np.zeros(len(text), bool)
            if not every:
                copy = later_copies(hashed(data, first, last), batch.column("doc_id").to_numpy()[text])
            gone, start, end = runs(copy, first, last, text)
            text, first, last, anchor = (x[~copy] for x in (text, first, last, anchor))
            size = last - first
            edge = np.append(0, np.cumsum(size))
            parts = data[np.repeat(first - edge[:-1], size) + np.arange(edge[-1])]
            around = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(edge.astype(np.int32)), pa.py_buffer(parts)])
            row = np.append(text, gone)
            key = batch.column("text_key").take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.append(anchor, key.to_numpy()[len(text) :])),
                    batch.column("doc_id").take(pa.array(row)),
                    key,
                    pa.array(np.append(first, start) - ends[row]),
                    pa.array(np.append(last, end) - ends[row]),
                    pa.concat_arrays([around, pa.nulls(len(gone), pa.binary())]),
                ],
                ["anchor", "doc_id", "text_key", "start", "end", "around"],
            )

    return docs.select("doc_id", "text_key", "text").mapInArrow(
        scan, "anchor long, doc_id long, text_key long, start long, end long, around binary"
    )


def prefix_intervals(common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Intervals of the common-prefix tree: length, first and last suffix.

    ``common`` has the length that each suffix of a suffix array shares with the
    next one. Intervals of less than :data:`LENGTH` bytes are left out.
    """
    found, stack = [], []
    for at, length in enumerate([*common.tolist(), 0]):
        first = at
        while stack and stack[-1][0] > length:
            top, first = stack.pop()
            found.append((top, first, at))
        if length >= LENGTH and (not stack or stack[-1][0] < length):
            stack.append((length, first))
    return tuple(np.array(found, np.int64).reshape(-1, 3).T)


def maximal_repeats(anchor: np.ndarray, data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Maximal repeats among stretches: repeat, its length, stretch and place in it.

    Equal windows have their anchor at the same place, so the suffixes that start
    equally far before it are sorted by themselves, one of each stretch.
    """
    # The first window has its anchor at the first place with the anchor's hash.
    running, places = sums(data), np.arange(LENGTH - ANCHOR + 1)
    lead = np.empty(len(anchor), np.int64)
    for a in range(0, len(anchor), 1 << 14):
        at = ends[a : min(a + (1 << 14), len(anchor)), None] + places
        lead[a : a + len(at)] = (between(running, at, at + ANCHOR).view(np.int64) == anchor[a : a + len(at), None]).argmax(axis=1)
    del running
    widest = 2 * LENGTH - ANCHOR
    padded = np.append(data, np.zeros(widest, np.uint8))
    for before in places:
        row = np.flatnonzero((lead >= before) & (np.diff(ends) - lead + before >= LENGTH))
        if len(row) < 2:
            continue
        start = ends[row] + lead[row] - before
        room = ends[row + 1] - start
        suffix = np.lib.stride_tricks.sliding_window_view(padded, widest)[start]
        suffix[np.arange(widest) >= room[:, None]] = 0
        order = np.lexsort((room, suffix.view(f"S{widest}").ravel(), anchor[row]))
        row, start, room, suffix = row[order], start[order], room[order], suffix[order]
        differs = suffix[1:] != suffix[:-1]
        common = np.where(differs.any(axis=1), differs.argmax(axis=1), widest)
        common = np.minimum(common, np.minimum(room[1:], room[:-1])) * (anchor[row[1:]] == anchor[row[:-1]])
        # Nothing is known of the byte before a stretch, so it counts as different.
        inside = start > ends[row]
        left = data[start - inside]
        same = inside[1:] & inside[:-1] & (left[1:] == left[:-1])
        changes = np.append(0, np.cumsum(~same))
        # Suffixes whose whole tree follows one byte are dropped before the scan.
        tree = np.append(0, np.cumsum(common < LENGTH))
        diverse = np.bincount(tree[1:][~same & (common >= LENGTH)], minlength=tree[-1] + 1) > 0
        kept = np.flatnonzero(diverse[tree])
        if not len(kept):
            continue
        near = np.where(tree[kept[1:]] == tree[kept[:-1]], common[kept[:-1]], 0)
        length, first, last = prefix_intervals(near)
        maximal = changes[kept[last]] > changes[kept[first]]
        length, first, last = length[maximal], first[maximal], last[maximal]
        size = last - first + 1
        repeat = np.repeat(np.arange(len(size)), size)
        member = kept[np.arange(len(repeat)) - np.repeat(np.cumsum(size) - size, size) + first[repeat]]
        yield repeat, length[repeat], row[member], (start - ends[row])[member]


def later_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans that also occur in a document with a smaller id.

    Rows come by anchor, then doc_id. Of an anchor that fills several batches only
    the different stretches are kept in memory.
    """
    names = ["doc_id", "text_key", "start", "end"]
    held: pa.Table | None = None
    different = 0

    def repeats(table: pa.Table) -> Iterator[pa.RecordBatch]:
        anchor = table.column("anchor").to_numpy()
        alone = np.append(True, anchor[1:] != anchor[:-1]) & np.append(anchor[1:] != anchor[:-1], True)
        table = table.filter(pa.array(~alone[: len(anchor)]))
        if table.num_rows:
            data, ends = buffers(table.column("around").combine_chunks())
            ids, begin = table.column("doc_id").to_numpy(), table.column("start").to_numpy()
            for repeat, length, row, place in maximal_repeats(table.column("anchor").to_numpy(), data, ends):
                least = np.full(repeat.max(initial=-1) + 1, LAST_ID)
                np.minimum.at(least, repeat, ids[row])
                later = ids[row] > least[repeat]
                row, start = row[later], begin[row[later]] + place[later]
                own = table.select(["doc_id", "text_key"]).take(pa.array(row))
                yield from own.append_column("start", pa.array(start)).append_column("end", pa.array(start + length[later])).combine_chunks().to_batches()

    for batch in batches:
        told = batch.column("around").is_null()
        yield batch.filter(told).select(names)
        table = pa.Table.from_batches([batch.filter(pc.invert(told))])
        if not table.num_rows:
            continue
        if held is not None:
            table = pa.concat_tables([held, table])
            if table.num_rows < 2 * different:
                held = table
                continue
        data, ends = buffers(table.column("around").combine_chunks())
        copy = pa.array(later_copies(hashed(data, ends[:-1], ends[1:]), table.column("doc_id").to_numpy()))
        yield from table.filter(copy).select(names).combine_chunks().to_batches()
        table = table.filter(pc.invert(copy)).combine_chunks()
        cut = int(np.searchsorted(table.column("anchor").to_numpy(), table.column("anchor")[-1].as_py()))
        yield from repeats(table.slice(0, cut))
        held = table.slice(cut)
        different = held.num_rows
    if held is not None:
        yield from repeats(held)


def keyed(docs: DataFrame) -> DataFrame:
    """doc_id, text and hashes of the text and of both."""
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    return rows.withColumn("text_key", F.xxhash64("doc_id", "text_hash"))


def repeat_groups(docs: DataFrame) -> DataFrame:
    """Maximal repeats of at least fifty bytes with all their occurrences.

    Returns passage (bytes), doc_id and start (in bytes), a row per occurrence, for
    passages that at least two documents have. Copies of a document count like any
    other. Empty and null texts, and those of under fifty bytes, have none.
    """
    spark = docs.sparkSession
    rows = keyed(docs)
    everything = spark.sparkContext.broadcast(np.full(1, -1, np.int64))
    found = write_table(stretches(rows, everything, every=True), new_table_path(spark, "stretches"))
    # Two documents are enough to tell that a stretch repeats as a whole.
    ends = F.array_distinct(F.array(F.min("doc_id"), F.max("doc_id")))
    kinds = found.groupBy("anchor", "around").agg(ends.alias("ids")).select("anchor", "around", F.explode("ids").alias("doc_id"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in index_lists(batches, "anchor"):
            data, ends = buffers(part["around"])
            ids = part["doc_id"].to_numpy()
            for repeat, length, row, place in maximal_repeats(part["anchor"].to_numpy(), data, ends):
                first = np.flatnonzero(np.diff(repeat, prepend=-1))
                several = np.minimum.reduceat(ids[row], first) < np.maximum.reduceat(ids[row], first) if len(first) else first
                hit = several[repeat] if len(first) else first
                yield pa.RecordBatch.from_arrays(
                    [part["around"].take(pa.array(row[hit])), pa.array(place[hit]), pa.array(length[hit])], ["around", "place", "length"]
                )

    parts = kinds.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(scan, "around binary, place long, length long").distinct()
    return (
        found.join(parts, "around")
        .select(
            F.expr("substring(around, cast(place + 1 as int), cast(length as int))").alias("passage"),
            F.nullif("doc_id", F.lit(LAST_ID)).alias("doc_id"),
            (F.col("start") + F.col("place")).alias("start"),
        )
        .distinct()
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, ``removed`` (spans, as bytes) and ``kept`` bytes of each row."""
    rows = keyed(docs)
    firsts = docs.sparkSession.sparkContext.broadcast(first_texts(rows))
    meeting = stretches(rows, firsts).repartition("anchor").sortWithinPartitions("anchor", "doc_id")
    spans = (
        meeting.mapInArrow(later_occurrences, "doc_id long, text_key long, start long, end long")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    spans = write_table(spans, new_table_path(docs.sparkSession, "repeated-spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, ends = buffers(batch.column("text"))
            lists = batch.column("spans")
            counts = np.diff(lists.offsets.to_numpy()) * lists.is_valid().to_numpy(zero_copy_only=False)
            base = np.repeat(ends[:-1], counts)
            spans = lists.flatten()
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, base + spans.field("start").to_numpy(), 1)
            np.add.at(change, base + spans.field("end").to_numpy(), -1)
            copy = ~holds(firsts.value, batch.column("text_key").to_numpy()) & (np.diff(ends) >= LENGTH)
            gone = (np.cumsum(change[:-1]) > 0) | np.repeat(copy, np.diff(ends))
            cuts = []
            for a, b in zip(ends, ends[1:]):
                part = gone[a:b]
                edge = np.flatnonzero(np.diff(np.concatenate([[False], part, [False]]).astype(np.int8)))
                cuts.append((b - a, edge.astype(np.int64).tobytes(), data[a:b][~part].tobytes()))
            made = [pa.array(list(c), k) for c, k in zip(zip(*cuts), (pa.int64(), pa.binary(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *made], ["doc_id", "n_bytes", "removed", "kept"])

    # Texts without repeats, and copies, which go as a whole, aren't shuffled.
    near, alone = parted(rows.select("doc_id", "text_key", "text"), "text_key", spans.select("text_key"), TEXT_BITS)
    joined = near.join(spans, ["doc_id", "text_key"], "left").unionByName(alone, allowMissingColumns=True)
    out = joined.select("doc_id", "text_key", "text", "spans").mapInArrow(cut, "doc_id long, n_bytes long, removed binary, kept binary")
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit(LAST_ID)))


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of the rest."""
    found = without_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        (F.length("removed") / 16).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
