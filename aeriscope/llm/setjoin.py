"""Exact similarity join of documents by the word groups that they share.

A document's set holds its distinct groups of four words. Two documents link
when their sets' Jaccard similarity reaches a threshold, 0.85 by default.

1. Documents with equal sets are one node, known by a hash of the set.
2. Similar sets must share a value among the first few in any common order, so
   only those values are indexed. Values found in many documents come last in
   the order. An index list is cut into blocks of one size, sorted by position. A
   set skips the blocks beyond its size range, the rest of a block from the first
   position that leaves too little to share, and entries whose sketches differ
   too much. Once two sets are known to belong to
   one family, later entries that would only say so again are skipped too.
3. Short sketches can't tell long sets apart, so families are then looked through
   with sketches that grow with the set, and fall apart into those whose sets may
   really be similar.
4. A family's sets are mostly alike, so each is kept as its difference from one of
   them. Two sets' distance follows from both differences, and most answers
   already from their sizes; only what the differences share is ever counted. All
   sets of a family are compared so, in blocks of bounded size.

Null and empty texts have no set and link with nothing. Rows that repeat a
document are copies of it. All links count, whatever the size of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from aeriscope.functions.names import quote
from aeriscope.llm.bitmaps import parted
from aeriscope.llm.components import components
from aeriscope.llm.textbytes import Words, combined, mixed, slices
from aeriscope.storage import new_table_path, read_table, write_table

GROUP = 4
PERCENT = 85
#: Values in more than this share of the documents come last in the order.
COMMON_SHARE = 1 / 2000
SKETCH = 64
#: Bytes of text whose sets are made together. Hashing takes many times as much memory.
TEXT_BYTES = 1 << 18
#: Entries of an index list in which all pairs are looked at before sketches are fetched.
SHORT = 4
#: Sets compared in one task with as many others, and the values that they may hold.
BLOCK = 2048
BLOCK_VALUES = 1 << 20


def sets(column: pa.Array, group: int = GROUP) -> list[np.ndarray]:
    """For each text, the sorted hashes of its distinct word groups."""
    words = Words(column)
    runs, out = combined(words.hashes, group), []
    for a, b in zip(words.first, words.first[1:]):
        if b - a >= group:
            out.append(np.unique(runs[a : b - group + 1]))
        else:
            out.append(combined(words.hashes[a:b], max(b - a, 1))[:1])
    return out


def frequent(found: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Values in at least ``least`` of the sets, and in how many. Empties ``found``."""
    values = np.concatenate(found)
    found.clear()
    values.sort()
    # In sorted order, such a value meets itself that many places on.
    later = values[least - 1 :]
    often = np.unique(later[later == values[: len(later)]])
    return often, np.searchsorted(values, often, side="right") - np.searchsorted(values, often)


def similar(shared: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with ``sizes`` in total and ``shared`` values in common link."""
    return 100 * shared >= percent * (sizes - shared)


def common_values(docs: DataFrame, group: int) -> np.ndarray:
    """Values found in many documents.

    A value in a given share of all documents is in that share of some batch, so
    batches only report those. At most the mean set size divided by
    ``COMMON_SHARE`` values qualify. They only decide the order of values.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s for part in slices(iter([batch]), size=TEXT_BYTES) for s in sets(part.column("text"), group)]
            if found:
                values, n = frequent(found, max(4, math.ceil(COMMON_SHARE * len(found))))
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], ["value", "n"])

    counts = docs.select("text").mapInArrow(scan, "value long, n long").groupBy("value").agg(F.sum("n").alias("n"))
    often = counts.filter(F.col("n") >= COMMON_SHARE * docs.count()).filter("n >= 20").select("value").toArrow()
    return np.sort(often.column("value").to_numpy().view(np.uint64))


def parities(values: np.ndarray) -> bytes:
    """A bit for each of some slots: whether an odd number of the values fall into it.

    Every value that only one of two sets has flips one bit at most, so no more
    bits differ than values. There are more slots than values, so that unrelated
    sets differ in about twice as many bits as similar ones can, also if one set
    is larger than the other.
    """
    slots = 1 << max(9, len(values).bit_length())
    odd = np.bincount((values & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def folded(parity: np.ndarray, size: int) -> np.ndarray:
    """The bits that a set would have with fewer slots, ``size`` bytes of them."""
    return np.bitwise_xor.reduce(parity.reshape(-1, size), axis=0)


def set_table(docs: DataFrame, group: int, percent: int) -> DataFrame:
    """doc_id, text_key, size and set of each row; prefix and sketch once a batch.

    ``prefix`` holds the indexed values, in order, as bytes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common_values(docs, group))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared.value
        for whole in batches:
            seen = set()
            for batch in slices(iter([whole]), size=TEXT_BYTES):
                rows = []
                for values in sets(batch.column("text"), group):
                    n = len(values)
                    name = int(np.bitwise_xor.reduce(mixed(values + np.uint64(n))).view(np.int64)) if n else 0
                    prefix = sketch = parity = None
                    if n and name not in seen:
                        seen.add(name)
                        late = np.isin(values, common, assume_unique=True) if len(common) else np.zeros(n, bool)
                        first = n - -(-percent * n // 100) + 1
                        prefix = np.concatenate([values[~late], values[late]])[:first].tobytes()
                        counts = np.bincount((values >> np.uint64(58)).astype(np.int64), minlength=SKETCH)
                        sketch = np.minimum(counts, 255).astype(np.uint8).tobytes()
                        parity = parities(values)
                    rows.append((n, name, prefix, sketch, parity))
                kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
                made = [pa.array(list(c), k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text_key"), *made], ["doc_id", "text_key", "size", "set", "prefix", "sketch", "parity"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        scan, f"doc_id {kind}, text_key long, size long, set long, prefix binary, sketch binary, parity binary"
    )


def postings(nodes: DataFrame) -> DataFrame:
    """One row per indexed value of each set: value, set, size and position."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                lists = [np.frombuffer(x.as_py(), np.int64) for x in batch.column("prefix")]
                counts = np.array([len(x) for x in lists])
                row = np.repeat(np.arange(len(lists)), counts)
                position = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(lists)),
                        batch.column("set").take(pa.array(row)),
                        batch.column("size").cast(pa.int32()).take(pa.array(row)),
                        pa.array(position.astype(np.int32)),
                    ],
                    ["value", "set", "size", "position"],
                )

    return nodes.select("set", "size", "prefix").mapInArrow(scan, "value long, set long, size int, position int")


def index_lists(batches: Iterator[pa.RecordBatch], key: str = "value") -> Iterator[dict[str, np.ndarray | pa.Array]]:
    """Columns of sorted index rows, cut between lists only."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        last = batch.column(key)[-1].as_py()
        if batch.column(key)[0].as_py() != last:
            table = pa.Table.from_batches(held)
            cut = int(np.searchsorted(table.column(key).to_numpy(), last))
            yield {c: table.column(c).slice(0, cut).combine_chunks() for c in table.column_names}
            held = table.slice(cut).to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield {c: table.column(c).combine_chunks() for c in table.column_names}


def shared_entries(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Index entries with another set in their list that may be similar.

    Two similar sets share nothing before their first common value, so both must
    have enough left from there on. Short lists are looked through for that. In
    longer ones, sorted by size, the nearest size is next to an entry.
    """
    for rows in index_lists(batches):
        value, size, position = (rows[c].to_numpy().astype(np.int64) for c in ("value", "size", "position"))
        fits = (value[1:] == value[:-1]) & (100 * size[:-1] >= percent * size[1:])
        keep = np.append(fits, False) | np.append(False, fits)
        short = np.searchsorted(value, value, side="right") - np.searchsorted(value, value) <= SHORT
        keep &= ~short
        for k in range(1, SHORT):
            left = np.minimum(size[:-k] - position[:-k], size[k:] - position[k:])
            fits = short[k:] & (value[k:] == value[:-k]) & similar(left, size[:-k] + size[k:], percent)
            keep[:-k] |= fits
            keep[k:] |= fits
        yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep)) for c in rows.values()], list(rows))


def family_edges(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Edges that tie together sets which may be similar, no more than sets.

    In a list, entries of one size form a block, sorted by position. The later
    the position, the less is left to share, so at the first entry that leaves too
    little the rest of its block is skipped.
    """
    for rows in index_lists(batches):
        value, size, position = (rows[c].to_numpy().astype(np.int64) for c in ("value", "size", "position"))
        names, code = np.unique(rows["set"].to_numpy(), return_inverse=True)
        sketch = np.array([np.frombuffer(x.as_py(), np.uint8) for x in rows["sketch"]]).astype(np.int16)
        end = np.searchsorted(value, value, side="right")
        block = np.append(np.flatnonzero((value[1:] != value[:-1]) | (size[1:] != size[:-1])) + 1, len(value))
        after = block[np.searchsorted(block, np.arange(len(value)), side="right")]
        root = np.arange(len(names))
        active, other, edges = np.arange(len(value)), np.arange(len(value)) + 1, []
        while len(active):
            inside = other < end[active]
            active, other = active[inside], other[inside]
            inside = 100 * size[active] >= percent * size[other]
            active, other = active[inside], other[inside]
            a, b = active, other
            total = size[a] + size[b]
            fits = similar(np.minimum(size[a] - position[a], size[b] - position[b]), total, percent)
            other = np.where(fits, b + 1, after[b])
            fits &= root[code[a]] != root[code[b]]
            a, b, total = a[fits], b[fits], total[fits]
            apart_at_least = np.concatenate(
                [np.abs(sketch[a[k : k + 65536]] - sketch[b[k : k + 65536]]).sum(axis=1) for k in range(0, len(a), 65536)] or [np.zeros(0, int)]
            )
            fits = similar((total - apart_at_least) // 2, total, percent)
            for x, y in zip(code[a[fits]].tolist(), code[b[fits]].tolist()):
                while root[x] != x:
                    x = root[x]
                while root[y] != y:
                    y = root[y]
                if x != y:
                    root[max(x, y)] = min(x, y)
                    edges.append((x, y))
            while (root[root] != root).any():
                root = root[root]
        if edges:
            a, b = np.array(edges).T
            yield pa.RecordBatch.from_arrays([pa.array(names[a]), pa.array(names[b])], ["a", "b"])


def possible_edges(table: pa.Table, percent: int) -> pa.Table:
    """Edges between sets of one or two blocks of a family that may be similar.

    Sets are sorted by size, so each only meets those in its range, and those
    already tied to it are skipped.
    """
    table = table.sort_by("size")
    names, size = table.column("set").to_numpy(), table.column("size").to_numpy()
    bits = [np.frombuffer(x.as_py(), np.uint8) for x in table.column("parity")]
    widths = np.array([len(x) for x in bits])
    label, edges = np.arange(len(names)), []
    reach = np.searchsorted(percent * size, 100 * size, side="right")
    for width in np.unique(widths):
        # Sets in range of each other differ in width by one step at most.
        known = np.flatnonzero((widths == width) | (widths == 2 * width))
        packed = np.array([folded(bits[k], width) for k in known])
        for at, one in enumerate(known):
            end = np.searchsorted(known, reach[one])
            other = np.arange(at + 1, end)
            other = other[(label[known[other]] != label[one]) & ((widths[one] == width) | (widths[known[other]] == width))]
            if not len(other):
                continue
            apart = np.bitwise_count(packed[other] ^ packed[at]).sum(axis=1, dtype=np.int64)
            total = size[one] + size[known[other]]
            near = known[other[similar((total - apart) / 2, total, percent)]]
            if len(near):
                tied = np.unique(label[near])
                edges += [(names[one], names[near[label[near] == t][0]]) for t in tied]
                label[np.isin(label, tied)] = label[one]
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def differences(table: pa.Table, group: int) -> pa.Table:
    """Each set's values that it doesn't share with its family's first set.

    That set has the family's name. It comes with every part of the family, and
    is returned with part 0.
    """
    texts = pa.RecordBatch.from_arrays([table.column("text").combine_chunks()], ["text"])
    lists = [found for part in slices(iter([texts]), size=TEXT_BYTES) for found in sets(part.column("text"), group)]
    first = (table.column("set").to_numpy() == table.column("family").to_numpy()).nonzero()[0][0]
    apart = [np.setxor1d(values, lists[first], assume_unique=True).tobytes() for values in lists]
    out = table.select(["family", "set", "copies", "size"]).append_column("apart", pa.array(apart, pa.binary()))
    return out if table.column("part")[0].as_py() == 0 else out.filter(pa.array(np.arange(len(lists)) != first))


def compared(table: pa.Table, percent: int) -> pa.Table:
    """Exact links inside one block, or between two blocks, of a family.

    Returns for each set the least set that it is tied to here, and how many
    documents it links to.
    """
    across = table.column("left")[0].as_py() != table.column("right")[0].as_py()
    names, copies, block, size = (table.column(c).to_numpy() for c in ("set", "copies", "block", "size"))
    lists = [np.frombuffer(x.as_py(), np.int64) for x in table.column("apart")]
    distance = np.array([len(x) for x in lists])
    order = np.argsort(distance, kind="stable")
    names, copies, block, size, distance = (x[order] for x in (names, copies, block, size, distance))
    codes = np.unique(np.concatenate([lists[k] for k in order]), return_inverse=True)[1].astype(np.int32)
    starts = np.append(0, np.cumsum(distance))
    mark = np.zeros(codes.max(initial=0) + 1, np.int32)

    def overlap(one: int, a: int, b: int) -> np.ndarray:
        """Values that one difference shares with each of those from a to b."""
        own = codes[starts[one] : starts[one + 1]]
        mark[own] = 1
        upto = np.append(0, np.cumsum(mark[codes[starts[a] : starts[b]]]))
        mark[own] = 0
        return np.diff(upto[starts[a : b + 1] - starts[a]])

    links, label = np.zeros(len(names), np.int64), np.arange(len(names))
    for one in range(len(names) - 1):
        total = size[one] + size[one + 1 :]
        far = distance[one] + distance[one + 1 :]
        # The distance between two sets lies between the difference and the sum
        # of their distances to the first set.
        linked = similar((total - far) / 2, total, percent)
        maybe = similar((total - np.abs(distance[one] - distance[one + 1 :])) / 2, total, percent)
        open_ = np.flatnonzero(maybe & ~linked)
        if len(open_):
            a, b = open_[0], open_[-1] + 1
            linked[a:b] = similar((total[a:b] - far[a:b]) / 2 + overlap(one, one + 1 + a, one + 1 + b), total[a:b], percent)
        if across:
            linked &= block[one + 1 :] != block[one]
        other = np.flatnonzero(linked) + one + 1
        if len(other):
            links[one] += copies[other].sum()
            links[other] += copies[one]
            tied = np.unique(np.append(label[other], label[one]))
            if len(tied) > 1:
                label[np.isin(label, tied)] = tied[0]
    return pa.table({"set": names, "tied": names[label], "links": links})


def linked_documents(docs: DataFrame, group: int = GROUP, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and n_links of every row.

    ``component_id`` is the least doc_id that links reach, and ``n_links`` the
    number of other rows that a row links to.
    """
    spark = docs.sparkSession
    stored = lambda df, name: write_table(df, new_table_path(spark, name))
    # Comparing takes long for few bytes, so its tasks aren't merged by size.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", "text")
    table = stored(set_table(docs, group, percent), "word-sets")
    nodes = table.filter("prefix IS NOT NULL").groupBy("set").agg(
        F.first("size").alias("size"), F.first("prefix").alias("prefix"), F.first("sketch").alias("sketch"), F.first("parity").alias("parity")
    )
    by_list = lambda df: df.repartition("value").sortWithinPartitions("value", "size", "position", "set")
    entries = by_list(postings(nodes)).mapInArrow(
        lambda b: shared_entries(b, percent), "value long, set long, size int, position int"
    )
    entries = entries.join(nodes.select("set", "sketch"), "set")
    edges = by_list(entries.select("value", "set", "size", "position", "sketch")).mapInArrow(
        lambda b: family_edges(b, percent), "a long, b long"
    )
    families = components(edges).select(F.col("node").alias("set"), F.col("component").alias("family"))

    def split(rows: DataFrame, values: Column, name: str) -> DataFrame:
        """Add ``name``, a number that cuts a family into parts of bounded size, and how many there are."""
        wanted = F.ceil(F.greatest(F.count("set") / BLOCK, F.sum(values) / BLOCK_VALUES)).cast("int").alias("parts")
        cut = rows.join(rows.groupBy("family").agg(wanted), "family")
        return cut.withColumn(name, F.expr("pmod(xxhash64(set), parts)").cast("int"))

    def met(rows: DataFrame, values: Column) -> GroupedData:
        """Every two blocks of a family together, and each by itself."""
        blocks = split(rows, values, "block").withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        ends = {"left": F.least("block", "with"), "right": F.greatest("block", "with")}
        pair = ["family", "left", "right"]
        return blocks.withColumns(ends).drop("parts", "with").repartition(tasks, *pair).groupBy(*pair)

    sketched = families.join(nodes.select("set", "size", "parity"), "set")
    edges = met(sketched, F.length("parity") / 8).applyInArrow(lambda t: possible_edges(t, percent), "a long, b long")
    families = components(edges).select(F.col("node").alias("set"), F.col("component").alias("family"))

    # One document stands for its set; parts split large families.
    members = (
        table.filter("size > 0")
        .groupBy("set")
        .agg(F.count("size").alias("copies"), F.first("size").alias("size"), F.min(F.struct("doc_id", "text_key")).alias("one"))
        .join(families, "set")
    )
    members = split(members, F.col("size"), "part")
    everywhere = F.when(F.col("set") == F.col("family"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part"))
    members = members.select("family", "set", "copies", "size", everywhere.alias("in"), "one.doc_id", "one.text_key")
    members = stored(members, "family-members")
    # Most documents are in no family, and their texts aren't shuffled.
    keyed = docs.filter("text IS NOT NULL").withColumn("text_key", F.xxhash64("text"))
    near, _ = parted(keyed, "text_key", members.select("text_key"))
    same = members["doc_id"].eqNullSafe(near["doc_id"]) & (members["text_key"] == near["text_key"])
    texts = members.join(near, same).select("family", "set", "copies", "size", "text", "in")
    # Of rows that repeat a document, any one will do.
    texts = texts.select("*", F.explode("in").alias("part")).drop("in")
    apart = stored(
        texts.groupBy("family", "part").applyInArrow(
            lambda t: differences(t, group), "family long, set long, copies long, size long, apart binary"
        ),
        "set-differences",
    )
    found = met(apart.dropDuplicates(["set"]), F.length("apart") / 8)
    found = stored(found.applyInArrow(lambda t: compared(t, percent), "set long, tied long, links long"), "similar-sets")
    tied = components(found.select(F.col("set").alias("a"), F.col("tied").alias("b")))
    groups = table.filter("size > 0").groupBy("set").agg(F.min("doc_id").alias("least"), F.count("size").alias("copies"))
    groups = (
        groups.join(tied.withColumnRenamed("node", "set"), "set", "left")
        .join(found.groupBy("set").agg(F.sum("links").alias("links")), "set", "left")
        .withColumn("component", F.coalesce("component", "set"))
    )
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = groups.join(least, "component").select(
        "set", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    return table.join(groups, "set", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: of five-word groups, 0.8 alike.

    The row with the least id stays (a null id counts as the largest), and of
    rows equal in id and text any one. Documents without words link with nothing
    and all stay. Columns keep their names and values, whatever they are called.
    """
    text = F.md5("text")
    links = linked_documents(docs.select(text.alias("doc_id"), "text"), group=5, percent=80)
    groups = links.filter("n_shingles > 0").groupBy(F.col("doc_id").alias("text")).agg(F.min("component_id").alias("group"))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", text.alias("text")).alias("place")
    places = docs.filter("text IS NOT NULL").select(place).groupBy("place").agg(F.count("place").alias("times"))
    places = places.join(groups, places["place.text"] == groups["text"]).select("group", "place", "times")
    chosen = places.groupBy("group").agg(F.min("place").alias("chosen"))
    others = places.join(chosen, "group")
    others = write_table(others.filter("place != chosen OR times > 1"), new_table_path(spark, "near-copies"))

    rows = docs.select(F.struct(*[F.col(quote(c)) for c in docs.columns]).alias("row"), place)
    # Texts without near copies aren't shuffled.
    near, alone = parted(rows, "place", others.select("place"))
    kept = near.join(others, "place", "left_anti")
    repeated = near.join(others.filter("place = chosen"), "place", "left_semi").dropDuplicates(["place"])
    return alone.unionByName(kept).unionByName(repeated).select("row.*")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose four-word groups are at least 85% alike."""
    return linked_documents(read_table(spark, sf_dir, "documents"))
