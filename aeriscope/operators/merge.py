"""Latest-version tables for records that are re-exported with corrections.

A record may arrive several times: exact repeats and later versions (a newer
``version_col``). The store keeps every distinct (key, version) row it has
seen, as immutable deltas written next to each other, and the current table:
the newest version of each key plus the number of distinct versions.
Merging a batch appends the rows the store lacks, so merging the same batch
twice, or batches in another order, gives the same table. A delta counts
only once its write has completed, so a failed merge leaves the store as it
was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeriscope.functions.names import quote


def latest_versions(df: DataFrame, key: str, version_col: str, count_name: str = "versions") -> DataFrame:
    """One row per key: all columns of the row with the largest ``version_col``
    (rows equal in key and version are taken as identical) and the number of
    distinct versions."""
    rest = [c for c in df.columns if c not in (key, version_col)]
    distinct = df.dropDuplicates([key, version_col])
    newest = F.max(
        F.struct(F.col(quote(version_col)).alias(version_col), *[F.col(quote(c)).alias(c) for c in rest])
    )
    g = distinct.groupBy(quote(key)).agg(newest.alias("_row"), F.count(F.lit(1)).alias(count_name))
    return g.select(quote(key), "_row.*", count_name).select(*[quote(c) for c in df.columns], count_name)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def completed_deltas(spark: SparkSession, root: str) -> list[tuple[int, str, str]]:
    """(sequence number, kind, path) of every fully written part under
    ``root``; kind is 'delta' (rows added by a merge) or 'base' (all rows
    as of a compaction)."""
    jvm = spark.sparkContext._jvm
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        kind = name.split("-")[0]
        if kind not in ("delta", "base"):
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            continue
        out.append((int(name.split("-")[1]), kind, st.getPath().toString()))
    return sorted(out)


def live_parts(parts: list[tuple[int, str, str]]) -> list[str]:
    """Paths to read: the newest base and the deltas written after it."""
    bases = [seq for seq, kind, _ in parts if kind == "base"]
    start = max(bases) if bases else -1
    return [path for seq, kind, path in parts if seq > start or (seq == start and kind == "base")]


class VersionStore:
    """Distinct (key, version) rows of a record table, kept as append-only
    deltas under ``root``.

    A merge writes only the batch's rows whose (key, version) the store does
    not hold yet, so its writes grow with the batch, not with the store;
    merging a batch again adds nothing new. ``compact`` writes a base
    holding every stored row; reads then start from the newest base, so
    they stop growing with the number of merges (earlier parts stay on disk
    untouched).

    Every merge also writes the current table anew, from the one before and the
    rows that were added since, so readers find it ready.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, version_col: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.version_col = version_col

    def rows(self) -> DataFrame | None:
        """Every stored (key, version) row, or None for an empty store."""
        paths = live_parts(completed_deltas(self.spark, self.root))
        return self.spark.read.parquet(*paths) if paths else None

    def _next_seq(self) -> int:
        parts = completed_deltas(self.spark, self.root)
        return parts[-1][0] + 1 if parts else 0

    def compact(self) -> None:
        """Write every stored row as a new base."""
        rows = self.rows()
        if rows is None:
            return
        seq = self._next_seq()
        rows.dropDuplicates([self.key, self.version_col]).write.parquet(
            f"{self.root}/base-{seq:08d}-{uuid.uuid4().hex[:8]}"
        )

    def merge(self, batch: DataFrame) -> None:
        """Add the batch's new distinct (key, version) rows as a delta."""
        seq = self._next_seq()
        fresh = batch.dropDuplicates([self.key, self.version_col])
        held = self.rows()
        if held is not None:
            known = held.select(F.col(quote(self.key)).alias("_key"), F.col(quote(self.version_col)).alias("_version"))
            same = F.col(quote(self.key)).eqNullSafe(F.col("_key")) & F.col(quote(self.version_col)).eqNullSafe(F.col("_version"))
            fresh = fresh.select(*held.columns).join(known, same, "left_anti")
        fresh.write.parquet(f"{self.root}/delta-{seq:08d}-{uuid.uuid4().hex[:8]}")
        self.current().write.parquet(f"{self.root}/latest/delta-{seq:08d}-{uuid.uuid4().hex[:8]}")

    def current(self, count_name: str = "versions") -> DataFrame:
        """The newest version of each key with its number of versions.

        This is the table written by the last merge. If that merge failed before
        it wrote one, the rows added since are merged in here.
        """
        deltas = [part for part in completed_deltas(self.spark, self.root) if part[1] == "delta"]
        if not deltas:
            raise RuntimeError(f"no delta under {self.root}")
        tables = completed_deltas(self.spark, f"{self.root}/latest")
        at = tables[-1][0] if tables else -1
        table = self.spark.read.parquet(tables[-1][2]) if tables else None
        added = [path for seq, _, path in deltas if seq > at]
        if added:
            # Deltas share no version, so the numbers of versions add up.
            rows = latest_versions(self.spark.read.parquet(*added), self.key, self.version_col, "versions")
            rows = rows if table is None else table.unionByName(rows)
            rest = [quote(c) for c in rows.columns if c not in (self.key, self.version_col, "versions")]
            newest = F.max(F.struct(quote(self.version_col), *rest)).alias("_row")
            merged = rows.groupBy(quote(self.key)).agg(newest, F.sum("versions").alias("versions"))
            table = merged.select(quote(self.key), "_row.*", "versions").select(*[quote(c) for c in rows.columns])
        return table.withColumnRenamed("versions", count_name)
