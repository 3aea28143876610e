"""Incremental per-station means kept current as sensor batches arrive.

Each micro-batch (``foreachBatch``) touches a few calendar days. For those
days only, the engine

1. reads the counted rows it already holds (one row per device and reading
   time: the line with the smallest reading_id),
2. merges the batch's rows into them, keeping the smallest reading_id per
   device and reading time,
3. recomputes the station means of those days from the merged rows, and
4. writes the merged rows and the new means as a new version of exactly
   those days.

The result of a day is always recomputed from all rows seen for it, so it
equals a single computation over all rows whatever the batch boundaries,
the arrival order or the lateness of rows, and replaying a batch after a
restart changes nothing. Versions are written to fresh folders and become
visible only once complete (Spark's ``_SUCCESS`` marker), so a failure while
writing leaves the previous version current. Progress is kept in the
stream's checkpoint folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeriscope.functions.numeric import sentinel_to_null
from aeriscope.functions.parsing import with_reading_time
from aeriscope.operators.resample import hour_start

_DAY = "day"
# Partition folders carry a copy of the day; the day itself stays in the files.
_PART = "_p"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _by_day(df: DataFrame) -> DataFrame:
    """``df`` with its day copied into the partition column and rebalanced on
    it, so each day is written as a few right-sized files (adaptive execution
    splits a large day and packs small ones) rather than one file per task."""
    return df.withColumn(_PART, F.col(_DAY)).hint("rebalance", _PART)


def complete_versions(spark: SparkSession, root: str) -> list[tuple[int, str, list[str]]]:
    """(number, folder, day partitions) of every complete version under ``root``."""
    jvm, p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if not name.startswith("b") or "-" not in name:
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            continue
        days = [d.getPath().getName() for d in fs.listStatus(st.getPath()) if d.getPath().getName().startswith(f"{_PART}=")]
        out.append((int(name[1:].split("-")[0]), st.getPath().toString(), days))
    return sorted(out)


def latest_day_paths(spark: SparkSession, root: str, days: Sequence[str] | None = None) -> list[str]:
    """Folder of the newest complete version of every day (or of ``days``)."""
    newest: dict[str, str] = {}
    for _, folder, parts in complete_versions(spark, root):
        for part in parts:
            newest[part] = f"{folder}/{part}"
    wanted = newest if days is None else {d: newest[d] for d in days if d in newest}
    return [wanted[d] for d in sorted(wanted)]


def station_means_batch(
    rows: DataFrame,
    measures: Sequence[str],
    grain: str = "day",
    late_after_seconds: int | None = None,
) -> DataFrame:
    """The same means computed in one batch over all rows: the statement of
    what the incremental table must equal."""
    engine = StationMeans(rows.sparkSession, "unused", measures, grain, late_after_seconds)
    kept = engine.prepare(rows).filter(~F.col("_late"))
    first = F.min(F.struct("reading_id", "station_id", *engine.measures))
    counted = kept.groupBy("device_id", "ts").agg(first.alias("_f")).select("ts", "_f.*")
    bucket = hour_start("ts").alias("hour") if grain == "hour" else F.to_date("ts").alias("day")
    return counted.groupBy("station_id", bucket).agg(
        F.count(F.lit(1)).alias("readings"), *[F.avg(m).alias(m) for m in engine.measures]
    )


class StationMeans:
    """Per-station means of sensor measures per day or hour, maintained incrementally.

    ``root`` holds the counted rows (``rows/``), the means (``means/``) and,
    when ``late_after_seconds`` is set, the rows left out as late (``late/``).
    A row is late when it arrived more than ``late_after_seconds`` after its
    reading time; late rows never count.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        measures: Sequence[str],
        grain: str = "day",
        late_after_seconds: int | None = None,
    ):
        if grain not in ("day", "hour"):
            raise ValueError("grain must be 'day' or 'hour'")
        self.spark = spark
        self.root = root.rstrip("/")
        self.measures = list(measures)
        self.grain = grain
        self.late_after_seconds = late_after_seconds

    # -- layout
    @property
    def rows_root(self) -> str:
        return f"{self.root}/rows"

    @property
    def means_root(self) -> str:
        return f"{self.root}/means"

    @property
    def late_root(self) -> str:
        return f"{self.root}/late"

    def _rows_schema(self) -> T.StructType:
        fields = [
            T.StructField("device_id", T.LongType()),
            T.StructField("ts", T.TimestampNTZType()),
            T.StructField("reading_id", T.LongType()),
            T.StructField("station_id", T.StringType()),
            *[T.StructField(m, T.DoubleType()) for m in self.measures],
        ]
        return T.StructType(fields)

    def _means_schema(self) -> T.StructType:
        key = T.TimestampNTZType() if self.grain == "hour" else T.DateType()
        return T.StructType(
            [
                T.StructField("station_id", T.StringType()),
                T.StructField(self.grain, key),
                T.StructField("readings", T.LongType()),
                *[T.StructField(m, T.DoubleType()) for m in self.measures],
            ]
        )

    def _read_days(self, root: str, schema: T.StructType, days: Sequence[str] | None = None) -> DataFrame:
        paths = latest_day_paths(self.spark, root, days)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    # -- one micro-batch
    def prepare(self, batch: DataFrame) -> DataFrame:
        """Batch rows with reading time, failure codes as nulls and a lateness flag."""
        rows = with_reading_time(batch, "date_text", "time_text", "ts").select(
            "reading_id",
            "device_id",
            "station_id",
            "received_at",
            "date_text",
            "time_text",
            "ts",
            *[sentinel_to_null(m).alias(m) for m in self.measures],
        ).filter(F.col("ts").isNotNull())
        if self.late_after_seconds is None:
            return rows.withColumn("_late", F.lit(False))
        delay = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_at"))
        return rows.withColumn("_late", delay > F.lit(self.late_after_seconds * 1_000_000))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the counted rows and refresh its days.

        Merging a batch again changes nothing, so ``batch_id`` isn't needed.
        """
        rows = self.prepare(batch).persist()
        try:
            self._process(rows)
        finally:
            rows.unpersist()

    def _process(self, rows: DataFrame) -> None:
        # Counted on from the stored versions, as a new checkpoint starts its batch ids at 0 again.
        held = complete_versions(self.spark, self.rows_root) + complete_versions(self.spark, self.means_root)
        tag = f"b{max((v[0] for v in held), default=-1) + 1:010d}-{uuid.uuid4().hex[:8]}"
        if self.late_after_seconds is not None:
            late = rows.filter(F.col("_late")).drop("_late")
            late.hint("rebalance").write.parquet(f"{self.late_root}/{tag}")
        fresh = rows.filter(~F.col("_late")).select(
            "device_id", "ts", "reading_id", "station_id", *self.measures
        ).withColumn(_DAY, F.to_date("ts"))
        days = [r[0] for r in fresh.select(_DAY).distinct().collect()]
        if not days:
            return
        parts = [f"{_PART}={d.isoformat()}" for d in days]
        held = self._read_days(self.rows_root, self._rows_schema().add(_DAY, T.DateType()), parts)
        merged = held.unionByName(fresh.select(*held.columns))
        first = F.min(F.struct("reading_id", "station_id", *self.measures))
        counted = merged.groupBy(_DAY, "device_id", "ts").agg(first.alias("_f")).select(
            "device_id", "ts", "_f.*", _DAY
        )
        counted = counted.persist()
        try:
            _by_day(counted).write.partitionBy(_PART).parquet(f"{self.rows_root}/{tag}")
            if self.grain == "hour":
                grouped = counted.groupBy("station_id", hour_start("ts").alias("hour"), _DAY)
            else:
                grouped = counted.groupBy("station_id", _DAY)
            means = grouped.agg(F.count(F.lit(1)).alias("readings"), *[F.avg(m).alias(m) for m in self.measures])
            _by_day(means).write.partitionBy(_PART).parquet(f"{self.means_root}/{tag}")
        finally:
            counted.unpersist()

    # -- results
    def means(self) -> DataFrame:
        """The current means table: one row per station and day (or hour)."""
        schema = self._means_schema()
        if self.grain == "hour":
            schema = schema.add(_DAY, T.DateType())
        return self._read_days(self.means_root, schema).select(*self._means_schema().fieldNames())

    def late_rows(self) -> DataFrame:
        """Rows left out because they arrived too late, each once."""
        versions = []
        jvm, p, fs = _fs(self.spark, self.late_root)
        if fs.exists(p):
            for st in fs.listStatus(p):
                name = st.getPath().getName()
                if name.startswith("b") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                    versions.append(st.getPath().toString())
        if not versions:
            return self.spark.createDataFrame([], "reading_id bigint")
        return self.spark.read.parquet(*versions).dropDuplicates(["reading_id"])

    # -- driving a stream
    def run_available(
        self,
        source_dir: str,
        schema: T.StructType,
        checkpoint_dir: str,
        max_files_per_trigger: int = 1,
    ) -> None:
        """Process every landed file in micro-batches, then stop; progress is
        kept in ``checkpoint_dir`` so the next run continues from there."""
        stream = (
            self.spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_dir)
        )
        q = (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
