"""Where jobs read their inputs and write the tables they produce.

Tables that a job writes (cleaned series, quarantines, daily tables, stream
outputs) go under the shared folder named by the session's checkpoint
directory (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``), so
that every executor can reach them and they survive the loss of an executor.
Nothing is written to a machine-local folder chosen by the library.
"""

from __future__ import annotations

import hashlib
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCK = threading.Lock()
_MATERIALIZED: dict[tuple[str, str, str], str] = {}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder of this session.

    It is the checkpoint directory the session names. A session without one
    is a configuration error: the library never guesses a local folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) before running jobs that write tables"
        )
    return path.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path for a table called ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/aeriscope/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading the written files back cuts the lineage: later stages restart from
    the files, not from the whole plan, when an executor is lost.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def input_version(table: DataFrame) -> str:
    """Names the files behind a table as they are now: their paths, sizes and times.

    Spark combines the files' hashes, so one row reaches the driver.
    """
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    hashes = [F.xxhash64(F.lit(seed), *files.columns).cast("decimal(38,0)") for seed in range(4)]
    row = files.agg(F.count(F.lit(1)), *[F.sum(h) for h in hashes]).first()
    return hashlib.sha256("|".join(map(str, row)).encode()).hexdigest()


def materialize(spark: SparkSession, name: str, key: str, build) -> DataFrame:
    """Build a table once per application and reuse the written copy.

    ``build()`` returns the DataFrame to write; ``key`` identifies its inputs
    (the input folder and :func:`input_version`, so that new input is seen). Later calls in the same Spark application
    with the same name and key read the written table instead of recomputing.
    """
    app = spark.sparkContext.applicationId
    cache_key = (app, name, key)
    with _LOCK:
        path = _MATERIALIZED.get(cache_key)
    if path is not None:
        return spark.read.parquet(path)
    path = new_table_path(spark, name)
    out = write_table(build(), path)
    with _LOCK:
        _MATERIALIZED[cache_key] = path
    return out
