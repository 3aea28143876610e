"""Streaming ingest of logger rows: parse, append exactly once, quarantine.

Two Structured Streaming queries read the same landing folder of sensor
files: one appends the rows whose reading time parses (failure codes turned
into nulls, no filling) to the readings table, the other appends the rows
whose time does not parse to a quarantine table. Both use Spark's file sink,
whose commit log makes every micro-batch land exactly once, and both keep
their progress in a checkpoint folder, so a stopped or failed run restarts
where it left off without losing or repeating rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeriscope.functions.numeric import sentinel_to_null
from aeriscope.functions.parsing import with_reading_time

MEASURES = ("co_gt", "c6h6_gt", "nox_gt", "no2_gt", "pt08_s5_o3", "temp_c", "rh")


def parsed_readings(rows: DataFrame) -> DataFrame:
    """Rows with their reading time ``ts`` and failure codes as nulls."""
    return with_reading_time(rows, "date_text", "time_text", "ts")


def accepted_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("ts").isNotNull()).select(
        "reading_id",
        "device_id",
        "station_id",
        "ts",
        *[sentinel_to_null(m).alias(m) for m in MEASURES],
        "received_at",
    )


def quarantined_rows(parsed: DataFrame, columns) -> DataFrame:
    return parsed.filter(F.col("ts").isNull()).select(*columns)


@dataclass
class SensorAppend:
    """Exactly-once append of parsed sensor rows from ``source_dir``.

    ``table_dir`` and ``quarantine_dir`` receive the two outputs;
    ``checkpoint_dir`` holds the progress of both queries.
    """

    spark: SparkSession
    source_dir: str
    schema: T.StructType
    table_dir: str
    quarantine_dir: str
    checkpoint_dir: str
    max_files_per_trigger: int = 1

    def _source(self) -> DataFrame:
        return (
            self.spark.readStream.schema(self.schema)
            .option("maxFilesPerTrigger", self.max_files_per_trigger)
            .parquet(self.source_dir)
        )

    def run_available(self) -> None:
        """Process every file that has landed, in micro-batches, then stop."""
        parsed = parsed_readings(self._source())
        queries = [
            accepted_rows(parsed)
            .writeStream.format("parquet")
            .option("path", self.table_dir)
            .option("checkpointLocation", f"{self.checkpoint_dir}/accepted")
            .outputMode("append")
            .trigger(availableNow=True)
            .start(),
            quarantined_rows(parsed, self.schema.fieldNames())
            .writeStream.format("parquet")
            .option("path", self.quarantine_dir)
            .option("checkpointLocation", f"{self.checkpoint_dir}/quarantine")
            .outputMode("append")
            .trigger(availableNow=True)
            .start(),
        ]
        for q in queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()

    def table(self) -> DataFrame:
        """The committed readings table."""
        empty = self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(accepted_rows(parsed_readings(empty)).schema).parquet(self.table_dir)

    def quarantine(self) -> DataFrame:
        """The committed quarantine table."""
        return self.spark.read.schema(self.schema).parquet(self.quarantine_dir)
