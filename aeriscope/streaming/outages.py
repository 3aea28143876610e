"""Alerts for loggers that keep sending failed readings, from a stream.

A reading has failed if none of its measures holds a value. An outage is a run
of failed readings of one device; from its ``limit``-th reading on it is worth
an alert. Readings that aren't newer than all earlier ones of their device are
late or re-sent, and neither start, extend nor end an outage.

The stream keeps one small state per device: its newest reading time and its
running outage. It appends a row to the alert log when an outage reaches the
limit, after each micro-batch in which it went on, and when the device
recovers. Spark's file sink and checkpoint write each of these rows exactly
once, also after a restart. The current alerts are the last row of each outage.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from aeriscope.functions.numeric import FAILURE_CODE
from aeriscope.functions.parsing import with_reading_time

#: Failed readings in a row that make an alert.
LIMIT = 6

LOG = (
    "first_reading_id long, device_id long, station_id string, first_failed_at long, alerted_at long, failed_rows long, recovered_at long"
)
STATE = "newest long, failed_rows long, first_reading_id long, station_id string, first_failed_at long, alerted_at long"
_TIMES = ("first_failed_at", "alerted_at", "recovered_at")
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _micros(name: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), F.col(name))


def judged(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Readings with a time, as whole microseconds, and whether they failed."""
    failed = F.lit(True)
    for m in measures:
        failed = failed & (F.col(m).isNull() | F.isnan(m) | (F.col(m) == FAILURE_CODE))
    timed = with_reading_time(rows, "date_text", "time_text", "ts").filter(F.col("ts").isNotNull())
    return timed.select(
        "device_id", "reading_id", "station_id", _micros("ts").alias("ts"), _micros("received_at").alias("received_at"), failed.alias("failed")
    )


def follower(limit: int):
    """The function that takes a device's new readings and its state to log rows."""

    def follow(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        newest, n, first, station, since, alerted = state.get if state.exists else (None, 0, None, None, None, None)
        log, reported = [], n
        rows = pd.concat(list(chunks)).sort_values(["received_at", "reading_id"])
        for row in rows.itertuples(index=False):
            if newest is not None and row.ts <= newest:
                continue
            newest = int(row.ts)
            if row.failed:
                n += 1
                if n == 1:
                    first, station, since = int(row.reading_id), row.station_id, int(row.received_at)
                if n == limit:
                    alerted = int(row.received_at)
            else:
                if n >= limit:
                    log.append((first, key[0], station, since, alerted, n, int(row.received_at)))
                n = reported = 0
        if n >= limit and n > reported:
            log.append((first, key[0], station, since, alerted, n, None))
        state.update((newest, n, first, station, since, alerted))
        if log:
            out = pd.DataFrame(log, columns=[f.split()[0] for f in LOG.split(", ")])
            yield out.astype({"recovered_at": "Int64", "device_id": "Int64"})

    return follow


@dataclass
class OutageAlerts:
    """Alerts from the sensor files that land in ``source_dir``, in arrival order.

    ``log_dir`` receives the log of alerts, ``checkpoint_dir`` the progress and
    the devices' states.
    """

    spark: SparkSession
    source_dir: str
    schema: T.StructType
    measures: Sequence[str]
    log_dir: str
    checkpoint_dir: str
    limit: int = LIMIT
    max_files_per_trigger: int = 1

    def run_available(self) -> None:
        """Process every file that has landed, in micro-batches, then stop."""
        files = (
            self.spark.readStream.schema(self.schema).option("maxFilesPerTrigger", self.max_files_per_trigger).parquet(self.source_dir)
        )
        query = (
            judged(files, self.measures)
            .groupBy("device_id")
            .applyInPandasWithState(follower(self.limit), LOG, STATE, "append", GroupStateTimeout.NoTimeout)
            .writeStream.format("parquet")
            .option("path", self.log_dir)
            .option("checkpointLocation", self.checkpoint_dir)
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def alerts(self) -> DataFrame:
        """One row per outage that reached the limit, as it stands now."""
        log = self.spark.read.schema(LOG).parquet(self.log_dir)
        rest = [c for c in log.columns if c != "first_reading_id"]
        # A later row of an outage has more readings, or as many and a recovery.
        order = F.struct("failed_rows", F.col("recovered_at").isNotNull())
        last = log.groupBy("first_reading_id").agg(F.max_by(F.struct(*rest), order).alias("last")).select("first_reading_id", "last.*")
        return last.withColumns({c: F.expr(f"{_EPOCH} + INTERVAL '0.000001' SECOND * {c}") for c in _TIMES})
