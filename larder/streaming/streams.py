"""Structured Streaming ingestion with checkpoints and idempotent sinks.

* ``ingest_unique_events``: files of events as they land; a redelivered
  event_id is dropped by a stateful deduplication (state in the checkpoint);
  event time plays no part, so late events are kept, unless a redelivery
  horizon lets state expire behind a watermark.
* ``maintain_latest_state``: a current-state table from a stream of change
  rows; a streaming aggregation keeps the latest version per key (greatest by
  an ordering tuple), so arrival order and batching do not matter.

Both sinks write each micro-batch to a folder named by its batch id with
overwrite, so a batch replayed after a restart replaces itself instead of
adding rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.operators.dedupe import latest_per_key

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep large streaming state on local disk (RocksDB) unless a provider is configured."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(key, ROCKSDB)


def file_stream(spark: SparkSession, folder: str, schema: StructType, pattern: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of a folder as a stream (optionally only names matching ``pattern``)."""
    r = spark.readStream.schema(schema)
    if pattern:
        r = r.option("pathGlobFilter", pattern)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(folder)


def _batch_sink(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch_id={batch_id}")
    return write


def ingest_unique_events(events: DataFrame, key: str, target: str, checkpoint: str,
                         available_now: bool = True, event_time: str | None = None,
                         redelivery_horizon: str | None = None):
    """Start the deduplicating ingestion; returns the running query.

    By default every key seen stays in state, so a redelivery is dropped however
    late it comes. When the producer only redelivers within a known time
    (``redelivery_horizon``, e.g. ``"2 days"``, on the ``event_time`` column),
    state expires behind a watermark of that delay instead; events arriving
    further behind the newest event time than the horizon are then dropped as late.
    """
    use_disk_state(events.sparkSession)
    if redelivery_horizon:
        if not event_time:
            raise ValueError("a redelivery horizon needs the event time column")
        # Watermarks need a zoned timestamp; a cast copy keeps the order and the gaps.
        timed = events.withColumn("_event_time", F.col(event_time).cast("timestamp"))
        deduped = (timed.withWatermark("_event_time", redelivery_horizon)
                   .dropDuplicatesWithinWatermark([key]).drop("_event_time"))
    else:
        deduped = events.dropDuplicates([key])
    w = (deduped.writeStream.outputMode("append").foreachBatch(_batch_sink(target))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def maintain_latest_state(changes: DataFrame, keys: Sequence[str], order: Sequence[str], target: str,
                          checkpoint: str, available_now: bool = True):
    """Start the current-state maintenance; returns the running query.

    Each micro-batch emits the keys whose latest version changed; ``read_state``
    folds the emitted rows into the final table.
    """
    use_disk_state(changes.sparkSession)
    rest = [c for c in changes.columns if c not in keys and c not in order]
    latest = changes.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_row")).select(*keys, "_row.*")
    w = (latest.writeStream.outputMode("update").foreachBatch(_batch_sink(target))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_state(spark: SparkSession, target: str, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The current state: the latest emitted version per key over all batches."""
    emitted = spark.read.parquet(target).drop("batch_id")
    return latest_per_key(emitted, list(keys), list(order))


def read_sink(spark: SparkSession, target: str) -> DataFrame:
    """Everything a batch sink has written, without the batch column."""
    return spark.read.parquet(target).drop("batch_id")
