"""Keyed state kept current by streaming aggregations.

A streaming aggregation with no watermark keeps one state row per key for
as long as the stream lives (no time limit drops a flight whose revision
arrives hours late), and its partial aggregation runs before the shuffle, so
a hot key costs one row per task.  In update mode each micro-batch emits the
keys it changed; these are appended to a changelog table under the batch
id.  Rewriting the batch's own partition makes a replayed batch idempotent.
The current value of a key is the latest by the same rule over the
changelog, which holds because every rule here only ever moves a key's value
forward (a later message, or a key seen once).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowcast.operators.estimates import input_hour_messages, latest_estimate, parse_estimates
from flowcast.operators.movements import movement_events, parse_movements


def changelog_writer(path: str):
    """Writes a batch of changed keys as the partition of its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


#: State store suited to state that grows with the number of flights (kept off the JVM heap).
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_updates(updates: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    """Starts a stream that hands the changed keys of each batch to ``write``."""
    spark = updates.sparkSession
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) in (None, ""):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    writer = updates.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_latest_estimate_stream(
    tfm_stream: DataFrame, tbfm_stream: DataFrame, changelog: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintains each flight's latest input-hour message per (site, feed)."""
    messages = input_hour_messages(parse_estimates(tfm_stream, tbfm_stream, input_hours_only=True))
    return run_updates(latest_estimate(messages), changelog_writer(changelog), checkpoint, available_now)


def current_latest_estimate(spark: SparkSession, changelog: str) -> DataFrame:
    """The latest message per (site, feed, entity_id) over all committed batches."""
    return latest_estimate(spark.read.parquet(changelog).drop("batch_id"))


def start_movement_stream(runways_stream: DataFrame, changelog: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintains the set of distinct (site, split, kind, entity_id, event_at) movements."""
    events = movement_events(parse_movements(runways_stream))
    keys = events.groupBy("site", "split", "kind", "entity_id", "event_at").agg(F.count("*").alias("copies"))
    return run_updates(keys, changelog_writer(changelog), checkpoint, available_now)


def current_movements(spark: SparkSession, changelog: str) -> DataFrame:
    """Distinct movements over all committed batches."""
    return spark.read.parquet(changelog).select("site", "split", "kind", "entity_id", "event_at").distinct()
