"""Continuous ingest of delivered feed files into the feed store.

The file sink commits each micro-batch through its own metadata log, so a
restart after a stop neither loses nor repeats rows: readers of the store see
only committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowcast.sources.feeds import FeedSpec
from flowcast.sources.store import PARTITIONS, feed_path, partition_summary, store_rows


def start_ingest_stream(
    spark: SparkSession,
    spec: FeedSpec,
    source: DataFrame,
    store_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the ingest of one feed from a streaming DataFrame of raw rows."""
    writer = (
        store_rows(source, spec)
        .writeStream.format("parquet")
        .partitionBy(*PARTITIONS)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(feed_path(store_root, spec))


def ingest_stream(
    spark: SparkSession,
    sources: list[tuple[FeedSpec, DataFrame]],
    store_root: str,
    checkpoint_root: str,
) -> DataFrame:
    """Runs the ingest streams of all feeds until their delivered files are processed; returns the summary."""
    queries = [
        start_ingest_stream(spark, spec, src, store_root, f"{checkpoint_root.rstrip('/')}/{spec.feed}")
        for spec, src in sources
    ]
    for q in queries:
        q.awaitTermination()
    return partition_summary(spark, store_root, [spec for spec, _ in sources]).select(
        "feed", "split", "site", "files", "row_count"
    )
