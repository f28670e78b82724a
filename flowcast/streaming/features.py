"""The feature rows kept up to date as feed files arrive.

All feeds feed one streaming aggregation, so there is one checkpoint to resume from.  It keeps each
flight's latest estimate and each distinct movement for as long as the stream lives.

One revised estimate can change the neighbour columns and the spans of rows elsewhere, but only at its own
site.  So every batch merges its changes into the snapshots of the sites they touch and derives these sites'
rows anew; other sites are neither read nor written.  Snapshots and rows lie in a folder per batch.  A batch
starts from earlier batches only, so one that is repeated after a stop gives the same result.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from flowcast.operators.estimates import fused_snapshot, input_hour_messages, latest_estimate, parse_estimates
from flowcast.operators.features import FEATURES, build_feature_table
from flowcast.operators.movements import actual_counts, movement_events, parse_movements
from flowcast.operators.series import predicted_counts
from flowcast.session import list_folders, path_exists, remove_folder
from flowcast.streaming.state import run_updates

#: An estimate is keyed by flight and feed; a movement by its kind (as ``feed``), split and time as well.
KEYS = ("site", "feed", "split", "entity_id", "event_at")


def _features_from(state: DataFrame, requests: DataFrame) -> DataFrame:
    counts = predicted_counts(fused_snapshot(state.where("event_at IS NULL")))
    moved = state.where("event_at IS NOT NULL").select("site", "split", F.col("feed").alias("kind"), "entity_id", "event_at")
    table = build_feature_table(counts, requests, actual_counts(moved.distinct()))
    return table.select("site", "split", "bucket", *FEATURES)


def _latest_folders(spark: SparkSession, target: str, before: int | None = None) -> dict[str, tuple[int, str]]:
    """Batch and folder of each site's newest snapshot, of batches before ``before`` if it's given."""
    newest: dict[str, tuple[int, str]] = {}
    for path in list_folders(spark, f"{target}/state/batch_id=*/site=*"):
        batch, site = re.search(r"/batch_id=(\d+)/site=([^/]*)$", path).groups()
        if (before is None or int(batch) < before) and path_exists(spark, f"{target}/state/batch_id={batch}/_SUCCESS"):
            newest[unquote(site)] = max(newest.get(unquote(site), (-1, "")), (int(batch), path))
    return newest


def _read(spark: SparkSession, schema: StructType, base: str, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*schema.names)


def start_feature_stream(
    tfm: DataFrame,
    tbfm: DataFrame,
    runways: DataFrame,
    requests: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintains the feature table of three raw feed streams and the decoded ``requests`` under ``target``."""
    spark = requests.sparkSession
    none = F.lit(None)
    messages = input_hour_messages(parse_estimates(tfm, tbfm, input_hours_only=True)).select(
        "site", "feed", none.cast("string").alias("split"), "entity_id", none.cast("timestamp").alias("event_at"), "issued_at", "predicted_at"
    )
    moved = movement_events(parse_movements(runways)).select(
        "site", F.col("kind").alias("feed"), "split", "entity_id", "event_at",
        none.cast("timestamp").alias("issued_at"), none.cast("timestamp").alias("predicted_at"),
    )
    updates = latest_estimate(messages.unionByName(moved), keys=KEYS)
    schema = updates.schema
    written: dict[str, list[str]] = {}

    def update(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        sites = [r["site"] for r in batch.select("site").distinct().collect()]
        earlier = _latest_folders(spark, target, batch_id)
        known = _read(spark, schema, f"{target}/state", [earlier[s][1] for s in sites if s in earlier])
        state = latest_estimate(known.unionByName(batch), keys=KEYS)
        state.write.mode("overwrite").partitionBy("site").parquet(f"{target}/state/batch_id={batch_id}")
        own = {site: path for site, (newest, path) in _latest_folders(spark, target).items() if newest == batch_id}
        rows = _features_from(_read(spark, schema, f"{target}/state", list(own.values())), requests)
        rows.write.mode("overwrite").partitionBy("site").parquet(f"{target}/rows/batch_id={batch_id}")
        batch.unpersist()
        for site, path in own.items():  # the snapshot before this one may still be needed to repeat this batch
            written.setdefault(site, []).append(path)
            while len(written[site]) > 2:
                remove_folder(spark, written[site].pop(0))

    return run_updates(updates, update, checkpoint, available_now)


def current_features(spark: SparkSession, target: str) -> DataFrame:
    """The feature rows as of the last finished batch of each site."""
    newest = _latest_folders(spark, target)
    rows = spark.read.parquet(f"{target}/rows")
    latest = spark.createDataFrame([(site, batch) for site, (batch, _) in newest.items()], "site string, batch_id int")
    rows = rows.withColumns({"site": F.col("site").cast("string"), "batch_id": F.col("batch_id").cast("int")})
    return rows.join(F.broadcast(latest), ["site", "batch_id"]).select("site", "split", "bucket", *FEATURES)
