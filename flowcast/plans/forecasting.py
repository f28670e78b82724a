"""Scoring with each site's four fold models: the test rows of a template, or the hours after a given origin."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.functions.times import BUCKET_SECONDS, CYCLE_HOURS, TARGET_BUCKETS
from flowcast.models.store import ModelStore
from flowcast.operators import features as feat
from flowcast.operators.estimates import cycle_messages, fused_snapshot
from flowcast.operators.features import FEATURES
from flowcast.operators.forecast import force_no_data
from flowcast.operators.series import bucket_counts, predicted_counts_as_of_cycle
from flowcast.plans.training import predict


def ensemble_predict(store: ModelStore, features: DataFrame) -> DataFrame:
    """Equal-weight mean of a site's fold models on its test rows; 0 when the input hour has no data.

    Every test row is returned.  The prediction of a site without models is null unless it is 0.
    """
    return mean_predictions(store.models(), features.filter(F.col("split") == "test"))


def mean_predictions(models: DataFrame, rows: DataFrame) -> DataFrame:
    """``site, bucket, prediction`` of every row, as in ``ensemble_predict``."""
    test = rows.select("site", "bucket", *FEATURES)
    scored = predict(test, models, "site string, bucket timestamp, model_fold int, prediction double")
    means = scored.groupBy("site", "bucket").agg(F.avg("prediction").alias("prediction"))
    rows = test.select("site", "bucket", "total_floor_arrivals", "total_floor_departures").join(means, ["site", "bucket"], "left")
    return force_no_data(rows).select("site", "bucket", "prediction")


def rows_at_origin(sites: DataFrame, messages: DataFrame, movements: DataFrame, origin: str) -> DataFrame:
    """The 22 features of every site's twelve buckets after ``origin``, from what is known by then.

    ``messages`` are input-hour messages and ``movements`` distinct movements of either split; those
    of the hour before the origin are used, and no later ones.  Counts are 0 where nothing is
    predicted or moved.
    """
    if datetime.fromisoformat(origin).hour % CYCLE_HOURS != 1:
        raise ValueError(f"{origin} is not the end of an input hour")
    at = F.lit(origin).cast("timestamp")
    flights = fused_snapshot(cycle_messages(messages.where(F.col("origin") == at)), keys=("site", "origin", "entity_id"))
    expected = predicted_counts_as_of_cycle(flights).select("site", "bucket", *feat.COUNT_COLUMNS)
    latest = movements.where((F.col("event_at") >= F.timestamp_add("HOUR", F.lit(-1), at)) & (F.col("event_at") < at))
    moved = bucket_counts(latest.select("site", "kind", "entity_id", "event_at").distinct(), ["site", "kind"], "event_at")
    slot = F.explode(F.sequence(F.lit(0), F.lit(TARGET_BUCKETS - 1))).alias("slot")
    bucket = F.timestamp_add("SECOND", F.col("slot") * BUCKET_SECONDS, at)
    rows = sites.select("site", slot).select("site", bucket.alias("bucket"), F.lit("test").alias("split"))
    rows = rows.join(expected, ["site", "bucket"], "left").fillna(0, feat.COUNT_COLUMNS)
    rows = feat.neighbour_shifts(feat.calendar_features(rows), neighbours="cycle")
    return feat.lookback_features(rows, moved.withColumn("split", F.lit("test"))).fillna(0, feat.LOOKBACK_COLUMNS)


def forecast_at_origin(store: ModelStore, messages: DataFrame, movements: DataFrame, origin: str) -> DataFrame:
    """Arrivals expected in each bucket of the three hours after ``origin``, at every site that has models."""
    rows = rows_at_origin(store.manifest().select("site").distinct(), messages, movements, origin)
    counts = ["combined_arrivals", "total_floor_arrivals"]
    schema = f"site string, bucket timestamp, {counts[0]} bigint, {counts[1]} bigint, model_fold int, prediction double"
    return (
        predict(rows.select("site", "bucket", *FEATURES), store.models(), schema)
        .groupBy("site", "bucket", counts[0], F.col(counts[1]).alias("recent_arrivals"))
        .agg(F.greatest(F.avg("prediction"), F.lit(0.0)).alias("prediction"))
    )
