"""Filling the request template from per-bucket predictions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcast.functions.times import horizon_interval
from flowcast.operators.features import FEATURE_CTES
from flowcast.session import join_files

#: Value the request template carries before it is filled.
PLACEHOLDER = 99.0
FORECAST_FILE = "forecast.csv"


def force_no_data(predictions: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Sets the prediction to 0 when the input hour has no movement data at all."""
    return predictions.withColumn(
        prediction,
        F.when(
            F.col("total_floor_arrivals").isNull() & F.col("total_floor_departures").isNull(), F.lit(0.0)
        ).otherwise(F.col(prediction).cast("double")),
    )


def fill_requests(requests: DataFrame, predictions: DataFrame, placeholder: float | None = PLACEHOLDER) -> DataFrame:
    """``(ID, Value, ordinal)``: each request takes the prediction of its site and bucket.

    A request without a prediction keeps its template value.  Then a value equal to the
    placeholder becomes 0 and negative values become 0 (no rounding, no upper
    bound).  Predictions must be unique per (site, bucket).
    """
    preds = predictions.select("site", "bucket", F.col("prediction").alias("_p"))
    joined = requests.join(preds, ["site", "bucket"], "left")
    v = F.coalesce("_p", "value")
    if placeholder is not None:
        v = F.when(v == F.lit(placeholder), F.lit(0.0)).otherwise(v)
    v = F.when(v < 0, F.lit(0.0)).otherwise(v)
    return joined.select(F.col("id").alias("ID"), v.cast("double").alias("Value"), "ordinal")


def in_template_order(filled: DataFrame) -> DataFrame:
    """``ID, Value`` sorted by template position."""
    return filled.orderBy("ordinal").select("ID", "Value")


def export_forecast(filled: DataFrame, folder: str) -> DataFrame:
    """Writes ``folder/forecast.csv``, one ``ID,Value`` file in template order, and returns its rows.

    Many tasks sort and write the rows as parts, which are then joined byte by byte under one header.
    """
    spark = filled.sparkSession
    filled.write.mode("overwrite").parquet(f"{folder}/rows")
    rows = in_template_order(spark.read.schema(filled.schema).parquet(f"{folder}/rows"))
    parts = f"{folder}/parts-{uuid.uuid4().hex[:12]}"
    rows.write.csv(parts)
    join_files(spark, parts, f"{folder}/{FORECAST_FILE}", "ID,Value\n")
    return rows


def error_ranges(held_out: DataFrame, low: int = 10, high: int = 90) -> DataFrame:
    """``site, interval, low_error, high_error``: two percentiles of label - prediction over held-out rows.

    A percentile is the error at that share of the rows, rounded up, so at least ``high - low`` percent of the
    errors lie within.  A site and interval have at most one row per cycle, six a day.
    """
    errors = F.sort_array(F.collect_list(F.col("label") - F.col("prediction")))
    grouped = held_out.groupBy("site", horizon_interval(F.col("bucket")).alias("interval")).agg(errors.alias("errors"))
    at = {name: F.element_at("errors", F.ceil(F.size("errors") * p / 100).cast("int")) for name, p in (("low_error", low), ("high_error", high))}
    return grouped.select("site", "interval", *(error.alias(name) for name, error in at.items()))


def forecast_ranges(requests: DataFrame, predictions: DataFrame, no_data: DataFrame, errors: DataFrame) -> DataFrame:
    """``ID, Value, lower, upper``: the filled requests with the range that past errors suggest.

    There is no range without a prediction, input data or past errors.
    """
    sure = predictions.where("prediction IS NOT NULL").join(no_data.select("site", "bucket"), ["site", "bucket"], "left_anti")
    bounds = sure.withColumn("interval", horizon_interval(F.col("bucket"))).join(errors, ["site", "interval"]).select(
        "site",
        "bucket",
        F.greatest(F.col("prediction") + F.col("low_error"), F.lit(0.0)).alias("lower"),
        F.greatest(F.col("prediction") + F.col("high_error"), F.lit(0.0)).alias("upper"),
    )
    ranges = requests.select("ordinal", "site", "bucket").join(bounds, ["site", "bucket"]).select("ordinal", "lower", "upper")
    return fill_requests(requests, predictions).join(ranges, "ordinal", "left").select("ID", "Value", "lower", "upper")


def unmatched_requests(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Requests no test row can fill, with reason 'unknown_site' or 'no_bucket'.

    Requests and feature rows are stacked into one frame and flagged with
    window aggregates (is the site known, does a test row hold the bucket),
    so the feature plan is evaluated once rather than once per question.
    """
    req = requests.select("id", "site", "bucket", F.lit(None).cast("boolean").alias("_test"))
    rows = features.select(F.lit(None).cast("string").alias("id"), "site", "bucket", (F.col("split") == "test").alias("_test"))
    both = req.unionByName(rows)
    known = F.max(F.col("id").isNull()).over(Window.partitionBy("site"))
    filled = F.max(F.coalesce(F.col("_test"), F.lit(False))).over(Window.partitionBy("site", "bucket"))
    flagged = both.withColumn("_known", known).withColumn("_filled", filled)
    return flagged.filter(F.col("id").isNotNull() & ~F.col("_filled")).select(
        "id",
        "site",
        "bucket",
        F.when(F.col("_known"), F.lit("no_bucket")).otherwise(F.lit("unknown_site")).alias("reason"),
    )


# --- Expected-result SQL (DuckDB) over the raw tables, used by the tests as an independent check ---

BASELINE_FORECAST_SQL = f"""WITH {FEATURE_CTES},
preds AS (
  SELECT site, bucket,
         CASE WHEN total_floor_arrivals IS NULL AND total_floor_departures IS NULL THEN 0.0
              ELSE CAST(combined_arrivals AS DOUBLE) END AS p
  FROM feature_table WHERE split = 'test'),
filled AS (
  SELECT r.id, CASE WHEN p.site IS NOT NULL THEN p.p ELSE r.value END AS v
  FROM decoded_requests r LEFT JOIN preds p ON p.site = r.site AND p.bucket = r.bucket)
SELECT id AS "ID", CASE WHEN v = 99 THEN 0.0 WHEN v < 0 THEN 0.0 ELSE v END AS "Value" FROM filled"""

UNMATCHED_REQUESTS_SQL = f"""WITH {FEATURE_CTES},
known AS (SELECT DISTINCT site FROM feature_table)
SELECT r.id, r.site, r.bucket,
       CASE WHEN r.site IN (SELECT site FROM known) THEN 'no_bucket' ELSE 'unknown_site' END AS reason
FROM decoded_requests r
WHERE NOT EXISTS (SELECT 1 FROM feature_table f WHERE f.split = 'test' AND f.site = r.site AND f.bucket = r.bucket)"""
