"""Feed accuracy and traffic profiles for monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.functions.times import day_of_week
from flowcast.operators.features import FEATURE_CTES


def landed_estimates(estimates: DataFrame, deduped: DataFrame) -> DataFrame:
    """Distinct messages with both times and a flight key, with ``arrived_at``, the flight's earliest landing.

    Both sides are keyed by (site, entity_id): the landing side is reduced to
    one row per flight before the join, and the blank key is excluded, so no
    single key dominates the shuffle.
    """
    landings = (
        deduped.filter(F.col("kind") == "arrival")
        .groupBy("site", "entity_id")
        .agg(F.min("event_at").alias("arrived_at"))
    )
    msgs = (
        estimates.filter(
            F.col("issued_at").isNotNull() & F.col("predicted_at").isNotNull() & (F.col("entity_id") != "")
        )
        .distinct()
    )
    return msgs.join(landings, ["site", "entity_id"])


def matched_estimates(estimates: DataFrame, deduped: DataFrame) -> DataFrame:
    """Lead time and error, in minutes, of every message whose flight landed."""
    lead_min = (F.unix_seconds("arrived_at") - F.unix_seconds("issued_at")) / 60.0
    error_min = (F.unix_seconds("predicted_at") - F.unix_seconds("arrived_at")) / 60.0
    return landed_estimates(estimates, deduped).select("site", "feed", lead_min.alias("lead_min"), error_min.alias("error_min"))


def estimate_error_by_lead(matched: DataFrame) -> DataFrame:
    """Error of estimates by 30-minute band of lead time before landing."""
    band = (F.floor(F.col("lead_min") / 30) * 30).cast("int")
    e = F.col("error_min")
    return matched.groupBy("site", "feed", band.alias("lead_band")).agg(
        F.count("*").alias("n"),
        F.avg(e).alias("mean_error"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    )


def approx_estimate_error_quantiles(matched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of |error| per site and feed (mergeable sketches)."""
    q = F.percentile_approx(F.abs(F.col("error_min")), [0.5, 0.9], accuracy)
    return (
        matched.groupBy("site", "feed")
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select("site", "feed", "n", F.col("_q")[0].alias("p50_abs_error"), F.col("_q")[1].alias("p90_abs_error"))
    )


def approx_distinct_flights(estimates: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct flights per site, feed and issue day."""
    return (
        estimates.filter(F.col("issued_at").isNotNull() & (F.col("entity_id") != ""))
        .groupBy("site", "feed", F.to_date("issued_at").alias("day"))
        .agg(F.approx_count_distinct("entity_id", rsd).cast("double").alias("approx_flights"))
    )


def arrival_profile(actual: DataFrame) -> DataFrame:
    """Mean and peak actual arrivals per site, weekday and 15-minute slot, over training days."""
    rows = actual.filter((F.col("kind") == "arrival") & (F.col("split") == "train"))
    slot = (F.hour("bucket") * 4 + F.floor(F.minute("bucket") / 15)).cast("int")
    return rows.groupBy("site", day_of_week(F.col("bucket")).alias("day_of_week"), slot.alias("slot")).agg(
        F.count("*").alias("n_buckets"),
        F.avg(F.col("n").cast("double")).alias("mean_arrivals"),
        F.max("n").cast("bigint").alias("max_arrivals"),
    )


# --- Expected-result SQL (DuckDB) over the raw tables, used by the tests as an independent check ---

_MATCHED_CTES = f"""{FEATURE_CTES},
landings AS (SELECT site, entity_id, min(event_at) AS arrived_at FROM dedupe_movements WHERE kind = 'arrival' GROUP BY ALL),
msgs AS (SELECT DISTINCT * FROM parsed_estimates
         WHERE issued_at IS NOT NULL AND predicted_at IS NOT NULL AND entity_id <> ''),
matched AS (
  SELECT m.site, m.feed, (epoch(l.arrived_at) - epoch(m.issued_at)) / 60.0 AS lead_min,
         (epoch(m.predicted_at) - epoch(l.arrived_at)) / 60.0 AS error_min
  FROM msgs m JOIN landings l ON l.site = m.site AND l.entity_id = m.entity_id)"""

ESTIMATE_ERROR_BY_LEAD_SQL = f"""WITH {_MATCHED_CTES}
SELECT site, feed, CAST(floor(lead_min / 30) * 30 AS INTEGER) AS lead_band, count(*) AS n,
       avg(error_min) AS mean_error, avg(abs(error_min)) AS mae, sqrt(avg(error_min * error_min)) AS rmse
FROM matched GROUP BY ALL"""

ARRIVAL_PROFILE_SQL = f"""WITH {FEATURE_CTES}
SELECT site, CAST(isodow(bucket) - 1 AS INTEGER) AS day_of_week,
       CAST(hour(bucket) * 4 + minute(bucket) // 15 AS INTEGER) AS slot,
       count(*) AS n_buckets, avg(n) AS mean_arrivals, CAST(max(n) AS BIGINT) AS max_arrivals
FROM actual_counts WHERE kind = 'arrival' AND split = 'train' GROUP BY ALL"""
