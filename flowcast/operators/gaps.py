"""Stretches in which a site's movement feed was silent although flights should have landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcast.functions.times import BUCKET_SECONDS, floor_to_bucket
from flowcast.operators.features import FEATURE_CTES
from flowcast.operators.movements import parsed_movements_sql


def silent_stretches(movements: DataFrame, shortest_minutes: int = 60) -> DataFrame:
    """``site, silent_from, silent_until``: successive movements of a site at least ``shortest_minutes`` apart.

    Movements are first reduced to the first and last of each 15-minute bucket, which a gap of that
    length or more always crosses, so that a site's window holds one row per bucket, whatever its traffic.
    """
    if shortest_minutes * 60 < BUCKET_SECONDS:
        raise ValueError(f"gaps shorter than {BUCKET_SECONDS // 60} minutes can't be told")
    ends = movements.groupBy("site", floor_to_bucket(F.col("event_at")).alias("bucket")).agg(
        F.min("event_at").alias("first"), F.max("event_at").alias("silent_from")
    )
    following = F.lead("first").over(Window.partitionBy("site").orderBy("bucket"))
    gaps = ends.select("site", "silent_from", following.alias("silent_until"))
    return gaps.where(F.unix_seconds("silent_until") - F.unix_seconds("silent_from") >= shortest_minutes * 60)


def movement_gaps(movements: DataFrame, snapshot: DataFrame, labels: DataFrame, shortest_minutes: int = 60) -> DataFrame:
    """Silent stretches in which flights were expected, with the training rows whose label 0 may be false.

    ``movements`` are all that were delivered, ``snapshot`` has one row per flight with its ``combined``
    estimate, and ``labels`` are the training rows.  A flight is missing if it never landed in the feed.
    The time before a site's first and after its last movement is no gap.
    """
    landed = movements.where("kind = 'arrival'").select("site", "entity_id").distinct()
    missing = snapshot.where("entity_id != '' AND combined IS NOT NULL").join(landed, ["site", "entity_id"], "left_anti")
    flights = missing.select("site", F.lit(True).alias("flight"), F.col("combined").alias("at"))
    rows = flights.unionByName(labels.select("site", F.lit(False).alias("flight"), F.col("bucket").alias("at")))
    # Gaps are spread over the buckets they touch, which turns the search by time into a join by equality.
    step = F.expr(f"INTERVAL {BUCKET_SECONDS} SECONDS")
    touched = F.sequence(floor_to_bucket(F.col("silent_from")), floor_to_bucket(F.col("silent_until")), step)
    spread = silent_stretches(movements, shortest_minutes).withColumn("bucket", F.explode(touched))
    inside = rows.withColumn("bucket", floor_to_bucket(F.col("at"))).join(spread, ["site", "bucket"]).where("at > silent_from")
    whole_bucket = F.col("at") + step <= F.col("silent_until")
    return (
        inside.groupBy("site", "silent_from", "silent_until")
        .agg(
            F.count_if(F.col("flight") & (F.col("at") < F.col("silent_until"))).alias("missing_arrivals"),
            F.count_if(~F.col("flight") & whole_bucket).alias("training_rows"),
        )
        .where("missing_arrivals > 0")
        .select(
            "site", "silent_from", "silent_until",
            F.floor((F.unix_seconds("silent_until") - F.unix_seconds("silent_from")) / 60).alias("minutes"),
            "missing_arrivals", "training_rows",
        )
    )


# --- Expected-result SQL (DuckDB) over the raw tables, used by the tests as an independent check ---

MOVEMENT_GAPS_SQL = f"""WITH {FEATURE_CTES},
delivered AS (
  SELECT site, entity_id, arrived_at, departed_at FROM parsed_movements
  UNION ALL SELECT site, entity_id, arrived_at, departed_at FROM ({parsed_movements_sql('runways_late')})),
moved AS (
  SELECT site, arrived_at AS event_at FROM delivered WHERE arrived_at IS NOT NULL
  UNION SELECT site, departed_at FROM delivered WHERE departed_at IS NOT NULL),
gaps AS (
  SELECT * FROM (
    SELECT site, event_at AS silent_from, lead(event_at) OVER (PARTITION BY site ORDER BY event_at) AS silent_until FROM moved)
  WHERE silent_until >= silent_from + INTERVAL 60 MINUTE),
counted AS (
  SELECT g.*,
         (SELECT count(*) FROM fused_snapshot f
          WHERE f.site = g.site AND f.entity_id <> '' AND f.combined > g.silent_from AND f.combined < g.silent_until
            AND NOT EXISTS (SELECT 1 FROM delivered d
                            WHERE d.site = f.site AND d.entity_id = f.entity_id AND d.arrived_at IS NOT NULL)) AS missing_arrivals,
         (SELECT count(*) FROM feature_table t
          WHERE t.site = g.site AND t.split = 'train' AND t.actual_num_arrivals IS NOT NULL
            AND t.bucket > g.silent_from AND t.bucket + INTERVAL 15 MINUTE <= g.silent_until) AS training_rows
  FROM gaps g)
SELECT site, silent_from, silent_until, CAST(floor((epoch(silent_until) - epoch(silent_from)) / 60) AS BIGINT) AS minutes,
       missing_arrivals, training_rows
FROM counted WHERE missing_arrivals > 0"""
