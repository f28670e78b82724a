"""Expected arrivals per bucket: each flight is spread over the buckets it may land in.

How far it is spread follows from the errors of past estimates of the same feed and lead time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcast.functions.times import BUCKET_SECONDS, TARGET_BUCKETS
from flowcast.operators.estimates import fused_snapshot
from flowcast.operators.features import HONEST_FEATURE_CTES

BAND_SECONDS = 1800
_KEYS = ["feed", "band", "day"]


def _band() -> Column:
    """Lead time of an estimate in half hours, rounded down."""
    return F.floor((F.unix_seconds("predicted_at") - F.unix_seconds("issued_at")) / BAND_SECONDS)


def cycle_flights(messages: DataFrame) -> DataFrame:
    """``site, origin, feed, band, day, ahead, flights``: latest estimates of each origin's input hour.

    ``ahead`` is the estimate in seconds after the origin.  The preferred feed's estimate is used where
    there is one.  Blank estimates and blank flight keys are left out.
    """
    known = messages.where("predicted_at IS NOT NULL AND entity_id != ''")
    latest = fused_snapshot(known, keys=("site", "origin", "entity_id")).select(
        "site",
        "origin",
        F.when(F.col("has_tbfm"), "tbfm").otherwise("tfm").alias("feed"),
        F.when(F.col("has_tbfm"), F.col("tbfm_timestamp")).otherwise(F.col("tfm_timestamp")).alias("issued_at"),
        F.col("combined").alias("predicted_at"),
    )
    ahead = F.unix_seconds("predicted_at") - F.unix_seconds("origin")
    return latest.groupBy("site", "origin", "feed", _band().alias("band"), F.to_date("origin").alias("day"), ahead.alias("ahead")).agg(
        F.count("*").alias("flights")
    )


def error_history(matched: DataFrame, days: DataFrame) -> DataFrame:
    """``feed, band, day, error, n``: how often each error (seconds late) had occurred before each day.

    ``days`` holds the days asked for, by feed and band.  Errors so large that they lead out of every target
    hour are set to the nearest such value: they still count, and a band has at most some 20,000
    different errors, however many messages there are.
    """
    late = F.unix_seconds("arrived_at") - F.unix_seconds("predicted_at")
    # An estimate of a band lies between an hour before and the band's end after its origin.
    lowest = -(F.col("band") + 1) * BAND_SECONDS - 1
    highest = TARGET_BUCKETS * BUCKET_SECONDS + 3600 - F.col("band") * BAND_SECONDS
    daily = (
        matched.select("feed", _band().alias("band"), F.to_date("arrived_at").alias("seen"), late.alias("late"))
        .groupBy("feed", "band", "seen", F.greatest(lowest, F.least(highest, "late")).alias("error"))
        .agg(F.count("*").alias("n"))
    )
    by_day = Window.partitionBy("feed", "band", "error").orderBy("seen")
    running = daily.select("feed", "band", "error", "seen", F.lead("seen").over(by_day).alias("next"), F.sum("n").over(by_day).alias("n"))
    asked = days.groupBy("feed", "band").agg(F.collect_set("day").alias("days"))
    valid = F.filter("days", lambda day: (day > F.col("seen")) & (F.col("next").isNull() | (day <= F.col("next"))))
    return running.join(asked, ["feed", "band"]).select("feed", "band", F.explode(valid).alias("day"), "error", "n")


def landing_shares(estimates: DataFrame, history: DataFrame) -> DataFrame:
    """``feed, band, day, ahead, slot, share``: how likely an estimate lands in each bucket after its origin.

    A bucket's share is the number of past errors between its two edges, as seen from the estimate.  Edges
    and errors are sorted together, and a running sum counts the errors below every edge.  Without
    past errors the estimate is taken as it is.
    """
    slots = F.sequence(F.lit(0), F.lit(TARGET_BUCKETS))
    edges = estimates.select(*_KEYS, "ahead", F.explode(slots).alias("slot")).withColumn("error", F.col("slot") * BUCKET_SECONDS - F.col("ahead"))
    both = edges.withColumn("n", F.lit(0).cast("bigint")).unionByName(history, allowMissingColumns=True)
    group = Window.partitionBy(*_KEYS)
    below = F.sum("n").over(group.orderBy("error").rangeBetween(Window.unboundedPreceding, -1))
    counted = both.select(*_KEYS, "ahead", "slot", "error", F.coalesce(below, F.lit(0)).alias("below"), F.sum("n").over(group).alias("total"))
    found = counted.where("slot IS NOT NULL")
    upper = F.lead(F.struct("below", "error")).over(Window.partitionBy(*_KEYS, "ahead").orderBy("slot"))
    here = (F.col("error") <= 0) & (F.col("upper.error") > 0)
    share = F.when(F.col("total") > 0, (F.col("upper.below") - F.col("below")) / F.col("total")).otherwise(here.cast("double"))
    return found.withColumn("upper", upper).where("upper IS NOT NULL").select(*_KEYS, "ahead", "slot", share.alias("share")).where("share > 0")


def expected_counts(flights: DataFrame, matched: DataFrame, buckets: DataFrame) -> DataFrame:
    """``site, bucket, expected_arrivals`` for every row of ``buckets``.

    ``flights`` come from ``cycle_flights``; ``matched`` are estimates with the time their flight landed.  Only
    landings before the origin's day count as past.
    """
    estimates = flights.select(*_KEYS, "ahead").distinct()
    shares = landing_shares(estimates, error_history(matched, estimates.select(*_KEYS).distinct()))
    bucket = F.timestamp_seconds(F.unix_seconds("origin") + F.col("slot") * BUCKET_SECONDS)
    expected = flights.join(shares, [*_KEYS, "ahead"]).groupBy("site", bucket.alias("bucket")).agg(
        F.sum(F.col("flights") * F.col("share")).alias("expected_arrivals")
    )
    return buckets.select("site", "bucket").join(expected, ["site", "bucket"], "left").fillna(0.0, ["expected_arrivals"])


# --- Expected-result SQL (DuckDB) over the raw tables, used by the tests as an independent check ---

EXPECTED_COUNTS_SQL = f"""WITH {HONEST_FEATURE_CTES},
landings AS (SELECT site, entity_id, min(event_at) AS arrived_at FROM dedupe_movements WHERE kind = 'arrival' GROUP BY ALL),
past AS (
  SELECT m.feed, floor((epoch(m.predicted_at) - epoch(m.issued_at)) / 1800) AS band, l.arrived_at, l.arrived_at - m.predicted_at AS error
  FROM (SELECT DISTINCT * FROM parsed_estimates WHERE issued_at IS NOT NULL AND predicted_at IS NOT NULL AND entity_id <> '') m
  JOIN landings l ON l.site = m.site AND l.entity_id = m.entity_id),
flights AS (
  SELECT site, origin, entity_id, feed, predicted_at, floor((epoch(predicted_at) - epoch(issued_at)) / 1800) AS band
  FROM (SELECT *, row_number() OVER (PARTITION BY site, origin, entity_id
                                     ORDER BY feed = 'tbfm' DESC, issued_at DESC, predicted_at DESC) AS rn
        FROM input_hour_messages WHERE predicted_at IS NOT NULL AND entity_id <> '') WHERE rn = 1),
landing_times AS (
  SELECT f.site, f.origin, f.predicted_at + coalesce(p.error, INTERVAL 0 SECOND) AS lands_at,
         1.0::DOUBLE / count(*) OVER (PARTITION BY f.site, f.origin, f.entity_id) AS share
  FROM flights f LEFT JOIN past p ON p.feed = f.feed AND p.band = f.band AND p.arrived_at < date_trunc('day', f.origin)),
expected AS (
  SELECT site, time_bucket(INTERVAL 15 MINUTE, lands_at) AS bucket, sum(share) AS n
  FROM landing_times WHERE lands_at >= origin AND lands_at < origin + INTERVAL 3 HOUR GROUP BY ALL)
SELECT c.site, c.bucket, coalesce(e.n, 0.0) AS expected_arrivals
FROM predicted_counts_cycle c LEFT JOIN expected e ON e.site = c.site AND e.bucket = c.bucket"""
