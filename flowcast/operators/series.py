"""Dense 15-minute count series.

Counting is an aggregation keyed by ``(series keys, bucket)`` whose partial
step runs before the shuffle, so only one row per task and bucket moves.
After it there are at most 96 rows per series and day, and gap filling works
on that small table: each series gets every bucket from its first to its last
counted bucket, 0 where empty, and no rows outside that span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcast.operators.estimates import ESTIMATE_CTES, cycle_messages, fused_snapshot, messages_by_reading
from flowcast.functions.times import (
    BUCKET_SECONDS,
    floor_to_bucket,
    is_input_hour,
    minute_interval,
)


BUCKETS_PER_DAY = 86_400 // BUCKET_SECONDS


def bucket_counts(events: DataFrame, keys: Sequence[str], time_col: str, out: str = "n") -> DataFrame:
    """Events per ``keys`` and 15-minute bucket; null times are ignored."""
    return (
        events.filter(F.col(time_col).isNotNull())
        .groupBy(*keys, floor_to_bucket(F.col(time_col)).alias("bucket"))
        .agg(F.count("*").alias(out))
    )


def gap_fill(counts: DataFrame, keys: Sequence[str], values: Sequence[str] = ("n",)) -> DataFrame:
    """Dense series: every bucket between each series' first and last bucket, 0 where empty.

    Each counted bucket emits itself and the empty buckets up to the next
    counted bucket of its series (found with ``lead``), so the fill needs no
    grid table and no join.  The window holds one series (bounded by its
    time span, not by the number of events).  A gap is cut into days and then
    into buckets, so no row ever holds a whole gap, however far off a time is.
    """
    w = Window.partitionBy(*keys).orderBy("bucket")
    gap = F.unix_seconds(F.lead("bucket").over(w)) - F.unix_seconds("bucket")
    counted = counts.withColumn("_more", F.coalesce(F.floor(gap / BUCKET_SECONDS) - 1, F.lit(0)))
    days = counted.withColumn("_day", F.explode(F.sequence(F.lit(0), F.floor(F.col("_more") / BUCKETS_PER_DAY))))
    left = F.col("_more") - F.col("_day") * BUCKETS_PER_DAY
    slots = days.withColumn("_slot", F.explode(F.sequence(F.lit(0), F.least(left, F.lit(BUCKETS_PER_DAY - 1)))))
    seconds = (F.col("_day") * BUCKETS_PER_DAY + F.col("_slot")) * BUCKET_SECONDS
    spread = slots.select(
        *keys,
        F.col("bucket").alias("_counted"),
        *values,
        F.timestamp_seconds(F.unix_seconds("bucket") + seconds).alias("bucket"),
    )
    own = F.col("bucket") == F.col("_counted")
    return spread.select(
        *keys,
        "bucket",
        *[F.when(own, F.col(v)).otherwise(F.lit(0)).cast("bigint").alias(v) for v in values],
    )


def target_buckets(df: DataFrame, bucket: str = "bucket") -> DataFrame:
    """Keeps buckets outside the input hours: 72 per full day."""
    return df.filter(~is_input_hour(F.hour(bucket)))


PREDICTED_SERIES = (
    ("tfm_arrivals", "tfm_arrival"),
    ("tbfm_arrivals", "tbfm_arrival"),
    ("combined_arrivals", "combined"),
)
PREDICTED_COLUMNS = [
    "site",
    "bucket",
    "tfm_arrivals",
    "tbfm_arrivals",
    "combined_arrivals",
    "hour",
    "minute_interval",
]


def _series_events(snapshot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per flight and non-null series time: (keys, series, at)."""
    return (
        snapshot.select(
            *keys,
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(name).alias("series"), F.col(col).alias("at"))
                        for name, col in PREDICTED_SERIES
                    ]
                )
            ).alias("e"),
        )
        .select(*keys, "e.series", "e.at")
        .filter(F.col("at").isNotNull())
    )


def _pivot_series(dense: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per (keys, bucket) with a count column per series; a series absent there counts 0."""
    aggs = [
        F.coalesce(F.sum(F.when(F.col("series") == name, F.col("n"))), F.lit(0)).cast("bigint").alias(name)
        for name, _ in PREDICTED_SERIES
    ]
    return dense.groupBy(*keys, "bucket").agg(*aggs)


def _with_hour_columns(df: DataFrame) -> DataFrame:
    return df.withColumn("hour", F.hour("bucket").cast("int")).withColumn(
        "minute_interval", minute_interval(F.col("bucket"))
    )


def predicted_counts(snapshot: DataFrame) -> DataFrame:
    """Dense counts of flights predicted to land, per site and target bucket.

    Each of the three series (fallback feed, preferred feed, combined) is dense
    over its own span; the rows are the union of the three spans, a series
    counting 0 outside its own.  Input-hour buckets are removed last, after
    the spans are set.
    """
    counts = bucket_counts(_series_events(snapshot, ["site"]), ["site", "series"], "at")
    dense = gap_fill(counts, ["site", "series"])
    return _with_hour_columns(target_buckets(_pivot_series(dense, ["site"]))).select(*PREDICTED_COLUMNS)


def predicted_counts_as_of_cycle(cycle_snapshot: DataFrame) -> DataFrame:
    """Counts from per-origin fused flights; rows span each site's first to last counted bucket."""
    counts = bucket_counts(_series_events(cycle_snapshot, ["site"]), ["site", "series"], "at")
    per_bucket = _pivot_series(counts, ["site"])
    dense = gap_fill(per_bucket, ["site"], values=[name for name, _ in PREDICTED_SERIES])
    return _with_hour_columns(target_buckets(dense)).select(*PREDICTED_COLUMNS)


def prediction_trend(messages: DataFrame, readings: tuple[int, ...] = (45, 30, 15, 0)) -> DataFrame:
    """How the per-cycle counts of each bucket develop while the estimates of the input hour come in.

    ``readings`` are minutes before the origin, the last of them 0.  Every bucket of
    ``predicted_counts_as_of_cycle`` has a row for each reading, 0 where no flight is predicted yet.
    All readings of a bucket are counted side by side in one row, so no grid is joined.
    """
    seen = messages_by_reading(cycle_messages(messages), readings)
    flights = fused_snapshot(seen, keys=("site", "origin", "minutes_left", "entity_id"))
    counts = bucket_counts(_series_events(flights, ["site", "minutes_left"]), ["site", "minutes_left", "series"], "at")
    names = [name for name, _ in PREDICTED_SERIES]
    columns = {(name, left): f"{name}_{left}" for left in readings for name in names}
    per_bucket = counts.groupBy("site", "bucket").agg(
        *(
            F.coalesce(F.sum(F.when((F.col("series") == name) & (F.col("minutes_left") == left), F.col("n"))), F.lit(0)).alias(column)
            for (name, left), column in columns.items()
        )
    )
    dense = gap_fill(per_bucket, ["site"], values=list(columns.values()))
    # The rows are those between the first and the last bucket with a flight at the origin itself.
    at_origin = F.when(F.greatest(*(F.col(columns[name, 0]) for name in names)) > 0, F.col("bucket"))
    site = Window.partitionBy("site")
    spanned = dense.select("*", F.min(at_origin).over(site).alias("first"), F.max(at_origin).over(site).alias("last"))
    reading = F.explode(
        F.array(
            *(
                F.struct(F.lit(left).alias("minutes_left"), *(F.col(columns[name, left]).alias(name) for name in names))
                for left in readings
            )
        )
    )
    kept = target_buckets(spanned.where("bucket BETWEEN first AND last"))
    return kept.select("site", "bucket", reading.alias("r")).select("site", "bucket", "r.*")


# --- Expected-result SQL (DuckDB) over the raw tables, used by the tests as an independent check ---

#: Dense predicted counts: union of the three series' spans per site, target hours only.
PREDICTED_COUNT_CTES = f"""{ESTIMATE_CTES},
predicted_events AS (
  SELECT site, 'tfm' AS s, tfm_arrival AS t FROM fused_snapshot WHERE tfm_arrival IS NOT NULL
  UNION ALL SELECT site, 'tbfm', tbfm_arrival FROM fused_snapshot WHERE tbfm_arrival IS NOT NULL
  UNION ALL SELECT site, 'combined', combined FROM fused_snapshot WHERE combined IS NOT NULL),
predicted_bucket_counts AS (
  SELECT site, s, time_bucket(INTERVAL 15 MINUTE, t) AS bucket, count(*) AS n FROM predicted_events GROUP BY ALL),
predicted_grid AS (
  SELECT DISTINCT site, bucket FROM (
    SELECT site, unnest(generate_series(min(bucket), max(bucket), INTERVAL 15 MINUTE)) AS bucket
    FROM predicted_bucket_counts GROUP BY site, s)),
predicted_counts AS (
  SELECT g.site, g.bucket,
         CAST(coalesce(a.n, 0) AS BIGINT) AS tfm_arrivals,
         CAST(coalesce(b.n, 0) AS BIGINT) AS tbfm_arrivals,
         CAST(coalesce(c.n, 0) AS BIGINT) AS combined_arrivals,
         CAST(hour(g.bucket) AS INTEGER) AS hour, CAST(minute(g.bucket) // 15 AS INTEGER) AS minute_interval
  FROM predicted_grid g
  LEFT JOIN predicted_bucket_counts a ON a.site = g.site AND a.bucket = g.bucket AND a.s = 'tfm'
  LEFT JOIN predicted_bucket_counts b ON b.site = g.site AND b.bucket = g.bucket AND b.s = 'tbfm'
  LEFT JOIN predicted_bucket_counts c ON c.site = g.site AND c.bucket = g.bucket AND c.s = 'combined'
  WHERE hour(g.bucket) % 4 <> 0)"""

PREDICTED_COUNTS_SQL = f"WITH {PREDICTED_COUNT_CTES} SELECT * FROM predicted_counts"

#: Per-cycle counts: each origin's latest qualifying message per flight, fused, counted; rows span each site's hull.
CYCLE_COUNT_CTES = f"""{ESTIMATE_CTES},
cycle_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY site, feed, origin, entity_id
                                 ORDER BY issued_at DESC, predicted_at DESC) AS rn
    FROM input_hour_messages
    WHERE predicted_at >= origin AND predicted_at < origin + INTERVAL 3 HOUR) WHERE rn = 1),
cycle_fused AS (
  SELECT coalesce(t.site, b.site) AS site, t.predicted_at AS tfm, b.predicted_at AS tbfm,
         CASE WHEN b.entity_id IS NOT NULL THEN b.predicted_at ELSE t.predicted_at END AS comb
  FROM (SELECT * FROM cycle_latest WHERE feed = 'tfm') t
  FULL OUTER JOIN (SELECT * FROM cycle_latest WHERE feed = 'tbfm') b
    ON t.site = b.site AND t.origin = b.origin AND t.entity_id = b.entity_id),
cycle_events AS (
  SELECT site, 'tfm' AS s, time_bucket(INTERVAL 15 MINUTE, tfm) AS bucket FROM cycle_fused WHERE tfm IS NOT NULL
  UNION ALL SELECT site, 'tbfm', time_bucket(INTERVAL 15 MINUTE, tbfm) FROM cycle_fused WHERE tbfm IS NOT NULL
  UNION ALL SELECT site, 'combined', time_bucket(INTERVAL 15 MINUTE, comb) FROM cycle_fused WHERE comb IS NOT NULL),
cycle_counts AS (
  SELECT site, bucket, count(*) FILTER (WHERE s = 'tfm') AS a, count(*) FILTER (WHERE s = 'tbfm') AS b,
         count(*) FILTER (WHERE s = 'combined') AS c
  FROM cycle_events GROUP BY site, bucket),
cycle_grid AS (
  SELECT site, unnest(generate_series(min(bucket), max(bucket), INTERVAL 15 MINUTE)) AS bucket
  FROM cycle_events GROUP BY site),
predicted_counts_cycle AS (
  SELECT g.site, g.bucket, CAST(coalesce(k.a, 0) AS BIGINT) AS tfm_arrivals,
         CAST(coalesce(k.b, 0) AS BIGINT) AS tbfm_arrivals, CAST(coalesce(k.c, 0) AS BIGINT) AS combined_arrivals,
         CAST(hour(g.bucket) AS INTEGER) AS hour, CAST(minute(g.bucket) // 15 AS INTEGER) AS minute_interval
  FROM cycle_grid g LEFT JOIN cycle_counts k ON k.site = g.site AND k.bucket = g.bucket
  WHERE hour(g.bucket) % 4 <> 0)"""

PREDICTED_COUNTS_AS_OF_CYCLE_SQL = f"WITH {CYCLE_COUNT_CTES} SELECT * FROM predicted_counts_cycle"

#: Per-cycle counts as they stood 45, 30, 15 and 0 minutes before each origin.
PREDICTION_TREND_SQL = f"""WITH {CYCLE_COUNT_CTES},
readings AS (SELECT unnest([45, 30, 15, 0]) AS minutes_left),
reading_latest AS (
  SELECT * FROM (
    SELECT m.*, r.minutes_left,
           row_number() OVER (PARTITION BY site, feed, origin, entity_id, minutes_left
                              ORDER BY issued_at DESC, predicted_at DESC) AS rn
    FROM input_hour_messages m, readings r
    WHERE predicted_at >= origin AND predicted_at < origin + INTERVAL 3 HOUR
      AND issued_at < origin - to_minutes(r.minutes_left)) WHERE rn = 1),
reading_events AS (
  SELECT site, minutes_left, feed AS s, time_bucket(INTERVAL 15 MINUTE, predicted_at) AS bucket FROM reading_latest
  UNION ALL
  SELECT site, minutes_left, 'combined', time_bucket(INTERVAL 15 MINUTE,
         coalesce(max(predicted_at) FILTER (WHERE feed = 'tbfm'), max(predicted_at)))
  FROM reading_latest GROUP BY site, minutes_left, origin, entity_id)
SELECT p.site, p.bucket, CAST(r.minutes_left AS INTEGER) AS minutes_left,
       count(*) FILTER (WHERE s = 'tfm') AS tfm_arrivals, count(*) FILTER (WHERE s = 'tbfm') AS tbfm_arrivals,
       count(*) FILTER (WHERE s = 'combined') AS combined_arrivals
FROM predicted_counts_cycle p CROSS JOIN readings r
LEFT JOIN reading_events e ON e.site = p.site AND e.bucket = p.bucket AND e.minutes_left = r.minutes_left
GROUP BY p.site, p.bucket, r.minutes_left"""
