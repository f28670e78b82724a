"""Estimate logs: parsing, input-hour selection, latest message per flight, feed fusion.

Key columns are ``(site, feed, entity_id)``.  Flights are the unit of the big
shuffles.  A single key may be very hot (the blank flight key of unmatched
tracks gathers a tenth or more of a feed), so every reduction here is an
aggregation, whose partial map-side step collapses a hot key to one row per
task before the shuffle, rather than a window, which would send all of a
key's rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcast.functions.times import (
    input_hour_origin,
    is_input_hour,
    parse_time,
)
from flowcast.sources.feeds import TBFM, TFM, daily_rows

#: Column of each estimate feed that holds its predicted runway arrival.
PREDICTED_COLUMN = {"tfm": "arrival_runway_estimated_time", "tbfm": "arrival_runway_sta"}

ESTIMATE_COLUMNS = ["site", "split", "feed", "entity_id", "issued_at", "predicted_at"]


def _estimate_rows(raw: DataFrame, spec, input_hours_only: bool) -> DataFrame:
    pred = PREDICTED_COLUMN[spec.feed]
    rows = raw.select("gufi", "timestamp", pred, "archive", "member")
    if input_hours_only:
        # Cheap text test first: only about a quarter of the messages are issued in an
        # input hour, so the costlier checks and parsing below run on those alone.
        rows = rows.filter(F.substring("timestamp", 12, 2).isin(*INPUT_HOUR_TEXT))
    return daily_rows(rows, spec).select(
        "site",
        "split",
        F.lit(spec.feed).alias("feed"),
        F.coalesce(F.col("gufi"), F.lit("")).alias("entity_id"),
        parse_time(F.col("timestamp")).alias("issued_at"),
        parse_time(F.col(pred)).alias("predicted_at"),
    )


#: Hour text of the input hours, as it appears at offset 12 of a time cell.
INPUT_HOUR_TEXT = ("00", "04", "08", "12", "16", "20")


def parse_estimates(tfm_raw: DataFrame, tbfm_raw: DataFrame, input_hours_only: bool = False) -> DataFrame:
    """Typed estimate log of both feeds: one row per daily-file message.

    Missing cells, tokens and junk read as null; a null flight key becomes ''.
    Only the columns used are read from each raw table.  With
    ``input_hours_only`` rows whose issue-time text is outside the input
    hours are dropped before any parsing.
    """
    return _estimate_rows(tfm_raw, TFM, input_hours_only).unionByName(
        _estimate_rows(tbfm_raw, TBFM, input_hours_only)
    )


def input_hour_messages(estimates: DataFrame) -> DataFrame:
    """Messages issued in the input hours (00, 04, ... 20 h), tagged with the origin they feed."""
    return estimates.filter(
        F.col("issued_at").isNotNull() & is_input_hour(F.hour("issued_at"))
    ).withColumn("origin", input_hour_origin(F.col("issued_at")))


#: Moves all times from year 1 on above 0, which stands for a missing time.
_TIME_SHIFT = 10**11
_TIME_RANGE = 10**12


def _latest() -> Column:
    """Ordering key of a message: later issue wins, ties go to the later prediction.

    Both times (in seconds) are packed into one decimal, which lets Spark aggregate by hashing
    instead of sorting every message.  A missing prediction loses a tie, yet still wins in a later message.
    """
    issued, predicted = (
        F.coalesce(F.unix_seconds(c) + _TIME_SHIFT, F.lit(0)).cast("decimal(24,0)") for c in ("issued_at", "predicted_at")
    )
    return (issued * F.lit(_TIME_RANGE).cast("decimal(13,0)") + predicted).cast("decimal(38,0)")


def _times(key: str) -> tuple[Column, Column]:
    """The issue time and the predicted time of a packed key."""
    issued = F.call_function("div", F.col(key), F.lit(_TIME_RANGE).cast("decimal(13,0)"))
    predicted = (F.col(key) % F.lit(_TIME_RANGE).cast("decimal(13,0)")).cast("bigint")
    return tuple(F.when(c > 0, F.timestamp_seconds(c - _TIME_SHIFT)) for c in (issued, predicted))


def latest_estimate(messages: DataFrame, keys=("site", "feed", "entity_id")) -> DataFrame:
    """Each flight's latest message per ``keys``, keeping a blank estimate when it is latest."""
    issued, predicted = _times("m")
    return (
        messages.groupBy(*keys)
        .agg(F.max(_latest()).alias("m"))
        .select(*keys, issued.alias("issued_at"), predicted.alias("predicted_at"))
    )


FUSED_COLUMNS = [
    "site",
    "entity_id",
    "tfm_arrival",
    "tfm_timestamp",
    "tbfm_arrival",
    "tbfm_timestamp",
    "combined",
]


def fused_snapshot(messages: DataFrame, fallback: str = "absent", keys=("site", "entity_id")) -> DataFrame:
    """One row per flight with its latest message of each feed side by side.

    The latest message of both feeds is found in a single aggregation keyed by
    the flight, so the full outer join of the two feeds costs no extra shuffle.

    ``fallback='absent'`` (default): the combined estimate is the preferred
    feed's whenever the flight has a preferred-feed row, even a blank one; the
    fallback feed is used only for flights the preferred feed lacks.
    ``fallback='null'``: the fallback feed also replaces a null preferred estimate.
    """
    if fallback not in ("absent", "null"):
        raise ValueError("fallback must be 'absent' or 'null'")
    agg = messages.groupBy(*keys).agg(
        F.max(F.when(F.col("feed") == "tfm", _latest())).alias("tfm"),
        F.max(F.when(F.col("feed") == "tbfm", _latest())).alias("tbfm"),
    )
    (tfm_issued, tfm_predicted), (tbfm_issued, tbfm_predicted) = _times("tfm"), _times("tbfm")
    if fallback == "absent":
        combined = F.when(F.col("tbfm").isNotNull(), tbfm_predicted).otherwise(tfm_predicted)
    else:
        combined = F.coalesce(tbfm_predicted, tfm_predicted)
    return agg.select(
        *keys,
        tfm_predicted.alias("tfm_arrival"),
        tfm_issued.alias("tfm_timestamp"),
        tbfm_predicted.alias("tbfm_arrival"),
        tbfm_issued.alias("tbfm_timestamp"),
        combined.alias("combined"),
        F.col("tbfm").isNotNull().alias("has_tbfm"),
        F.col("tfm").isNotNull().alias("has_tfm"),
    )


def blocked_fallback(snapshot: DataFrame) -> DataFrame:
    """Flights whose blank latest preferred estimate hides a filled fallback estimate."""
    return snapshot.filter(
        F.col("has_tbfm") & F.col("tbfm_arrival").isNull() & F.col("tfm_arrival").isNotNull()
    ).select("site", "entity_id", "tfm_arrival", "tbfm_timestamp")


def stale_latest_estimates(latest: DataFrame) -> DataFrame:
    """Latest estimates issued after the time they predict (they leak later knowledge)."""
    lag_seconds = F.unix_seconds("issued_at") - F.unix_seconds("predicted_at")
    return latest.filter(
        F.col("predicted_at").isNotNull() & (F.col("predicted_at") < F.col("issued_at"))
    ).select(
        "site",
        "feed",
        "entity_id",
        "issued_at",
        "predicted_at",
        F.floor(lag_seconds / 60).cast("bigint").alias("lag_min"),
        (~is_input_hour(F.hour("predicted_at"))).alias("in_target"),
    )


def cycle_messages(messages: DataFrame, target_hours: int = 3) -> DataFrame:
    """Input-hour messages that predict a time inside their own origin's target hours."""
    return messages.filter(
        (F.col("predicted_at") >= F.col("origin"))
        & (F.col("predicted_at") < F.timestamp_add("HOUR", F.lit(target_hours), F.col("origin")))
    )


def messages_by_reading(messages: DataFrame, readings: tuple[int, ...]) -> DataFrame:
    """Repeats each message for every reading (minutes before its origin) taken after it was issued."""
    taken = F.filter(
        F.array(*map(F.lit, readings)), lambda left: F.col("issued_at") < F.timestamp_add("MINUTE", -left, F.col("origin"))
    )
    return messages.withColumn("minutes_left", F.explode(taken))


def latest_estimate_as_of_cycle(messages: DataFrame) -> DataFrame:
    """Per origin, each flight's latest qualifying message of that origin's input hour."""
    return latest_estimate(cycle_messages(messages), keys=("site", "feed", "origin", "entity_id")).select(
        "site", "feed", "origin", "entity_id", "issued_at", "predicted_at"
    )


def feed_coverage(snapshot: DataFrame, movements: DataFrame) -> DataFrame:
    """Per site: flights per feed, flights in both, and how many of them landed."""
    landed = (
        movements.filter(F.col("arrived_at").isNotNull())
        .select("site", "entity_id")
        .distinct()
        .withColumn("landed", F.lit(True))
    )
    return (
        snapshot.select("site", "entity_id", "has_tfm", "has_tbfm")
        .join(landed, ["site", "entity_id"], "left")
        .groupBy("site")
        .agg(
            F.count("*").alias("n_flights"),
            F.count_if(F.col("has_tfm") & ~F.col("has_tbfm")).alias("n_tfm_only"),
            F.count_if(~F.col("has_tfm") & F.col("has_tbfm")).alias("n_tbfm_only"),
            F.count_if(F.col("has_tfm") & F.col("has_tbfm")).alias("n_both"),
            F.count_if(F.col("landed").isNotNull()).alias("n_landed"),
        )
    )


# --- Expected-result SQL (DuckDB) over the raw tables, used by the tests as an independent check ---

_VALID = r"CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"


def _daily_sql(table: str, suffix: str) -> str:
    return (
        f"(SELECT *, regexp_extract(member, '[^/]*$') AS fn FROM {table}) "
        f"WHERE regexp_full_match(fn, '[^_]+_\\d{{4}}-\\d{{2}}-\\d{{2}}\\.{suffix}\\.csv') "
        "AND try_strptime(regexp_extract(fn, '_(\\d{4}-\\d{2}-\\d{2})\\.', 1), '%Y-%m-%d') IS NOT NULL"
    )


#: Typed estimate log, input-hour messages, latest message per flight and feed, fused snapshot.
ESTIMATE_CTES = f"""
parsed_estimates AS (
  SELECT split_part(fn, '_', 1) AS site,
         CASE WHEN starts_with(archive, 'test/') THEN 'test' ELSE 'train' END AS split,
         'tfm' AS feed, coalesce(gufi, '') AS entity_id,
         {_VALID.format(c='timestamp')} AS issued_at,
         {_VALID.format(c='arrival_runway_estimated_time')} AS predicted_at
  FROM {_daily_sql('tfm_track', 'TFM_track_data_set')}
  UNION ALL
  SELECT split_part(fn, '_', 1),
         CASE WHEN starts_with(archive, 'test/') THEN 'test' ELSE 'train' END,
         'tbfm', coalesce(gufi, ''),
         {_VALID.format(c='timestamp')},
         {_VALID.format(c='arrival_runway_sta')}
  FROM {_daily_sql('tbfm_track', 'TBFM_data_set')}),
input_hour_messages AS (
  SELECT *, date_trunc('hour', issued_at) + INTERVAL 1 HOUR AS origin
  FROM parsed_estimates WHERE issued_at IS NOT NULL AND hour(issued_at) % 4 = 0),
latest_estimate AS (
  SELECT site, feed, entity_id, issued_at, predicted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY site, feed, entity_id
                                 ORDER BY issued_at DESC, predicted_at DESC NULLS LAST) AS rn
    FROM input_hour_messages) WHERE rn = 1),
fused_base AS (
  SELECT coalesce(t.site, b.site) AS site, coalesce(t.entity_id, b.entity_id) AS entity_id,
         t.predicted_at AS tfm_arrival, t.issued_at AS tfm_timestamp,
         b.predicted_at AS tbfm_arrival, b.issued_at AS tbfm_timestamp,
         b.entity_id IS NOT NULL AS has_tbfm
  FROM (SELECT * FROM latest_estimate WHERE feed = 'tfm') t
  FULL OUTER JOIN (SELECT * FROM latest_estimate WHERE feed = 'tbfm') b
    ON t.site = b.site AND t.entity_id = b.entity_id),
fused_snapshot AS (
  SELECT site, entity_id, tfm_arrival, tfm_timestamp, tbfm_arrival, tbfm_timestamp,
         CASE WHEN has_tbfm THEN tbfm_arrival ELSE tfm_arrival END AS combined
  FROM fused_base)"""

PARSED_ESTIMATES_SQL = f"WITH {ESTIMATE_CTES} SELECT * FROM parsed_estimates"
INPUT_HOUR_MESSAGES_SQL = f"WITH {ESTIMATE_CTES} SELECT * FROM input_hour_messages"
LATEST_ESTIMATE_SQL = f"WITH {ESTIMATE_CTES} SELECT * FROM latest_estimate"
FUSED_SNAPSHOT_SQL = f"WITH {ESTIMATE_CTES} SELECT * FROM fused_snapshot"
FUSED_SNAPSHOT_NULL_FALLBACK_SQL = f"""WITH {ESTIMATE_CTES}
SELECT site, entity_id, tfm_arrival, tfm_timestamp, tbfm_arrival, tbfm_timestamp,
       coalesce(tbfm_arrival, tfm_arrival) AS combined FROM fused_base"""
BLOCKED_FALLBACK_SQL = f"""WITH {ESTIMATE_CTES}
SELECT site, entity_id, tfm_arrival, tbfm_timestamp FROM fused_base
WHERE has_tbfm AND tbfm_arrival IS NULL AND tfm_arrival IS NOT NULL"""
STALE_LATEST_ESTIMATES_SQL = f"""WITH {ESTIMATE_CTES}
SELECT site, feed, entity_id, issued_at, predicted_at,
       CAST(floor((epoch(issued_at) - epoch(predicted_at)) / 60) AS BIGINT) AS lag_min,
       hour(predicted_at) % 4 <> 0 AS in_target
FROM latest_estimate WHERE predicted_at IS NOT NULL AND predicted_at < issued_at"""
LATEST_ESTIMATE_AS_OF_CYCLE_SQL = f"""WITH {ESTIMATE_CTES}
SELECT site, feed, origin, entity_id, issued_at, predicted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY site, feed, origin, entity_id
                               ORDER BY issued_at DESC, predicted_at DESC) AS rn
  FROM input_hour_messages
  WHERE predicted_at >= origin AND predicted_at < origin + INTERVAL 3 HOUR) WHERE rn = 1"""

FEED_COVERAGE_SQL = f"""WITH {ESTIMATE_CTES},
landed AS (
  SELECT DISTINCT split_part(regexp_extract(member, '[^/]*$'), '_', 1) AS site, coalesce(gufi, '') AS entity_id
  FROM runways
  WHERE regexp_full_match(regexp_extract(member, '[^/]*$'), '[^_]+_\\d{{4}}-\\d{{2}}-\\d{{2}}\\.runways_data_set\\.csv')
    AND try_strptime(regexp_extract(regexp_extract(member, '[^/]*$'), '_(\\d{{4}}-\\d{{2}}-\\d{{2}})\\.', 1), '%Y-%m-%d') IS NOT NULL
    AND {_VALID.format(c='arrival_runway_actual_time')} IS NOT NULL)
SELECT f.site, count(*) AS n_flights,
       count(*) FILTER (WHERE tfm_timestamp IS NOT NULL AND NOT has_tbfm) AS n_tfm_only,
       count(*) FILTER (WHERE tfm_timestamp IS NULL AND has_tbfm) AS n_tbfm_only,
       count(*) FILTER (WHERE tfm_timestamp IS NOT NULL AND has_tbfm) AS n_both,
       count(l.entity_id) AS n_landed
FROM fused_base f LEFT JOIN landed l ON l.site = f.site AND l.entity_id = f.entity_id
GROUP BY f.site"""
