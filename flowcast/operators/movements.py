"""Runway movement logs: parsing, de-duplication and actual count series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.functions.times import parse_time
from flowcast.operators.series import bucket_counts, gap_fill
from flowcast.sources.feeds import RUNWAYS, daily_rows

MOVEMENT_COLUMNS = ["site", "split", "entity_id", "arrived_at", "departed_at"]


def parse_movements(runways_raw: DataFrame) -> DataFrame:
    """Typed movement log: one row per daily-file runway row, repeats included."""
    rows = daily_rows(
        runways_raw.select(
            "gufi", "arrival_runway_actual_time", "departure_runway_actual_time", "archive", "member"
        ),
        RUNWAYS,
    )
    return rows.select(
        "site",
        "split",
        F.coalesce(F.col("gufi"), F.lit("")).alias("entity_id"),
        parse_time(F.col("arrival_runway_actual_time")).alias("arrived_at"),
        parse_time(F.col("departure_runway_actual_time")).alias("departed_at"),
    )


def movement_events(movements: DataFrame) -> DataFrame:
    """One row per arrival and per departure: (site, split, kind, entity_id, event_at), repeats included."""
    events = movements.select(
        "site",
        "split",
        "entity_id",
        F.explode(
            F.array(
                F.struct(F.lit("arrival").alias("kind"), F.col("arrived_at").alias("event_at")),
                F.struct(F.lit("departure").alias("kind"), F.col("departed_at").alias("event_at")),
            )
        ).alias("e"),
    ).select("site", "split", "e.kind", "entity_id", "e.event_at")
    return events.filter(F.col("event_at").isNotNull())


def dedupe_movements(movements: DataFrame) -> DataFrame:
    """Distinct (site, split, kind, entity_id, event_at); each kind filtered on its own time.

    A row with both times gives one arrival and one departure; two different
    times of one flight stay two rows.
    """
    return movement_events(movements).distinct()


def actual_counts(deduped: DataFrame) -> DataFrame:
    """Dense 15-minute counts per (site, split, kind), each on its own span."""
    keys = ["site", "split", "kind"]
    return gap_fill(bucket_counts(deduped, keys, "event_at"), keys).select(*keys, "bucket", "n")


def daily_throughput(deduped: DataFrame) -> DataFrame:
    """Movements per site, split, day and kind."""
    return deduped.groupBy("site", "split", F.to_date("event_at").alias("day"), "kind").agg(
        F.count("*").alias("n")
    )


# --- Expected-result SQL (DuckDB) over the raw tables, used by the tests as an independent check ---

_VALID = r"CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"


def parsed_movements_sql(table: str) -> str:
    """The typed movement log of a raw table."""
    return f"""
  SELECT split_part(fn, '_', 1) AS site,
         CASE WHEN starts_with(archive, 'test/') THEN 'test' ELSE 'train' END AS split,
         coalesce(gufi, '') AS entity_id,
         {_VALID.format(c='arrival_runway_actual_time')} AS arrived_at,
         {_VALID.format(c='departure_runway_actual_time')} AS departed_at
  FROM (SELECT *, regexp_extract(member, '[^/]*$') AS fn FROM {table})
  WHERE regexp_full_match(fn, '[^_]+_\\d{{4}}-\\d{{2}}-\\d{{2}}\\.runways_data_set\\.csv')
    AND try_strptime(regexp_extract(fn, '_(\\d{{4}}-\\d{{2}}-\\d{{2}})\\.', 1), '%Y-%m-%d') IS NOT NULL"""


#: Typed movement log, distinct movements per kind, and dense actual counts.
MOVEMENT_CTES = f"""
parsed_movements AS ({parsed_movements_sql('runways')}),
dedupe_movements AS (
  SELECT DISTINCT site, split, 'arrival' AS kind, entity_id, arrived_at AS event_at
  FROM parsed_movements WHERE arrived_at IS NOT NULL
  UNION
  SELECT DISTINCT site, split, 'departure', entity_id, departed_at
  FROM parsed_movements WHERE departed_at IS NOT NULL),
movement_counts AS (
  SELECT site, split, kind, time_bucket(INTERVAL 15 MINUTE, event_at) AS bucket, count(*) AS n
  FROM dedupe_movements GROUP BY ALL),
movement_spans AS (
  SELECT site, split, kind, unnest(generate_series(min(bucket), max(bucket), INTERVAL 15 MINUTE)) AS bucket
  FROM movement_counts GROUP BY site, split, kind),
actual_counts AS (
  SELECT s.site, s.split, s.kind, s.bucket, CAST(coalesce(c.n, 0) AS BIGINT) AS n
  FROM movement_spans s LEFT JOIN movement_counts c
    ON c.site = s.site AND c.split = s.split AND c.kind = s.kind AND c.bucket = s.bucket)"""

PARSED_MOVEMENTS_SQL = f"WITH {MOVEMENT_CTES} SELECT * FROM parsed_movements"
DEDUPE_MOVEMENTS_SQL = f"WITH {MOVEMENT_CTES} SELECT * FROM dedupe_movements"
ACTUAL_COUNTS_SQL = f"WITH {MOVEMENT_CTES} SELECT * FROM actual_counts"
DAILY_THROUGHPUT_SQL = f"""WITH {MOVEMENT_CTES}
SELECT site, split, CAST(event_at AS DATE) AS day, kind, count(*) AS n FROM dedupe_movements GROUP BY ALL"""
