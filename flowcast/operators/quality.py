"""Feed-quality reports: file catalog, missing cells, unparseable times, late and repeated rows.

Every report is one aggregation over the raw rows (partial aggregation
before the shuffle); per-column counts are computed as columns of a single
pass and unpivoted only after the aggregate, so rows are never multiplied
by the number of columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.functions.text import is_missing, is_missing_token
from flowcast.functions.times import is_junk_time, parse_time
from flowcast.session import staged
from flowcast.sources.feeds import PROVENANCE, FeedSpec, daily_rows, time_columns_of, with_file_info

CATALOG_COLUMNS = ["feed", "archive", "member", "file_name", "site", "file_date", "split", "is_daily", "row_count"]


def feed_file_catalog(feeds: list[tuple[FeedSpec, DataFrame]]) -> DataFrame:
    """One row per (feed, archive, member) with site, date, split, daily flag and row count."""
    parts = []
    for spec, raw in feeds:
        files = raw.groupBy("archive", "member").agg(F.count("*").alias("row_count"))
        parts.append(with_file_info(files, spec).select(*CATALOG_COLUMNS))
    return reduce(DataFrame.unionByName, parts)


def site_day_completeness(catalog: DataFrame) -> DataFrame:
    """Per (site, file_date, split) delivered by any feed: rows per feed and how many feeds are missing."""
    daily = catalog.filter(F.col("is_daily"))
    rows = {
        f: F.coalesce(F.sum(F.when(F.col("feed") == f, F.col("row_count"))), F.lit(0)).cast("bigint")
        for f in ("tfm", "tbfm", "runways")
    }
    out = daily.groupBy("site", "file_date", "split").agg(*[c.alias(f"{f}_rows") for f, c in rows.items()])
    missing = sum((F.col(f"{f}_rows") == 0).cast("int") for f in rows)
    return out.withColumn("missing_feeds", missing.cast("int"))


def raw_missing_profile(feeds: list[tuple[FeedSpec, DataFrame]]) -> DataFrame:
    """Per (feed, split, column): rows, null cells, empty cells, missing tokens and junk times."""
    parts = []
    for spec, raw in feeds:
        columns = [c for c in raw.columns if c not in PROVENANCE]
        times = set(time_columns_of(columns))
        rows = daily_rows(raw, spec)
        aggs = [F.count("*").alias("n_rows")]
        for i, c in enumerate(columns):
            col = F.col(c)
            aggs += [
                F.count_if(col.isNull()).alias(f"null_{i}"),
                F.count_if(col == "").alias(f"empty_{i}"),
                F.count_if(is_missing_token(col)).alias(f"token_{i}"),
                (F.count_if(is_junk_time(col)) if c in times else F.lit(0).cast("bigint")).alias(f"junk_{i}"),
            ]
        wide = rows.groupBy("split").agg(*aggs)
        long = wide.select(
            F.lit(spec.feed).alias("feed"),
            "split",
            "n_rows",
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.col(f"null_{i}").alias("n_null"),
                            F.col(f"empty_{i}").alias("n_empty"),
                            F.col(f"token_{i}").alias("n_token"),
                            F.col(f"junk_{i}").alias("n_junk"),
                        )
                        for i, c in enumerate(columns)
                    ]
                )
            ).alias("c"),
        )
        parts.append(long.select("feed", "split", "c.column_name", "n_rows", "c.n_null", "c.n_empty", "c.n_token", "c.n_junk"))
    return reduce(DataFrame.unionByName, parts)


def time_parse_quarantine(feeds: list[tuple[FeedSpec, DataFrame]]) -> DataFrame:
    """One row per (source row, time column) whose text is neither missing nor a valid time."""
    parts = []
    for spec, raw in feeds:
        times = time_columns_of([c for c in raw.columns if c not in PROVENANCE])
        rows = daily_rows(raw.select("gufi", "member", "archive", *times), spec)
        cells = rows.select(
            "member",
            "gufi",
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in times])).alias("c"),
        ).select("member", "gufi", "c.column_name", "c.raw_value")
        parts.append(
            cells.filter(is_junk_time(F.col("raw_value"))).select(
                F.lit(spec.feed).alias("feed"), "member", "gufi", "column_name", "raw_value"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _event_time(spec: FeedSpec):
    if spec.feed == "runways":
        return F.coalesce(parse_time(F.col("arrival_runway_actual_time")), parse_time(F.col("departure_runway_actual_time")))
    return parse_time(F.col("timestamp"))


def late_delivery_rows(feeds: list[tuple[FeedSpec, DataFrame]]) -> DataFrame:
    """Per daily file: rows, rows whose event date precedes the file date, and the largest delay in days."""
    parts = []
    for spec, raw in feeds:
        rows = daily_rows(raw, spec).withColumn("_event_day", F.to_date(_event_time(spec)))
        late = F.col("_event_day") < F.col("file_date")
        parts.append(
            rows.groupBy("feed", "split", "site", "file_date").agg(
                F.count("*").alias("n_rows"),
                F.count_if(late).alias("n_late"),
                F.max(F.when(late, F.datediff("file_date", "_event_day"))).cast("int").alias("max_days_late"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def repeated_feed_rows(feeds: list[tuple[FeedSpec, DataFrame]]) -> DataFrame:
    """Rows of daily files that occur more than once, identical in every column (null equals null).

    Most rows occur once, so rows are counted by a hash first, which takes a task much less memory than
    whole rows do.  Only rows whose hash occurs again are compared in full.
    """
    parts = []
    for spec, raw in feeds:
        rows = daily_rows(raw, spec).withColumn("row_hash", F.xxhash64(*raw.columns))
        seen_again = rows.groupBy("row_hash").agg(F.count("*").alias("n")).where("n >= 2").select("row_hash")
        # Stored, so that its size is known when the join is planned.
        rows = rows.join(staged(seen_again, "repeated-hashes"), "row_hash", "left_semi")
        groups = rows.groupBy(*raw.columns, "site").agg(F.count("*").alias("copies"))
        parts.append(
            groups.filter(F.col("copies") >= 2).select(F.lit(spec.feed).alias("feed"), "site", "member", "gufi", "copies")
        )
    return reduce(DataFrame.unionByName, parts)


# --- Expected-result SQL (DuckDB) over the raw tables, used by the tests as an independent check ---

_TIME_RE = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"
_TOKENS_SQL = ", ".join(f"'{t}'" for t in ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "#N/A", "<NA>"))


def _junk_sql(c: str) -> str:
    return (
        f"({c} IS NOT NULL AND {c} <> '' AND {c} NOT IN ({_TOKENS_SQL}) AND NOT coalesce("
        f"regexp_full_match({c}, '{_TIME_RE}') AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false))"
    )


#: File catalog of the three feeds, with the daily-name rule and the file date.
CATALOG_CTES = r"""
suffixes AS (SELECT * FROM (VALUES ('tfm', 'TFM_track_data_set'), ('tbfm', 'TBFM_data_set'),
                                   ('runways', 'runways_data_set')) AS v(feed, suffix)),
files AS (
  SELECT 'tfm' AS feed, archive, member, count(*) AS row_count FROM tfm_track GROUP BY archive, member
  UNION ALL SELECT 'tbfm', archive, member, count(*) FROM tbfm_track GROUP BY archive, member
  UNION ALL SELECT 'runways', archive, member, count(*) FROM runways GROUP BY archive, member),
named AS (SELECT f.*, s.suffix, regexp_extract(member, '[^/]*$') AS file_name FROM files f JOIN suffixes s USING (feed)),
feed_file_catalog AS (
  SELECT feed, archive, member, file_name, split_part(file_name, '_', 1) AS site,
         CASE WHEN regexp_full_match(file_name, '[^_]+_\d{4}-\d{2}-\d{2}\.' || suffix || '\.csv')
              THEN CAST(try_strptime(regexp_extract(file_name, '_(\d{4}-\d{2}-\d{2})\.', 1), '%Y-%m-%d') AS DATE) END
           AS file_date,
         CASE WHEN starts_with(archive, 'test/') THEN 'test' ELSE 'train' END AS split,
         row_count
  FROM named)"""

FEED_FILE_CATALOG_SQL = f"""WITH {CATALOG_CTES}
SELECT feed, archive, member, file_name, site, file_date, split, file_date IS NOT NULL AS is_daily, row_count
FROM feed_file_catalog"""

SITE_DAY_COMPLETENESS_SQL = f"""WITH {CATALOG_CTES},
per_day AS (
  SELECT site, file_date, split,
         CAST(coalesce(sum(row_count) FILTER (WHERE feed = 'tfm'), 0) AS BIGINT) AS tfm_rows,
         CAST(coalesce(sum(row_count) FILTER (WHERE feed = 'tbfm'), 0) AS BIGINT) AS tbfm_rows,
         CAST(coalesce(sum(row_count) FILTER (WHERE feed = 'runways'), 0) AS BIGINT) AS runways_rows
  FROM feed_file_catalog WHERE file_date IS NOT NULL GROUP BY site, file_date, split)
SELECT *, CAST((tfm_rows = 0)::INT + (tbfm_rows = 0)::INT + (runways_rows = 0)::INT AS INTEGER) AS missing_feeds
FROM per_day"""

_DAILY_JOIN = "JOIN feed_file_catalog c ON c.feed = '{feed}' AND c.archive = t.archive AND c.member = t.member AND c.file_date IS NOT NULL"

TIME_PARSE_QUARANTINE_SQL = f"""WITH {CATALOG_CTES},
cells AS (
  SELECT 'tfm' AS feed, t.member, t.gufi, 'timestamp' AS column_name, t.timestamp AS raw_value FROM tfm_track t {_DAILY_JOIN.format(feed='tfm')}
  UNION ALL SELECT 'tfm', t.member, t.gufi, 'arrival_runway_estimated_time', t.arrival_runway_estimated_time FROM tfm_track t {_DAILY_JOIN.format(feed='tfm')}
  UNION ALL SELECT 'tbfm', t.member, t.gufi, 'timestamp', t.timestamp FROM tbfm_track t {_DAILY_JOIN.format(feed='tbfm')}
  UNION ALL SELECT 'tbfm', t.member, t.gufi, 'arrival_runway_sta', t.arrival_runway_sta FROM tbfm_track t {_DAILY_JOIN.format(feed='tbfm')}
  UNION ALL SELECT 'tbfm', t.member, t.gufi, 'arrival_runway_eta', t.arrival_runway_eta FROM tbfm_track t {_DAILY_JOIN.format(feed='tbfm')}
  UNION ALL SELECT 'runways', t.member, t.gufi, 'timestamp', t.timestamp FROM runways t {_DAILY_JOIN.format(feed='runways')}
  UNION ALL SELECT 'runways', t.member, t.gufi, 'arrival_runway_actual_time', t.arrival_runway_actual_time FROM runways t {_DAILY_JOIN.format(feed='runways')}
  UNION ALL SELECT 'runways', t.member, t.gufi, 'departure_runway_actual_time', t.departure_runway_actual_time FROM runways t {_DAILY_JOIN.format(feed='runways')})
SELECT * FROM cells WHERE {_junk_sql('raw_value')}"""


def _valid_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_TIME_RE}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"


LATE_DELIVERY_ROWS_SQL = f"""WITH {CATALOG_CTES},
events AS (
  SELECT 'tfm' AS feed, c.split, c.site, c.file_date, CAST({_valid_sql('t.timestamp')} AS DATE) AS d
  FROM tfm_track t {_DAILY_JOIN.format(feed='tfm')}
  UNION ALL SELECT 'tbfm', c.split, c.site, c.file_date, CAST({_valid_sql('t.timestamp')} AS DATE)
  FROM tbfm_track t {_DAILY_JOIN.format(feed='tbfm')}
  UNION ALL SELECT 'runways', c.split, c.site, c.file_date,
         CAST(coalesce({_valid_sql('t.arrival_runway_actual_time')}, {_valid_sql('t.departure_runway_actual_time')}) AS DATE)
  FROM runways t {_DAILY_JOIN.format(feed='runways')})
SELECT feed, split, site, file_date, count(*) AS n_rows, count(*) FILTER (WHERE d < file_date) AS n_late,
       CAST(max(datediff('day', d, file_date)) FILTER (WHERE d < file_date) AS INTEGER) AS max_days_late
FROM events GROUP BY feed, split, site, file_date"""

REPEATED_FEED_ROWS_SQL = f"""WITH {CATALOG_CTES}
SELECT 'tfm' AS feed, c.site, t.member, t.gufi, count(*) AS copies FROM tfm_track t {_DAILY_JOIN.format(feed='tfm')}
GROUP BY c.site, t.gufi, t.timestamp, t.acid, t.arrival_runway_estimated_time, t.flight_route, t.archive, t.member HAVING count(*) >= 2
UNION ALL
SELECT 'tbfm', c.site, t.member, t.gufi, count(*) FROM tbfm_track t {_DAILY_JOIN.format(feed='tbfm')}
GROUP BY c.site, t.gufi, t.timestamp, t.arrival_runway_sta, t.arrival_runway_eta, t.meter_fix, t.archive, t.member HAVING count(*) >= 2
UNION ALL
SELECT 'runways', c.site, t.member, t.gufi, count(*) FROM runways t {_DAILY_JOIN.format(feed='runways')}
GROUP BY c.site, t.gufi, t.timestamp, t.arrival_runway_actual_time, t.departure_runway_actual_time,
         t.arrival_runway_actual, t.departure_runway_actual, t.archive, t.member HAVING count(*) >= 2"""
