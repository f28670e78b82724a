"""The three raw feeds and their file provenance.

Every raw feed row is one line of a delivered CSV file, kept as text, with
``archive`` (the ZIP it came in) and ``member`` (its path inside the archive).
Only *daily* files, ``SITE_yyyy-MM-dd.<suffix>.csv``, are read by the jobs;
month files with a date range repeat daily rows (including hours held back
from the test days) and must be skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FeedSpec:
    """One raw feed: its table name, file-name suffix and the columns the jobs read."""

    feed: str
    table: str
    suffix: str
    time_columns: tuple[str, ...]


#: Estimate feed used as the fallback (many revisions per flight).
TFM = FeedSpec("tfm", "tfm_track", "TFM_track_data_set", ("timestamp", "arrival_runway_estimated_time"))
#: Preferred estimate feed (fewer flights, fewer revisions).
TBFM = FeedSpec("tbfm", "tbfm_track", "TBFM_data_set", ("timestamp", "arrival_runway_sta", "arrival_runway_eta"))
#: Actual runway movements.
RUNWAYS = FeedSpec(
    "runways",
    "runways",
    "runways_data_set",
    ("timestamp", "arrival_runway_actual_time", "departure_runway_actual_time"),
)
FEEDS = (TFM, TBFM, RUNWAYS)
FEEDS_BY_NAME = {f.feed: f for f in FEEDS}

PROVENANCE = ("archive", "member")


def time_columns_of(columns) -> list[str]:
    """Time columns of a feed: ``timestamp`` and every column ending in _time, _sta or _eta."""
    return [
        c
        for c in columns
        if c == "timestamp" or c.endswith("_time") or c.endswith("_sta") or c.endswith("_eta")
    ]


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_feed(spark: SparkSession, data_dir: str, spec: FeedSpec) -> DataFrame:
    """Raw rows of one feed, every column text, as delivered."""
    return read_table(spark, data_dir, spec.table)


def file_name(member: Column) -> Column:
    """Member path after its last '/'."""
    return F.substring_index(member, "/", -1)


def daily_name_regex(spec: FeedSpec) -> str:
    """A daily file name of ``spec``: ``SITE_yyyy-MM-dd.<suffix>.csv`` with no '_' in SITE."""
    return r"^[^_]+_\d{4}-\d{2}-\d{2}\." + spec.suffix.replace(".", r"\.") + r"\.csv$"


def _date_text(name: Column) -> Column:
    return F.substring(name, F.length(F.substring_index(name, "_", 1)) + 2, 10)


def file_date(spec: FeedSpec, name: Column) -> Column:
    """Date of a daily file name; null for month files, impossible dates and any other name."""
    return F.when(name.rlike(daily_name_regex(spec)), F.try_to_date(_date_text(name), "yyyy-MM-dd"))


def site_of(name: Column) -> Column:
    """The site code: file name before its first '_'."""
    return F.split_part(name, F.lit("_"), F.lit(1))


def split_of(archive: Column) -> Column:
    """'test' for rows of the test archive, else 'train'."""
    return F.when(archive.startswith("test/"), F.lit("test")).otherwise(F.lit("train"))


def with_file_info(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Adds feed, file_name, site, file_date, split and is_daily derived from provenance."""
    name = file_name(F.col("member"))
    date = file_date(spec, name)
    return df.select(
        "*",
        F.lit(spec.feed).alias("feed"),
        name.alias("file_name"),
        site_of(name).alias("site"),
        date.alias("file_date"),
        split_of(F.col("archive")).alias("split"),
        date.isNotNull().alias("is_daily"),
    )


def daily_rows(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Raw rows of daily files only, with feed, site, split and file_date attached.

    The file-name test runs once per row in the filter; the attached columns
    are plain string slices of the same name.
    """
    name = file_name(F.col("member"))
    kept = df.filter(file_date(spec, name).isNotNull())
    return kept.select(
        "*",
        F.lit(spec.feed).alias("feed"),
        site_of(name).alias("site"),
        split_of(F.col("archive")).alias("split"),
        F.to_date(_date_text(name)).alias("file_date"),
    )
