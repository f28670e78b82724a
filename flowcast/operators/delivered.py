"""Looking back at test days once the movements of their held-out hours have been delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.functions.times import floor_to_bucket
from flowcast.operators.features import FEATURE_TABLE_COLUMNS, LABEL
from flowcast.operators.movements import parse_movements
from flowcast.sources.feeds import RUNWAYS, daily_rows


def delivered_days(late: DataFrame) -> DataFrame:
    """``site, day`` of every daily file in the later delivery."""
    return daily_rows(late, RUNWAYS).select("site", F.col("file_date").alias("day")).distinct()


def delivered_arrivals(runways: DataFrame, late: DataFrame) -> DataFrame:
    """``site, bucket, arrived``: distinct arrivals in both deliveries together, whatever their split."""
    both = parse_movements(runways).unionByName(parse_movements(late)).where("arrived_at IS NOT NULL")
    landed = both.select("site", "entity_id", "arrived_at").distinct()
    return landed.groupBy("site", floor_to_bucket(F.col("arrived_at")).alias("bucket")).agg(F.count("*").alias("arrived"))


def with_actual_arrivals(rows: DataFrame, runways: DataFrame, late: DataFrame) -> DataFrame:
    """Keeps the rows (``site, bucket``) of delivered days and adds ``arrived``, 0 where nothing landed."""
    kept = rows.withColumn("day", F.to_date("bucket")).join(delivered_days(late), ["site", "day"], "left_semi")
    found = kept.join(delivered_arrivals(runways, late), ["site", "bucket"], "left")
    return found.withColumn("arrived", F.coalesce("arrived", F.lit(0)).cast("bigint"))


def accuracy_by_site_day(forecast: DataFrame, runways: DataFrame, late: DataFrame) -> DataFrame:
    """Errors of a filled forecast (``site, bucket, Value``) per site and delivered day."""
    error = F.col("Value") - F.col("arrived")
    return with_actual_arrivals(forecast, runways, late).groupBy("site", "day").agg(
        F.count("*").alias("n_requests"),
        F.sum("arrived").alias("actual_arrivals"),
        F.sum("Value").alias("forecast_arrivals"),
        F.avg(error).alias("mean_error"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    )


def extended_training_table(features: DataFrame, runways: DataFrame, late: DataFrame) -> DataFrame:
    """The labelled training rows and the test rows of delivered days, labelled with what landed."""
    train = features.where((F.col("split") == "train") & F.col(LABEL).isNotNull()).select(*FEATURE_TABLE_COLUMNS)
    test = with_actual_arrivals(features.where("split = 'test'"), runways, late).withColumn(LABEL, F.col("arrived"))
    return train.unionByName(test.select(*FEATURE_TABLE_COLUMNS))
