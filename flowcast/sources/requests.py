"""The forecast request template: one row per site, day, origin and horizon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowcast.functions.requests import (
    request_bucket,
    request_horizon,
    request_origin,
    request_site,
)


def read_template(spark: SparkSession, path: str) -> DataFrame:
    """Template rows ``(id, value)`` with ``ordinal``, their 0-based position as stored.

    The position comes from Parquet row indexes: a file's rows are numbered
    in the file, and files are offset by the row counts of the files before
    them in path order.  Only the small per-file count table is ordered as a
    whole, so the numbering stays distributed however large the template.
    """
    raw = spark.read.parquet(path).select(
        "id",
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    offsets = (
        raw.groupBy("_file")
        .agg(F.count("*").alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_file", "_offset")
    )
    return raw.join(offsets, "_file").select(
        "id", (F.col("_offset") + F.col("_row")).cast("bigint").alias("ordinal"), F.col("value").cast("double")
    )


DECODED_COLUMNS = ["id", "ordinal", "site", "origin", "horizon_min", "bucket", "value"]


def decode_requests(template: DataFrame) -> DataFrame:
    """Site, origin, horizon and target bucket of each request; template order is kept in ``ordinal``."""
    c = F.col("id")
    return template.select(
        "id",
        "ordinal",
        request_site(c).alias("site"),
        request_origin(c).alias("origin"),
        request_horizon(c).alias("horizon_min"),
        request_bucket(c).alias("bucket"),
        "value",
    )
