"""Decoding forecast request IDs of the form ``SITE_yyMMdd_HHmm_m``.

``m`` (15-180) is the minute at which the requested bucket *ends*, counted from
the origin ``yyMMdd_HHmm``; the bucket starts ``m - 15`` minutes after it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowcast.functions.times import add_minutes


def request_site(request_id: Column) -> Column:
    return F.split_part(request_id, F.lit("_"), F.lit(1))


def request_origin(request_id: Column) -> Column:
    """Origin time; two-digit years read as 2000-2099.  Malformed IDs give null."""
    stamp = F.concat_ws(
        "_",
        F.split_part(request_id, F.lit("_"), F.lit(2)),
        F.split_part(request_id, F.lit("_"), F.lit(3)),
    )
    return F.try_to_timestamp(stamp, F.lit("yyMMdd_HHmm"))


def request_horizon(request_id: Column) -> Column:
    return F.split_part(request_id, F.lit("_"), F.lit(4)).try_cast("int")


def request_bucket(request_id: Column) -> Column:
    return add_minutes(request_origin(request_id), request_horizon(request_id) - 15)
