"""Movements of test days that arrive later. All rows are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from flowcast import queries as q
from flowcast.operators.delivered import accuracy_by_site_day

T = dt.datetime


def _runways(spark, rows, day="2022-09-05"):
    member = f"QAAA/QAAA_{day}.runways_data_set.csv"
    columns = "gufi string, timestamp string, arrival_runway_actual_time string, departure_runway_actual_time string, archive string, member string"
    return spark.createDataFrame([(g, "", t, "", "test/archive_test.zip", member) for g, t in rows], columns)


def test_errors_count_distinct_arrivals_of_delivered_days(spark):
    early = _runways(spark, [("a", "2022-09-05 01:05:00"), ("a", "2022-09-05 01:05:00")])
    late = _runways(spark, [("a", "2022-09-05 01:05:00"), ("b", "2022-09-05 01:14:59"), ("c", "2022-09-05 01:15:00")])
    asked = [("QAAA", T(2022, 9, 5, 1), 1.0), ("QAAA", T(2022, 9, 5, 1, 15), 3.0), ("QAAA", T(2022, 9, 6, 1), 9.0), ("QBBB", T(2022, 9, 5, 1), 9.0)]
    forecast = spark.createDataFrame(asked, "site string, bucket timestamp, Value double")
    rows = accuracy_by_site_day(forecast, early, late).collect()
    assert [tuple(r) for r in rows] == [("QAAA", dt.date(2022, 9, 5), 2, 3, 4.0, 0.5, 1.5, 2.5**0.5)]


def test_delivered_test_days_join_the_training_table(spark, data_root):
    data = f"{data_root}/sf0.001"
    table = q.extend_training_data(spark, data)
    features = q.feature_table(spark, data)
    assert table.schema["actual_num_arrivals"].dataType == features.schema["actual_num_arrivals"].dataType
    parts = {r["split"]: (r["n"], r["known"]) for r in table.groupBy("split").agg(F.count("*").alias("n"), F.count("actual_num_arrivals").alias("known")).collect()}
    assert parts["train"][0] == features.where("split = 'train' AND actual_num_arrivals IS NOT NULL").count()
    assert all(n == known > 0 for n, known in parts.values()) and table.select("site", "bucket").distinct().count() == table.count()
