"""Hand-worked cases for the semantics that are easy to get wrong.

All rows here are made up for the tests: flight keys, sites and times are invented.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowcast.functions import requests as rq
from flowcast.functions import times
from flowcast.operators import estimates as est
from flowcast.operators import features as feat
from flowcast.operators import forecast as fc
from flowcast.operators import series
from flowcast.operators import validation as val
from flowcast.sources.feeds import TBFM, TFM, daily_rows

T = dt.datetime
TFM_COLS = ["gufi", "timestamp", "acid", "arrival_runway_estimated_time", "flight_route", "archive", "member"]
TBFM_COLS = ["gufi", "timestamp", "arrival_runway_sta", "arrival_runway_eta", "meter_fix", "archive", "member"]
DAY = "QAAA/QAAA_2022-09-01"


def tfm_rows(spark, rows):
    return spark.createDataFrame(
        [(g, ts, "", pred, "", "train/archive_train_QAAA.zip", f"{DAY}.TFM_track_data_set.csv") for g, ts, pred in rows],
        ",".join(f"{c} string" for c in TFM_COLS),
    )


def tbfm_rows(spark, rows):
    return spark.createDataFrame(
        [(g, ts, pred, "", "", "train/archive_train_QAAA.zip", f"{DAY}.TBFM_data_set.csv") for g, ts, pred in rows],
        ",".join(f"{c} string" for c in TBFM_COLS),
    )


def snapshot(spark, tfm, tbfm, fallback="absent"):
    msgs = est.input_hour_messages(est.parse_estimates(tfm_rows(spark, tfm), tbfm_rows(spark, tbfm)))
    return {r["entity_id"]: r for r in est.fused_snapshot(msgs, fallback=fallback).collect()}


def test_parse_time_is_strict(spark):
    cells = ["2022-09-30 12:00:00", "2022-09-31 12:00:00", "25:61:00", "TBD", "", "NA", " 2022-09-30 12:00:00", None]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(times.parse_time(F.col("c"))).collect()]
    assert got == [T(2022, 9, 30, 12)] + [None] * 7
    junk = [r[0] for r in df.select(times.is_junk_time(F.col("c"))).collect()]
    assert junk == [False, True, True, True, False, False, True, False]


def test_month_files_are_skipped(spark):
    names = [
        "QAAA/QAAA_2022-09-01.TBFM_data_set.csv",
        "QAAA/QAAA_2022-09-01_2022-09-30.TBFM_data_set.csv",
        "QAAA/QAAA_2022-09-31.TBFM_data_set.csv",
        "QAAA/QA_B_2022-09-01.TBFM_data_set.csv",
    ]
    df = spark.createDataFrame([("g", "train/x.zip", m) for m in names], "gufi string, archive string, member string")
    kept = [r["member"] for r in daily_rows(df, TBFM).collect()]
    assert kept == names[:1]


def test_input_hour_boundaries(spark):
    rows = [("A", "2022-09-01 00:59:59", "2022-09-01 02:00:00"), ("B", "2022-09-01 01:00:00", "2022-09-01 02:00:00"),
            ("C", "2022-09-01 04:00:00", "2022-09-01 06:00:00"), ("D", "", "2022-09-01 06:00:00")]
    msgs = est.input_hour_messages(est.parse_estimates(tfm_rows(spark, rows), tbfm_rows(spark, [])))
    got = {r["entity_id"]: r["origin"] for r in msgs.collect()}
    assert got == {"A": T(2022, 9, 1, 1), "C": T(2022, 9, 1, 5)}


def test_blank_latest_estimate_wins_and_ties_go_to_later_prediction(spark):
    snap = snapshot(
        spark,
        [("A", "2022-09-01 00:10:00", "2022-09-01 01:20:00"), ("A", "2022-09-01 00:40:00", ""),
         ("B", "2022-09-01 00:10:00", "2022-09-01 01:20:00"), ("B", "2022-09-01 00:10:00", "2022-09-01 01:40:00"),
         ("B", "2022-09-01 00:10:00", "nan")],
        [],
    )
    assert snap["A"]["tfm_arrival"] is None
    assert snap["B"]["tfm_arrival"] == T(2022, 9, 1, 1, 40)


def test_fallback_rules(spark):
    tfm = [("A", "2022-09-01 00:10:00", "2022-09-01 01:20:00"), ("B", "2022-09-01 00:10:00", "2022-09-01 01:20:00")]
    tbfm = [("B", "2022-09-01 00:20:00", "NULL")]
    absent = snapshot(spark, tfm, tbfm)
    assert absent["A"]["combined"] == T(2022, 9, 1, 1, 20)
    assert absent["B"]["combined"] is None
    corrected = snapshot(spark, tfm, tbfm, fallback="null")
    assert corrected["B"]["combined"] == T(2022, 9, 1, 1, 20)


def test_bucket_boundaries_and_gap_fill(spark):
    events = spark.createDataFrame(
        [("S", T(2022, 9, 1, 1, 14, 59)), ("S", T(2022, 9, 1, 1, 15)), ("S", T(2022, 9, 1, 1, 50)), ("S", None)],
        "site string, t timestamp",
    )
    dense = series.gap_fill(series.bucket_counts(events, ["site"], "t"), ["site"])
    got = sorted((r["bucket"], r["n"]) for r in dense.collect())
    assert got == [(T(2022, 9, 1, 1, 0), 1), (T(2022, 9, 1, 1, 15), 1), (T(2022, 9, 1, 1, 30), 0), (T(2022, 9, 1, 1, 45), 1)]


def test_gap_filled_counts_sum_to_events_and_ignore_partitioning(spark):
    rows = [("S", T(2022, 9, 1) + dt.timedelta(minutes=37 * i)) for i in range(200)] + [("R", T(2022, 9, 3, 5))]
    events = spark.createDataFrame(rows, "site string, t timestamp")
    a = series.gap_fill(series.bucket_counts(events, ["site"], "t"), ["site"])
    b = series.gap_fill(series.bucket_counts(events.repartition(7), ["site"], "t"), ["site"])
    assert a.agg(F.sum("n")).first()[0] == len(rows)
    assert sorted(a.collect()) == sorted(b.collect())


@pytest.mark.parametrize("hour,expected", [(0, 21), (1, 1), (3, 1), (4, 1), (5, 5), (23, 21)])
def test_floor_hour(spark, hour, expected):
    assert spark.range(1).select(times.floor_hour(F.lit(hour))).first()[0] == expected


def test_request_decoding(spark):
    df = spark.createDataFrame([("KXYZ_220925_0100_15",), ("KXYZ_220925_2100_180",), ("bad",)], "id string")
    got = [(r[0], r[1]) for r in df.select(rq.request_site(F.col("id")), rq.request_bucket(F.col("id"))).collect()]
    assert got == [("KXYZ", T(2022, 9, 25, 1)), ("KXYZ", T(2022, 9, 25, 23, 45)), ("bad", None)]


def _two_cycles(spark):
    buckets = [T(2022, 9, 1, 1) + dt.timedelta(minutes=15 * i) for i in range(12)]
    buckets += [T(2022, 9, 1, 5) + dt.timedelta(minutes=15 * i) for i in range(12)]
    rows = [("S", b, "train", i, i, i) for i, b in enumerate(buckets)]
    df = spark.createDataFrame(
        rows, "site string, bucket timestamp, split string, tfm_arrivals long, tbfm_arrivals long, combined_arrivals long"
    )
    return feat.calendar_features(df)


def test_neighbour_shifts_cross_cycles(spark):
    shifted = {r["combined_arrivals"]: r for r in feat.neighbour_shifts(_two_cycles(spark)).collect()}
    assert [shifted[c]["next_combined_arrivals"] for c in (9, 10, 11)] == [10, 12, None]
    assert [shifted[c]["prev_combined_arrivals"] for c in (12, 13, 14)] == [None, 11, 13]


def test_neighbour_shifts_within_cycle(spark):
    shifted = {r["combined_arrivals"]: r for r in feat.neighbour_shifts(_two_cycles(spark), "cycle").collect()}
    assert [shifted[c]["next_combined_arrivals"] for c in (10, 11)] == [11, None]
    assert [shifted[c]["prev_combined_arrivals"] for c in (12, 13)] == [None, 12]


def test_lookback_null_inside_and_outside_span(spark):
    arrivals = spark.createDataFrame(
        [("S", "train", "arrival", T(2022, 9, 1, 0, 35)), ("S", "train", "arrival", T(2022, 9, 1, 9, 0))],
        "site string, split string, kind string, event_at timestamp",
    )
    actual = series.gap_fill(series.bucket_counts(arrivals, ["site", "split", "kind"], "event_at"), ["site", "split", "kind"])
    rows = spark.createDataFrame(
        [("S", "train", T(2022, 9, 1, h, 15), T(2022, 9, 1, h)) for h in (1, 5, 13)],
        "site string, split string, bucket timestamp, origin timestamp",
    )
    got = {r["origin"].hour: r for r in feat.lookback_features(rows, actual).collect()}
    assert [got[1][f"floor_num_arrivals_{i}"] for i in range(1, 5)] == [None, None, 1, 0]
    assert got[1]["total_floor_arrivals"] == 1
    assert [got[5][f"floor_num_arrivals_{i}"] for i in range(1, 5)] == [0, 0, 0, 0]
    assert got[13]["total_floor_arrivals"] is None and got[13]["floor_num_arrivals_1"] is None


def test_holdout_ignores_site(spark):
    counts = spark.createDataFrame(
        [(s, T(2022, 9, 1, 1, m), 0, 0, 0) for s in ("A", "B") for m in (0, 15)],
        "site string, bucket timestamp, tfm_arrivals long, tbfm_arrivals long, combined_arrivals long",
    )
    reqs = spark.createDataFrame([("A", T(2022, 9, 1, 1))], "site string, bucket timestamp")
    got = {(r["site"], r["bucket"].minute): r["split"] for r in feat.holdout_split(counts, reqs).collect()}
    assert got == {("A", 0): "test", ("B", 0): "test", ("A", 15): "train", ("B", 15): "train"}
    by_date = feat.holdout_split(counts, reqs, holdout="date").collect()
    assert {r["split"] for r in by_date} == {"test"}


def test_blocked_folds_start_at_first_label(spark):
    rows = spark.createDataFrame(
        [("S", T(2022, 1, 1, 1)), ("S", T(2022, 1, 8, 0, 45)), ("S", T(2022, 1, 8, 1)), ("S", T(2022, 1, 29, 1))],
        "site string, bucket timestamp",
    )
    got = {r["bucket"]: r["fold"] for r in val.blocked_folds(rows).collect()}
    assert [got[T(2022, 1, 8, 0, 45)], got[T(2022, 1, 8, 1)], got[T(2022, 1, 29, 1)]] == [1, 2, 1]
    roles = val.fold_roles(val.blocked_folds(rows))
    assert roles.filter("role = 'validation'").count() == 4


def test_metrics_examples(spark):
    df = spark.createDataFrame(
        [("a", 1, 1.0), ("a", 2, 2.0), ("a", 3, 5.0), ("b", 2, 2.0), ("b", 2, 3.0), ("c", 2, 2.0)],
        "g string, label long, prediction double",
    )
    got = {r["g"]: r for r in val.regression_metrics(df, keys=["g"]).collect()}
    assert got["a"]["rmse"] == pytest.approx(1.1547, abs=1e-4)
    assert got["a"]["mae"] == pytest.approx(0.6667, abs=1e-4)
    assert got["a"]["r2"] == pytest.approx(-1.0)
    assert got["b"]["r2"] == 0.0 and got["c"]["r2"] == 1.0


def test_fill_requests_example(spark):
    reqs = spark.createDataFrame(
        [(f"S_{i}", i, "S", T(2022, 9, 1, 1, 15 * i), 99.0) for i in range(4)],
        "id string, ordinal long, site string, bucket timestamp, value double",
    )
    preds = spark.createDataFrame(
        [("S", T(2022, 9, 1, 1, 15 * i), p) for i, p in enumerate([-0.4, 7.25, 99.0])],
        "site string, bucket timestamp, prediction double",
    )
    got = [r["Value"] for r in fc.in_template_order(fc.fill_requests(reqs, preds)).collect()]
    assert got == [0.0, 7.25, 0.0, 0.0]


def test_gap_fill_survives_a_far_off_time(spark):
    rows = [("a", T(2022, 9, 1, 0, 15), 2), ("a", T(2022, 9, 1, 1), 1), ("a", T(2300, 1, 1), 1), ("b", T(2022, 9, 1), 1)]
    filled = series.gap_fill(spark.createDataFrame(rows, "site string, bucket timestamp, n long"), ["site"])
    days = (T(2300, 1, 1) - T(2022, 9, 1)).days
    assert {r["site"]: (r["count"], r["total"]) for r in filled.groupBy("site").agg(F.count("*").alias("count"), F.sum("n").alias("total")).collect()} == {
        "a": (days * 96, 4), "b": (1, 1)
    }
    assert [(r["bucket"], r["n"]) for r in filled.where("site = 'a' AND bucket < '2022-09-01 01:15'").orderBy("bucket").collect()] == [
        (T(2022, 9, 1, 0, 15), 2), (T(2022, 9, 1, 0, 30), 0), (T(2022, 9, 1, 0, 45), 0), (T(2022, 9, 1, 1), 1)
    ]


def test_latest_messages_are_found_by_hashing(spark):
    msgs = est.input_hour_messages(est.parse_estimates(tfm_rows(spark, []), tbfm_rows(spark, [])))
    for df in (est.latest_estimate(msgs), est.fused_snapshot(msgs)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "HashAggregate" in plan and "SortAggregate" not in plan
