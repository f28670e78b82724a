"""Monitoring and quality reports on a few rows with results worked out by hand.

All rows are made up for the tests.
"""

import datetime as dt

from flowcast.operators import forecast, monitoring, quality, validation
from flowcast.sources.feeds import TBFM

T = dt.datetime
ESTIMATE = "site string, feed string, entity_id string, issued_at timestamp, predicted_at timestamp"


def _matched(spark):
    landings = [("S", "arrival", "A", T(2022, 9, 1, 2)), ("S", "arrival", "A", T(2022, 9, 1, 2, 30)), ("S", "departure", "A", T(2022, 9, 1, 1))]
    landings += [("S", "arrival", "", T(2022, 9, 1, 2))]
    messages = [
        ("A", T(2022, 9, 1, 1), T(2022, 9, 1, 2, 10)),
        ("A", T(2022, 9, 1, 1), T(2022, 9, 1, 2, 10)),  # a repeated message counts once
        ("A", T(2022, 9, 1, 1, 20), T(2022, 9, 1, 1, 56)),
        ("A", T(2022, 9, 1, 2, 10), T(2022, 9, 1, 2)),
        ("A", T(2022, 9, 1, 1, 30), None),
        ("", T(2022, 9, 1, 1), T(2022, 9, 1, 3)),
        ("B", T(2022, 9, 1, 1), T(2022, 9, 1, 3)),  # never landed
    ]
    return monitoring.matched_estimates(
        spark.createDataFrame([("S", "tfm", *m) for m in messages], ESTIMATE),
        spark.createDataFrame(landings, "site string, kind string, entity_id string, event_at timestamp"),
    )


def test_estimate_error_by_lead(spark):
    rows = monitoring.estimate_error_by_lead(_matched(spark)).collect()
    got = {r["lead_band"]: (r["n"], round(r["mean_error"], 6), round(r["mae"], 6), round(r["rmse"], 6)) for r in rows}
    assert got == {60: (1, 10, 10, 10), 30: (1, -4, 4, 4), -30: (1, 0, 0, 0)}


def test_error_quantiles(spark):
    row = monitoring.approx_estimate_error_quantiles(_matched(spark)).first()
    assert (row["n"], round(row["p50_abs_error"], 6), round(row["p90_abs_error"], 6)) == (3, 4, 10)


def test_distinct_flights(spark):
    flights = [("A", 1), ("A", 1), ("B", 1), ("C", 1), ("", 1), ("A", 2)]
    rows = [("S", "tfm", f, T(2022, 9, day, 1), None) for f, day in flights] + [("S", "tfm", "D", None, None)]
    got = monitoring.approx_distinct_flights(spark.createDataFrame(rows, ESTIMATE)).collect()
    assert {r["day"].day: r["approx_flights"] for r in got} == {1: 3.0, 2: 1.0}


def test_arrival_profile(spark):
    slot = [(T(2022, 9, 1, 1, 15), "train", "arrival", 2), (T(2022, 9, 8, 1, 15), "train", "arrival", 5)]
    other = [(T(2022, 9, 15, 1, 15), "test", "arrival", 9), (T(2022, 9, 1, 1, 15), "train", "departure", 9)]
    counts = spark.createDataFrame([("S", *r) for r in slot + other], "site string, bucket timestamp, split string, kind string, n long")
    rows = monitoring.arrival_profile(counts).collect()
    assert [tuple(r) for r in rows] == [("S", 3, 5, 2, 3.5, 5)]  # Thursdays, sixth quarter hour


def test_site_day_completeness(spark):
    day = dt.date(2022, 9, 1)
    files = [("tfm", True, 3), ("tfm", True, 2), ("runways", True, 4), ("tbfm", False, 7)]
    catalog = spark.createDataFrame(
        [("S", day, "train", *f) for f in files], "site string, file_date date, split string, feed string, is_daily boolean, row_count long"
    )
    row = quality.site_day_completeness(catalog).first()
    assert (row["tfm_rows"], row["tbfm_rows"], row["runways_rows"], row["missing_feeds"]) == (5, 0, 4, 1)


def test_late_delivery_rows(spark):
    issued = ["2022-08-30 12:00:00", "2022-08-31 23:59:59", "2022-09-01 00:00:00", "2022-09-02 00:00:00", ""]
    member = "QAAA/QAAA_2022-09-01.TBFM_data_set.csv"
    raw = spark.createDataFrame([("g", t, "train/x.zip", member) for t in issued], "gufi string, timestamp string, archive string, member string")
    row = quality.late_delivery_rows([(TBFM, raw)]).first()
    assert (row["site"], row["n_rows"], row["n_late"], row["max_days_late"]) == ("QAAA", 5, 2, 2)


def test_unmatched_requests(spark):
    hours = {"filled": ("S", 1), "trained": ("S", 2), "absent": ("S", 3), "foreign": ("X", 1)}
    requests = spark.createDataFrame([(i, s, T(2022, 9, 1, h)) for i, (s, h) in hours.items()], "id string, site string, bucket timestamp")
    rows = spark.createDataFrame([("S", T(2022, 9, 1, 1), "test"), ("S", T(2022, 9, 1, 2), "train")], "site string, bucket timestamp, split string")
    got = {r["id"]: r["reason"] for r in forecast.unmatched_requests(requests, rows).collect()}
    assert got == {"trained": "no_bucket", "absent": "no_bucket", "foreign": "unknown_site"}


def test_equal_importances_are_ranked_by_name(spark):
    rows = spark.createDataFrame([("S", "b", 30.0), ("S", "a", 30.0), ("S", "c", 40.0), ("R", "b", 100.0)], "site string, feature string, importance double")
    got = {(r["site"], r["feature"]): r["rank"] for r in validation.rank_importance(rows, ["site"]).collect()}
    assert got == {("S", "c"): 1, ("S", "a"): 2, ("S", "b"): 3, ("R", "b"): 1}
