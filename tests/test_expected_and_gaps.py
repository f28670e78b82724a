"""Spread arrivals, silent feeds and forecast ranges on a few rows worked out by hand. All rows are made up for the tests."""

import datetime as dt

import pytest

from flowcast.operators import expected, forecast, gaps

T = dt.datetime


def _expected(spark, errors, day=2, landed=1):
    """Expected arrivals of one flight estimated at 01:20, after errors in minutes that were seen on day ``landed``."""
    origin = T(2022, 9, day, 1)
    messages = [("S", "tfm", "A", T(2022, 9, day, 0, 40), T(2022, 9, day, 1, 20), origin), ("S", "tfm", "", T(2022, 9, day, 0, 40), T(2022, 9, day, 1, 20), origin)]
    past = [("R", "tfm", T(2022, 9, landed, 8), T(2022, 9, landed, 8, 40), T(2022, 9, landed, 8, 40) + dt.timedelta(minutes=e)) for e in errors]
    past += [("R", "tbfm", T(2022, 9, 1, 8), T(2022, 9, 1, 8, 40), T(2022, 9, 1, 9)), ("R", "tfm", T(2022, 9, 1, 8), T(2022, 9, 1, 9), T(2022, 9, 1, 9))]
    buckets = [("S", origin + dt.timedelta(minutes=15 * i)) for i in range(12)]
    rows = expected.expected_counts(
        expected.cycle_flights(spark.createDataFrame(messages, "site string, feed string, entity_id string, issued_at timestamp, predicted_at timestamp, origin timestamp")),
        spark.createDataFrame(past, "site string, feed string, issued_at timestamp, predicted_at timestamp, arrived_at timestamp"),
        spark.createDataFrame(buckets, "site string, bucket timestamp"),
    ).collect()
    assert len(rows) == 12
    return {r["bucket"].strftime("%H:%M"): r["expected_arrivals"] for r in rows if r["expected_arrivals"]}


def test_flights_are_spread_by_past_errors(spark):
    assert _expected(spark, [-10, 0, 5, 20]) == {"01:00": 0.25, "01:15": 0.5, "01:30": 0.25}
    assert _expected(spark, [-5, 10, 10]) == {"01:15": pytest.approx(1 / 3), "01:30": pytest.approx(2 / 3)}  # buckets include their start


def test_far_errors_take_their_share_out_of_the_target_hours(spark):
    assert _expected(spark, [0, -21, 160, -3000]) == {"01:15": 0.25}
    assert _expected(spark, [0, 159]) == {"01:15": 0.5, "03:45": 0.5}


def test_errors_of_the_same_day_are_not_known_yet(spark):
    assert _expected(spark, [30], landed=2) == {"01:15": 1.0}
    assert _expected(spark, []) == {"01:15": 1.0}


def test_silent_hours_with_missing_flights(spark):
    at = lambda *hm: T(2022, 9, 1, *hm)
    moved = [("departure", "D", at(1)), ("arrival", "A", at(1, 5)), ("arrival", "A", at(1, 5)), ("arrival", "B", at(2, 5)), ("arrival", "C", at(3, 4, 59)), ("arrival", "E", at(9))]
    flights = {"B": at(1, 30), "X": at(1, 5), "Y": at(1, 40), "Z": at(2), "": at(1, 50), "V": at(2, 30), "W": None, "U": at(10)}
    result = gaps.movement_gaps(
        spark.createDataFrame([("S", *m) for m in moved], "site string, kind string, entity_id string, event_at timestamp"),
        spark.createDataFrame([("S", *f) for f in flights.items()], "site string, entity_id string, combined timestamp"),
        spark.createDataFrame([("S", at(1 + i // 4, i % 4 * 15)) for i in range(12)], "site string, bucket timestamp"),
    )
    # Y and Z are missing; 01:15, 01:30 and 01:45 lie within. No flight is missing from 03:05 to 09:00.
    assert [tuple(r) for r in result.collect()] == [("S", at(1, 5), at(2, 5), 60, 2, 3)]
    with pytest.raises(ValueError):
        gaps.silent_stretches(result, shortest_minutes=10)


def test_ranges_hold_four_in_five_errors(spark):
    held = [("S", T(2022, 9, day, 1), day, 0.0) for day in range(1, 11)] + [("S", T(2022, 9, 1, 1, 15), 1, 3.0)]
    errors = forecast.error_ranges(spark.createDataFrame(held, "site string, bucket timestamp, label long, prediction double"))
    assert sorted(map(tuple, errors.collect())) == [("S", 0, 1.0, 9.0), ("S", 1, -2.0, -2.0)]
    buckets = {"a": T(2022, 10, 1, 1), "b": T(2022, 10, 1, 1, 15), "c": T(2022, 10, 1, 1, 30), "d": T(2022, 10, 2, 1), "e": T(2022, 10, 3, 1)}
    requests = [(i, k, "S", b, 99.0) for i, (k, b) in enumerate(buckets.items())]
    predictions = [("S", buckets[k], p) for k, p in {"a": 2.0, "b": 1.0, "c": 1.0, "d": 0.0}.items()]
    filled = forecast.forecast_ranges(
        spark.createDataFrame(requests, "ordinal long, id string, site string, bucket timestamp, value double"),
        spark.createDataFrame(predictions, "site string, bucket timestamp, prediction double"),
        spark.createDataFrame([("S", buckets["d"])], "site string, bucket timestamp"),
        errors,
    )
    assert sorted(map(tuple, filled.collect())) == [("a", 2.0, 3.0, 11.0), ("b", 1.0, 0.0, 0.0), ("c", 1.0, None, None), ("d", 0.0, None, None), ("e", 0.0, None, None)]
