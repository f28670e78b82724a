"""Counts and features of a cycle while its input hour is observed. All rows are made up for the test."""

import datetime as dt

import pytest

from flowcast.operators.estimates import input_hour_messages
from flowcast.operators.features import FEATURES
from flowcast.operators.series import prediction_trend
from flowcast.plans.forecasting import rows_at_origin


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2022-09-05 {text}")


def _messages(spark, rows):
    data = [("QAAA", "train", feed, flight, at(issued), at(predicted)) for feed, flight, issued, predicted in rows]
    schema = "site string, split string, feed string, entity_id string, issued_at timestamp, predicted_at timestamp"
    return input_hour_messages(spark.createDataFrame(data, schema))


def test_a_revised_flight_moves_between_readings(spark):
    sent = [("tfm", "a", "00:10", "01:20"), ("tfm", "a", "00:40", "01:50"), ("tfm", "b", "00:15", "01:15"), ("tfm", "b", "00:15", "01:15")]
    rows = prediction_trend(_messages(spark, sent)).collect()
    found = {(r["bucket"].strftime("%H:%M"), r["minutes_left"]): r["tfm_arrivals"] for r in rows}
    assert {r["tbfm_arrivals"] for r in rows} == {0} and len(rows) == len(found) == 12
    assert [found["01:15", m] for m in (45, 30, 15, 0)] == [1, 2, 1, 1]
    assert [found["01:30", m] for m in (45, 30, 15, 0)] == [0, 0, 0, 0]
    assert [found["01:45", m] for m in (45, 30, 15, 0)] == [0, 0, 1, 1]


def test_features_at_an_origin_ignore_what_comes_later(spark):
    sites = spark.createDataFrame([("QAAA",), ("QBBB",)], "site string")
    moved = [("QAAA", "train", "arrival", "x", at("00:05")), ("QAAA", "test", "arrival", "x", at("00:05")), ("QAAA", "test", "departure", "y", at("00:59"))]
    schema = "site string, split string, kind string, entity_id string, event_at timestamp"

    def features(messages, movements):
        rows = rows_at_origin(sites, _messages(spark, messages), spark.createDataFrame(movements, schema), "2022-09-05 01:00:00")
        return sorted(tuple(r) for r in rows.select("site", "bucket", *FEATURES).collect())

    known = features([("tfm", "a", "00:10", "01:20")], moved)
    later = [("tfm", "a", "00:10", "01:20"), ("tfm", "a", "04:10", "05:20"), ("tbfm", "c", "01:00", "01:20")]
    assert features(later, [*moved, ("QAAA", "train", "arrival", "z", at("01:00"))]) == known
    assert len(known) == 24
    row = dict(zip(("site", "bucket", *FEATURES), known[0]))
    assert (row["combined_arrivals"], row["next_combined_arrivals"], row["prev_combined_arrivals"]) == (0, 1, None)
    assert (row["floor_num_arrivals_1"], row["total_floor_arrivals"], row["floor_num_departures_4"], row["total_floor_departures"]) == (1, 1, 1, 1)
    assert dict(zip(("site", "bucket", *FEATURES), known[12]))["total_floor_arrivals"] == 0


def test_an_origin_must_end_an_input_hour(spark):
    with pytest.raises(ValueError, match="input hour"):
        rows_at_origin(None, None, None, "2022-09-05 02:00:00")
