"""Properties checked on generated inputs (all rows are made up for the tests)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowcast.operators import estimates as est
from flowcast.operators import series
from flowcast.operators import validation as val

from .test_units import tbfm_rows, tfm_rows

BASE = dt.datetime(2022, 9, 1)
FMT = "%Y-%m-%d %H:%M:%S"

message = st.tuples(
    st.sampled_from(["A", "B", "C", ""]),
    st.integers(min_value=0, max_value=36 * 60),
    st.one_of(st.none(), st.integers(min_value=-60, max_value=40 * 60)),
)


def _rows(msgs):
    out = []
    for key, issued, pred in msgs:
        issued_at = (BASE + dt.timedelta(minutes=issued)).strftime(FMT)
        pred_at = "" if pred is None else (BASE + dt.timedelta(minutes=pred)).strftime(FMT)
        out.append((key, issued_at, pred_at))
    return out


def _cycle_counts(spark, rows):
    msgs = est.input_hour_messages(est.parse_estimates(tfm_rows(spark, rows), tbfm_rows(spark, rows[::2])))
    cycle = est.fused_snapshot(est.cycle_messages(msgs), keys=("site", "origin", "entity_id"))
    return {r["bucket"]: (r["tfm_arrivals"], r["tbfm_arrivals"], r["combined_arrivals"])
            for r in series.predicted_counts_as_of_cycle(cycle).collect()}


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(message, min_size=1, max_size=25), st.lists(message, min_size=1, max_size=10))
def test_later_messages_do_not_change_an_origins_counts(spark, early, late):
    origin = BASE + dt.timedelta(hours=1)
    late = [(k, max(i, 61), p) for k, i, p in late]
    before = _cycle_counts(spark, _rows(early))
    after = _cycle_counts(spark, _rows(early + late))
    window = [origin + dt.timedelta(minutes=15 * i) for i in range(12)]
    assert [before.get(b, (0, 0, 0)) for b in window] == [after.get(b, (0, 0, 0)) for b in window]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(message, min_size=1, max_size=30), st.integers(min_value=1, max_value=7))
def test_latest_estimate_ignores_row_order_and_partitioning(spark, msgs, parts):
    rows = _rows(msgs)
    a = est.latest_estimate(est.input_hour_messages(est.parse_estimates(tfm_rows(spark, rows), tbfm_rows(spark, []))))
    b = est.latest_estimate(
        est.input_hour_messages(est.parse_estimates(tfm_rows(spark, rows[::-1]).repartition(parts), tbfm_rows(spark, [])))
    )
    assert sorted(a.collect()) == sorted(b.collect())


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(min_value=0, max_value=24 * 60), min_size=1, max_size=60, unique=True))
def test_folds_partition_the_labelled_rows(spark, quarters):
    rows = spark.createDataFrame(
        [("S", BASE + dt.timedelta(minutes=15 * q)) for q in quarters], "site string, bucket timestamp"
    )
    roles = val.fold_roles(val.blocked_folds(rows))
    per_bucket = roles.filter("role = 'validation'").groupBy("bucket").count()
    assert per_bucket.filter("count != 1").count() == 0 and per_bucket.count() == len(quarters)
    per_k = roles.groupBy("k").agg(F.count("*").alias("n")).collect()
    assert {r["k"]: r["n"] for r in per_k} == {k: len(quarters) for k in range(1, 5)}
