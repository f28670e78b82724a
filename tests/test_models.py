"""Model checks: early stopping, beating simple forecasts, store round trip, swapping one site's models.

The training rows are made up for the test: a count that depends on two features plus noise.
"""

import os
import tempfile
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flowcast import queries as q
from flowcast.models.boosting import BoostingPreset, fit, prediction_changes
from flowcast.models.store import ModelStore
from flowcast.operators.features import FEATURES, LABEL
from flowcast.operators.forecast import export_forecast, fill_requests
from flowcast.operators.validation import model_drift
from flowcast.plans.forecasting import ensemble_predict
from flowcast.plans.renewal import refresh_models, tune_models
from flowcast.plans.training import train_fold_models

SHORT = BoostingPreset(max_trees=12, depth=3, patience=3, max_bins=32)


def _features(spark, n=800, sites=("S", "007")):
    base = spark.range(n).select(
        F.explode(F.array(*map(F.lit, sites))).alias("site"),
        F.when(F.col("id") % 10 == 0, "test").otherwise("train").alias("split"),
        F.timestamp_seconds(F.lit(1661994000) + F.col("id") * 3600).alias("bucket"),
        *[(F.rand(i) * 5).cast("bigint").alias(c) for i, c in enumerate(FEATURES)],
    )
    label = F.col("combined_arrivals") * 2 + F.col("day_of_week") + (F.rand(99) * 2).cast("bigint")
    # odd rows: some missing features
    base = base.withColumn("prev_tfm_arrivals", F.when(F.col("tfm_arrivals") == 0, None).otherwise(F.col("prev_tfm_arrivals")))
    return base.withColumn(LABEL, F.when(F.col("split") == "train", label))


def _noisy_rows(n, seed):
    rng = np.random.default_rng(seed)
    rows = rng.integers(0, 6, (n, 5)).astype(float)
    rows[rng.random(rows.shape) < 0.1] = np.nan
    return rows, np.nan_to_num(rows[:, 0]) * (rows[:, 1] > 2) + rng.normal(0, 1, n)


def test_boosting_stops_after_the_best_round():
    found = fit(*_noisy_rows(600, 1), *_noisy_rows(300, 2), BoostingPreset())
    best = int(np.argmin(found.curve))
    assert len(found.trees.leaves) == best + 1 and len(found.curve) == best + 51
    held, labels = _noisy_rows(300, 2)
    assert np.sqrt(np.mean((found.trees.predict(held) - labels) ** 2)) == pytest.approx(min(found.curve))
    assert min(found.curve) < 0.8 * labels.std() and sum(found.importance) == pytest.approx(100)


def test_boosting_of_constant_and_missing_features():
    rows = np.full((20, 3), np.nan)
    rows[:, 0] = 4
    found = fit(rows, np.arange(20.0), rows[:5], np.arange(5.0), SHORT)
    assert found.trees.predict(rows) == pytest.approx(np.full(20, 9.5)) and found.importance == [0, 0, 0]


def test_importance_follows_the_change_in_predictions():
    # Two levels, leaves 1, 3 | 5, 5 with 1, 1 | 2, 0 rows.  First level: 1 against 5 (1 and 2 rows), 3 against 5 (1 and 0 rows);
    # second level: 1 against 3 (1 and 1 rows), 5 against 5.
    changes = prediction_changes(np.array([1.0, 3, 5, 5]), np.array([1, 1, 2, 0]))
    assert changes == pytest.approx([16 * 2 / 3, 4 / 2])


def test_short_histories_get_the_models_they_can(spark):
    weeks = {"one": 1, "two": 2, "S": 5}
    feats = _features(spark, 24 * 35, tuple(weeks))
    start = F.min("bucket").over(Window.partitionBy("site"))
    days = F.create_map(*(F.lit(x) for site, n in weeks.items() for x in (site, 7 * n)))
    feats = feats.withColumn("start", start).where(F.date_diff("bucket", "start") < F.element_at(days, F.col("site")) - 1).cache()
    store = ModelStore(spark, tempfile.mkdtemp(prefix="models-"))
    manifest = train_fold_models(spark, feats, store, SHORT).collect()
    assert {(r["site"], r["fold"]) for r in manifest} == {("two", 1), ("two", 2), *(("S", k) for k in range(1, 5))}
    preds = ensemble_predict(store, feats)
    assert {r["site"] for r in preds.where("prediction IS NULL").collect()} == {"one"}
    requests = preds.select(F.concat_ws("_", "site", "bucket").alias("id"), "site", "bucket", F.lit(99.0).alias("value"), F.lit(0).alias("ordinal"))
    filled = fill_requests(requests, preds).collect()
    assert len(filled) == preds.count() and all(r["Value"] is not None for r in filled)
    assert all(r["Value"] == 0 for r in filled if r["ID"].startswith("one"))


def test_the_forecast_is_one_file_in_template_order(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    filled = spark.range(5000).select(F.concat(F.lit("r"), "id").alias("ID"), (F.col("id") / 2).alias("Value"), (-F.col("id")).alias("ordinal"))
    for _ in range(2):  # a rerun replaces the file
        export_forecast(filled.repartition(7), folder)
        lines = open(f"{folder}/forecast.csv").read().splitlines()
        assert lines == ["ID,Value", *(f"r{i},{i / 2}" for i in reversed(range(5000)))]
    assert sorted(os.listdir(folder)) == [".forecast.csv.crc", "forecast.csv", "rows"] or sorted(os.listdir(folder)) == ["forecast.csv", "rows"]


def test_old_models_are_removed(spark):
    feats = _features(spark, 24 * 30).cache()
    store = ModelStore(spark, tempfile.mkdtemp(prefix="models-"))
    train_fold_models(spark, feats, store, SHORT)
    for _ in range(2):
        train_fold_models(spark, feats, store, SHORT, sites=["007"])
    store.save_models(store.models(), store.new_version())  # a fit that stopped before its manifest
    running = ensemble_predict(store, feats)
    expected = {("S", "current", k) for k in range(1, 5)} | {("007", v, k) for v in ("current", "previous") for k in range(1, 5)}
    left = store.remove_old_models().collect()
    assert set(map(tuple, left)) == expected and len(left) == 12
    assert running.where("prediction IS NULL").count() == 0
    assert set(map(tuple, store.remove_old_models().collect())) == expected
    drift = {r["site"]: r for r in model_drift(store.metrics_of("previous"), store.metrics_of("current")).collect()}
    assert drift["007"]["change"] == 0 and drift["007"]["previous_rows"] == drift["007"]["current_rows"] > 0
    assert drift["S"]["previous_rows"] == 0 and drift["S"]["change"] is None


def test_training_store_and_forecast(spark):
    feats = _features(spark).cache()
    store = ModelStore(spark, tempfile.mkdtemp(prefix="models-"))
    manifest = train_fold_models(spark, feats, store, SHORT).collect()
    assert len(manifest) == 8 and all(r["features"] == FEATURES for r in manifest)
    assert {r["site"] for r in manifest} == {"S", "007"}
    assert all(spark.read.parquet(r["path"]).count() == 1 for r in manifest)
    val_rmse = store.table("metrics").filter("role = 'validation'").agg(F.avg("rmse")).first()[0]
    assert val_rmse < feats.filter("split = 'train'").agg(F.stddev_pop(LABEL)).first()[0]
    assert store.table("mean_metrics").count() == 4
    imp = store.table("feature_importance").groupBy("site", "fold").agg(F.sum("importance").alias("s")).collect()
    assert len(imp) == 8 and all(r["s"] == pytest.approx(100.0) for r in imp)
    curve = store.table("early_stopping_curve").where("best").collect()
    assert {(r["site"], r["fold"]): r["iteration"] for r in curve} == {(r["site"], r["fold"]): r["best_iteration"] for r in manifest}
    before = {(r["site"], r["fold"]): r["path"] for r in store.manifest().collect()}
    preds = sorted(ensemble_predict(store, feats).collect())
    train_fold_models(spark, feats, store, SHORT, sites=["S"])
    after = {(r["site"], r["fold"]): r["path"] for r in store.manifest().collect()}
    assert set(before) == set(after) and all((before[k] != after[k]) == (k[0] == "S") for k in before)
    assert sorted(ensemble_predict(store, feats).collect()) == preds


def test_sites_without_models_keep_their_rows(spark):
    feats = _features(spark, sites=("S",))
    store = ModelStore(spark, tempfile.mkdtemp(prefix="models-"))
    train_fold_models(spark, feats, store, SHORT)
    new = feats.where("split = 'test'").withColumn("site", F.lit("N"))
    silent = new.withColumn("site", F.lit("Q")).withColumn("total_floor_arrivals", F.lit(None)).withColumn("total_floor_departures", F.lit(None))
    rows = ensemble_predict(store, feats.union(new).union(silent)).groupBy("site").agg(F.count("*").alias("n"), F.max("prediction").alias("top")).collect()
    assert {r["site"]: r["n"] for r in rows} == {"S": 80, "N": 80, "Q": 80}
    assert {r["site"]: r["top"] for r in rows if r["site"] != "S"} == {"N": None, "Q": 0.0}


def test_unreadable_manifest_is_an_error(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    assert store.current_version() is None
    (tmp_path / "manifest" / "v=1").mkdir(parents=True)
    (tmp_path / "manifest" / "v=1" / "part-0.parquet").write_text("damaged")
    with pytest.raises(Exception, match="parquet|Parquet"):
        store.current_version()


def test_models_beat_the_mean_of_the_given_data(spark, data_root):
    rows = q.model_vs_baselines(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == 12
    assert sum(r["model_rmse"] < r["mean_rmse"] for r in rows) >= 9
    ranks = q.mean_importance_ranking(spark, f"{data_root}/sf0.01").where("site = 'QALT'").orderBy("rank").collect()
    assert [r["rank"] for r in ranks] == list(range(1, 23))
    assert all(a["importance"] >= b["importance"] for a, b in zip(ranks, ranks[1:]))


def test_tuning_ranks_settings_and_leaves_models_in_use(spark):
    store = ModelStore(spark, tempfile.mkdtemp(prefix="tuned-"))
    features = _features(spark).cache()
    before = sorted(map(tuple, train_fold_models(spark, features, store, SHORT).collect()))
    rare = features.where("site = 'S'").limit(5).withColumn("site", F.lit("RARE"))  # one week: nothing to validate on
    settings = [SHORT, replace(SHORT, depth=1), replace(SHORT, learning_rate=0.2)]
    rows = tune_models(features.unionByName(rare), store, settings).collect()
    assert {(r["site"], r["rank"]) for r in rows} == {(s, k) for s in ("S", "007", "RARE") for k in (1, 2, 3)}
    for site in ("S", "007"):
        own = sorted((r for r in rows if r["site"] == site), key=lambda r: r["rank"])
        assert [r["rmse"] for r in own] == sorted(r["rmse"] for r in own)
    assert all(r["rmse"] is None for r in rows if r["site"] == "RARE")
    assert sorted(map(tuple, store.manifest().collect())) == before
    validated = store.table("metrics").where("role = 'validation' AND site = 'S'").agg(F.avg("rmse")).first()[0]
    assert [r["rmse"] for r in rows if (r["site"], r["depth"], r["learning_rate"]) == ("S", 3, 0.05)] == [pytest.approx(validated)]


def test_new_models_are_used_only_where_they_forecast_better(spark):
    store = ModelStore(spark, tempfile.mkdtemp(prefix="refreshed-"))
    features = _features(spark, sites=("S", "007", "NEW")).cache()
    # Site S was learned from wrong labels and 007 from the right ones; NEW has no models yet.
    wrong = features.where("site != 'NEW'").withColumn(LABEL, F.when(F.col("site") == "S", F.col(LABEL) + 40).otherwise(F.col(LABEL)))
    train_fold_models(spark, wrong, store, replace(SHORT, max_trees=60, learning_rate=0.2))
    before = {(r["site"], r["fold"]): r["path"] for r in store.manifest().collect()}
    right = F.col("combined_arrivals") * 2 + F.col("day_of_week")
    rows = refresh_models(features.withColumn(LABEL, F.coalesce(F.col(LABEL), right)), store, replace(SHORT, max_trees=2)).collect()
    assert {r["site"]: r["replaced"] for r in rows} == {"S": True, "007": False, "NEW": True}
    assert all(r["n_rows"] > 0 and (r["current_rmse"] is None) == (r["site"] == "NEW") for r in rows)
    after = {(r["site"], r["fold"]): r["path"] for r in store.manifest().collect()}
    assert {site for site, fold in after if after[site, fold] != before.get((site, fold))} == {"S", "NEW"} and len(after) == 12
