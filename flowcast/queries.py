"""Named results, each a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` holds the raw tables ``tfm_track``, ``tbfm_track``, ``runways``
and ``request_template`` as Parquet.  Every function builds one lazy plan over
the whole input; apart from small metadata (site lists, model
manifests) nothing is collected to the driver.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.operators import estimates as est
from flowcast.operators import movements as mov
from flowcast.operators import series
from flowcast.operators import features as feat
from flowcast.operators import forecast as fc
from flowcast.operators import delivered, expected, gaps, monitoring, quality
from flowcast.operators import validation as val
from flowcast import __version__
from flowcast.models.boosting import BoostingPreset
from flowcast.models.store import ModelStore
from flowcast.plans import forecasting, renewal, run, training
from flowcast.plans.features import feature_table_from
from flowcast.session import checkpoint_root, configure, new_work_dir, staged
from flowcast.sources.feeds import RUNWAYS, TBFM, TFM, read_feed, table_path
from flowcast.sources.requests import decode_requests, read_template


def _estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return est.parse_estimates(read_feed(spark, data_dir, TFM), read_feed(spark, data_dir, TBFM))


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    raw = est.parse_estimates(read_feed(spark, data_dir, TFM), read_feed(spark, data_dir, TBFM), input_hours_only=True)
    return est.input_hour_messages(raw)


def _snapshot(spark: SparkSession, data_dir: str, fallback: str = "absent") -> DataFrame:
    return est.fused_snapshot(_messages(spark, data_dir), fallback=fallback)


def _movements(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return mov.parse_movements(read_feed(spark, data_dir, RUNWAYS))


def parsed_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed estimate log of both feeds: one row per daily-file message, times parsed, junk as null."""
    return _estimates(spark, data_dir)


def parsed_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed movement log: one row per daily-file runway row with parsed arrival and departure times."""
    return _movements(spark, data_dir)


def input_hour_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate messages issued in the input hours, tagged with the origin they feed."""
    return _messages(spark, data_dir)


def latest_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight's latest input-hour message per site and feed; a blank latest estimate stays blank."""
    return est.latest_estimate(_messages(spark, data_dir))


def fused_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per flight: latest fallback-feed and preferred-feed estimates and the combined estimate."""
    return staged(_snapshot(spark, data_dir).select(*est.FUSED_COLUMNS), "fused-snapshot")


def fused_snapshot_null_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fused snapshot where a null preferred estimate falls back to the other feed."""
    return _snapshot(spark, data_dir, fallback="null").select(*est.FUSED_COLUMNS)


def blocked_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights whose blank preferred estimate hides a filled fallback estimate."""
    return est.blocked_fallback(_snapshot(spark, data_dir))


def stale_latest_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest estimates issued after the time they predict, with their lag in minutes."""
    return est.stale_latest_estimates(est.latest_estimate(_messages(spark, data_dir)))


def latest_estimate_as_of_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin, each flight's latest message of that input hour predicting into its target hours."""
    return est.latest_estimate_as_of_cycle(_messages(spark, data_dir))


def predicted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 15-minute counts of flights predicted to land per site over the target hours."""
    return series.predicted_counts(_snapshot(spark, data_dir))


def predicted_counts_as_of_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free predicted counts: each cycle uses only its own input hour's messages."""
    cycle = est.fused_snapshot(
        est.cycle_messages(_messages(spark, data_dir)), keys=("site", "origin", "entity_id")
    )
    return series.predicted_counts_as_of_cycle(cycle)


def prediction_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-cycle predicted counts as they stood 45, 30, 15 and 0 minutes before each origin."""
    return series.prediction_trend(_messages(spark, data_dir))


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: flights per estimate feed, flights in both, and how many landed."""
    return est.feed_coverage(_snapshot(spark, data_dir), _movements(spark, data_dir))


def dedupe_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct actual arrivals and departures per flight and exact time."""
    return mov.dedupe_movements(_movements(spark, data_dir))


def actual_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 15-minute counts of actual arrivals and departures per site and split, stored by kind and split."""
    counts = mov.actual_counts(mov.dedupe_movements(_movements(spark, data_dir)))
    return staged(counts, "actual-counts", ("kind", "split"))


def daily_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual arrivals and departures per site, split and day."""
    return mov.daily_throughput(mov.dedupe_movements(_movements(spark, data_dir)))


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return decode_requests(read_template(spark, table_path(data_dir, "request_template")))


def _actual(spark: SparkSession, data_dir: str) -> DataFrame:
    return mov.actual_counts(mov.dedupe_movements(_movements(spark, data_dir)))


def _holdout(spark: SparkSession, data_dir: str, holdout: str = "bucket") -> DataFrame:
    return feat.holdout_split(predicted_counts(spark, data_dir), _requests(spark, data_dir), holdout=holdout)


def _calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.calendar_features(_holdout(spark, data_dir))


def _features(spark: SparkSession, data_dir: str, honest: bool = False) -> DataFrame:
    configure(spark)
    return feature_table_from(
        read_feed(spark, data_dir, TFM),
        read_feed(spark, data_dir, TBFM),
        read_feed(spark, data_dir, RUNWAYS),
        read_template(spark, table_path(data_dir, "request_template")),
        honest=honest,
    )


def _honest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, honest=True)


def _labelled(features: DataFrame) -> DataFrame:
    return features.filter((F.col("split") == "train") & F.col(feat.LABEL).isNotNull())


def decoded_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request IDs decoded into site, origin, horizon and target bucket, with template position."""
    return _requests(spark, data_dir)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted-count buckets split into test (requested at any site) and train."""
    return _holdout(spark, data_dir)


def holdout_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout that also drops unrequested buckets on requested dates from training."""
    return _holdout(spark, data_dir, holdout="date")


def split_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of the predicted counts per site and split."""
    return feat.split_statistics(_holdout(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday, origin hour, cycle position and origin of each target bucket."""
    return _calendar(spark, data_dir).select(
        "site", "split", "bucket", "day_of_week", "floor_hour", "interval", "origin"
    )


def neighbour_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next and previous predicted counts across filtered rows (crossing cycles)."""
    return feat.neighbour_shifts(_calendar(spark, data_dir)).select("site", "split", "bucket", *feat.SHIFT_COLUMNS)


def neighbour_shifts_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next and previous predicted counts within one forecast cycle."""
    return feat.neighbour_shifts(_calendar(spark, data_dir), neighbours="cycle").select(
        "site", "split", "bucket", *feat.SHIFT_COLUMNS
    )


def lookback_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual arrivals and departures in the four quarters of each row's input hour."""
    return feat.lookback_features(_calendar(spark, data_dir), _actual(spark, data_dir)).select(
        "site", "split", "bucket", *feat.LOOKBACK_COLUMNS
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train buckets with their actual arrival count; unlabelled rows are dropped."""
    return feat.training_labels(_holdout(spark, data_dir), _actual(spark, data_dir))


def no_data_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test buckets whose input hour has no movement data, so their forecast is 0."""
    return feat.no_data_buckets(_features(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22-feature table per site, split and target bucket, with the label on train rows."""
    return staged(_features(spark, data_dir).select(*feat.FEATURE_TABLE_COLUMNS), "feature-table")


def feature_table_honest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free feature table: per-cycle counts, date holdout, neighbours within the cycle."""
    return _honest_features(spark, data_dir).select(*feat.FEATURE_TABLE_COLUMNS)


# --- folds and baseline metrics --------------------------------------------------------


def _roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.fold_roles(val.blocked_folds(_labelled(_features(spark, data_dir))))


def blocked_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation fold (1-4) of each labelled row: interleaved weeks from the site's first label."""
    return val.blocked_folds(_labelled(_features(spark, data_dir))).select("site", "bucket", "fold")


def fold_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled row's role ('train' or 'validation') in each of the four folds."""
    return _roles(spark, data_dir).select("site", "bucket", "k", "role")


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE and R squared per site, fold and role with combined_arrivals as the forecast."""
    return val.baseline_metrics(_roles(spark, data_dir))


def constant_mean_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of forecasting each fold's mean training label."""
    return val.constant_mean_metrics(_roles(spark, data_dir))


def baseline_cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean over folds of the baseline metrics, per site and role."""
    return val.cv_summary(baseline_metrics(spark, data_dir), with_folds=True).select(
        "site", "role", "folds", "rmse", "mae", "r2"
    )


def horizon_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline error by position in the forecast cycle."""
    return val.horizon_error_profile(_labelled(_features(spark, data_dir)))


# --- filling the template --------------------------------------------------------------


def _baseline_predictions(features: DataFrame) -> DataFrame:
    test = features.filter(F.col("split") == "test").withColumn("prediction", F.col("combined_arrivals").cast("double"))
    return fc.force_no_data(test).select("site", "bucket", "prediction")


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request template filled with combined_arrivals as the prediction."""
    filled = fc.fill_requests(_requests(spark, data_dir), _baseline_predictions(_features(spark, data_dir)))
    return fc.export_forecast(filled, new_work_dir(spark, "baseline-forecast"))


def unmatched_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests no prediction can fill, with the reason."""
    return fc.unmatched_requests(_requests(spark, data_dir), _features(spark, data_dir))


# --- feed quality and monitoring -------------------------------------------------------


def _raw_feeds(spark: SparkSession, data_dir: str):
    configure(spark)
    return [(spec, read_feed(spark, data_dir, spec)) for spec in (TFM, TBFM, RUNWAYS)]


def feed_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered feed file with site, date, split, daily flag and row count."""
    return quality.feed_file_catalog(_raw_feeds(spark, data_dir))


def site_day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and day, rows delivered by each feed and how many feeds are missing."""
    return quality.site_day_completeness(quality.feed_file_catalog(_raw_feeds(spark, data_dir)))


def raw_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, split and column: null, empty, token and junk-time cell counts."""
    return quality.raw_missing_profile(_raw_feeds(spark, data_dir))


def time_parse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time cells that are neither missing nor a valid time, with their file and flight."""
    return staged(quality.time_parse_quarantine(_raw_feeds(spark, data_dir)), "quarantined-times")


def late_delivery_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily file: rows whose event date precedes the file date, and the largest delay."""
    return quality.late_delivery_rows(_raw_feeds(spark, data_dir))


def repeated_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily-file rows that occur more than once, identical in every column."""
    return quality.repeated_feed_rows(_raw_feeds(spark, data_dir))


def _matched(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.matched_estimates(_estimates(spark, data_dir), mov.dedupe_movements(_movements(spark, data_dir)))


def estimate_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate error against the earliest landing, by 30-minute band of lead time."""
    return monitoring.estimate_error_by_lead(_matched(spark, data_dir))


def expected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected arrivals per target bucket, each flight spread over buckets by the errors of past estimates."""
    flights = staged(expected.cycle_flights(_messages(spark, data_dir)), "cycle-flights")
    landed = monitoring.landed_estimates(_estimates(spark, data_dir), dedupe_movements(spark, data_dir))
    return expected.expected_counts(flights, landed, predicted_counts_as_of_cycle(spark, data_dir))


def approx_estimate_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of absolute estimate error per site and feed."""
    return monitoring.approx_estimate_error_quantiles(_matched(spark, data_dir))


def approx_distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct flights per site, feed and issue day."""
    return monitoring.approx_distinct_flights(_estimates(spark, data_dir))


def arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and peak actual arrivals per site, weekday and 15-minute slot of the training days."""
    return monitoring.arrival_profile(_actual(spark, data_dir))


# --- models ------------------------------------------------------------------------------------

def _input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Changes whenever a file of the input tables does, wherever they are stored."""
    found = []
    for table in ("tfm_track", "tbfm_track", "runways", "request_template"):
        files = spark.read.parquet(table_path(data_dir, table)).select(
            F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file")
        )
        found.append(str(files.distinct().agg(F.count("*"), F.bit_xor("file")).first()))
    return "|".join(found)


def _store_for(spark: SparkSession, data_dir: str, variant: str = "standard", preset: BoostingPreset = BoostingPreset()) -> ModelStore:
    configure(spark)
    key = hashlib.sha1(f"{__version__}|{_input_fingerprint(spark, data_dir)}|{variant}|{preset}".encode()).hexdigest()[:16]
    return ModelStore(spark, f"{checkpoint_root(spark)}/model-store-{variant}-{key}")


def model_store(
    spark: SparkSession, data_dir: str, variant: str = "standard", preset: BoostingPreset = BoostingPreset()
) -> ModelStore:
    """The model store for ``data_dir``, trained on first use and reused afterwards.

    It lives in the session's shared checkpoint folder, keyed by the library
    version, the input files, the feature variant and the learner settings.
    """
    store = _store_for(spark, data_dir, variant, preset)
    if store.current_version() is None:
        features = _honest_features(spark, data_dir) if variant == "honest" else _features(spark, data_dir)
        training.train_fold_models(spark, staged(features, "features"), store, preset)
    return store


def fit_fold_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of the stored fold models (trained on first use): counts, kept trees, path, features."""
    return model_store(spark, data_dir).manifest()


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, fold and role: rows, RMSE, MAE and R squared of the fold models."""
    return model_store(spark, data_dir).table("metrics").select(*val.METRIC_COLUMNS)


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE after each boosting round of each fold model, with the kept round."""
    return model_store(spark, data_dir).table("early_stopping_curve").select(
        "site", "fold", "iteration", "validation_rmse", "best"
    )


def fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fold model's predictions on its training and validation rows, with labels."""
    return model_store(spark, data_dir).table("fold_predictions").select(
        "site", "fold", "role", "bucket", "label", "prediction"
    )


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean over folds of the models' metrics per site and role."""
    return val.cv_summary(cross_validate(spark, data_dir))


def _importances(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_store(spark, data_dir).table("feature_importance")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each feature in each fold model (sums to 100), with its rank."""
    return val.rank_importance(_importances(spark, data_dir), ["site", "fold"]).select(
        "site", "fold", "feature", "importance", "rank"
    )


def mean_importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean importance of each feature over a site's fold models, ranked."""
    means = _importances(spark, data_dir).groupBy("site", "feature").agg(F.avg("importance").alias("importance"))
    return val.rank_importance(means, ["site"]).select("site", "feature", "importance", "rank")


def ensemble_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean prediction of a site's fold models on its test rows; 0 without input-hour data."""
    return forecasting.ensemble_predict(model_store(spark, data_dir), _features(spark, data_dir))


def forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request template filled with the ensemble predictions, in template order."""
    preds = forecasting.ensemble_predict(model_store(spark, data_dir), _features(spark, data_dir))
    return fc.export_forecast(fc.fill_requests(_requests(spark, data_dir), preds), new_work_dir(spark, "forecast"))


def forecast_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's forecast with the range that holds the actual arrivals about four times in five."""
    features = staged(_features(spark, data_dir), "features")
    preds = forecasting.ensemble_predict(model_store(spark, data_dir), features)
    errors = fc.error_ranges(fold_predictions(spark, data_dir).where("role = 'validation'"))
    return fc.forecast_ranges(_requests(spark, data_dir), preds, feat.no_data_buckets(features), errors)


def model_vs_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: cross-validated model RMSE against the combined-estimate and fold-mean baselines."""
    model = cv_summary(spark, data_dir).filter(F.col("role") == "validation").select("site", F.col("rmse").alias("model_rmse"))
    combined = baseline_cv_summary(spark, data_dir).filter(F.col("role") == "validation").select(
        "site", F.col("rmse").alias("combined_rmse")
    )
    mean = (
        constant_mean_metrics(spark, data_dir)
        .filter(F.col("role") == "validation")
        .groupBy("site")
        .agg(F.avg("rmse").alias("mean_rmse"))
    )
    return (
        model.join(combined, "site", "left")
        .join(mean, "site", "left")
        .withColumn("beats_baselines", F.col("model_rmse") < F.least("combined_rmse", "mean_rmse"))
    )


def honest_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validation of models trained on the leak-free feature table."""
    return model_store(spark, data_dir, variant="honest").table("metrics").select(*val.METRIC_COLUMNS)


def forecast_at_origin(spark: SparkSession, data_dir: str, origin: str = "2022-10-31 17:00:00") -> DataFrame:
    """Forecast of every site for the three hours after ``origin``, by the leak-free models, without a template."""
    store = model_store(spark, data_dir, variant="honest")
    return forecasting.forecast_at_origin(store, _messages(spark, data_dir), dedupe_movements(spark, data_dir), origin)


def retrain_site(spark: SparkSession, data_dir: str, site: str | None = None) -> DataFrame:
    """Refits one site's four models (by default the first site of the manifest) and swaps them in."""
    store = model_store(spark, data_dir)
    if site is None:
        site = store.manifest().agg(F.min("site")).first()[0]
    return training.train_fold_models(spark, _features(spark, data_dir), store, sites=[site])


def clean_model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of a fresh store after one site was retrained twice and old models were removed."""
    store = ModelStore(spark, new_work_dir(configure(spark), "cleaned-models"))
    features = staged(_features(spark, data_dir), "features")
    first = training.train_fold_models(spark, features, store).agg(F.min("site")).first()[0]
    for _ in range(2):
        training.train_fold_models(spark, features, store, sites=[first])
    return store.remove_old_models()


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's validation error before and after retraining with the delivered test days."""
    store = ModelStore(spark, new_work_dir(configure(spark), "drifting-models"))
    training.train_fold_models(spark, staged(_features(spark, data_dir), "features"), store)
    training.train_fold_models(spark, extend_training_data(spark, data_dir).withColumn("split", F.lit("train")), store)
    return val.model_drift(store.metrics_of("previous"), store.metrics_of("current"))


def tune_models(
    spark: SparkSession, data_dir: str, depths: tuple[int, ...] = (4, 7), learning_rates: tuple[float, ...] = (0.05, 0.1)
) -> DataFrame:
    """Cross-validated error of every tree depth and learning rate per site, ranked; the ranking is stored."""
    settings = [BoostingPreset(depth=d, learning_rate=r) for d in depths for r in learning_rates]
    return renewal.tune_models(staged(_features(spark, data_dir), "features"), _store_for(spark, data_dir), settings)


def refresh_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models retrained with delivered test days replace a site's current ones where they forecast its newest day better.

    The models are those of a fresh store, so that forecasts from the shared one stay as they are.
    """
    store = ModelStore(spark, new_work_dir(configure(spark), "refreshed-models"))
    training.train_fold_models(spark, staged(_features(spark, data_dir), "features"), store)
    return renewal.refresh_models(extend_training_data(spark, data_dir), store)


# --- looking back at delivered days ------------------------------------------------------------


def _runway_deliveries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    return read_feed(spark, data_dir, RUNWAYS), spark.read.parquet(table_path(data_dir, "runways_late"))


def forecast_accuracy_by_site_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the filled forecast per site and test day whose held-out hours have been delivered."""
    preds = forecasting.ensemble_predict(model_store(spark, data_dir), _features(spark, data_dir))
    requests = _requests(spark, data_dir)
    filled = fc.fill_requests(requests, preds).join(requests.select("ordinal", "site", "bucket"), "ordinal")
    return delivered.accuracy_by_site_day(filled, *_runway_deliveries(spark, data_dir))


def extend_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table with the test days added whose held-out hours have been delivered."""
    features = _features(spark, data_dir)
    return staged(delivered.extended_training_table(features, *_runway_deliveries(spark, data_dir)), "extended-training")


def movement_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a site's runway feed was silent although flights should have landed."""
    early, late = map(mov.parse_movements, _runway_deliveries(spark, data_dir))
    movements = mov.movement_events(early.unionByName(late))
    return gaps.movement_gaps(movements, _snapshot(spark, data_dir), training_labels(spark, data_dir))


# --- ingest ------------------------------------------------------------------------------------


def full_forecast_run(spark: SparkSession, data_dir: str, run_root: str | None = None) -> DataFrame:
    """Runs the staged job into ``run_root`` (a fresh folder by default); rerunning resumes it."""
    configure(spark)
    run_root = run_root or new_work_dir(spark, "forecast-run")
    raw = {spec.feed: read_feed(spark, data_dir, spec) for spec in (TFM, TBFM, RUNWAYS)}
    return run.full_forecast_run(spark, raw, table_path(data_dir, "request_template"), run_root)
