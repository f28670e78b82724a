"""Cross-validated training per site and fold, and the reports it stores.

Every fit is one group of a Spark job, so fits run side by side on all executors and each reads
its own site only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.models.boosting import BoostingPreset, Trees, fit
from flowcast.models.store import MODEL, ModelStore
from flowcast.operators.features import FEATURES, LABEL
from flowcast.operators.validation import METRIC_COLUMNS, N_FOLDS, blocked_folds, cv_summary, regression_metrics

METRICS = "site string, fold int, role string, n_rows bigint, rmse double, mae double, r2 double"
PREDICTIONS = "site string, fold int, role string, bucket timestamp, label bigint, prediction double"


def feature_matrix(rows: pd.DataFrame) -> np.ndarray:
    """The 22 features in their fixed order, missing ones as NaN."""
    return rows[list(FEATURES)].to_numpy(dtype=float, na_value=np.nan)


def labelled_rows(features: DataFrame) -> DataFrame:
    """Training rows with a label, each with its validation fold."""
    missing = [c for c in FEATURES if c not in features.columns]
    if missing:
        raise ValueError(f"feature columns missing from the input: {missing}")
    rows = blocked_folds(features.filter((F.col("split") == "train") & F.col(LABEL).isNotNull()))
    return rows.select("site", "bucket", "fold", F.col(LABEL).alias("label"), *FEATURES)


def fit_models(rows: DataFrame, preset: BoostingPreset) -> DataFrame:
    """One model per site and fold: fitted to the site's other folds, stopped on this one.

    A fold that has no rows of its own, or all of its site's, gets no model.
    """

    def fit_one(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        site, fold = key
        held = (group["fold"] == fold).to_numpy()
        columns = [c.split()[0] for c in MODEL.split(", ")]
        if held.all() or not held.any():  # a short history has no rows to train on or none to stop by
            return pd.DataFrame(columns=columns)
        data, labels = feature_matrix(group), group["label"].to_numpy(dtype=float)
        found = fit(data[~held], labels[~held], data[held], labels[held], preset)
        trees = found.trees
        row = (
            site, fold, int((~held).sum()), int(held.sum()), trees.start,
            trees.features.tolist(), trees.cuts.tolist(), trees.leaves.tolist(), found.curve, found.importance,
        )
        return pd.DataFrame([row], columns=columns)

    # Few small rows, but much work: an explicit number of partitions keeps them apart.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    every = rows.withColumn("model", F.explode(F.sequence(F.lit(1), F.lit(N_FOLDS)))).repartition(tasks, "site", "model")
    return every.groupBy("site", "model").applyInPandas(fit_one, MODEL)


def predict(rows: DataFrame, models: DataFrame, schema: str) -> DataFrame:
    """``rows`` (with ``site`` and the features) scored by every model of their site.

    Returns the columns of ``schema``, among them ``model_fold`` and ``prediction``.  Rows of sites
    without models give none.
    """
    names = [c.split()[0] for c in schema.split(", ")]

    def score(data: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if data.empty or own.empty:
            return pd.DataFrame(columns=names)
        matrix = feature_matrix(data)
        parts = []
        for m in own.sort_values("fold").itertuples():
            trees = Trees(m.start, np.stack(m.split_features), np.stack(m.cuts), np.stack(m.leaves))
            parts.append(data.assign(model_fold=m.fold, prediction=trees.predict(matrix))[names])
        return pd.concat(parts)

    columns = [c for c in ("site", "fold", "start", "split_features", "cuts", "leaves")]
    return rows.groupBy("site").cogroup(models.select(*columns).groupBy("site")).applyInPandas(score, schema)


def fold_predictions(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Each fold model scored on its site's rows: role 'validation' on its own fold, else 'train'."""
    scored = predict(rows, models, "site string, fold int, bucket timestamp, label bigint, model_fold int, prediction double")
    role = F.when(F.col("fold") == F.col("model_fold"), "validation").otherwise("train")
    return scored.select("site", F.col("model_fold").alias("fold"), role.alias("role"), "bucket", "label", "prediction")


def save_fold_models(features: DataFrame, store: ModelStore, version: int, preset: BoostingPreset = BoostingPreset()) -> DataFrame:
    """Fits up to four models per site and saves them with their reports, without putting them into use.

    Returns the manifest rows that would do so.
    """
    spark = features.sparkSession
    rows = labelled_rows(features)
    store.save_models(fit_models(rows, preset), version)
    models = store.saved_models(version)
    best = F.size("leaves")
    curve = models.select("site", "fold", best.alias("best"), F.posexplode("curve").alias("i", "validation_rmse"))
    store.save_table("early_stopping_curve", curve.select("site", "fold", (F.col("i") + 1).alias("iteration"), "validation_rmse", (F.col("i") + 1 == F.col("best")).alias("best")), version)
    names = F.array(*map(F.lit, FEATURES))
    shares = models.select("site", "fold", F.posexplode("importance").alias("i", "importance"))
    store.save_table("feature_importance", shares.select("site", "fold", F.get(names, F.col("i")).alias("feature"), "importance"), version)
    store.save_table("fold_predictions", fold_predictions(rows, models), version)
    predictions = spark.read.schema(f"{PREDICTIONS}, v bigint").parquet(store.table_path("fold_predictions")).where(F.col("v") == version)
    store.save_table("metrics", regression_metrics(predictions).select(*METRIC_COLUMNS), version)
    metrics = spark.read.schema(f"{METRICS}, v bigint").parquet(store.table_path("metrics")).where(F.col("v") == version)
    store.save_table("mean_metrics", cv_summary(metrics), version)
    path = F.format_string(f"{store.root}/models/v={version}/site=%s/fold=%d".replace("%3A", ":"), "site", "fold")
    return models.select("site", "fold", "n_train", "n_validation", best.alias("best_iteration"), path.alias("path"), names.alias("features"))


def train_fold_models(
    spark: SparkSession,
    features: DataFrame,
    store: ModelStore,
    preset: BoostingPreset = BoostingPreset(),
    sites: list[str] | None = None,
) -> DataFrame:
    """Fits up to four models per site, saves them with their reports and publishes a new manifest version.

    With ``sites`` only those sites are built and refit; the new manifest keeps the current rows
    of every other site, so the swap of a site's models is a single manifest commit.  Returns the
    new manifest.
    """
    if sites is not None:
        features = features.filter(F.col("site").isin(*sites))
    version = store.new_version()
    manifest = save_fold_models(features, store, version, preset)
    if sites is not None and store.current_version() is not None:
        manifest = store.manifest().filter(~F.col("site").isin(*sites)).unionByName(manifest)
    store.publish(manifest, version)
    return store.manifest()
