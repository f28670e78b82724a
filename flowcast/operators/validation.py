"""Week-blocked folds and regression metrics.

Fold k validates on week k of every four, counted per site from its first
labelled bucket (weeks start at that bucket's time of day).  Folds are
interleaved, so later weeks also train earlier folds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcast.operators.features import FEATURE_CTES, LABEL

N_FOLDS = 4
BLOCK_DAYS = 7


def blocked_folds(labelled: DataFrame, n_folds: int = N_FOLDS, block_days: int = BLOCK_DAYS) -> DataFrame:
    """Adds ``fold`` (1..n_folds) to each labelled row."""
    # A window, not a join back: the first bucket is found in the same pass over the rows,
    # and a site holds at most one row per bucket, so its window stays small.
    t0 = F.min("bucket").over(Window.partitionBy("site"))
    week = F.floor((F.unix_seconds("bucket") - F.unix_seconds(t0)) / (block_days * 86400))
    return labelled.withColumn("fold", (F.pmod(week, F.lit(n_folds)) + 1).cast("int"))


def fold_roles(folded: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """One row per labelled row and fold k: role 'validation' when the row's fold is k, else 'train'."""
    return folded.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(n_folds)))).withColumn(
        "role", F.when(F.col("fold") == F.col("k"), F.lit("validation")).otherwise(F.lit("train"))
    )


def metric_aggs(y: Column, p: Column) -> list[Column]:
    """n_rows, rmse, mae and r2 of predictions ``p`` for labels ``y``.

    r2 = 1 - SSE / SST; when every label is equal it is 1 for a perfect fit,
    else 0.
    """
    e = y.cast("double") - p.cast("double")
    sse = F.sum(e * e)
    n = F.count(F.lit(1))
    sst = F.var_pop(y.cast("double")) * n
    constant = F.min(y) == F.max(y)
    r2 = F.when(constant, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(1 - sse / sst)
    return [
        n.cast("bigint").alias("n_rows"),
        F.sqrt(sse / n).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        r2.alias("r2"),
    ]


METRIC_COLUMNS = ["site", "fold", "role", "n_rows", "rmse", "mae", "r2"]


def regression_metrics(scored: DataFrame, keys=("site", "fold", "role"), y: str = "label", p: str = "prediction") -> DataFrame:
    return scored.groupBy(*keys).agg(*metric_aggs(F.col(y), F.col(p)))


def baseline_metrics(roles: DataFrame, predictor: str = "combined_arrivals") -> DataFrame:
    """Metrics per (site, fold, role) with a column of ``roles`` standing in for the prediction."""
    scored = roles.select("site", F.col("k").alias("fold"), "role", F.col(LABEL).alias("label"), F.col(predictor).alias("prediction"))
    return regression_metrics(scored).select(*METRIC_COLUMNS)


def constant_mean_metrics(roles: DataFrame) -> DataFrame:
    """Metrics of predicting, per (site, fold), the mean label of that fold's training rows."""
    train_mean = F.avg(F.when(F.col("role") == "train", F.col(LABEL).cast("double"))).over(
        Window.partitionBy("site", "k")
    )
    scored = roles.withColumn("_mean", train_mean).select(
        "site", F.col("k").alias("fold"), "role", F.col(LABEL).alias("label"), F.col("_mean").alias("prediction")
    )
    return regression_metrics(scored).select(*METRIC_COLUMNS)


def cv_summary(metrics: DataFrame, with_folds: bool = False) -> DataFrame:
    """Unweighted mean of each fold metric per (site, role); folds without rows are left out."""
    aggs = [F.avg("rmse").alias("rmse"), F.avg("mae").alias("mae"), F.avg("r2").alias("r2")]
    if with_folds:
        aggs.insert(0, F.count("*").cast("int").alias("folds"))
    return metrics.filter(F.col("n_rows") > 0).groupBy("site", "role").agg(*aggs)


def model_drift(previous: DataFrame, current: DataFrame) -> DataFrame:
    """How each site's mean validation error changed from the previous models to the current ones.

    Both tables hold fold metrics.  ``previous_rows`` and ``current_rows`` count the labelled rows, each of which
    one fold validates on.  A side without models has 0 rows and no error.
    """

    def summary(metrics: DataFrame, name: str) -> DataFrame:
        held = metrics.filter(F.col("role") == "validation").groupBy("site")
        return held.agg(F.sum("n_rows").alias(f"{name}_rows"), F.avg("rmse").alias(f"{name}_rmse"))

    both = summary(previous, "previous").join(summary(current, "current"), "site", "full").fillna(0, ["previous_rows", "current_rows"])
    change = (F.col("current_rmse") - F.col("previous_rmse")).alias("change")
    return both.select("site", "previous_rows", "current_rows", "previous_rmse", "current_rmse", change)


def horizon_error_profile(labelled: DataFrame, predictor: str = "combined_arrivals") -> DataFrame:
    """Baseline error by position in the forecast cycle."""
    e = F.col(predictor).cast("double") - F.col(LABEL).cast("double")
    return labelled.groupBy("site", "interval").agg(
        F.count("*").alias("n_rows"),
        F.avg(e).alias("mean_error"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    )


def rank_importance(importances: DataFrame, keys) -> DataFrame:
    """Adds ``rank``: 1 for the most important feature per ``keys``, ties broken by feature name."""
    w = Window.partitionBy(*keys).orderBy(F.desc("importance"), F.asc("feature"))
    return importances.withColumn("rank", F.row_number().over(w).cast("int"))


# --- Expected-result SQL (DuckDB) over the raw tables, used by the tests as an independent check ---

#: Labelled rows with blocked folds, and one row per (row, fold k) with its role.
FOLD_CTES = f"""{FEATURE_CTES},
labelled AS (SELECT * FROM feature_table WHERE split = 'train' AND actual_num_arrivals IS NOT NULL),
first_label AS (SELECT site, min(bucket) AS t0 FROM labelled GROUP BY site),
folded AS (
  SELECT l.*, CAST(floor((epoch(l.bucket) - epoch(f.t0)) / 604800) % 4 + 1 AS INTEGER) AS fold
  FROM labelled l JOIN first_label f ON f.site = l.site),
expanded AS (SELECT *, CAST(unnest(range(1, 5)) AS INTEGER) AS k FROM folded),
roles AS (SELECT *, CASE WHEN fold = k THEN 'validation' ELSE 'train' END AS role FROM expanded)"""


def _metrics_sql(pred: str, source: str) -> str:
    e = f"(CAST(actual_num_arrivals AS DOUBLE) - CAST({pred} AS DOUBLE))"
    return f"""SELECT site, k AS fold, role, count(*) AS n_rows, sqrt(avg({e} * {e})) AS rmse, avg(abs({e})) AS mae,
       CASE WHEN min(actual_num_arrivals) = max(actual_num_arrivals)
            THEN CASE WHEN sum({e} * {e}) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum({e} * {e}) / (var_pop(actual_num_arrivals) * count(*)) END AS r2
FROM {source} GROUP BY site, k, role"""


BLOCKED_FOLDS_SQL = f"WITH {FOLD_CTES} SELECT site, bucket, fold FROM folded"
FOLD_ROLES_SQL = f"WITH {FOLD_CTES} SELECT site, bucket, k, role FROM roles"
BASELINE_METRICS_SQL = f"WITH {FOLD_CTES} {_metrics_sql('combined_arrivals', 'roles')}"
CONSTANT_MEAN_METRICS_SQL = f"""WITH {FOLD_CTES},
fold_means AS (SELECT site, k, avg(actual_num_arrivals) AS m FROM roles WHERE role = 'train' GROUP BY site, k),
scored AS (SELECT r.*, f.m FROM roles r JOIN fold_means f ON f.site = r.site AND f.k = r.k)
{_metrics_sql('m', 'scored')}"""
BASELINE_CV_SUMMARY_SQL = f"""WITH {FOLD_CTES}, m AS ({_metrics_sql('combined_arrivals', 'roles')})
SELECT site, role, CAST(count(*) AS INTEGER) AS folds, avg(rmse) AS rmse, avg(mae) AS mae, avg(r2) AS r2
FROM m GROUP BY site, role"""
HORIZON_ERROR_PROFILE_SQL = f"""WITH {FOLD_CTES}
SELECT site, "interval", count(*) AS n_rows,
       avg(combined_arrivals - actual_num_arrivals) AS mean_error,
       avg(abs(combined_arrivals - actual_num_arrivals)) AS mae,
       sqrt(avg((combined_arrivals - actual_num_arrivals) ^ 2)) AS rmse
FROM labelled GROUP BY site, "interval\""""
