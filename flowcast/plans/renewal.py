"""Keeping models good: trying learner settings, and replacing models that newer ones beat."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcast.models.boosting import BoostingPreset
from flowcast.models.store import ModelStore
from flowcast.operators.features import LABEL
from flowcast.plans.forecasting import mean_predictions
from flowcast.plans.training import fit_models, labelled_rows, save_fold_models
from flowcast.session import staged

#: Report that ranks the learner settings tried on each site.
SETTINGS = "settings"


def tune_models(features: DataFrame, store: ModelStore, settings: list[BoostingPreset]) -> DataFrame:
    """Cross-validates every setting on every site, ranks them and stores the ranking; models in use stay.

    Returns ``site, depth, learning_rate, rmse, rank``.  ``rmse`` is the mean over the site's folds of the lowest
    validation RMSE, at which a fit stops, and null if no fold can be trained.  Rank 1 is the lowest;
    ties go to the smaller depth, then the smaller rate.
    """
    rows = labelled_rows(features)
    fits = [fit_models(rows, s).select("site", F.lit(i).alias("setting"), F.array_min("curve").alias("rmse")) for i, s in enumerate(settings)]
    errors = reduce(DataFrame.unionByName, fits).groupBy("site", "setting").agg(F.avg("rmse").alias("rmse"))
    tried = F.array(*(F.struct(F.lit(s.depth).alias("depth"), F.lit(s.learning_rate).alias("learning_rate")) for s in settings))
    every = rows.select("site").distinct().select("site", F.posexplode(tried).alias("setting", "s"))
    ranked = every.join(errors, ["site", "setting"], "left").select("site", "s.depth", "s.learning_rate", "rmse")
    best_first = Window.partitionBy("site").orderBy(F.asc_nulls_last("rmse"), "depth", "learning_rate")
    version = store.new_version()
    store.save_table(SETTINGS, ranked.withColumn("rank", F.row_number().over(best_first)), version)
    return store.newest_table(SETTINGS).select("site", "depth", "learning_rate", "rmse", "rank")


def refresh_models(extended: DataFrame, store: ModelStore, preset: BoostingPreset = BoostingPreset()) -> DataFrame:
    """Retrains sites with delivered test days and puts new models into use where they forecast better.

    ``extended`` is the training table with delivered test days.  Each site's newest such day is kept from
    training, and both the current and the new models forecast its test rows.  All winning sites
    are swapped by one manifest commit, so a stop before it leaves every site as it was.  Returns ``site,
    judging_day, n_rows, current_rmse, new_rmse, replaced``; a set without models has no error.
    """
    day = F.to_date("bucket")
    judging = extended.where("split = 'test'").groupBy("site").agg(F.max(day).alias("judging_day"))
    marked = extended.join(judging, "site")
    judged = marked.where((F.col("split") == "test") & (day == F.col("judging_day")))
    version = store.new_version()
    learned = marked.where(day != F.col("judging_day")).withColumn("split", F.lit("train"))
    manifest = save_fold_models(learned, store, version, preset)

    def errors(models: DataFrame, name: str) -> DataFrame:
        known = judged.join(models.select("site").distinct(), "site", "left_semi")
        scored = mean_predictions(models, known).join(known.select("site", "bucket", LABEL), ["site", "bucket"])
        error = F.greatest("prediction", F.lit(0.0)) - F.col(LABEL)
        return scored.groupBy("site").agg(F.sqrt(F.avg(error * error)).alias(name))

    rows = judged.groupBy("site", "judging_day").agg(F.count("*").alias("n_rows"))
    compared = rows.join(errors(store.models(), "current_rmse"), "site", "left").join(errors(store.saved_models(version), "new_rmse"), "site", "left")
    better = F.col("new_rmse").isNotNull() & (F.col("current_rmse").isNull() | (F.col("new_rmse") < F.col("current_rmse")))
    result = staged(compared.withColumn("replaced", F.coalesce(better, F.lit(False))), "refreshed-models")
    winners = result.where("replaced").select("site")
    kept = store.manifest().join(winners, "site", "left_anti")
    store.publish(kept.unionByName(manifest.join(winners, "site", "left_semi")), version)
    return result
