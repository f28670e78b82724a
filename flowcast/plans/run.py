"""The whole forecasting job, stage by stage, resumable.

Stages: ingest the feeds into the feed store; build and store the feature
table of both splits; cross-validate and store four models per site with a
manifest, metrics and importances; fill the request template and write the
``ID,Value`` file in template order.  Each stage reads only what earlier
stages stored.  A stage is complete when every output that it writes has been
committed.  A rerun resumes at the first stage with a missing or incomplete
output and repeats the later ones; a failed stage stops the run with
:class:`StageFailed`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowcast.models.boosting import BoostingPreset
from flowcast.models.store import ModelStore
from flowcast.operators.forecast import FORECAST_FILE, export_forecast, fill_requests, in_template_order
from flowcast.plans.features import feature_table_from
from flowcast.plans.forecasting import ensemble_predict
from flowcast.plans.ingest import ingest_feeds
from flowcast.plans.training import train_fold_models
from flowcast.session import path_exists, read_partitioned
from flowcast.sources.feeds import FEEDS, RUNWAYS, TBFM, TFM
from flowcast.sources.requests import decode_requests, read_template
from flowcast.sources.store import as_raw, feed_path, read_stored_feed


class StageFailed(RuntimeError):
    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage


def full_forecast_run(
    spark: SparkSession,
    raw_feeds: dict[str, DataFrame],
    template_path: str,
    run_root: str,
    preset: BoostingPreset = BoostingPreset(),
) -> DataFrame:
    """Runs (or resumes) the job under ``run_root`` and returns the written forecast rows."""
    store_root = f"{run_root}/feed_store"
    features_path = f"{run_root}/features"
    models = ModelStore(spark, f"{run_root}/models")
    output = f"{run_root}/forecast"

    def ingest():
        stored = ingest_feeds(spark, [(spec, raw_feeds[spec.feed]) for spec in FEEDS], store_root)
        stored.write.mode("overwrite").parquet(f"{run_root}/feed_summary")

    def features():
        stored = {spec.feed: as_raw(read_stored_feed(spark, store_root, spec)) for spec in FEEDS}
        table = feature_table_from(stored[TFM.feed], stored[TBFM.feed], stored[RUNWAYS.feed], read_template(spark, template_path))
        table.write.mode("overwrite").partitionBy("split", "site").parquet(features_path)

    def train():
        train_fold_models(spark, read_partitioned(spark, features_path), models, preset)

    def forecast():
        preds = ensemble_predict(models, read_partitioned(spark, features_path))
        export_forecast(fill_requests(decode_requests(read_template(spark, template_path)), preds), output)

    # Spark marks a folder with _SUCCESS when its write has been committed; feeds are replaced by partition,
    # which leaves no such mark, so their summary is written after them.
    stages = (
        ("ingest", ingest, lambda: [f"{run_root}/feed_summary/_SUCCESS", *(feed_path(store_root, spec) for spec in FEEDS)]),
        ("features", features, lambda: [f"{features_path}/_SUCCESS"]),
        ("models", train, lambda: [f"{models.root}/manifest/v={models.current_version()}/_SUCCESS"]),
        ("forecast", forecast, lambda: [f"{output}/rows/_SUCCESS", f"{output}/{FORECAST_FILE}"]),
    )
    resumed = False
    for stage, step, outputs in stages:
        if not resumed and all(path_exists(spark, path) for path in outputs()):
            continue
        resumed = True
        try:
            step()
        except Exception as exc:
            raise StageFailed(stage, exc) from exc
    return in_template_order(spark.read.parquet(f"{output}/rows"))
