"""The staged job stops at a failed stage and resumes at the first incomplete one."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from flowcast.models.boosting import BoostingPreset
from flowcast.plans.run import StageFailed, full_forecast_run
from flowcast.sources.feeds import FEEDS, read_feed, table_path

TINY = BoostingPreset(max_trees=3, depth=2, patience=1, max_bins=16)


def test_failure_stops_and_rerun_resumes(spark, data_root):
    d = f"{data_root}/sf0.001"
    raw = {spec.feed: read_feed(spark, d, spec) for spec in FEEDS}
    run_root = tempfile.mkdtemp(prefix="staged-")
    missing_template = os.path.join(run_root, "no-such-template.parquet")
    with pytest.raises(StageFailed) as failed:
        full_forecast_run(spark, raw, missing_template, run_root, TINY)
    assert failed.value.stage == "features"
    ingested = os.path.getmtime(f"{run_root}/feed_summary/_SUCCESS")
    assert len(os.listdir(f"{run_root}/feed_store")) == len(FEEDS) and not os.path.exists(f"{run_root}/features")
    template = table_path(d, "request_template")
    rows = full_forecast_run(spark, raw, template, run_root, TINY).collect()
    assert [r["ID"] for r in rows] == pq.read_table(template).column("id").to_pylist()
    assert all(r["Value"] is not None and r["Value"] >= 0 for r in rows)
    assert os.path.getmtime(f"{run_root}/feed_summary/_SUCCESS") == ingested
    # A stage whose output is incomplete runs again, and so do the later ones; earlier ones don't.
    trained = os.path.getmtime(f"{run_root}/models/manifest")
    os.remove(f"{run_root}/forecast/forecast.csv")
    again = full_forecast_run(spark, raw, template, run_root, TINY).collect()
    assert again == rows and os.path.exists(f"{run_root}/forecast/forecast.csv")
    assert os.path.getmtime(f"{run_root}/models/manifest") == trained
