"""The feature-table job: raw-form feed rows and the request template to the 22-feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowcast.operators import estimates as est
from flowcast.operators import features as feat
from flowcast.operators import movements as mov
from flowcast.operators import series
from flowcast.sources.requests import decode_requests


def feature_table_from(
    tfm: DataFrame,
    tbfm: DataFrame,
    runways: DataFrame,
    template: DataFrame,
    honest: bool = False,
) -> DataFrame:
    """One lazy plan from the three feeds (raw or stored form) and the template to the feature table.

    ``honest=True`` builds the leak-free variant: per-cycle estimates, a
    date-level holdout and neighbours within the cycle.
    """
    messages = est.input_hour_messages(est.parse_estimates(tfm, tbfm, input_hours_only=True))
    if honest:
        cycle = est.fused_snapshot(est.cycle_messages(messages), keys=("site", "origin", "entity_id"))
        counts = series.predicted_counts_as_of_cycle(cycle)
    else:
        counts = series.predicted_counts(est.fused_snapshot(messages))
    actual = mov.actual_counts(mov.dedupe_movements(mov.parse_movements(runways)))
    return feat.build_feature_table(
        counts,
        decode_requests(template),
        actual,
        holdout="date" if honest else "bucket",
        neighbours="cycle" if honest else "filtered",
    )
