"""Each query against its DuckDB expected-result SQL on the smallest tables and on the odd copy."""

import pytest

from flowcast import queries as q
from flowcast.operators import estimates, expected, features, forecast, gaps, monitoring, movements, quality, series, validation

from .helpers import assert_same_rows, duck

CASES = {
    "parsed_estimates": (q.parsed_estimates, estimates.PARSED_ESTIMATES_SQL),
    "input_hour_messages": (q.input_hour_messages, estimates.INPUT_HOUR_MESSAGES_SQL),
    "latest_estimate": (q.latest_estimate, estimates.LATEST_ESTIMATE_SQL),
    "fused_snapshot": (q.fused_snapshot, estimates.FUSED_SNAPSHOT_SQL),
    "fused_snapshot_null_fallback": (q.fused_snapshot_null_fallback, estimates.FUSED_SNAPSHOT_NULL_FALLBACK_SQL),
    "blocked_fallback": (q.blocked_fallback, estimates.BLOCKED_FALLBACK_SQL),
    "stale_latest_estimates": (q.stale_latest_estimates, estimates.STALE_LATEST_ESTIMATES_SQL),
    "latest_estimate_as_of_cycle": (q.latest_estimate_as_of_cycle, estimates.LATEST_ESTIMATE_AS_OF_CYCLE_SQL),
    "predicted_counts": (q.predicted_counts, series.PREDICTED_COUNTS_SQL),
    "predicted_counts_as_of_cycle": (q.predicted_counts_as_of_cycle, series.PREDICTED_COUNTS_AS_OF_CYCLE_SQL),
    "prediction_trend": (q.prediction_trend, series.PREDICTION_TREND_SQL),
    "parsed_movements": (q.parsed_movements, movements.PARSED_MOVEMENTS_SQL),
    "dedupe_movements": (q.dedupe_movements, movements.DEDUPE_MOVEMENTS_SQL),
    "actual_counts": (q.actual_counts, movements.ACTUAL_COUNTS_SQL),
    "daily_throughput": (q.daily_throughput, movements.DAILY_THROUGHPUT_SQL),
    "holdout_split": (q.holdout_split, features.HOLDOUT_SPLIT_SQL),
    "calendar_features": (q.calendar_features, features.CALENDAR_FEATURES_SQL),
    "neighbour_shifts": (q.neighbour_shifts, features.NEIGHBOUR_SHIFTS_SQL),
    "lookback_features": (q.lookback_features, features.LOOKBACK_FEATURES_SQL),
    "training_labels": (q.training_labels, features.TRAINING_LABELS_SQL),
    "feature_table": (q.feature_table, features.FEATURE_TABLE_SQL),
    "feature_table_honest": (q.feature_table_honest, features.FEATURE_TABLE_HONEST_SQL),
    "no_data_buckets": (q.no_data_buckets, features.NO_DATA_BUCKETS_SQL),
    "split_statistics": (q.split_statistics, features.SPLIT_STATISTICS_SQL),
    "blocked_folds": (q.blocked_folds, validation.BLOCKED_FOLDS_SQL),
    "fold_roles": (q.fold_roles, validation.FOLD_ROLES_SQL),
    "baseline_metrics": (q.baseline_metrics, validation.BASELINE_METRICS_SQL),
    "constant_mean_metrics": (q.constant_mean_metrics, validation.CONSTANT_MEAN_METRICS_SQL),
    "baseline_cv_summary": (q.baseline_cv_summary, validation.BASELINE_CV_SUMMARY_SQL),
    "horizon_error_profile": (q.horizon_error_profile, validation.HORIZON_ERROR_PROFILE_SQL),
    "baseline_forecast": (q.baseline_forecast, forecast.BASELINE_FORECAST_SQL),
    "unmatched_requests": (q.unmatched_requests, forecast.UNMATCHED_REQUESTS_SQL),
    "feed_file_catalog": (q.feed_file_catalog, quality.FEED_FILE_CATALOG_SQL),
    "site_day_completeness": (q.site_day_completeness, quality.SITE_DAY_COMPLETENESS_SQL),
    "time_parse_quarantine": (q.time_parse_quarantine, quality.TIME_PARSE_QUARANTINE_SQL),
    "late_delivery_rows": (q.late_delivery_rows, quality.LATE_DELIVERY_ROWS_SQL),
    "repeated_feed_rows": (q.repeated_feed_rows, quality.REPEATED_FEED_ROWS_SQL),
    "holdout_by_date": (q.holdout_by_date, features.HOLDOUT_BY_DATE_SQL),
    "neighbour_shifts_cycle": (q.neighbour_shifts_cycle, features.NEIGHBOUR_SHIFTS_CYCLE_SQL),
    "feed_coverage": (q.feed_coverage, estimates.FEED_COVERAGE_SQL),
    "estimate_error_by_lead": (q.estimate_error_by_lead, monitoring.ESTIMATE_ERROR_BY_LEAD_SQL),
    "expected_counts": (q.expected_counts, expected.EXPECTED_COUNTS_SQL),
    "movement_gaps": (q.movement_gaps, gaps.MOVEMENT_GAPS_SQL),
    "arrival_profile": (q.arrival_profile, monitoring.ARRIVAL_PROFILE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    fn, sql = CASES[name]
    n = assert_same_rows(fn(spark, data_dir), duck(data_dir), sql)
    assert n > 0
