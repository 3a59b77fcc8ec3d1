"""Tests comparing every query that has an exact result with an independent DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from spindlecast.errors import EmptyExtractError
from spindlecast.queries import (
    effectiveness,
    effectiveness_sql,
    extraction,
    extraction_sql,
    features,
    features_sql,
    feed,
    feed_sql,
    models,
    models_sql,
    results,
    results_sql,
)
from tests.support import assert_same_rows, run_sql, disable_broadcast_joins

REFERENCE_SQL = {
    effectiveness.daily_oee: effectiveness_sql.DAILY_OEE,
    effectiveness.daily_signal_totals: effectiveness_sql.DAILY_SIGNAL_TOTALS,
    effectiveness.fleet_daily_oee: effectiveness_sql.FLEET_DAILY_OEE,
    effectiveness.machine_daily_oee: effectiveness_sql.MACHINE_DAILY_OEE,
    effectiveness.monthly_oee_rollup: effectiveness_sql.MONTHLY_OEE_ROLLUP,
    effectiveness.worst_machines: effectiveness_sql.WORST_MACHINES,
    effectiveness.oee_by_day_type: effectiveness_sql.OEE_BY_DAY_TYPE,
    effectiveness.time_loss_ranking: effectiveness_sql.TIME_LOSS_RANKING,
    effectiveness.oee_drop_alerts: effectiveness_sql.OEE_DROP_ALERTS,
    effectiveness.reporting_gaps: effectiveness_sql.REPORTING_GAPS,
    effectiveness.wide_table_audit: effectiveness_sql.SUSPECT_MACHINE_DAYS,
    extraction.load_catalogues: extraction_sql.CATALOGUE_ENTRIES,
    extraction.request_plan: extraction_sql.REQUEST_PLAN,
    extraction.fetch_with_retries: extraction_sql.FETCH_OUTCOMES,
    extraction.parse_response_items: extraction_sql.RESPONSE_ITEMS,
    extraction.extraction_rejects: extraction_sql.EXTRACTION_REJECTS,
    extraction.extraction_quality_report: extraction_sql.EXTRACTION_QUALITY,
    extraction.extract_signals_job: extraction_sql.EXTRACTED_SIGNALS,
    extraction.backfill_failed_requests: extraction_sql.BACKFILLED_CELLS,
    extraction.import_legacy_sheets: extraction_sql.LEGACY_LINES,
    feed.latest_readings: feed_sql.LATEST_READINGS,
    feed.pivot_readings: feed_sql.PIVOTED_READINGS,
    feed.upsert_signals: feed_sql.MERGED_SIGNALS,
    feed.incremental_daily_refresh: feed_sql.RESTATED_DAYS,
    feed.overwritten_readings: feed_sql.OVERWRITTEN_READINGS,
    feed.signal_coverage: feed_sql.SIGNAL_COVERAGE,
    feed.stream_latest_readings: feed_sql.LATEST_READINGS_WITH_VERSIONS,
    feed.stream_daily_oee: feed_sql.DAILY_OEE_OF_FEED,
    feed.stream_rolling_oee: feed_sql.NEWEST_ROLLING_OEE,
    feed.stream_response_ingest: feed_sql.DAILY_ITEM_HOURS,
    feed.stream_current_forecast: feed_sql.NEWEST_COMPLETE_FORECASTS,
    features.prune_sparse_signals: features_sql.SPARSITY_PROFILE,
    features.fit_power_transform: features_sql.POWER_TRANSFORM_PARAMETERS,
    features.apply_power_transform: features_sql.POWER_TRANSFORMED_SIGNALS,
    features.correlation_matrix: features_sql.CORRELATION_MATRIX,
    features.select_exogenous: features_sql.SELECTED_SIGNALS,
    features.plant_feature_selection: features_sql.SELECTED_SIGNALS_PER_PLANT,
    features.lag_features: features_sql.LAG_FEATURES,
    features.rolling_features: features_sql.ROLLING_FEATURES,
    features.calendar_features: features_sql.CALENDAR_FEATURES,
    features.chronological_split: features_sql.CHRONOLOGICAL_SPLIT,
    features.scale_features: features_sql.SCALED_FEATURES,
    features.feature_job_compat: features_sql.SAME_DAY_FEATURES,
    features.feature_job_causal: features_sql.CAUSAL_FEATURES,
    models.baseline_metrics: models_sql.NAIVE_ERRORS,
    models.recursive_forecast_compat: models_sql.SHIFT_FORECAST,
    models.recursive_forecast_causal: models_sql.CAUSAL_FORECAST,
    results.init_result_store: results_sql.RESULT_TABLE_SHAPES,
    results.validate_forecast_batch: results_sql.BATCH_PROBLEMS,
    results.publish_forecast_job: results_sql.CURRENT_AFTER_PUBLICATION,
    results.recover_current_forecast: results_sql.CURRENT_AFTER_RECOVERY,
    results.purge_old_runs: results_sql.PURGED_RUNS,
    results.next_days_forecast: results_sql.NEXT_DAYS,
    results.serve_forecast_requests: results_sql.ANSWERED_REQUESTS,
    results.export_forecast_files: results_sql.EXPORTED_FORECAST,
    results.sync_results_to_database: results_sql.DELIVERED_ROWS,
    results.database_serving_job: results_sql.SERVED_AFTER_PUBLICATION,
    results.run_integrity_audit: results_sql.RUN_INTEGRITY,
    results.forecast_accuracy_by_run: results_sql.ERRORS_BY_RUN,
    results.forecast_accuracy_by_step: results_sql.ERRORS_BY_STEP,
    results.forecast_revisions: results_sql.FORECAST_REVISIONS,
    results.forecast_as_of_request: results_sql.FORECAST_AS_OF_REQUEST,
}


@pytest.fixture(scope="module", params=["small_data", "odd_data", "empty_data"])
def outcomes(request, spark):
    """Yield a data directory and a future for each selected query's result on it.

    Queries run concurrently because small jobs spend most of their time waiting. Broadcast joins are
    disabled for `odd_data` to exercise the join strategy used for large tables.
    """
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    queries = [case["query"] for case in cases if case["outcomes"] == request.param]
    with (
        disable_broadcast_joins(spark) if request.param == "odd_data" else nullcontext()
    ), ThreadPoolExecutor(4) as pool:
        yield data_dir, {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", list(REFERENCE_SQL), ids=lambda query: query.__name__)
def test_query_matches_reference_sql(outcomes, query):
    data_dir, futures = outcomes
    expected = run_sql(data_dir, REFERENCE_SQL[query])
    is_extraction_job = query in (
        extraction.extract_signals_job,
        extraction.backfill_failed_requests,
    )
    if (
        is_extraction_job
        and not run_sql(data_dir, extraction_sql.EXTRACTED_SIGNALS).num_rows
    ):
        with pytest.raises(EmptyExtractError):
            futures[query].result()
    else:
        assert_same_rows(futures[query].result(), expected)
