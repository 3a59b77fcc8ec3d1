"""Tests comparing approximate reports with exact counts and ranks."""

from bisect import bisect_left, bisect_right

import pytest

from spindlecast.operators.monitoring import count_active_machines
from spindlecast.queries import effectiveness, feed, results
from spindlecast.queries.results_sql import SCORED_FORECASTS
from tests.support import run_sql, to_sorted_tuples


@pytest.fixture(params=["medium_data", "odd_data"])
def data(request):
    return request.getfixturevalue(request.param)


def pair_by_key(actual_df, expected_table, key):
    expected = {row[key]: row for row in expected_table.to_pylist()}
    actual = {row[key]: row for row in actual_df.collect()}
    assert actual and actual.keys() == expected.keys()
    return [(actual[value], expected[value]) for value in actual]


def assert_rank_within_tolerance(estimate, values, percentile):
    values = sorted(values)
    min_rank = bisect_left(values, estimate - 1e-9) + 1
    max_rank = bisect_right(values, estimate + 1e-9)
    target_rank = percentile / 100 * len(values)
    tolerance = 0.005 * len(values) + 1
    assert min_rank <= max_rank, "the estimate is not one of the values"
    assert min_rank <= target_rank + tolerance and max_rank >= target_rank - tolerance


def test_duration_quantiles_are_within_tolerance(spark, data):
    sql = "SELECT tag_id, list(value_ms) AS v FROM readings WHERE tag_id NOT NULL AND value_ms NOT NULL GROUP BY 1"
    for actual, expected in pair_by_key(
        feed.approx_duration_quantiles(spark, data), run_sql(data, sql), "tag_id"
    ):
        assert (actual.n_rows, actual.min_ms, actual.max_ms) == (
            len(expected["v"]),
            min(expected["v"]),
            max(expected["v"]),
        )
        for percentile in (50, 90, 99):
            assert_rank_within_tolerance(
                actual[f"p{percentile}_ms"], expected["v"], percentile
            )


def test_arrival_delay_quantiles_are_within_tolerance(spark, data):
    sql = """SELECT plant_id, list((epoch_us(received_at) - epoch_us(event_time)) / 1e6) AS v,
                    count(*) FILTER (received_at > event_time::DATE + 1 + TIME '03:30:00') AS missed
             FROM (SELECT DISTINCT * FROM readings) JOIN machines USING (machine_id)
             WHERE event_time IS NOT NULL GROUP BY 1"""
    for actual, expected in pair_by_key(
        feed.approx_arrival_delay(spark, data), run_sql(data, sql), "plant_id"
    ):
        assert (actual.n_readings, actual.n_missed) == (
            len(expected["v"]),
            expected["missed"],
        )
        for percentile in (50, 95, 99):
            assert_rank_within_tolerance(
                actual[f"p{percentile}_s"], expected["v"], percentile
            )


def test_forecast_bands_are_within_tolerance(spark, data):
    sql = f"SELECT step, list(actual - prediction) AS v FROM ({SCORED_FORECASTS}) GROUP BY 1"
    for actual, expected in pair_by_key(
        results.approx_forecast_bands(spark, data), run_sql(data, sql), "step"
    ):
        assert actual.n_rows == len(expected["v"])
        for percentile in (10, 50, 90):
            assert_rank_within_tolerance(
                actual[f"residual_p{percentile}"], expected["v"], percentile
            )


def test_active_machine_counts_are_within_tolerance(spark, data):
    sql = """SELECT DISTINCT day, count(*) OVER (PARTITION BY day) AS n_rows,
                    count(DISTINCT machine_id) OVER (PARTITION BY day) AS machines_day,
                    count(DISTINCT machine_id) OVER (ORDER BY day RANGE INTERVAL 29 DAYS PRECEDING) AS machines_30d
             FROM (SELECT machine_id, event_time::DATE AS day FROM signals_wide)"""
    for actual, expected in pair_by_key(
        effectiveness.approx_active_machines(spark, data), run_sql(data, sql), "day"
    ):
        assert actual.n_rows == expected["n_rows"]
        for column in ("machines_day", "machines_30d"):
            assert actual[column] == pytest.approx(expected[column], rel=0.03)


def test_large_fleet_estimates_ignore_duplicates_and_row_order(spark):
    event_time_expr = "TIMESTAMP_NTZ '2022-01-01 08:00:00' + make_dt_interval(int(id % 2)) AS event_time"
    wide_df = spark.range(60_000, numPartitions=1).selectExpr(
        "string(id) AS machine_id", event_time_expr
    )
    baseline, with_duplicates = (
        to_sorted_tuples(count_active_machines(df).drop("n_rows"))
        for df in (wide_df, wide_df.union(wide_df).repartition(5))
    )
    assert baseline == with_duplicates
    assert baseline[1][1:] == pytest.approx((30_000, 60_000), rel=0.03)
