"""Tests for feature engineering, using hand-computed cases and invariants."""

import json
import statistics
from dataclasses import replace
from datetime import date, timedelta

import pytest

from spindlecast.functions.calendar import Calendar
from spindlecast.operators import selection, series
from spindlecast.operators.features import (
    FeatureRecipe,
    FeatureSettings,
    build_features,
)
from spindlecast.signals import FLEET_KEYS
from spindlecast.sources.catalogues import read_calendar
from tests.support import make_df, to_sorted_tuples, generate_weekly_pattern


def make_series_df(spark, every=1, **columns):
    rows = zip(*columns.values(), strict=True)
    dated_rows = [
        (date(2021, 1, 1) + timedelta(days=index * every), *row)
        for index, row in enumerate(rows)
    ]
    return make_df(
        spark, {"day": "date"} | dict.fromkeys(columns, "double"), dated_rows
    )


def test_sparsity_checks_nulls_and_zeros_separately_against_float_threshold(spark):
    daily_df = make_series_df(
        spark,
        at_limit=[0] * 63 + [1] * 27,
        below=[0] * 62 + [1] * 28,
        mixed=[0] * 40 + [None] * 40 + [1] * 10,
        oee=[None] * 90,
    )
    profile_df = selection.profile_sparsity(daily_df, ["at_limit", "below", "mixed"])
    assert to_sorted_tuples(profile_df.filter("NOT kept").select("signal_name")) == [
        ("at_limit",)
    ]


def test_undefined_correlation_is_null_and_signal_is_not_selected(spark):
    signals = {
        "flat": [0.1, 0.1, 0.1, 7],
        "falling": [3, 2, 1, 7],
        "lone": [1, None, None, 2],
    }
    daily_df = make_series_df(spark, **signals, oee=[1, 2, 3, None])
    assert to_sorted_tuples(
        selection.correlate_with_target(daily_df, ["flat", "falling", "lone"])
    ) == [
        ("falling", 3, pytest.approx(-1), True),
        ("flat", 3, None, False),
        ("lone", 1, None, False),
    ]


def test_rolling_stats_are_row_based_and_require_full_non_null_window(spark):
    values = [1, 2, 3, 4, 5, 6, 7, 1e12, None, *[0.1] * 12, 0.4]
    daily_df = make_series_df(spark, every=3, oee=values).selectExpr(
        "*", "array(oee) AS v"
    )
    windows = (2, 7, 11)
    rolling_df = series.with_rolling_vectors(
        series.with_rolling(daily_df, FLEET_KEYS, windows=windows),
        FLEET_KEYS,
        "v",
        windows,
    )
    for end, row in enumerate(sorted(rolling_df.collect()), start=1):
        for size in windows:
            window_values = values[max(end - size, 0) : end]
            for actual in (
                [row[f"oee_mean_{size}"], row[f"oee_std_{size}"]],
                row[f"v_{size}"] or [None, None],
            ):
                if len(window_values) == size and None not in window_values:
                    assert actual == pytest.approx(
                        [
                            statistics.mean(window_values),
                            statistics.stdev(window_values),
                        ],
                        rel=1e-12,
                        abs=0,
                    )
                else:
                    assert actual == [None, None]


def test_null_oee_excludes_that_day_and_next_sixty(spark):
    daily_df = make_series_df(spark, oee=[0.5] * 99 + [None] + [0.5] * 100)
    split_df = series.split_by_time(
        series.filter_complete_history(daily_df, FLEET_KEYS), FLEET_KEYS
    )
    assert to_sorted_tuples(split_df.groupBy("is_train").count()) == [
        (False, 16),
        (True, 63),
    ]


def test_calendar_defaults_to_fixed_holidays_without_holiday_table(spark, tmp_path):
    days_df = make_df(
        spark, {"day": "date"}, [(date(2021, 1, 3),), (date(2024, 12, 30),)]
    )
    features_df = series.with_calendar(
        days_df, read_calendar(spark, str(tmp_path))
    ).drop("day")
    assert to_sorted_tuples(features_df) == [
        (0, 12, 4, 365, 1, 0, 0),
        (6, 1, 1, 3, 53, 1, 1),
    ]


def test_rolling_vector_stats_match_with_and_without_explicit_width(spark):
    values = [*generate_weekly_pattern(70, seed=1), 1e12, None, *[0.1] * 70]
    daily_df = make_series_df(spark, oee=values, other=values[::-1]).selectExpr(
        "day", "array(oee, other) AS v"
    )
    dynamic_width_rows, fixed_width_rows = (
        series.with_rolling_vectors(daily_df, FLEET_KEYS, "v", width=width)
        .orderBy("day")
        .collect()
        for width in (None, 2)
    )
    assert [list(row) for row in fixed_width_rows] == [
        [value or [None] * 4 for value in row] for row in dynamic_width_rows
    ]


def test_pooled_feature_plan_has_no_interpreted_lambdas(spark, capsys):
    build_features(
        make_series_df(spark, oee=[0.5] * 70),
        FeatureRecipe(FeatureSettings(FLEET_KEYS)),
        Calendar(),
    ).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "lambdafunction" not in plan
