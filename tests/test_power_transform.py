"""Tests for the fitted Yeo-Johnson exponent against a high-precision reference log-likelihood."""

import re
from collections import Counter
from decimal import Decimal, localcontext

import numpy as np
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from spindlecast.operators.features import (
    FeatureRecipe,
    fit_signal_transforms,
    build_signal_arrays,
)
from spindlecast.operators.power_transform import (
    PowerTransform,
    apply_power_transforms,
    fit_series_transform,
)
from spindlecast.runtime import materialize
from tests.support import make_df, session_settings

_RNG = np.random.default_rng(3)
SAMPLES = {
    "skewed": _RNG.exponential(5, 40),
    "signed": _RNG.normal(0, 2, 40),
    "negative": -_RNG.exponential(3, 40),
    "rare_minutes": _RNG.exponential(0.004, 40) * (np.arange(40) % 2),
    "far_from_zero": 500 + _RNG.exponential(4, 40),
    "nearly_full": 24 - _RNG.exponential(0.3, 40),
    "one_below_zero": np.r_[np.full(39, 1.0), -0.01],
    "one_outlier": np.r_[_RNG.uniform(1, 2, 39), 1e9],
}


def exact_yeo_johnson(x: Decimal, exponent: Decimal) -> Decimal:
    if x < 0:
        return -exact_yeo_johnson(-x, 2 - exponent)
    return ((1 + x) ** exponent - 1) / exponent if exponent else (1 + x).ln()


def exact_fit(values, grid_index: int) -> tuple[Decimal, Decimal, Decimal, list[float]]:
    """Return the log-likelihood, mean, standard deviation and z-scores for exponent `grid_index / 100`."""
    with localcontext(
        prec=40 + int(abs(grid_index) / 100 * np.log10(1 + np.abs(values).max()))
    ):
        exponent = Decimal(grid_index) / 100
        n = len(values)
        counts = Counter(map(Decimal, values))
        transformed = {x: exact_yeo_johnson(x, exponent) for x in counts}
        mean = sum(transformed[x] * count for x, count in counts.items()) / n
        stddev = (
            sum((transformed[x] - mean) ** 2 * count for x, count in counts.items()) / n
        ).sqrt()
        signed_log_sum = sum(
            (1 + abs(x)).ln().copy_sign(x) * count for x, count in counts.items()
        )
        z_scores = [float((transformed[Decimal(x)] - mean) / stddev) for x in values]
        return (
            -n * stddev.ln() + (exponent - 1) * signed_log_sum,
            mean,
            stddev,
            z_scores,
        )


def assert_maximizes_likelihood(values, fitted):
    grid_index = round(fitted.exponent * 100)
    loglik_below, loglik_at_fit, loglik_above = (
        exact_fit(values, grid_index + offset)[0] for offset in (-1, 0, 1)
    )
    assert loglik_below < loglik_at_fit >= loglik_above
    assert fitted.log_likelihood == pytest.approx(
        float(loglik_at_fit), rel=1e-9, abs=1e-9
    )


@pytest.fixture(scope="module")
def pooled(spark):
    columns = SAMPLES | {"constant": np.full(40, 0.1)}
    rows = zip(range(40), *columns.values(), strict=True)
    daily_df = make_df(spark, {"no": "int"} | dict.fromkeys(columns, "double"), rows)
    transforms = fit_signal_transforms(daily_df, list(columns))
    return (
        transforms,
        apply_power_transforms(daily_df, transforms)
        .toArrow()
        .sort_by("no")
        .to_pydict(),
    )


@pytest.mark.parametrize("name", SAMPLES)
def test_pooled_fit_maximizes_likelihood(pooled, name):
    fitted = pooled[0][name]
    z_scores = pooled[1][name]
    assert_maximizes_likelihood(SAMPLES[name], fitted)
    _, mean, stddev, expected_z_scores = exact_fit(
        SAMPLES[name], round(fitted.exponent * 100)
    )
    assert fitted.moments() == pytest.approx(
        (float(mean), float(stddev)), rel=1e-9, abs=0
    )
    assert z_scores == pytest.approx(expected_z_scores, abs=1e-9)
    assert fit_series_transform(SAMPLES[name]) == pytest.approx(fitted)


def test_samples_cover_extreme_exponents(pooled):
    exponents = [fitted.exponent for fitted in pooled[0].values()]
    assert min(exponents) < -200 and max(exponents) > 50


def test_constant_signal_is_centred_without_scaling(pooled):
    fitted = pooled[0]["constant"]
    assert (fitted.exponent, fitted.log_likelihood, fitted.moments()) == (
        1.0,
        None,
        (0.1, 1.0),
    )
    assert pooled[1]["constant"] == [0.0] * 40


def test_codegen_for_thirteen_signals_stays_within_jit_method_size_limit(spark, capsys):
    transforms = {
        f"signal_{index}": PowerTransform(0.3 + index, 1.5, -0.2, 0.7, None)
        for index in range(13)
    }
    total_exprs = (
        f"double(nullif(id, {index})) AS {name}"
        for index, name in enumerate([*transforms, "oee"])
    )
    daily_df = spark.range(20).selectExpr(
        "id AS plant_id", "date_from_unix_date(int(id)) AS day", *total_exprs
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        build_signal_arrays(
            materialize(daily_df), FeatureRecipe(transforms=transforms)
        ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(-40, 80).map(lambda x: x / 8), min_size=2, max_size=6))
def test_short_series_fit_maximizes_likelihood(values):
    assume(len(set(values)) > 1)
    assert_maximizes_likelihood(values, fit_series_transform(np.array(values)))


def test_totals_differing_only_by_rounding_error_are_treated_as_constant():
    assert (
        fit_series_transform(
            np.array([0.1 + 0.2 + 0.3, 0.3 + 0.2 + 0.1])
        ).log_likelihood
        is None
    )


@pytest.mark.parametrize(
    "values",
    [[0.3, 0.3 + 1e-13, 0.3], [1e-300, 0.0], [1e-20, 0.0, 0.0], [1e300, -1e300, 0.0]],
)
def test_exponent_search_terminates_at_double_precision_limits(values):
    assert fit_series_transform(np.array(values)).spread > 0
