"""Unbounded maximum-likelihood fit of the Yeo-Johnson exponent, to the nearest hundredth.

The log-likelihood is concave in the exponent, so the best exponent so far and its two evaluated neighbours bracket
the maximum. Each pass over the data evaluates about ten exponents for every signal at once, and all searches usually
converge in three or four passes. See `functions.yeo_johnson` for the definitions of u, w and the anchor.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlecast.functions import yeo_johnson
from spindlecast.functions.sql import (
    to_aliased_columns,
    nested_literal,
    double_literal,
    quoted,
    replace_columns,
)
from spindlecast.operators.selection import to_long
from spindlecast.schemas import to_ddl

STEPS_PER_UNIT = 100
# Initial candidates, as offsets from exponent 1 in units of 1 / stddev(u).
_INITIAL_EXPONENTS = (-4.0, -2.0, -1.4, -1.0, -0.7, -0.45, -0.2, 0.0, 0.3, 1.0)
# Refinement candidates, as step offsets on either side of the estimated maximum.
_REFINEMENT_OFFSETS = (0, 1, 2, 8, 32)


class PowerTransform(NamedTuple):
    """A fitted transform. `centre` and `spread` are the mean and population standard deviation of w."""

    exponent: float
    anchor: float
    centre: float
    spread: float
    log_likelihood: float | None

    def moments(self) -> tuple[float, float]:
        """Return the mean and population standard deviation of the unanchored transform on the fitted data."""
        power = yeo_johnson.signed_power(self.anchor, self.exponent)
        with np.errstate(over="ignore", invalid="ignore"):
            slope = np.exp(power * self.anchor)
            return float(
                yeo_johnson.scaled_expm1(power, self.anchor) + slope * self.centre
            ), float(slope * self.spread)


TRANSFORM_TYPE = f"struct<{to_ddl(dict.fromkeys(PowerTransform._fields, 'double'))}>"
_APPLIED_FIELDS = ("exponent", "anchor", "centre", "spread")


class ExponentSearch:
    """Proposes candidate exponents for one signal. The caller evaluates them on the data and records the results."""

    def __init__(self, n: int, least: float, low: float, high: float, deviation: float):
        """Take the signal's minimum (`least`) and u's range (`low`, `high`) and approximate standard `deviation`."""
        self._n = n
        self._least = least
        self._low = low
        self._high = high
        self._scale = max(deviation, (high - low) / math.sqrt(2 * n))
        self._tried: dict[int, PowerTransform] = {}

    def trials(self) -> list[dict]:
        """Return the `step`, `exponent` and `anchor` of each pending trial, or an empty list after convergence.

        `step` is the exponent in hundredths. It is serialized as a string because it is unbounded.
        """
        steps = sorted(self._next_steps() - self._tried.keys())
        return [
            {
                "step": str(step),
                "exponent": step / STEPS_PER_UNIT,
                "anchor": self._anchor(step),
            }
            for step in steps
        ]

    def record(
        self, step: str, mean_w: float, variance_w: float, mean_distance: float
    ) -> None:
        """Record the statistics of one trial. `mean_distance` is the mean of u minus the anchor."""
        exponent = int(step) / STEPS_PER_UNIT
        anchor = self._anchor(int(step))
        # w reaches 0 within the data's range, which gives a lower bound on its variance regardless of rounding error.
        stddev = math.sqrt(max(variance_w, mean_w**2 / self._n))
        mean_log_likelihood = (
            -math.log(stddev) + (exponent - 1) * mean_distance - abs(anchor)
        )
        self._tried[int(step)] = PowerTransform(
            exponent, anchor, mean_w, stddev, self._n * mean_log_likelihood
        )

    def result(self) -> PowerTransform:
        """Return the best transform, or the identity for a constant signal."""
        return (
            self._tried[self._best_step()]
            if self._tried
            else PowerTransform(1.0, 0.0, self._least, 1.0, None)
        )

    def _is_constant(self) -> bool:
        """Check for a constant signal, ignoring differences caused by summation order or too small to square."""
        return math.isclose(self._low, self._high, rel_tol=1e-14, abs_tol=1e-100)

    def _anchor(self, step: int) -> float:
        candidates = (self._low, self._high, min(max(0.0, self._low), self._high))
        return max(
            candidates,
            key=lambda u: yeo_johnson.signed_power(u, step / STEPS_PER_UNIT) * u,
        )

    def _best_step(self) -> int:
        return max(
            self._tried, key=lambda step: (self._tried[step].log_likelihood, -step)
        )

    def _next_steps(self) -> set[int]:
        if self._is_constant():
            return set()
        if not self._tried:
            initial_steps = {
                round(STEPS_PER_UNIT * (1 + offset / self._scale))
                for offset in _INITIAL_EXPONENTS
            }
            return (
                initial_steps | {0, 2 * STEPS_PER_UNIT}
                if len(initial_steps) < 3
                else initial_steps
            )
        steps = sorted(self._tried)
        best = self._best_step()
        if best in (steps[0], steps[-1]):
            signed_span = (steps[-1] - steps[0]) * (1 if best == steps[-1] else -1)
            return {best + signed_span * 4**power for power in range(6)}
        left = steps[steps.index(best) - 1]
        right = steps[steps.index(best) + 1]
        if right - left <= 1e-7 * abs(best):
            return (
                set()
            )  # The likelihoods of these exponents are indistinguishable in double precision.
        peak = self._parabola_peak(left, best, right)
        near_peak = {
            peak + sign * offset for offset in _REFINEMENT_OFFSETS for sign in (-1, 1)
        }
        return {
            step
            for step in near_peak | {(left + best) // 2, (best + right) // 2}
            if left < step < right
        }

    def _parabola_peak(self, left: int, best: int, right: int) -> int:
        best_log_likelihood = self._tried[best].log_likelihood
        left_slope, right_slope = (
            (best_log_likelihood - self._tried[step].log_likelihood) / abs(step - best)
            for step in (left, right)
        )
        return round(
            (left + best) / 2
            + (right - left) / 2 * left_slope / (left_slope + right_slope)
        )


def fit_power_transforms(
    histogram: DataFrame, having: str = "true"
) -> dict[str, PowerTransform]:
    """Fit a transform for each signal in a materialized `value_histogram` that meets the aggregate condition `having`.

    Each pass collects one row per signal and trial to the driver.
    """
    values = histogram.selectExpr("*", f"{yeo_johnson.signed_log('value')} AS u")
    summary_aggs = {
        "n_values": "sum(n) FILTER (WHERE value IS NOT NULL)",
        "least": "min(value)",
        "low": "min(u)",
        "high": "max(u)",
        "deviation": f"sqrt(greatest({_weighted_variance_expr('u')}, 0D))",
        "wanted": f"({having}) AND count(value) > 0",
    }
    summaries = (
        values.groupBy("signal_name").agg(*to_aliased_columns(summary_aggs)).collect()
    )
    searches = {
        signal: ExponentSearch(*stats)
        for signal, *stats, should_fit in summaries
        if should_fit
    }

    values = values.filter("value IS NOT NULL")
    trial_aggs = to_aliased_columns(
        {
            "mean_w": _weighted_mean_expr("w"),
            "variance_w": _weighted_variance_expr("w"),
            "mean_distance": _weighted_mean_expr("u - anchor"),
        }
    )
    while trials := {
        signal: pending
        for signal, search in searches.items()
        if (pending := search.trials())
    }:
        trials_by_signal = nested_literal(
            trials,
            "map<string, array<struct<step: string, exponent: double, anchor: double>>>",
        )
        trial_rows = values.select(
            "*", F.inline(F.try_element_at(trials_by_signal, "signal_name"))
        )
        transformed = trial_rows.selectExpr(
            "*", f"{yeo_johnson.anchored_transform('u', 'exponent', 'anchor')} AS w"
        )
        for signal, *trial_stats in (
            transformed.groupBy("signal_name", "step").agg(*trial_aggs).collect()
        ):
            searches[signal].record(*trial_stats)
    return {signal: search.result() for signal, search in searches.items()}


def fit_series_transform(values: np.ndarray) -> PowerTransform:
    """Fit a transform to the daily values of one signal in one series. Runs inside an executor task."""
    u = np.sign(values) * np.log1p(np.abs(values))
    search = ExponentSearch(
        len(u), *map(float, (values.min(), u.min(), u.max(), u.std()))
    )
    while trials := search.trials():
        for trial in trials:
            w = yeo_johnson.anchored_transform_numpy(
                u, trial["exponent"], trial["anchor"]
            )
            search.record(
                trial["step"],
                float(w.mean()),
                float(w.var()),
                float((u - trial["anchor"]).mean()),
            )
    return search.result()


def apply_power_transforms(
    daily: DataFrame, transforms: Mapping[str, PowerTransform]
) -> DataFrame:
    """Replace each fitted signal with its z-score.

    Codegen puts all z-scores in one method, which the JVM only JIT-compiles up to 8,000 bytes. The signed logarithms
    are therefore stored as plain columns, which take less bytecode to access than array elements.
    """
    signed_logs, z_scores = {}, {}
    for index, (signal, transform) in enumerate(transforms.items()):
        param_literals = (
            double_literal(getattr(transform, name)) for name in _APPLIED_FIELDS
        )
        log_column = f"signed_log_{index}"
        signed_logs[log_column] = yeo_johnson.signed_log(quoted(signal))
        z_scores[signal] = yeo_johnson.standardised_transform(
            quoted(signal), *param_literals, u=log_column
        )
    return replace_columns(
        daily.select("*", *to_aliased_columns(signed_logs)), z_scores
    ).drop(*signed_logs)


def z_score_expr(transform: str, value: str, u: str | None = None) -> str:
    """Return SQL for the z-score of `value` under a `TRANSFORM_TYPE` expression, which may vary by row."""
    return yeo_johnson.standardised_transform(
        value, *(f"{transform}.{name}" for name in _APPLIED_FIELDS), u=u
    )


def transform_to_long(
    daily: DataFrame, transforms: Mapping[str, PowerTransform], keep: Sequence[str]
) -> DataFrame:
    """Unpivot the fitted signals into rows with the `keep` columns, `signal_name`, `value` and its z-score `z`."""
    transforms_literal = nested_literal(
        [transform._asdict() for transform in transforms.values()],
        f"array<{TRANSFORM_TYPE}>",
    )
    long_df = to_long(daily, list(transforms), keep).withColumn(
        "fitted", F.get(transforms_literal, "position")
    )
    return long_df.selectExpr(
        *keep, "signal_name", "value", f"{z_score_expr('fitted', 'value')} AS z"
    )


def _weighted_mean_expr(value: str) -> str:
    return f"(sum(n * ({value})) / sum(n))"


def _weighted_variance_expr(value: str) -> str:
    return f"({_weighted_mean_expr(f'{value} * {value}')} - pow({_weighted_mean_expr(value)}, 2))"
