"""The Yeo-Johnson power transform (Biometrika 87(4), 2000) in a form that is numerically stable for any exponent.

With u = sign(x) ln(1 + |x|), both branches can be written as t = (exp(p u) - 1) / p, where the power p is the exponent
for u >= 0 and the exponent minus 2 otherwise. Durations of rare states have large negative exponents, so their t values
differ only in the least significant digits. This module therefore computes w = (t(u) - t(a)) / t'(a), where the anchor
a is the data point at which t is steepest. w avoids overflow and catastrophic cancellation, and standardises to the
same values as t.
"""

import numpy as np


def signed_log(value: str) -> str:
    """Compute u = sign(x) ln(1 + |x|)."""
    return f"(signum({value}) * log1p(abs({value})))"


def _signed_power_expr(is_negative: str, exponent: str) -> str:
    return f"if({is_negative}, {exponent} - 2D, {exponent})"


def _scaled_expm1_expr(power: str, delta: str) -> str:
    return f"if({power} = 0D, {delta}, expm1({power} * ({delta})) / {power})"


def anchored_transform(u: str, exponent: str, anchor: str) -> str:
    """Compute w from u. The anchor alone selects both powers, so Spark constant-folds them for a fitted transform."""
    power = _signed_power_expr(f"{anchor} < 0D", exponent)
    opposite_power = _signed_power_expr(f"{anchor} >= 0D", exponent)
    same_branch = _scaled_expm1_expr(power, f"{u} - {anchor}")
    opposite_branch = f"{_scaled_expm1_expr(opposite_power, u)} * exp(-({power} * {anchor})) + {_scaled_expm1_expr(power, f'-({anchor})')}"
    return f"if(({u} < 0D) = ({anchor} < 0D), {same_branch}, {opposite_branch})"


def standardised_transform(
    value: str, exponent: str, anchor: str, mean: str, stddev: str, u: str | None = None
) -> str:
    """Compute the transformed value's z-score from the mean and standard deviation of w. Pass `u` if precomputed."""
    # Exponent 1 with anchor 0 is the identity. Special-case it so that a constant signal standardises to exactly 0.
    w = f"if({exponent} = 1D AND {anchor} = 0D, {value}, {anchored_transform(u or signed_log(value), exponent, anchor)})"
    return f"({w} - {mean}) / {stddev}"


def signed_power(u, exponent: float):
    """Return the power p for a scalar or array `u`."""
    return exponent - 2.0 * (u < 0)


def scaled_expm1(power, delta):
    """Compute (exp(power * delta) - 1) / power for scalars or arrays, using the limit `delta` where power is zero."""
    return np.where(
        power == 0, delta, np.expm1(power * delta) / np.where(power == 0, 1.0, power)
    )


def anchored_transform_numpy(
    u: np.ndarray, exponent: float, anchor: float
) -> np.ndarray:
    """Compute `anchored_transform` with NumPy, for use inside tasks."""
    power = signed_power(anchor, exponent)
    same_branch = (u < 0) == (anchor < 0)
    w = scaled_expm1(power, np.where(same_branch, u, 0.0) - anchor)
    if not same_branch.all():
        w += scaled_expm1(
            signed_power(u, exponent), np.where(same_branch, 0.0, u)
        ) * np.exp(-power * anchor)
    return w
