"""Aggregates for correlation, quantiles and regression metrics.

Constant columns are detected by comparing min and max, as a variance merged across partitions may not be exactly zero.
"""

import sys
from collections.abc import Sequence

from spindlecast.functions.sql import double_literal, double_array

# The rank error of an approximate quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 1000


def correlation(x: str, y: str) -> str:
    """Compute Pearson's r over rows where both values are non-null. Yields null where `corr` would fail or give NaN."""
    x, y = f"if({y} IS NULL, NULL, {x})", f"if({x} IS NULL, NULL, {y})"
    pearson_r = f"try_divide(covar_pop({x}, {y}), sqrt(var_pop({x}) * var_pop({y})))"
    is_defined = (
        f"min({x}) < max({x}) AND min({y}) < max({y}) AND abs({pearson_r}) < 2D"
    )
    return f"if({is_defined}, greatest(-1D, least(1D, {pearson_r})), NULL)"


def percentiles(
    value: str, percents: Sequence[int], name_template: str
) -> dict[str, str]:
    """Return approximate percentile expressions keyed by `name_template.format(percent)`.

    All percentiles share one mergeable sketch, and each result is a value present in the data.
    """
    quantiles = double_array(double_literal(percent / 100) for percent in percents)
    sketch = f"percentile_approx({value}, {quantiles}, {QUANTILE_ACCURACY})"
    return {
        name_template.format(percent): f"{sketch}[{index}]"
        for index, percent in enumerate(percents)
    }


def regression_metrics(actual: str, prediction: str) -> dict[str, str]:
    """Return single-pass aggregates for row count, MAE, MSE, RMSE, MAPE (as a fraction) and R-squared."""
    error = f"({prediction} - {actual})"
    mse = f"avg({error} * {error})"
    return {
        "n_rows": "count(*)",
        "mae": f"avg(abs({error}))",
        "mse": mse,
        "rmse": f"sqrt({mse})",
        "mape": f"avg(abs({error}) / greatest(abs({actual}), {double_literal(sys.float_info.epsilon)}))",
        "r2": f"""CASE WHEN count(*) < 2 THEN NULL
                       WHEN min({actual}) = max({actual}) THEN double({mse} = 0D)
                       ELSE 1D - try_divide({mse}, var_pop({actual})) END""",
    }
