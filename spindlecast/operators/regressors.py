"""Fitted regressors, batch prediction and error metrics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlecast.errors import UnusableModelError
from spindlecast.functions.sql import to_aliased_columns, double_literal, quoted
from spindlecast.functions.statistics import regression_metrics
from spindlecast.functions.trees import TREE_COLUMNS, Trees
from spindlecast.functions.vectors import to_matrix
from spindlecast.operators.scaling import Scaler
from spindlecast.operators.series import (
    filter_complete_history,
    split_by_time,
    with_lags,
    with_rolling,
)
from spindlecast.signals import PLANT_KEYS, Keys

REGRESSOR_TYPE = f"""struct<scaler struct<n_rows bigint, means array<double>, scales array<double>>,
                            label_mean double, trees array<struct<{TREE_COLUMNS}>>>"""


class Regressor(Protocol):
    """A picklable model that predicts from a feature matrix with one row per example."""

    def predict(self, features: np.ndarray) -> np.ndarray: ...


@dataclass(frozen=True)
class LinearRegressor:
    """A linear model: an intercept plus a weighted sum of the features."""

    intercept: float
    weights: Sequence[float]

    @classmethod
    def over(
        cls,
        feature_names: Sequence[str],
        intercept: float,
        weights: Mapping[str, float],
    ) -> "LinearRegressor":
        """Build a model from weights keyed by feature name. Other features get a weight of zero."""
        if unknown_features := weights.keys() - set(feature_names):
            raise ValueError(f"no such features: {', '.join(sorted(unknown_features))}")
        return cls(intercept, [weights.get(name, 0.0) for name in feature_names])

    def predict(self, features: np.ndarray) -> np.ndarray:
        return self.intercept + (features * np.asarray(self.weights)).sum(axis=1)


@dataclass(frozen=True)
class BoostedRegressor:
    """Boosted symmetric trees on one series' standardised features, with the mean training label as the base score."""

    scaler: Scaler
    label_mean: float
    trees: Trees

    def predict(self, features: np.ndarray) -> np.ndarray:
        return self.label_mean + self.trees.predict(
            ((features - self.scaler.means) / self.scaler.scales).T
        )

    def to_json(self) -> dict:
        """Serialize the regressor to a JSON-compatible dict that also matches the `REGRESSOR_TYPE` schema."""
        return {
            "scaler": self.scaler._asdict(),
            "label_mean": self.label_mean,
            "trees": self.trees.to_rows(),
        }

    @classmethod
    def from_json(cls, data: dict) -> "BoostedRegressor":
        """Deserialize a regressor from the output of `to_json`."""
        return cls(
            Scaler(**data["scaler"]), data["label_mean"], Trees.from_rows(data["trees"])
        )


def require_regressor(model: object) -> None:
    """Raise `UnusableModelError` before any task starts if `model` has no `predict` method."""
    if not callable(getattr(model, "predict", None)):
        raise UnusableModelError(
            f"a {type(model).__name__} is not a model: it has no predict method"
        )


def with_predictions(
    df: DataFrame, model: Regressor, output_column: str = "prediction"
) -> DataFrame:
    """Add the model's predictions for the `features` column as `output_column`."""
    require_regressor(model)

    @F.arrow_udf("double")
    def predict(features: pa.Array) -> pa.Array:
        return pa.array(model.predict(to_matrix(features)), pa.float64())

    return df.withColumn(output_column, predict("features"))


def summarise_errors(
    predictions: DataFrame, keys: Keys, baseline: float, target: str = "oee"
) -> DataFrame:
    """Compute error metrics per series and overall (null keys), including the RMSE of a constant `baseline`."""
    metrics = regression_metrics(quoted(target), "prediction")
    metrics["baseline_rmse"] = regression_metrics(
        quoted(target), double_literal(baseline)
    )["rmse"]
    grouped = (
        predictions.groupingSets([list(keys), []], *keys)
        if keys
        else predictions.groupBy()
    )
    return grouped.agg(*to_aliased_columns(metrics))


def evaluate_naive_baselines(daily: DataFrame, keys: Keys = PLANT_KEYS) -> DataFrame:
    """Compute holdout error metrics per series for the lag-1, lag-7 and trailing 7-row mean baselines."""
    with_baselines = with_rolling(
        with_lags(daily, keys, lags=(1, 7)), keys, windows=(7,), back=1
    )
    holdout = split_by_time(filter_complete_history(with_baselines, keys), keys).filter(
        "NOT is_train"
    )
    unpivot_expr = "stack(3, 'lag_1', oee_lag_1, 'lag_7', oee_lag_7, 'mean_7', oee_mean_7) AS (predictor, prediction)"
    long_df = holdout.selectExpr(*keys, "oee", unpivot_expr)
    return long_df.groupBy(*keys, "predictor").agg(
        *to_aliased_columns(regression_metrics("oee", "prediction"))
    )
