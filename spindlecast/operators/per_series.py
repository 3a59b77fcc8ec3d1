"""Fit a separate feature recipe and model for each series.

Fitted parameters stay in DataFrames because their number grows with the number of series. Each group passed to Python
holds one row per day of a single series, so its size is bounded by the date range.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spindlecast.functions.calendar import Calendar
from spindlecast.functions.sql import to_aliased_columns, quoted, text
from spindlecast.functions.trees import BoostingSettings, grow_trees
from spindlecast.functions.vectors import to_matrix
from spindlecast.functions.windows import over_series
from spindlecast.functions.yeo_johnson import signed_log
from spindlecast.operators.features import FeatureSettings, assemble_features
from spindlecast.operators.power_transform import (
    TRANSFORM_TYPE,
    PowerTransform,
    fit_series_transform,
    z_score_expr,
)
from spindlecast.operators.regressors import REGRESSOR_TYPE, BoostedRegressor
from spindlecast.operators.scaling import Scaler
from spindlecast.operators.selection import (
    selection_agg_exprs,
    sparsity_agg_exprs,
    to_long,
)
from spindlecast.operators.series import split_by_time
from spindlecast.runtime import repartition_by_series
from spindlecast.schemas import to_ddl
from spindlecast.signals import Keys


def fit_series_recipes(daily: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Return `position`, `kept`, the `fitted` transform, `r` and `selected` per series and signal, using all days."""
    signal_keys = [*settings.keys, "position", "signal_name"]

    @F.arrow_udf(TRANSFORM_TYPE)
    def fit(series: pa.Array) -> pa.Array:
        transforms = [
            (
                fit_series_transform(values.values.to_numpy())._asdict()
                if values.is_valid
                else None
            )
            for values in series
        ]
        return pa.array(
            transforms, pa.struct(dict.fromkeys(PowerTransform._fields, pa.float64()))
        )

    passthrough_exprs = [*settings.keys, f"{quoted(settings.target)} AS target"]
    long_df = to_long(
        repartition_by_series(daily, settings.keys),
        settings.signals_of(daily),
        passthrough_exprs,
    )
    signal_aggs = {
        "kept": sparsity_agg_exprs(share=settings.sparse_share)["kept"],
        "days": "sort_array(collect_list(struct(value, target)))",
    }
    fitted = (
        long_df.groupBy(signal_keys)
        .agg(*to_aliased_columns(signal_aggs))
        .withColumn("fitted", fit(F.expr("if(kept, days.value, NULL)")))
    )
    exploded = fitted.selectExpr(
        *signal_keys, "kept", "fitted", "inline_outer(if(kept, days, NULL))"
    )
    selection_aggs = to_aliased_columns(
        selection_agg_exprs("z", "target", settings.min_correlation)
    )
    standardised = exploded.selectExpr("*", f"{z_score_expr('fitted', 'value')} AS z")
    return standardised.groupBy(*signal_keys, "kept", "fitted").agg(*selection_aggs)


def build_series_features(
    daily: DataFrame, recipes: DataFrame, settings: FeatureSettings, calendar: Calendar
) -> DataFrame:
    """Build the feature matrix from materialized `fit_series_recipes` output. Vector length varies by series."""
    keys = list(settings.keys)
    kept_signals_expr = "collect_list(struct(position, signal_name, fitted, selected)) FILTER (WHERE kept)"
    totals_expr = f"map({', '.join(f'{text(name)}, {quoted(name)}' for name in settings.signals_of(daily))}) AS totals"
    daily_totals = repartition_by_series(
        daily.selectExpr(
            *keys, "day", f"{quoted(settings.target)} AS target", totals_expr
        ),
        keys,
    )
    daily_totals = daily_totals.join(
        recipes.groupBy(keys).agg(F.expr(f"sort_array({kept_signals_expr}) AS recipe")),
        keys,
    )
    # Spark does not eliminate common subexpressions inside a lambda, so precompute each total and its logarithm.
    values_expr = "transform(recipe, signal -> totals[signal.signal_name])"
    values_with_logs_expr = f"transform({values_expr}, total -> struct(total AS value, {signed_log('total')} AS u))"
    z_score = z_score_expr("fitted", "total.value", "total.u")
    standardised = daily_totals.selectExpr(
        "*",
        f"zip_with(recipe.fitted, {values_with_logs_expr}, (fitted, total) -> {z_score}) AS signals",
    )
    expanded_expr = "concat(array(target), filter(signals, (z, index) -> recipe[index].selected)) AS expanded"
    features = assemble_features(
        standardised.selectExpr(*keys, "day", "signals", expanded_expr),
        settings,
        calendar,
    )
    return split_by_time(features, settings.keys, settings.train_share).drop("row_no")


def fit_series_models(
    features: DataFrame, settings: FeatureSettings, boosting: BoostingSettings
) -> DataFrame:
    """Fit a model for each series with training rows, returning `n_train`, `regressor` and `holdout` predictions."""
    keys = list(settings.keys)
    target = settings.target
    holdout_type = (
        f"array<struct<day date, {quoted(target)} double, prediction double>>"
    )
    model_columns = {
        "n_train": "bigint",
        "regressor": REGRESSOR_TYPE,
        "holdout": holdout_type,
    }
    schema = StructType.fromDDL(
        to_ddl(dict(features.select(keys).dtypes) | model_columns)
    )

    def fit(series: pa.Table) -> pa.Table:
        series = series.sort_by("day")
        matrix = to_matrix(series["features"])
        is_train = series["is_train"].to_numpy()
        regressor = _fit_regressor(
            matrix[is_train], series[target].to_numpy()[is_train], boosting
        )
        holdout = series.filter(~is_train).select(["day", target])
        predictions = holdout.append_column(
            "prediction", pa.array(regressor.predict(matrix[~is_train]))
        )
        model_row = {
            "n_train": regressor.scaler.n_rows,
            "regressor": regressor.to_json(),
            "holdout": predictions.to_pylist(),
        }
        return pa.Table.from_pylist(
            [{key: series[key][0].as_py() for key in keys} | model_row],
            to_arrow_schema(schema),
        )

    flagged = features.selectExpr(
        "*", f"bool_or(is_train) {over_series(settings.keys)} AS is_trainable"
    )
    return flagged.where("is_trainable").groupBy(keys).applyInArrow(fit, schema)


def with_series_predictions(
    features: DataFrame, models: DataFrame, keys: Keys
) -> DataFrame:
    """Replace `features` with the `prediction` from each series' model. Series without a model are dropped."""

    def predict(series: pa.Table, series_model: pa.Table) -> pa.Table:
        if not (len(series) and len(series_model)):
            return to_arrow_schema(schema).empty_table()
        predictions = BoostedRegressor.from_json(
            series_model["regressor"][0].as_py()
        ).predict(to_matrix(series["features"]))
        return series.drop_columns("features").append_column(
            "prediction", pa.array(predictions)
        )

    schema = features.selectExpr(
        "* EXCEPT (features)", "double(NULL) AS prediction"
    ).schema
    # Cogroup sends each model once per series; a join would duplicate it on every daily row.
    cogrouped = features.groupBy(*keys).cogroup(
        models.select(*keys, "regressor").groupBy(*keys)
    )
    return cogrouped.applyInArrow(predict, schema)


def _fit_regressor(
    features: np.ndarray, labels: np.ndarray, boosting: BoostingSettings
) -> BoostedRegressor:
    means = features.mean(axis=0)
    scales = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), 1.0)
    trees = grow_trees(
        ((features - means) / scales).T, labels - labels.mean(), boosting
    )
    return BoostedRegressor(
        Scaler(len(labels), means.tolist(), scales.tolist()),
        float(labels.mean()),
        trees,
    )
