"""Individual feature engineering steps and the two end-to-end feature jobs."""

from pyspark.sql import DataFrame, SparkSession

from spindlecast.functions.sql import quoted, double_array
from spindlecast.functions.times import EVENT_DAY
from spindlecast.operators import selection, series
from spindlecast.operators.features import (
    CAUSAL_SETTINGS,
    SAME_DAY_SETTINGS,
    FeatureSettings,
    fit_signal_transforms,
)
from spindlecast.operators.oee import compute_daily_oee, compute_daily_totals
from spindlecast.operators.per_series import fit_series_recipes
from spindlecast.operators.power_transform import (
    PowerTransform,
    apply_power_transforms,
    transform_to_long,
)
from spindlecast.operators.scaling import fit_scaler, scale_columns
from spindlecast.plans.features import prepare_features, report_uncovered_years
from spindlecast.plans.parameters import (
    load_power_transforms,
    load_scaler,
    save_power_transforms,
    save_scaler,
)
from spindlecast.runtime import materialize, create_literal_df, repartition_by_series
from spindlecast.signals import MACHINE_KEYS, PLANT_KEYS
from spindlecast.sources.catalogues import read_calendar
from spindlecast.sources.store import TableStore
from spindlecast.sources.tables import read_signals


def _load_machine_daily_oee(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_daily_oee(read_signals(spark, data_dir), MACHINE_KEYS).select(
        "machine_id", "day", "oee"
    )


def _fit_daily_totals(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[str, PowerTransform]]:
    daily_df = materialize(compute_daily_totals(read_signals(spark, data_dir)))
    return daily_df, fit_signal_transforms(
        daily_df, SAME_DAY_SETTINGS.signals_of(daily_df)
    )


def _build_and_store_features(
    spark: SparkSession, data_dir: str, settings: FeatureSettings
) -> DataFrame:
    store = TableStore.scratch(spark, "features")
    return prepare_features(
        read_signals(spark, data_dir), read_calendar(spark, data_dir), settings, store
    ).rows


def prune_sparse_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and zeros in each daily column and flag whether it is dense enough to keep."""
    daily_df = compute_daily_totals(read_signals(spark, data_dir))
    return selection.profile_sparsity(daily_df, SAME_DAY_SETTINGS.signals_of(daily_df))


def fit_power_transform(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Fit a Yeo-Johnson transform per retained signal, save it to `store`, and return the fitted parameters."""
    daily_df = compute_daily_totals(read_signals(spark, data_dir))
    store = store or TableStore.scratch(spark, "power-transform")
    save_power_transforms(
        fit_signal_transforms(daily_df, SAME_DAY_SETTINGS.signals_of(daily_df)), store
    )
    transforms = load_power_transforms(store)
    rows = [
        (signal, fit.exponent, fit.log_likelihood, *fit.moments())
        for signal, fit in transforms.items()
    ]
    param_schema = dict.fromkeys(
        ("lambda_value", "log_likelihood", "t_mean", "t_std"), "double"
    )
    return create_literal_df(spark, rows, {"signal_name": "string"} | param_schema)


def apply_power_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retained signal's daily total with its power-transformed, standardised value."""
    transformed_df = transform_to_long(
        *_fit_daily_totals(spark, data_dir), keep=["plant_id", "day"]
    )
    return transformed_df.withColumnRenamed("value", "hours")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations among the transformed signals and OEE."""
    daily_df, transforms = _fit_daily_totals(spark, data_dir)
    return selection.correlate_columns(
        apply_power_transforms(daily_df, transforms), [*transforms, "oee"]
    )


def select_exogenous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each retained signal with OEE and flag those selected for lag and rolling features."""
    daily_df, transforms = _fit_daily_totals(spark, data_dir)
    return selection.correlate_with_target(
        apply_power_transforms(daily_df, transforms), list(transforms)
    )


def plant_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run sparsity pruning, power transform fitting and feature selection separately for each plant."""
    params_df = fit_series_recipes(
        compute_daily_totals(read_signals(spark, data_dir)), SAME_DAY_SETTINGS
    )
    return params_df.selectExpr(
        "plant_id",
        "signal_name",
        "kept",
        "fitted.exponent AS lambda_value",
        "r",
        "selected",
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags of daily OEE per machine."""
    return series.with_lags(_load_machine_daily_oee(spark, data_dir), MACHINE_KEYS)


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means and standard deviations of daily OEE per machine."""
    return series.with_rolling(
        repartition_by_series(_load_machine_daily_oee(spark, data_dir), MACHINE_KEYS),
        MACHINE_KEYS,
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build calendar and holiday features for each plant's observed days, logging years missing from the calendar."""
    days_df = materialize(
        read_signals(spark, data_dir).selectExpr("plant_id", EVENT_DAY).distinct()
    )
    calendar = read_calendar(spark, data_dir)
    report_uncovered_years(series.collect_distinct_days(days_df), calendar)
    return series.with_calendar(days_df, calendar)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's days that have a complete history, marking the earlier ones as training data."""
    daily_df = compute_daily_oee(read_signals(spark, data_dir)).select(
        "plant_id", "day", "oee"
    )
    return series.split_by_time(
        series.filter_complete_history(daily_df, PLANT_KEYS), PLANT_KEYS
    )


def scale_features(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Standardise daily signal totals with a scaler fitted on the training days only and saved to `store`."""
    daily_df = compute_daily_totals(read_signals(spark, data_dir))
    signals = SAME_DAY_SETTINGS.signals_of(daily_df)
    split_df = series.split_by_time(
        series.filter_complete_history(daily_df, PLANT_KEYS), PLANT_KEYS
    )
    features_df = materialize(
        split_df.selectExpr("plant_id", "day", "is_train", *map(quoted, signals))
    )
    store = store or TableStore.scratch(spark, "scaler")
    save_scaler(
        signals,
        fit_scaler(features_df.filter("is_train"), double_array(map(quoted, signals))),
        store,
    )
    return scale_columns(features_df, *load_scaler(store))


def feature_job_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the train/test feature matrix with same-day values, fitted on all days."""
    return _build_and_store_features(spark, data_dir, SAME_DAY_SETTINGS)


def feature_job_causal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the train/test feature matrix without look-ahead, so data leakage does not bias hold-out errors."""
    return _build_and_store_features(spark, data_dir, CAUSAL_SETTINGS)
