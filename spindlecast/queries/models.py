"""Training, evaluation and forecasting."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlecast.functions.sql import double_array
from spindlecast.functions.trees import BoostingSettings
from spindlecast.operators.features import (
    CAUSAL_SETTINGS,
    SAME_DAY_SETTINGS,
    FeatureRecipe,
    FeatureSettings,
)
from spindlecast.operators.oee import compute_daily_oee
from spindlecast.operators.recursion import HORIZON, causal_forecast, shift_forecast
from spindlecast.operators.regressors import (
    LinearRegressor,
    Regressor,
    evaluate_naive_baselines,
)
from spindlecast.operators.series import LAGS, filter_complete_history, with_lags
from spindlecast.plans.features import (
    FeatureSet,
    prepare_features,
    prepare_training_features,
)
from spindlecast.plans.forecast import backtest, forecast_series, train_and_publish
from spindlecast.plans.nightly import PUBLICATION_TIME, Workspace, run_nightly
from spindlecast.plans.publish import current_with_run
from spindlecast.plans.training import (
    BOOSTING,
    METRICS,
    compare_settings,
    score_holdout,
    train_and_save,
    train_model,
    train_series_models,
)
from spindlecast.queries import RUN_DATE
from spindlecast.runtime import new_scratch_path, create_literal_df
from spindlecast.signals import FLEET_KEYS, MACHINE_KEYS, PLANT_KEYS
from spindlecast.sources.catalogues import read_calendar
from spindlecast.sources.results import HISTORY, working_copy
from spindlecast.sources.store import TableStore
from spindlecast.sources.tables import read_signals

# Two fixed-weight models that need no training: one combines the five lags, the other recent OEE and calendar features.
LAG_BLEND = LinearRegressor(0.02, (0.1, 0.1, 0.15, 0.25, 0.35))
LEVEL_AND_CALENDAR = LinearRegressor.over(
    FeatureRecipe().feature_names,
    intercept=0.04,
    weights={
        "oee_lag_1": 0.3,
        "oee_lag_7": 0.25,
        "oee_lag_60": 0.05,
        "oee_mean_30": 0.35,
        "oee_std_14": -0.1,
        "is_weekend": -0.04,
        "holiday": -0.06,
    },
)
BACKTEST_ORIGINS = (date(2022, 8, 31), date(2022, 10, 31))


def _build_features(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = CAUSAL_SETTINGS
) -> FeatureSet:
    return prepare_features(
        read_signals(spark, data_dir), read_calendar(spark, data_dir), settings
    )


def _with_forecast_step(forecast: DataFrame) -> DataFrame:
    step_expr = (
        "row_number() OVER (PARTITION BY plant_id ORDER BY forecast_date) AS step"
    )
    return forecast.selectExpr("plant_id", step_expr, "run_id", "forecast_date", "oee")


def _with_holdout_rmse(forecast: DataFrame, model_store: TableStore) -> DataFrame:
    """Add the hold-out RMSE of the saved model and of the training-mean baseline to a single-series forecast."""
    metrics = (
        model_store.read(METRICS)
        .selectExpr("rmse AS holdout_rmse", "baseline_rmse")
        .first()
    )
    return forecast.withColumns(
        {name: F.lit(value).cast("double") for name, value in metrics.asDict().items()}
    )


def _train_and_publish_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: FeatureSettings,
    run_date: date,
    boosting: BoostingSettings,
) -> DataFrame:
    signals = read_signals(spark, data_dir)
    calendar = read_calendar(spark, data_dir)
    model_store = TableStore.scratch(spark, "model")
    result_store = working_copy(spark, data_dir)
    created_at = datetime.combine(run_date, PUBLICATION_TIME)
    run_key = f"training of {run_date}"
    run_id = train_and_publish(
        signals,
        calendar,
        model_store,
        result_store,
        created_at,
        settings,
        boosting,
        run_key=run_key,
    )
    return _with_forecast_step(result_store.read(HISTORY, [run_id]))


def train_oee_regressor(
    spark: SparkSession, data_dir: str, boosting: BoostingSettings = BOOSTING
) -> DataFrame:
    """Train and save one boosted-tree model over all plants, and score the hold-out days."""
    features = _build_features(spark, data_dir)
    return train_and_save(features, TableStore.scratch(spark, "model"), boosting).score(
        features.holdout_rows
    )


def holdout_metrics(
    spark: SparkSession, data_dir: str, boosting: BoostingSettings = BOOSTING
) -> DataFrame:
    """Train a model and return its saved hold-out metrics, per plant and overall."""
    store = TableStore.scratch(spark, "model")
    train_and_save(_build_features(spark, data_dir), store, boosting)
    return store.read(METRICS)


def load_or_train_scoring(
    spark: SparkSession, data_dir: str, boosting: BoostingSettings = BOOSTING
) -> DataFrame:
    """Score the hold-out days twice with one model store: the first call trains the model and the second loads it."""
    signals = read_signals(spark, data_dir)
    calendar = read_calendar(spark, data_dir)
    store = TableStore.scratch(spark, "model")
    columns = ["plant_id", "day", "model_source", "prediction"]
    first, second = (
        score_holdout(signals, calendar, store, boosting=boosting) for _ in range(2)
    )
    return first.selectExpr("1 AS call_no", *columns).union(
        second.selectExpr("2", *columns)
    )


def feature_importance(
    spark: SparkSession, data_dir: str, boosting: BoostingSettings = BOOSTING
) -> DataFrame:
    """Return each feature's importance as its share of the model's total split gain."""
    features = prepare_training_features(
        read_signals(spark, data_dir), read_calendar(spark, data_dir)
    )
    model = train_model(features, boosting)
    importances = zip(
        model.recipe.feature_names, model.regressor.importances, strict=True
    )
    rows = [
        (feature_no, name, importance)
        for feature_no, (name, importance) in enumerate(importances, start=1)
    ]
    return create_literal_df(
        spark,
        rows,
        {"feature_no": "int", "feature_name": "string", "importance": "double"},
    )


def tune_regressor(
    spark: SparkSession, data_dir: str, boosting: BoostingSettings = BOOSTING
) -> DataFrame:
    """Compare the model's depth and learning rate with alternatives, validating on the latest training days."""
    return compare_settings(_build_features(spark, data_dir), boosting=boosting)


def per_plant_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a separate model for every plant, and score its hold-out days."""
    store = TableStore.scratch(spark, "plant-models")
    scored = train_series_models(
        read_signals(spark, data_dir), read_calendar(spark, data_dir), store
    )
    return scored.select("plant_id", "day", "n_train", "oee", "prediction")


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hold-out metrics for three naive one-step baselines that a model should outperform."""
    return evaluate_naive_baselines(compute_daily_oee(read_signals(spark, data_dir)))


def recursive_forecast_compat(
    spark: SparkSession,
    data_dir: str,
    model: Regressor = LAG_BLEND,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast each plant by shift-and-append recursion from the five OEE lags of its latest complete day."""
    lagged = filter_complete_history(
        with_lags(compute_daily_oee(read_signals(spark, data_dir)), PLANT_KEYS),
        PLANT_KEYS,
    )
    features = lagged.selectExpr(
        "plant_id",
        "day",
        f"{double_array(f'oee_lag_{lag}' for lag in LAGS)} AS features",
    )
    return shift_forecast(features, PLANT_KEYS, model, horizon)


def recursive_forecast_causal(
    spark: SparkSession,
    data_dir: str,
    model: Regressor = LEVEL_AND_CALENDAR,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast each plant using only OEE and calendar features, recomputed at every step."""
    daily = compute_daily_oee(read_signals(spark, data_dir))
    return causal_forecast(
        daily, FeatureRecipe(), read_calendar(spark, data_dir), model, horizon
    )


def forecast_job_compat(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    boosting: BoostingSettings = BOOSTING,
) -> DataFrame:
    """Train a model on same-day features, then publish and return its shift-and-append forecast."""
    return _train_and_publish_forecast(
        spark, data_dir, SAME_DAY_SETTINGS, run_date, boosting
    )


def forecast_job_causal(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    boosting: BoostingSettings = BOOSTING,
) -> DataFrame:
    """Train a model without look-ahead, then publish and return its forecast."""
    return _train_and_publish_forecast(
        spark, data_dir, CAUSAL_SETTINGS, run_date, boosting
    )


def machine_oee_forecast(
    spark: SparkSession, data_dir: str, boosting: BoostingSettings = BOOSTING
) -> DataFrame:
    """Forecast 60 days of OEE per machine, using one model trained on all machine series."""
    features = _build_features(spark, data_dir, FeatureSettings(keys=MACHINE_KEYS))
    store = TableStore.scratch(spark, "model")
    return forecast_series(train_and_save(features, store, boosting), features)


def fleet_oee_forecast(
    spark: SparkSession, data_dir: str, boosting: BoostingSettings = BOOSTING
) -> DataFrame:
    """Forecast 60 days of fleet-wide OEE without look-ahead, and include the hold-out metrics."""
    features = _build_features(spark, data_dir, FeatureSettings(keys=FLEET_KEYS))
    store = TableStore.scratch(spark, "model")
    return _with_holdout_rmse(
        forecast_series(train_and_save(features, store, boosting), features), store
    )


def rolling_backtest(
    spark: SparkSession,
    data_dir: str,
    origins: Sequence[date] = BACKTEST_ORIGINS,
    boosting: BoostingSettings = BOOSTING,
) -> DataFrame:
    """Forecast from each origin using only the data available at that date, and include the actual OEE."""
    return backtest(
        read_signals(spark, data_dir),
        read_calendar(spark, data_dir),
        origins,
        boosting=boosting,
    )


def nightly_run_job(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    boosting: BoostingSettings = BOOSTING,
) -> DataFrame:
    """Run the full nightly pipeline in an empty workspace and return the current forecast."""
    workspace = Workspace.at(spark, new_scratch_path(spark, "nightly"))
    result = run_nightly(spark, data_dir, workspace, run_date, boosting=boosting)
    return _with_forecast_step(current_with_run(workspace.results, result.run_id))


def single_site_run_job(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    boosting: BoostingSettings = BOOSTING,
) -> DataFrame:
    """Run the nightly pipeline in an empty workspace and return one fleet-wide forecast with hold-out metrics."""
    workspace = Workspace.at(spark, new_scratch_path(spark, "site"))
    site_settings = replace(SAME_DAY_SETTINGS, keys=FLEET_KEYS)
    result = run_nightly(
        spark, data_dir, workspace, run_date, settings=site_settings, boosting=boosting
    )
    return _with_holdout_rmse(
        _with_forecast_step(current_with_run(workspace.results, result.run_id)).drop(
            "plant_id"
        ),
        workspace.model,
    )
