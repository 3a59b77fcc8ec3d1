"""Build the feature matrix: fit a recipe on daily totals, then apply it in one window pass per series.

A feature vector contains, in order: each retained signal; for each lag, the target and then the selected signals; for
each window, the mean and standard deviation of the target and then of each selected signal; and the calendar features.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame

from spindlecast.functions.calendar import CALENDAR_FEATURES, Calendar
from spindlecast.functions.sql import quoted, double_array
from spindlecast.functions.windows import is_window_complete, lagged, over_days
from spindlecast.operators.power_transform import (
    PowerTransform,
    apply_power_transforms,
    fit_power_transforms,
)
from spindlecast.operators.selection import (
    MIN_CORRELATION,
    SPARSITY_THRESHOLD,
    correlate_with_target,
    sparsity_agg_exprs,
    value_histogram,
)
from spindlecast.operators.series import (
    LAGS,
    ROLLING_STATISTICS,
    TRAIN_FRACTION,
    WINDOWS,
    split_by_time,
    with_rolling_vectors,
)
from spindlecast.operators.wide import signal_names
from spindlecast.runtime import materialize, repartition_by_series
from spindlecast.signals import PLANT_KEYS, Keys


@dataclass(frozen=True)
class FeatureSettings:
    """Feature engineering configuration.

    Causal features use only earlier rows, split all series at one cutoff date and are fitted on training days only.
    Same-day features (`causal=False`) include the current day, split each series separately and are fitted on all days.
    A day's states determine its OEE, so same-day features leak the target and give optimistic holdout errors.
    """

    keys: Keys = PLANT_KEYS
    causal: bool = True
    target: str = "oee"
    lags: tuple[int, ...] = LAGS
    windows: tuple[int, ...] = WINDOWS
    train_share: float = TRAIN_FRACTION
    sparse_share: float = SPARSITY_THRESHOLD
    min_correlation: float = MIN_CORRELATION

    def __post_init__(self):
        if any(lag < 1 for lag in self.lags) or any(
            window_size < 2 for window_size in self.windows
        ):
            raise ValueError("a lag must be at least one row and a window at least two")

    @classmethod
    def from_json(cls, data: dict) -> "FeatureSettings":
        """Deserialize settings from parsed JSON, converting lists back to tuples."""
        return cls(
            **data | {name: tuple(data[name]) for name in ("keys", "lags", "windows")}
        )

    @property
    def history_rows(self) -> int:
        """The maximum lookback of any feature, in rows."""
        return max(1, *self.lags, *self.windows)

    def signals_of(self, daily: DataFrame) -> list[str]:
        """Return the candidate feature columns of a daily totals table."""
        return [name for name in signal_names(daily) if name != self.target]


CAUSAL_SETTINGS = FeatureSettings()
SAME_DAY_SETTINGS = FeatureSettings(causal=False)


@dataclass(frozen=True)
class FeatureRecipe:
    """Fitted preprocessing state: transforms for the retained signals, the selected signals and the training cutoff."""

    settings: FeatureSettings = CAUSAL_SETTINGS
    transforms: dict[str, PowerTransform] = field(default_factory=dict)
    selected: tuple[str, ...] = ()
    last_training_day: date | None = None

    @property
    def feature_names(self) -> list[str]:
        """The feature names, in feature vector order."""
        base_columns = (self.settings.target, *self.selected)
        lag_names = [
            f"{name}_lag_{lag}" for lag in self.settings.lags for name in base_columns
        ]
        rolling_names = [
            f"{name}_{statistic}_{window_size}"
            for window_size in self.settings.windows
            for name in base_columns
            for statistic in ROLLING_STATISTICS
        ]
        return [*self.transforms, *lag_names, *rolling_names, *CALENDAR_FEATURES]

    def to_json(self) -> dict:
        """Return the recipe as a JSON-serializable dict."""
        return {
            "settings": asdict(self.settings),
            "transforms": {
                signal: transform._asdict()
                for signal, transform in self.transforms.items()
            },
            "selected": list(self.selected),
            "last_training_day": self.last_training_day
            and self.last_training_day.isoformat(),
            "feature_names": self.feature_names,
        }

    @classmethod
    def from_json(cls, data: dict) -> "FeatureRecipe":
        """Deserialize a recipe from the output of `to_json`."""
        return cls(
            FeatureSettings.from_json(data["settings"]),
            {
                signal: PowerTransform(**transform)
                for signal, transform in data["transforms"].items()
            },
            tuple(data["selected"]),
            data["last_training_day"] and date.fromisoformat(data["last_training_day"]),
        )


def through(cutoff: date | None) -> str:
    """Return a SQL predicate for rows on or before `cutoff`. It matches no rows if `cutoff` is None."""
    return f"day <= DATE '{cutoff}'" if cutoff else "false"


def fit_signal_transforms(
    daily: DataFrame,
    signals: Sequence[str],
    sparsity_threshold: float = SPARSITY_THRESHOLD,
) -> dict[str, PowerTransform]:
    """Drop sparse signals and fit a power transform to each remaining signal, pooling all series."""
    histogram = materialize(value_histogram(daily, signals))
    fitted = fit_power_transforms(
        histogram, having=sparsity_agg_exprs("n", sparsity_threshold)["kept"]
    )
    return {signal: fitted[signal] for signal in signals if signal in fitted}


def fit_recipe(
    daily: DataFrame, settings: FeatureSettings, last_training_day: date | None = None
) -> FeatureRecipe:
    """Fit a recipe on materialized daily totals. Causal settings exclude rows after `last_training_day`."""
    fit_df = daily.filter(through(last_training_day)) if settings.causal else daily
    transforms = fit_signal_transforms(
        fit_df, settings.signals_of(daily), settings.sparse_share
    )
    transformed = apply_power_transforms(fit_df, transforms)
    correlations = correlate_with_target(
        transformed, list(transforms), settings.target, settings.min_correlation
    )
    selected = {row.signal_name for row in correlations.collect() if row.selected}
    ordered_signals = tuple(signal for signal in transforms if signal in selected)
    return FeatureRecipe(settings, transforms, ordered_signals, last_training_day)


def build_signal_arrays(daily: DataFrame, recipe: FeatureRecipe) -> DataFrame:
    """Build the `signals` (retained z-scores) and `expanded` (target, selected z-scores) arrays per series and day."""
    settings = recipe.settings
    return apply_power_transforms(daily, recipe.transforms).selectExpr(
        *settings.keys,
        "day",
        f"{double_array(map(quoted, recipe.transforms))} AS signals",
        f"{double_array(map(quoted, (settings.target, *recipe.selected)))} AS expanded",
    )


def assemble_features(
    series: DataFrame,
    settings: FeatureSettings,
    calendar: Calendar,
    width: int | None = None,
) -> DataFrame:
    """Assemble the target and `features` from the output of `build_signal_arrays`, dropping incomplete rows.

    All windows share one shuffle and one sort. `width` is the length of `expanded`, if it is the same for all series.
    """
    keys, offset = settings.keys, int(settings.causal)
    series = with_rolling_vectors(series, keys, "expanded", settings.windows, width)
    arrays = [
        lagged("signals", offset, keys),
        *(lagged("expanded", lag, keys) for lag in settings.lags),
        *(
            lagged(f"expanded_{window_size}", offset, keys)
            for window_size in settings.windows
        ),
        double_array(calendar.features("day").values()),
    ]
    # Signal totals are never null, so only the target needs to be checked for completeness.
    is_complete = f"{is_window_complete('expanded[0]', settings.history_rows + 1, keys)} AS is_complete"
    label = f"expanded[0] AS {quoted(settings.target)}"
    features = f"concat({', '.join(arrays)}) AS features"
    return (
        series.selectExpr(*keys, "day", label, features, is_complete)
        .filter("is_complete")
        .drop("is_complete")
    )


def _select_holdout_with_lookback(
    series: DataFrame, recipe: FeatureRecipe
) -> DataFrame:
    """Keep each series' rows after the training cutoff, plus the lookback rows needed to compute their features."""
    settings = recipe.settings
    last_use = f"lead(day, {settings.history_rows}) {over_days(settings.keys)}"
    flagged = series.selectExpr(
        "*",
        f"({last_use} > DATE '{recipe.last_training_day}') IS NOT FALSE AS is_needed",
    )
    return flagged.filter("is_needed").drop("is_needed")


def build_features(
    daily: DataFrame,
    recipe: FeatureRecipe,
    calendar: Calendar,
    holdout_only: bool = False,
) -> DataFrame:
    """Build the feature matrix from daily totals: keys, `day`, the target, `is_train` and `features`.

    `holdout_only` excludes training rows. With a shared cutoff date, they are pruned before features are computed.
    """
    settings = recipe.settings
    series = build_signal_arrays(repartition_by_series(daily, settings.keys), recipe)
    if holdout_only and settings.causal and recipe.last_training_day:
        series = _select_holdout_with_lookback(series, recipe)
    features_df = assemble_features(
        series, settings, calendar, width=1 + len(recipe.selected)
    )
    if settings.causal:
        split_df = features_df.selectExpr(
            "*", f"{through(recipe.last_training_day)} AS is_train"
        )
    else:
        split_df = split_by_time(features_df, settings.keys, settings.train_share)
    output_df = split_df.filter("NOT is_train") if holdout_only else split_df
    return output_df.selectExpr(
        *settings.keys, "day", quoted(settings.target), "is_train", "features"
    )


def build_training_features(
    daily: DataFrame, recipe: FeatureRecipe, calendar: Calendar
) -> DataFrame:
    """Return the training rows of `build_features`. With a shared cutoff date, later days are filtered out first."""
    input_df = (
        daily.filter(through(recipe.last_training_day))
        if recipe.settings.causal
        else daily
    )
    return build_features(input_df, recipe, calendar).filter("is_train")
