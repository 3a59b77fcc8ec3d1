"""Tests for saving fitted parameters in one job and loading them in a later one."""

import pytest

from spindlecast.errors import UnusableModelError
from spindlecast.operators.oee import compute_daily_totals
from spindlecast.operators.power_transform import transform_to_long
from spindlecast.plans.parameters import load_power_transforms, load_scaler
from spindlecast.queries import features
from spindlecast.sources.store import TableStore
from spindlecast.sources.tables import read_signals
from tests.support import assert_same_rows

LAST_WEEK_FILTER = "day >= DATE '2022-12-25'"


def test_saved_power_transforms_match_full_fit_on_recent_days(spark, small_data, store):
    features.fit_power_transform(spark, small_data, store)
    recent_df = compute_daily_totals(read_signals(spark, small_data)).filter(
        LAST_WEEK_FILTER
    )
    transformed_df = transform_to_long(
        recent_df,
        load_power_transforms(TableStore(spark, store.folder)),
        keep=["plant_id", "day"],
    )
    expected_df = features.apply_power_transform(spark, small_data).filter(
        LAST_WEEK_FILTER
    )
    assert not expected_df.isEmpty()
    assert_same_rows(transformed_df.withColumnRenamed("value", "hours"), expected_df)


@pytest.mark.parametrize("load", [load_power_transforms, load_scaler])
def test_loading_parameters_from_empty_store_raises(store, load):
    with pytest.raises(UnusableModelError):
        load(store)
