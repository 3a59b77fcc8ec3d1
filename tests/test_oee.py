"""Tests for the OEE formula and related reports, using hand-computed cases."""

import math
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from spindlecast.errors import MissingColumnsError
from spindlecast.operators.monitoring import find_oee_gaps
from spindlecast.operators.oee import compute_daily_oee
from spindlecast.queries import effectiveness
from spindlecast.schemas import SCHEMAS
from tests.support import make_arrow_table, make_df, make_plant_rows, to_sorted_tuples


def make_wide_row(
    plant_id, productive_hours, idle_hours, downtime_hours, machine_id="m"
):
    key_fields = {
        "machine_id": machine_id,
        "plant_id": plant_id,
        "event_time": datetime(2022, 1, 1, 8),
    }
    return key_fields | {
        "program_running": productive_hours,
        "warm_up": idle_hours,
        "breakdown": downtime_hours,
    }


def test_daily_oee_matches_hand_computed_values(spark):
    rows = [
        make_wide_row(1, 6, 2, 2),
        make_wide_row(2, 0, 2, 8),
        make_wide_row(3, 0, 0, 10),
        make_wide_row(4, None, math.nan, math.inf),
        *(make_wide_row(5, 1, 0, 0, "busy"), make_wide_row(5, 0, 1, 8, "idle")),
        make_wide_row(6, 4, 0, -2),
    ]
    oee_by_plant = dict(
        compute_daily_oee(make_df(spark, "signals_wide", rows))
        .select("plant_id", "oee")
        .collect()
    )
    assert oee_by_plant == pytest.approx(
        {1: 0.57, 2: 0.0, 3: None, 4: None, 5: 0.095, 6: 1.9}
    )


def test_missing_state_column_raises(spark, tmp_path):
    table = make_arrow_table("signals_wide", [make_wide_row(1, 6, 2, 2)]).drop_columns(
        "no_tool"
    )
    pq.write_table(table, tmp_path / "signals_wide.parquet")
    with pytest.raises(MissingColumnsError, match="no_tool"):
        effectiveness.daily_oee(spark, str(tmp_path))


def test_daily_totals_include_extra_signal_columns(spark, tmp_path):
    table = make_arrow_table(
        SCHEMAS["signals_wide"] | {"door.open": "double"},
        [make_wide_row(1, 6, 2, 2) | {"door.open": 1.5}] * 2,
    )
    pq.write_table(table, tmp_path / "signals_wide.parquet")
    totals = effectiveness.daily_signal_totals(spark, str(tmp_path)).first().asDict()
    assert totals["door.open"] == 3.0
    assert "performance" not in totals


def test_gaps_merge_missing_and_null_days_and_include_series_boundaries(spark):
    rows = (
        make_plant_rows(1, [None, 0.5, None])
        + make_plant_rows(1, [0.5, 0.5, None], date(2022, 1, 6))
        + make_plant_rows(2, [0.5])
    )
    assert to_sorted_tuples(
        find_oee_gaps(compute_daily_oee(make_df(spark, "signals_wide", rows)))
    ) == [
        (1, date(2022, 1, 1), date(2022, 1, 1), 0, 1),
        (1, date(2022, 1, 3), date(2022, 1, 5), 2, 1),
        (1, date(2022, 1, 8), date(2022, 1, 8), 0, 1),
    ]
