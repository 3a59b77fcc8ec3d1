"""Tests for forecast publication, maintenance, serving and delivery, including failures and reruns."""

import json
import math
from datetime import date, datetime
from pathlib import Path

import pytest

from spindlecast.errors import SpindlecastError
from spindlecast.queries import results
from spindlecast.sources import files
from spindlecast.sources.exports import export_forecast, read_export
from spindlecast.sources.tables import read_table
from tests.support import make_df, to_sorted_tuples

NOW = datetime(2023, 1, 1, 4)


def test_json_documents_match_stored_forecast(spark, odd_data, odd_rows):
    documents = results.forecast_json_documents(spark, odd_data).collect()
    assert {row.plant_id for row in documents} == {1, 3, 88}
    for row in documents:
        plant_rows = [
            (day, row_id, oee)
            for row_id, plant_id, day, oee in odd_rows["current_forecast"]
            if plant_id == row.plant_id
        ]
        expected_rows = sorted(plant_rows)[:60]
        entries = [
            {"date": str(day), "oee": oee if math.isfinite(oee) else None}
            for day, _, oee in expected_rows
        ]
        assert json.loads(row.document) == {"forecast": entries}
        assert (row.n_entries, row.first_date, row.last_date) == (
            len(expected_rows),
            expected_rows[0][0],
            expected_rows[-1][0],
        )


def test_export_is_sorted_and_overwrites_previous_export(spark, tmp_path):
    rows = [
        (1, 7, date(2023, 1, 2), 0.1 + 0.2),
        (2, 7, date(2023, 1, 1), 0.5),
        (3, 8, date(2023, 1, 1), 1.0),
    ]
    forecast_df = make_df(spark, "current_forecast", rows)
    (tmp_path / "notes.txt").write_text("mine")
    export_dir = export_forecast(forecast_df, str(tmp_path))
    lines_per_file = [
        file.read_text().splitlines()
        for file in sorted(tmp_path.glob("**/plant_id=7/*.csv"))
    ]
    assert {lines[0] for lines in lines_per_file} == {"date,oee"}
    assert [line for lines in lines_per_file for line in lines[1:]] == [
        "2023-01-01,0.5",
        "2023-01-02,0.30000000000000004",
    ]

    assert (
        export_forecast(forecast_df.filter("plant_id = 8"), str(tmp_path)) == export_dir
    )
    assert to_sorted_tuples(read_export(spark, export_dir)) == [rows[2][1:]]
    assert (
        len(list(tmp_path.glob("**/*.csv"))) == 1
        and (tmp_path / "notes.txt").read_text() == "mine"
    )


def test_export_preserves_previous_run_files_and_rejects_non_export_directory(
    spark, tmp_path, monkeypatch
):
    forecast_df = make_df(spark, "current_forecast", [(1, 7, date(2023, 1, 1), 0.5)])
    export_forecast(forecast_df, str(tmp_path))
    monkeypatch.setattr(files, "_OWN_MARK", "a-later-process")
    assert read_export(spark, export_forecast(forecast_df, str(tmp_path))).count() == 1
    assert len(list(tmp_path.glob("_exports/**/*.csv"))) == 1

    (tmp_path / "other" / "forecast_csv").mkdir(parents=True)
    with pytest.raises(SpindlecastError, match="not an export"):
        export_forecast(forecast_df, str(tmp_path / "other"))
