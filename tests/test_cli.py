"""Tests for the CLI commands, chained as a scheduler would run them."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spindlecast import cli
from spindlecast.sources.catalogues import Tag, read_tags
from spindlecast.sources.tables import read_table
from spindlecast.streaming.forecasts import SERVED_FORECAST
from spindlecast.streaming.readings import DAILY, LATEST
from spindlecast.streaming.responses import DAILY_HOURS


@pytest.fixture
def run(spark, capsys):
    def run_command(command, expected_exit_code=0, **options):
        arguments = [
            f"--{option.replace('_', '-')}={value}" for option, value in options.items()
        ]
        assert cli.main([command, *arguments]) == expected_exit_code
        return capsys.readouterr().out.strip()

    return run_command


def test_follow_processes_micro_batches_and_rejects_store_reuse_for_another_table(
    run, odd_data, store
):
    run("follow", table="daily", data=odd_data, store=store.folder, files_per_batch=1)
    assert store.snapshot().notes["batch_id"] == 1
    assert not store.read(DAILY).filter("day = DATE '2023-01-01'").isEmpty()
    run("follow", cli.EXIT_FAILURE, table="latest", data=odd_data, store=store.folder)


@pytest.mark.parametrize(
    ("table", "stored"),
    [("latest", LATEST), ("hours", DAILY_HOURS), ("forecast", SERVED_FORECAST)],
)
def test_follow_creates_requested_table(run, empty_data, store, table, stored):
    run("follow", table=table, data=empty_data, store=store.folder)
    assert store.snapshot().has(stored)


def test_imported_catalogues_can_be_queried(run, spark, tmp_path):
    (tmp_path / "machines.csv").write_text(
        "machine_id,machine_name,plant_id\nm,Lathe,1\n"
    )
    (tmp_path / "tags.csv").write_text(
        "tag_id,tag_name,tag_order\nt,Авария,1\n", encoding="utf-8"
    )
    run(
        "catalogues",
        machines=tmp_path / "machines.csv",
        tags=tmp_path / "tags.csv",
        data=tmp_path,
    )
    assert read_tags(spark, str(tmp_path)) == [Tag(1, "t", "breakdown")]
    run("query", name="request_plan", data=tmp_path, out=tmp_path / "plan")
    assert spark.read.parquet(str(tmp_path / "plan")).count() == 1
