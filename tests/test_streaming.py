"""Streaming results must match the batch queries regardless of arrival order, batch boundaries and restarts."""

import random
import time
from datetime import date, datetime, timedelta

import pytest

from spindlecast.errors import SpindlecastError
from spindlecast.functions.times import Period
from spindlecast.queries import extraction_sql, feed_sql
from spindlecast.sources.tables import read_table, read_tables, stream_table
from spindlecast.streaming import forecasts, readings, responses
from spindlecast.streaming.feed import (
    apply_batch,
    process_available_batches,
    start_stream,
)
from tests.support import (
    append_table_file,
    assert_same_rows,
    make_df,
    run_sql,
    stopped_at_commit,
    to_sorted_tuples,
)

PERIOD = Period.before(date(2023, 1, 1))


@pytest.fixture
def catalogues(spark, odd_data):
    return read_tables(spark, odd_data, "machines", "signal_tags")


@pytest.fixture
def deliver(spark, tmp_path, store):
    """Stream rows in three shuffled micro-batches. The second fails just before commit, and its replay just after."""

    def stream_rows(source, rows, process_batch):
        shuffled_rows = random.Random(1).sample(rows, len(rows))

        def resume_stream():
            process_available_batches(
                stream_table(spark, str(tmp_path), source), process_batch, store
            )

        append_table_file(tmp_path, source, shuffled_rows[0::3])
        resume_stream()
        append_table_file(tmp_path, source, shuffled_rows[1::3])
        for after_commit in (False, True):
            with stopped_at_commit(store, after_commit):
                resume_stream()
        append_table_file(tmp_path, source, shuffled_rows[2::3])
        resume_stream()
        assert store.snapshot().version == 3

    return stream_rows


def test_latest_readings_match_batch_query(
    deliver, store, catalogues, odd_data, odd_rows
):
    deliver(
        "readings",
        odd_rows["readings"],
        readings.ReadingFeed(*catalogues, PERIOD).update_latest,
    )
    expected = run_sql(odd_data, feed_sql.LATEST_READINGS_WITH_VERSIONS).drop_columns(
        "hours"
    )
    assert_same_rows(
        readings.read_latest_values(store.snapshot()).select(expected.column_names),
        expected,
    )
    reject_counts = dict(
        store.read(readings.QUARANTINE).groupBy("reject_reason").count().collect()
    )
    assert reject_counts.keys() == {
        "no_value",
        "no_time",
        "out_of_period",
        "unknown_machine",
        "unknown_tag",
    }
    accepted_df, quarantined_df = (
        store.read(table).select("reading_id")
        for table in (readings.ACCEPTED, readings.QUARANTINE)
    )
    assert_same_rows(
        accepted_df.union(quarantined_df.distinct()),
        run_sql(odd_data, "SELECT DISTINCT reading_id FROM readings"),
    )


def test_late_reading_writes_only_affected_key(spark, store, catalogues):
    def ingest_and_count_written(*rows):
        old_paths = (
            store.snapshot().paths(readings.LATEST) if store.snapshot().version else []
        )
        with store.update() as txn:
            readings.ReadingFeed(*catalogues, PERIOD).update_latest(
                txn, make_df(spark, "readings", rows)
            )
        assert set(old_paths) <= set(txn.paths(readings.LATEST))
        return sum(
            spark.read.parquet(path).count()
            for path in set(txn.paths(readings.LATEST)) - set(old_paths)
        )

    timestamps = [datetime(2022, 5, 2, 8) + timedelta(hours=hour) for hour in range(50)]
    assert (
        ingest_and_count_written(
            *((100 + i, "m1", "t1", ts, 1000, ts) for i, ts in enumerate(timestamps))
        )
        == 50
    )
    newer, stale = (
        (reading_id, "m1", "t1", timestamps[0], 5, timestamps[-1])
        for reading_id in (200, 1)
    )
    assert [
        ingest_and_count_written(newer),
        ingest_and_count_written(stale),
        ingest_and_count_written(newer),
    ] == [1, 1, 0]
    latest_df = readings.read_latest_values(store.snapshot())
    assert latest_df.count() == 50
    assert to_sorted_tuples(
        latest_df.filter("n_versions > 1").select("reading_id", "n_versions")
    ) == [(200, 3)]


def test_daily_and_rolling_oee_match_batch_queries(
    deliver, store, catalogues, odd_data, odd_rows
):
    deliver(
        "readings",
        odd_rows["readings"],
        readings.ReadingFeed(*catalogues, PERIOD).update_rolling,
    )
    expected_daily = run_sql(odd_data, feed_sql.DAILY_OEE_OF_FEED)
    assert_same_rows(
        store.read(readings.DAILY).select(expected_daily.column_names), expected_daily
    )
    assert_same_rows(
        store.read(readings.ROLLING), run_sql(odd_data, feed_sql.NEWEST_ROLLING_OEE)
    )


def test_response_hours_and_rejects_match_batch_queries(
    deliver, store, catalogues, odd_data, odd_rows
):
    deliver(
        "responses",
        odd_rows["responses"],
        responses.ResponseFeed(*catalogues, PERIOD).update_daily_hours,
    )
    expected_hours = run_sql(odd_data, feed_sql.DAILY_ITEM_HOURS)
    assert_same_rows(store.read(responses.DAILY_HOURS).drop("batch_no"), expected_hours)
    expected_rejects = run_sql(
        odd_data, f"FROM ({extraction_sql.EXTRACTION_REJECTS}) WHERE reason <> 'failed'"
    )
    assert_same_rows(store.read(responses.REJECTS).drop("batch_no"), expected_rejects)


def test_current_forecast_matches_batch_query(
    spark, deliver, store, odd_data, odd_rows
):
    feed = forecasts.HistoryFeed(read_table(spark, odd_data, "forecast_runs"))
    deliver("forecast_history", odd_rows["forecast_history"], feed.update_current)
    assert_same_rows(
        store.read(forecasts.SERVED_FORECAST),
        run_sql(odd_data, feed_sql.NEWEST_COMPLETE_FORECASTS),
    )


def test_stream_with_trigger_interval_processes_new_files(spark, tmp_path, store):
    def count_rows(txn, batch_df):
        txn.notes["rows"] = txn.notes.get("rows", 0) + batch_df.count()

    append_table_file(tmp_path, "readings", [(1,)])
    query = start_stream(
        stream_table(spark, str(tmp_path), "readings"),
        count_rows,
        store,
        interval="1 second",
    )
    try:
        query.processAllAvailable()
        append_table_file(tmp_path / "outbox", "readings", [(2,), (3,)])
        for file in (tmp_path / "outbox" / "readings.parquet").iterdir():
            (tmp_path / "readings.parquet" / file.name).hardlink_to(file)
        deadline = time.monotonic() + 120
        while store.snapshot().notes != {"rows": 3, "batch_id": 1}:
            assert time.monotonic() < deadline
            query.processAllAvailable()
    finally:
        query.stop()


def test_lost_checkpoint_raises_instead_of_skipping_rows(spark, store):
    applied_batches = []
    for batch_id in (0, 1, 1):
        apply_batch(
            lambda _, batch_df: applied_batches.append(batch_df),
            store,
            spark.range(1),
            batch_id,
        )
    assert len(applied_batches) == 2
    with pytest.raises(SpindlecastError, match="checkpoint"):
        apply_batch(
            lambda _, batch_df: applied_batches.append(batch_df),
            store,
            spark.range(1),
            0,
        )


def test_late_arriving_earlier_attempt_retracts_hours_only_for_its_machine(
    spark, store, catalogues
):
    def ingest(*rows):
        with store.update() as txn:
            responses.ResponseFeed(*catalogues, PERIOD).update_daily_hours(
                txn, make_df(spark, "responses", rows)
            )
        return to_sorted_tuples(
            store.read(responses.DAILY_HOURS).select("machine_id", "hours")
        )

    now = datetime(2023, 1, 1)
    body = '<item event_time="2022-05-01 08:00:00.0" value="3600000"/>'
    assert ingest(
        (1, "m1", "t1", 2, now, 200, body), (2, "m2", "t1", 1, now, 200, body)
    ) == [("m1", 1.0), ("m2", 1.0)]
    ingest((3, "m3", "t1", 1, now, 200, body))
    unaffected_paths = store.snapshot().paths(responses.DAILY_HOURS, [1])
    assert ingest((4, "m1", "t1", 1, now, 503, "busy")) == [("m2", 1.0), ("m3", 1.0)]
    assert (
        unaffected_paths
        and store.snapshot().paths(responses.DAILY_HOURS, [1]) == unaffected_paths
    )


def test_plant_switches_to_new_run_once_logged_with_sixty_dates(spark, store):
    def ingest(run_id, offsets, logged_run_ids=(1, 2)):
        feed = forecasts.HistoryFeed(
            make_df(spark, "forecast_runs", zip(logged_run_ids))
        )
        rows = [
            (
                run_id * 100 + i,
                run_id,
                1,
                date(2023, 1, run_id) + timedelta(days=i),
                0.5,
            )
            for i in offsets
        ]
        with store.update() as txn:
            feed.update_current(txn, make_df(spark, "forecast_history", rows))
        return to_sorted_tuples(
            store.read(forecasts.SERVED_FORECAST).groupBy("run_id").count()
        )

    assert ingest(1, range(60)) == ingest(2, range(59)) == [(1, 60)]
    assert ingest(2, [59]) == ingest(3, range(60)) == [(2, 60)]
    assert ingest(4, [0], logged_run_ids=(1, 2, 3)) == [(3, 60)]


def test_incremental_update_writes_only_changed_partitions(spark, store, catalogues):
    def ingest(*rows, machines_df=catalogues[0]):
        feed = readings.ReadingFeed(machines_df, catalogues[1], PERIOD)
        changes_df = feed.apply_increment(make_df(spark, "readings", rows), store)
        return to_sorted_tuples(
            changes_df.select(
                "plant_id", "day", "change_kind", "old_planned_h", "new_planned_h"
            )
        )

    may, june, july = (datetime(2022, month, 2, 8) for month in (5, 6, 7))
    assert (
        len(
            ingest(
                (1, "m1", "t1", may, 3_600_000, may),
                (3, "m1", "t1", june, 3_600_000, june),
            )
        )
        == 2
    )
    may_paths = store.snapshot().paths(readings.DAILY, ["2022-05-02"])

    newer = (4, "m1", "t1", june, 1_800_000, july)
    stale = (2, "m1", "t1", june, 1, july)
    reassigned_machines_df = make_df(spark, "machines", [("m1", "Lathe", 9)])
    assert ingest(newer, machines_df=reassigned_machines_df) == [
        (1, june.date(), "updated", 1.0, 0.5)
    ]
    assert ingest(newer, stale) == []

    assert to_sorted_tuples(
        store.read(readings.WINNING_READINGS).select("reading_id")
    ) == [(1,), (3,), (4,)]
    assert store.snapshot().notes["applied_through"] == str(july)
    assert (
        may_paths
        and store.snapshot().paths(readings.DAILY, ["2022-05-02"]) == may_paths
    )
