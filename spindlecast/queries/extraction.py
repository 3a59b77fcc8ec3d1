"""Extraction queries for catalogues, requests, server responses and legacy workbook extracts."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spindlecast.functions.strings import clean_text, is_damaged
from spindlecast.functions.times import Period
from spindlecast.operators.extraction import (
    account_for_extraction,
    ledger_rejects,
    parse_replies,
    plan_requests,
)
from spindlecast.operators.legacy import get_accepted_lines, parse_sheet_lines
from spindlecast.operators.monitoring import catalogue_entries
from spindlecast.operators.wide import conform_signals, union_signals
from spindlecast.plans.backfill import backfill_signals
from spindlecast.plans.extract import (
    REPLIES,
    WIDE,
    extract_signals,
    fetch_replies,
    import_sheets,
    request_signals,
)
from spindlecast.queries import RUN_DATE
from spindlecast.runtime import run_in_parallel, new_scratch_path
from spindlecast.schemas import LEGACY_SIGNALS
from spindlecast.sources.catalogues import Tag, read_tags
from spindlecast.sources.sheets import read_catalogue_csv, write_catalogue_csv
from spindlecast.sources.store import TableStore
from spindlecast.sources.tables import read_signals, read_table, read_tables
from spindlecast.sources.telemetry import ReplySource, recorded_replies


def _load_extraction_inputs(
    spark: SparkSession, data_dir: str, run_date: date
) -> tuple[DataFrame, list[Tag], ReplySource, Period]:
    machines_df, responses_df = read_tables(spark, data_dir, "machines", "responses")
    return (
        machines_df,
        read_tags(spark, data_dir),
        recorded_replies(responses_df),
        Period.before(run_date),
    )


def load_catalogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip both catalogues through CSV and count how many entries share each name."""
    scratch_dir = new_scratch_path(spark, "catalogues")

    def round_trip_csv(table_name: str) -> DataFrame:
        write_catalogue_csv(
            read_table(spark, data_dir, table_name), f"{scratch_dir}/{table_name}"
        )
        return read_catalogue_csv(spark, f"{scratch_dir}/{table_name}", table_name)

    return catalogue_entries(
        *run_in_parallel(
            spark,
            partial(round_trip_csv, "machines"),
            partial(round_trip_csv, "signal_tags"),
        )
    )


def request_plan(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the nightly extraction requests: one per machine and tag, with its signal key and time range."""
    machines_df = read_table(spark, data_dir, "machines")
    tags = read_tags(spark, data_dir)
    requests_df = plan_requests(machines_df, tags, Period.before(run_date))
    return requests_df.select(
        "machine_id",
        "tag_id",
        "plant_id",
        "machine_name",
        "tag_name",
        "signal_key",
        "range_start",
        "range_end",
    )


def fetch_with_retries(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the outcome of each request after up to five attempts against the recorded responses."""
    store = TableStore.scratch(spark, "fetch")
    fetch_replies(*_load_extraction_inputs(spark, data_dir, run_date), store)
    return store.read(REPLIES).selectExpr(
        "machine_id",
        "tag_id",
        "outcome",
        "attempts",
        "response_id",
        "bigint(length(payload)) AS payload_chars",
    )


def parse_response_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the items of successful responses into typed readings, with a reject reason for invalid items."""
    items_df = parse_replies(
        request_signals(*_load_extraction_inputs(spark, data_dir, RUN_DATE))
    ).filter("item_no IS NOT NULL")
    return items_df.select(
        "machine_id", "tag_id", "item_no", "event_time", "hours", "reject_reason"
    )


def extraction_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected records: failed requests, error responses, and malformed items with their raw text."""
    return ledger_rejects(
        parse_replies(
            request_signals(*_load_extraction_inputs(spark, data_dir, RUN_DATE))
        )
    )


def extraction_quality_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count request and item outcomes per plant, to help trace missing hours that silently count as zero."""
    machines_df, tags, source, period = _load_extraction_inputs(
        spark, data_dir, run_date
    )
    return account_for_extraction(
        parse_replies(request_signals(machines_df, tags, source, period)),
        machines_df,
        period,
    )


def extract_signals_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the nightly extraction on the recorded responses and return the wide signal table."""
    store = TableStore.scratch(spark, "extract")
    extract_signals(*_load_extraction_inputs(spark, data_dir, run_date), store)
    return conform_signals(store.read(WIDE))


def backfill_failed_requests(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run an extraction, backfill its failed requests from later responses, and return the added or changed cells."""
    inputs = _load_extraction_inputs(spark, data_dir, run_date)
    store = TableStore.scratch(spark, "backfill")
    extract_signals(*inputs, store)
    return backfill_signals(*inputs, store)


def import_legacy_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each workbook line into typed values, with a reject reason for quarantined lines."""
    parsed_df = import_sheets(
        read_table(spark, data_dir, "legacy_sheets"),
        TableStore.scratch(spark, "legacy"),
    )
    return parsed_df.select(
        "line_id", "plant_id", "event_time", *LEGACY_SIGNALS, "reject_reason"
    )


def clean_machine_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each workbook line's raw machine name to valid text and flag the names that needed repair."""
    return read_table(spark, data_dir, "legacy_sheets").selectExpr(
        "line_id",
        f"{clean_text('machine_name')} AS machine_name",
        f"{is_damaged('machine_name')} AS repaired",
    )


def union_signal_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored extract and the valid workbook lines into one wide table."""
    legacy_df = get_accepted_lines(
        parse_sheet_lines(read_table(spark, data_dir, "legacy_sheets"))
    )
    return union_signals(
        wide=read_signals(spark, data_dir), legacy=legacy_df.drop("line_id")
    )
