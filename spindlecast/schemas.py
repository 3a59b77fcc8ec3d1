"""Schemas of the input tables. Timestamps are in plant local time, without a time zone."""

from collections.abc import Mapping

from spindlecast.functions.sql import quoted
from spindlecast.signals import SIGNALS

WIDE_ID_SCHEMA = {
    "machine_id": "string",
    "machine_name": "string",
    "plant_id": "bigint",
    "event_time": "timestamp_ntz",
}
LEGACY_ID_SCHEMA = {
    "line_id": "bigint",
    "plant_id": "bigint",
    "event_time": "string",
    "machine_name": "binary",
}
LEGACY_SIGNALS = (
    "powered_on",
    "setup",
    "serial_production",
    "tool_change",
    "program_running",
    "manual_mode",
    "no_workpiece",
    "repair",
)
FORECAST_SCHEMA = {"plant_id": "bigint", "forecast_date": "date", "oee": "double"}

SCHEMAS: dict[str, dict[str, str]] = {
    "machines": {
        "machine_id": "string",
        "machine_name": "string",
        "plant_id": "bigint",
    },
    "signal_tags": {"tag_id": "string", "tag_name": "string", "tag_order": "int"},
    "holidays": {"holiday_date": "date", "holiday_kind": "string"},
    "responses": {
        "response_id": "bigint",
        "machine_id": "string",
        "tag_id": "string",
        "attempt": "int",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "payload": "string",
        "error_text": "string",
    },
    "readings": {
        "reading_id": "bigint",
        "machine_id": "string",
        "tag_id": "string",
        "event_time": "timestamp_ntz",
        "value_ms": "bigint",
        "received_at": "timestamp_ntz",
    },
    "signals_wide": WIDE_ID_SCHEMA | dict.fromkeys(SIGNALS, "double"),
    "legacy_sheets": LEGACY_ID_SCHEMA | dict.fromkeys(LEGACY_SIGNALS, "string"),
    "forecast_runs": {"run_id": "bigint", "created_at": "timestamp_ntz"},
    "forecast_history": {"row_id": "bigint", "run_id": "bigint"} | FORECAST_SCHEMA,
    "current_forecast": {"row_id": "bigint"} | FORECAST_SCHEMA,
    "forecast_batch": FORECAST_SCHEMA,
    "forecast_requests": {
        "request_id": "bigint",
        "plant_id": "bigint",
        "requested_at": "timestamp_ntz",
        "days_param": "string",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )
