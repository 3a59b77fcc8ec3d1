"""Parse legacy workbook extracts, in which every cell is a string and names are raw bytes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spindlecast.functions.numbers import parse_decimal
from spindlecast.functions.sql import quoted
from spindlecast.functions.strings import clean_text
from spindlecast.functions.times import parse_sheet_time
from spindlecast.schemas import LEGACY_SIGNALS


def parse_sheet_lines(
    lines: DataFrame, signals: Sequence[str] = LEGACY_SIGNALS
) -> DataFrame:
    """Parse each line into typed columns, keeping the raw line in `source_line` and setting `reject_reason` on failure.

    Blank cells and 'NaN' are treated as missing. A line with any other non-numeric signal value is rejected.
    """
    signal_cols = [quoted(name) for name in signals]
    parsed = lines.selectExpr(
        "line_id",
        "plant_id",
        f"{parse_sheet_time('event_time')} AS event_time",
        f"{clean_text('machine_name')} AS machine_name",
        *(f"{parse_decimal(col)} AS {col}" for col in signal_cols),
        "struct(*) AS source_line",
    )
    is_invalid = " OR ".join(
        f"({col} IS NULL AND trim(source_line.{col}) NOT IN ('', 'NaN'))"
        for col in signal_cols
    )
    reason = f"CASE WHEN event_time IS NULL THEN 'bad_time' WHEN {is_invalid} THEN 'bad_value' END"
    return parsed.selectExpr("*", f"{reason} AS reject_reason")


def get_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the typed columns of successfully parsed lines."""
    return parsed.filter("reject_reason IS NULL").drop("source_line", "reject_reason")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw lines that failed to parse, with their `reject_reason`."""
    return parsed.filter("reject_reason IS NOT NULL").select(
        "source_line.*", "reject_reason"
    )
