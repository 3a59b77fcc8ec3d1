"""Helpers for timezone-naive timestamps and extraction date ranges."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from spindlecast.functions.sql import text

HISTORY_START = date(2021, 1, 1)
EVENT_DAY = "CAST(event_time AS date) AS day"

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_ITEM_TIME_PATTERN = text(rf"\A({_DATE_PATTERN}{_TIME_PATTERN})\.[0-9]{{1,6}}\z")
_SHEET_TIME_PATTERN = text(rf"\A *({_DATE_PATTERN}(?:{_TIME_PATTERN})?) *\z")


@dataclass(frozen=True)
class Period:
    """Inclusive date range from `first_day` to `last_day`."""

    first_day: date
    last_day: date

    @classmethod
    def before(cls, run_date: date, first_day: date = HISTORY_START) -> "Period":
        """Return the period from `first_day` through the day before `run_date`, the last complete day."""
        return cls(first_day, run_date - timedelta(days=1))

    def contains(self, timestamp: str) -> str:
        """Build a simple range predicate on `timestamp` so that it can be pushed down to the Parquet scan."""
        end = self.last_day + timedelta(days=1)
        return f"({timestamp} >= {timestamp_ntz_literal(self.first_day)} AND {timestamp} < {timestamp_ntz_literal(end)})"


def timestamp_ntz_literal(value: date | datetime) -> str:
    """Return a timestamp literal without a time zone."""
    return f"TIMESTAMP_NTZ '{value}'"


def to_day(timestamp: str) -> str:
    """Cast a timestamp to a date."""
    return f"CAST({timestamp} AS date)"


def start_of_day(timestamp: str) -> str:
    """Truncate a timestamp to midnight."""
    return f"CAST({to_day(timestamp)} AS timestamp_ntz)"


def truncate_to_second(timestamp: str) -> str:
    """Drop fractional seconds. `date_trunc` would use the session time zone and shift values at DST transitions."""
    origin = timestamp_ntz_literal(date.min)
    return f"{origin} + CAST(CAST({timestamp} - {origin} AS bigint) AS INTERVAL SECOND)"


def start_of(unit: str, timestamp: str) -> str:
    """Truncate a timestamp to the first day of its 'week' or 'month'."""
    return f"trunc({to_day(timestamp)}, '{unit}')"


def parse_item_time(value: str) -> str:
    """Parse 'YYYY-MM-DD HH:MM:SS.f', dropping fractional seconds. Invalid input yields null."""
    return (
        f"try_cast(regexp_extract({value}, {_ITEM_TIME_PATTERN}, 1) AS timestamp_ntz)"
    )


def parse_sheet_time(value: str) -> str:
    """Parse 'YYYY-MM-DD HH:MM:SS', treating a date without a time as midnight. Invalid input yields null."""
    return (
        f"try_cast(regexp_extract({value}, {_SHEET_TIME_PATTERN}, 1) AS timestamp_ntz)"
    )
