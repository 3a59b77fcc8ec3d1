"""The machine catalogue, the tag catalogue and the holiday calendar.

The machine catalogue grows with the fleet, so it stays a DataFrame. Tags (the columns of the wide table) and holidays
are inherently small, so they are collected to the driver, subject to a row limit, and used as query plan literals.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from spindlecast.functions.calendar import Calendar
from spindlecast.runtime import collect_bounded
from spindlecast.signals import RUSSIAN_NAMES
from spindlecast.sources.files import Files
from spindlecast.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

MAX_TAGS = 100_000
MAX_CALENDAR_DAYS = 400_000


class Tag(NamedTuple):
    """A tag catalogue entry. Tags sort in catalogue order."""

    tag_order: int
    tag_id: str
    tag_name: str


def collect_tags(tags_df: DataFrame) -> list[Tag]:
    """Collect all tags to the driver, sorted in catalogue order."""
    return sorted(
        Tag(*row)
        for row in collect_bounded(
            tags_df.select(*Tag._fields), MAX_TAGS, "the tag catalogue"
        )
    )


def read_tags(spark: SparkSession, data_dir: str) -> list[Tag]:
    """Read the tags from the `signal_tags` table in `data_dir`."""
    return collect_tags(read_table(spark, data_dir, "signal_tags"))


def translate_tag_names(tags_df: DataFrame) -> DataFrame:
    """Map Russian state names to the names used by the OEE formula."""
    return tags_df.replace(RUSSIAN_NAMES, subset=["tag_name"])


def collect_calendar(holidays_df: DataFrame) -> Calendar:
    """Build a calendar whose holidays are the distinct values of `holiday_date`."""
    rows = collect_bounded(
        holidays_df.select("holiday_date").distinct(),
        MAX_CALENDAR_DAYS,
        "the holiday calendar",
    )
    return Calendar(frozenset(row.holiday_date for row in rows))


def read_calendar(spark: SparkSession, data_dir: str) -> Calendar:
    """Read the calendar from the `holidays` table, falling back to the fixed public holidays if it is missing."""
    path = table_path(data_dir, "holidays")
    if not Files(spark, path).exists(path):
        log.warning("%s does not exist; using the fixed public holidays", path)
        return Calendar()
    return collect_calendar(read_table(spark, data_dir, "holidays"))
