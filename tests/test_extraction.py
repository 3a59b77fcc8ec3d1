"""Tests for catalogue files and the jobs that maintain the wide table. All responses and names are synthetic."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from hypothesis import settings

from spindlecast.errors import MissingColumnsError
from spindlecast.functions.times import Period
from spindlecast.operators.wide import column_names
from spindlecast.queries import extraction
from spindlecast.sources.catalogues import Tag

PERIOD = Period.before(date(2023, 1, 1))
TAGS = [
    Tag(1, "a", "setup"),
    Tag(2, "b", "door.open"),
    Tag(3, "c", "repair"),
    Tag(4, "d", "setup"),
]
MORNING = datetime(2022, 5, 1, 8)


def make_item_xml(hours, event_time="2022-05-01 08:00:00.5"):
    return f'<item event_time="{event_time}" value="{hours * 3_600_000}"/>'


@pytest.mark.parametrize(
    "query", [extraction.load_catalogues, extraction.extract_signals_job]
)
def test_missing_required_column_raises(spark, small_data, tmp_path, query):
    for name in ("machines", "signal_tags", "responses"):
        table = pq.read_table(f"{small_data}/{name}.parquet")
        pq.write_table(
            table.drop_columns({"plant_id"} & set(table.column_names)),
            tmp_path / f"{name}.parquet",
        )
    with pytest.raises(MissingColumnsError, match="plant_id"):
        query(spark, str(tmp_path))


def test_colliding_tag_names_get_unique_column_names():
    tags = [
        Tag(index, str(index), name)
        for index, name in enumerate(["Setup", "setup", "SETUP", "plant_id", "oil", ""])
    ]
    assert list(column_names(tags).values()) == [
        "Setup_2",
        "setup",
        "SETUP_3",
        "plant_id_2",
        "oil",
        "_2",
    ]
