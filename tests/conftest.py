import os
from pathlib import Path

import pytest

from spindlecast.runtime import build_session
from spindlecast.sources.store import TableStore
from tests import odd_tables
from tests.support import append_table_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        # Retry a failed task once, to mimic task retries on a cluster.
        "spark.master": "local[*, 2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        # A time zone with DST exposes any step that treats wall-clock times as instants.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("spindlecast-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_tables(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_data() -> str:
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list]:
    return odd_tables.generate_tables()


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory, odd_rows) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in odd_rows.items():
        append_table_file(data_dir, name, rows[::2])
        append_table_file(data_dir, name, rows[1::2])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory, odd_rows) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in odd_rows:
        append_table_file(data_dir, name, [])
    return str(data_dir)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))
