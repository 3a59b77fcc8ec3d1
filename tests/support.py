"""Helpers for building test data and comparing results."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from spindlecast.schemas import SCHEMAS, to_ddl
from spindlecast.sources.files import Files
from spindlecast.sources.store import TableStore

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(
    schema: str | Mapping[str, str], rows: Iterable[Sequence | Mapping]
) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing values with null.

    `schema` is either an input table name or a mapping of column names to Spark SQL types.
    """
    columns = SCHEMAS[schema] if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_df(
    spark: SparkSession,
    schema: str | Mapping[str, str],
    rows: Iterable[Sequence | Mapping],
) -> DataFrame:
    """Build a Spark DataFrame from the same inputs as `make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows),
        to_ddl(SCHEMAS[schema] if isinstance(schema, str) else schema),
    )


def make_plant_rows(
    plant_id: int,
    oee_values: Sequence[float | None],
    start_date: date = date(2022, 1, 1),
) -> list[dict]:
    """Build wide-table rows that yield the given OEE values on consecutive days. None produces a downtime-only day."""
    rows = []
    for offset, oee in enumerate(oee_values):
        state_hours = (
            {"repair": 1.0}
            if oee is None
            else {"serial_production": oee / 0.95, "powered_on": 1 - oee / 0.95}
        )
        event_time = datetime.combine(start_date + timedelta(days=offset), time(8))
        rows.append(
            {
                "machine_id": f"m{plant_id}",
                "plant_id": plant_id,
                "event_time": event_time,
            }
            | state_hours
        )
    return rows


def generate_weekly_pattern(
    num_days: int, seed: int, baseline: float = 0.6
) -> list[float]:
    """Generate noisy OEE values with weekly seasonality: a dip on two days out of every seven."""
    noise = np.random.default_rng(seed).normal(0, 0.02, num_days)
    return (baseline - 0.2 * (np.arange(num_days) % 7 < 2) + noise).tolist()


def append_table_file(
    data_dir: Path, table_name: str, rows: Iterable[Sequence | Mapping]
) -> None:
    """Append rows to a table in `data_dir` as a new Parquet file."""
    (data_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        data_dir / f"{table_name}.parquet" / f"{uuid.uuid4().hex}.parquet",
    )


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles may differ by `tolerance`. Null and NaN are treated as distinct.
    """
    tables = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    actual, expected = map(_sort_table, tables)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            tolerance,
            name,
        )


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_columns = [
        column for column in table.columns if not pa.types.is_nested(column.type)
    ]
    non_float_columns = [
        column for column in scalar_columns if not pa.types.is_floating(column.type)
    ]
    float32_columns = [
        column.cast(pa.float32())
        for column in scalar_columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {
            str(index): column
            for index, column in enumerate(non_float_columns + float32_columns)
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _assert_same_values(
    actual: pa.Array, expected: pa.Array, tolerance: float, column_name: str
) -> None:
    assert actual.is_null() == expected.is_null(), f"nulls of {column_name}"
    if pa.types.is_list(actual.type):
        assert (
            actual.value_lengths() == expected.value_lengths()
        ), f"lengths of {column_name}"
        _assert_same_values(
            actual.flatten(), expected.flatten(), tolerance, column_name
        )
    elif pa.types.is_struct(actual.type):
        assert actual.type.names == expected.type.names
        for actual_values, expected_values in zip(
            actual.flatten(), expected.flatten(), strict=True
        ):
            _assert_same_values(actual_values, expected_values, tolerance, column_name)
    else:
        assert actual.type == expected.type, f"type of {column_name}"
        if pa.types.is_floating(actual.type):
            actual_values, expected_values = (
                side.to_numpy(zero_copy_only=False) for side in (actual, expected)
            )
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=tolerance,
                atol=tolerance,
                err_msg=column_name,
            )
        else:
            assert actual.to_pylist() == expected.to_pylist(), column_name


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def disable_broadcast_joins(spark: SparkSession):
    """Temporarily disable automatic broadcast joins, so joins are planned as if both sides were large."""
    return session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total number of shuffle records written by its jobs."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if sc.statusTracker().getStageInfo(stage_id)
    }
    assert stage_ids
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


@contextmanager
def stopped_at_commit(store: TableStore, after_commit: bool = False) -> Iterator[None]:
    """Inject a failure at the block's first commit to `store`, after all data has been written.

    The failure is raised just before the commit, or just after it if `after_commit` is set.
    """
    original_create_text = Files.create_text

    def fail_on_commit(files: Files, folder: str, name: str, content: str) -> bool:
        if not folder.startswith(store.folder):
            return original_create_text(files, folder, name, content)
        if after_commit:
            original_create_text(files, folder, name, content)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Files, "create_text", fail_on_commit)
        yield
