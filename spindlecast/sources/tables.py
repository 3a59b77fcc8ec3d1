"""Readers for input tables stored at `<data_dir>/<name>.parquet`, as either a single file or a folder of files."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from spindlecast.errors import MissingColumnsError
from spindlecast.schemas import SCHEMAS, WIDE_ID_SCHEMA, to_ddl
from spindlecast.signals import STATES


def require_columns(
    columns: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise `MissingColumnsError` listing any required columns that are missing."""
    present = set(columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{source_name} lacks required columns: {', '.join(missing)}"
        )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Raise on missing columns, which Spark would otherwise read as nulls."""
    path = table_path(data_dir, name)
    require_columns(spark.read.parquet(path).columns, SCHEMAS[name], path)
    return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from `data_dir`."""
    return [read_table(spark, data_dir, name) for name in names]


def read_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide signal table with its declared schema, followed by any extra signal columns in the files.

    The state columns are required. Other declared signals that are missing from the files are read as nulls.
    """
    path = table_path(data_dir, "signals_wide")
    file_schema = dict(spark.read.parquet(path).dtypes)
    require_columns(file_schema, [*WIDE_ID_SCHEMA, *STATES], path)
    schema = SCHEMAS["signals_wide"]
    extra_signals = {
        name: dtype
        for name, dtype in file_schema.items()
        if dtype == "double" and name not in schema
    }
    return spark.read.schema(to_ddl(schema | extra_signals)).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming file source with its declared schema."""
    reader = spark.readStream.schema(to_ddl(SCHEMAS[name]))
    # By default the file source skips files dated over a week before the newest one, which can drop copied backlogs.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a folder or a glob, and only a glob can also match a single file.
    escaped_dir = re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", str(data_dir))
    return reader.parquet(f"{escaped_dir}/{{{name}.parquet}}")
