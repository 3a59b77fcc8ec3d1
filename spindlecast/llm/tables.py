"""Read corpus tables from a data directory and stage intermediate tables in shared storage."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spindlecast.runtime import new_scratch_path, temporary_folder
from spindlecast.sources.tables import require_columns, table_path

Stage = Callable[[DataFrame], DataFrame]

_REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "pages": ("page_id", "url", "html"),
    "benchmark": ("item_id", "text"),
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Some intermediate rows hold megabytes. Small row groups, size-checked from the first row, bound reader memory.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 * 1024**2),
    "parquet.page.size.row.check.min": "1",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `pages` or `benchmark` with all its columns, and fail if a required column is missing."""
    table = spark.read.parquet(table_path(data_dir, name))
    require_columns(table.columns, _REQUIRED_COLUMNS[name], table_path(data_dir, name))
    return table


def write_and_reread(frame: DataFrame, path: str) -> DataFrame:
    """Write `frame` as Parquet to a new directory, clean up its shuffle files, and read it back."""
    spark = frame.sparkSession
    previous = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        frame.write.options(**_PARQUET_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous)
    return spark.read.schema(frame.schema).parquet(path)


def stage(frame: DataFrame) -> DataFrame:
    """Materialise `frame` in shared storage, so it is computed once and survives executor loss."""
    return write_and_reread(frame, new_scratch_path(frame.sparkSession, "corpus"))


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[Stage]:
    """Yield a `stage` function whose tables are deleted when the `with` block exits."""
    with temporary_folder(spark, "corpus") as temp_dir:
        yield lambda frame: write_and_reread(frame, f"{temp_dir}/{uuid.uuid4().hex}")
