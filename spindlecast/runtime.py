"""Spark session setup, shared scratch storage and helpers that trigger Spark actions."""

import atexit
import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from spindlecast.errors import SpindlecastError, TooManyRowsError
from spindlecast.functions.sql import nested_literal
from spindlecast.schemas import to_ddl
from spindlecast.sources.files import Files

T = TypeVar("T")

_CPU_BOUND_PARTITION_BYTES = 4 * 1024**2

# These settings only affect performance and verbosity, never results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "spindlecast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session. The master and the resources come from `spark-submit` or from `settings`."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a one-machine session may fall back on a temporary folder."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise SpindlecastError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or _get_process_temp_dir())
    return configured_dir or sc.getCheckpointDir()


def _get_process_temp_dir() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="spindlecast-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Provide a temporary directory under the checkpoint directory, for data read only inside the `with` block."""
    checkpoint_dir = get_checkpoint_dir(spark)
    return Files(spark, checkpoint_dir).temporary_folder(checkpoint_dir, prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage so that it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `df` as Parquet, for results as large as the raw data where each reader needs only a subset."""
    path = path or new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parse_bytes(size: str) -> float:
    """Parse a size from a Spark config or plan into bytes, e.g. '10485760b', '256k', '1.5 MiB' or '1.2E+22 B'."""
    amount, prefix = re.fullmatch(
        r"(.*?\d) ?([kmgtpe]?)i?b?", size.strip().lower()
    ).groups()
    return float(amount) * 1024 ** " kmgtpe".index(prefix or " ")


def estimate_size_bytes(df: DataFrame) -> float:
    """Return the optimizer's size estimate, which is based on input file sizes and ignores filters."""
    plan = df.sparkSession.sql(
        "EXPLAIN COST SELECT * FROM {frame}", frame=df
    ).collect()[0][0]
    size_match = re.search(r"Statistics\(sizeInBytes=([^,)]+)", plan)
    return parse_bytes(size_match[1]) if size_match else math.inf


def estimate_cpu_bound_partitions(df: DataFrame) -> int:
    """Estimate the partition count for a CPU-bound stage: capped at the configured count, but at least one per core.

    Adaptive query execution coalesces partitions by size alone, which would leave cores idle in such a stage.
    """
    spark = df.sparkSession
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    max_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(
        int(min(max_partitions, estimate_size_bytes(df) / _CPU_BOUND_PARTITION_BYTES)),
        spark.sparkContext.defaultParallelism,
    )


def repartition_by_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition daily rows by their series keys, if any, using `estimate_cpu_bound_partitions` for the count."""
    return df.repartition(estimate_cpu_bound_partitions(df), *keys) if keys else df


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a DataFrame that is expected to be small, and raise rather than truncate if it exceeds `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise TooManyRowsError(f"{description} has more than {limit:,} rows")
    return rows


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Build a DataFrame from literals such as fitted parameters.

    Unlike `createDataFrame` on a list, this starts no Python task.
    """
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(records, f"array<struct<{to_ddl(columns)}>>"))
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
