"""Publish Parquet tables through atomic manifest commits, so an interrupted job never exposes partial results.

Spark's overwrite mode deletes before it writes. Here every write goes to a new folder, and a job commits by adding a
small JSON manifest that lists each table's folders. Readers use the latest manifest, so they see all of a job's tables
or none. A process can delete superseded data that it wrote itself. Data from earlier processes is never deleted;
`TableStore.unused_folders` lists what a retention job can remove. A store supports one writer at a time.
"""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spindlecast.errors import ConcurrentUpdateError, SpindlecastError
from spindlecast.runtime import collect_bounded, new_scratch_path
from spindlecast.sources.files import Files, new_owned_folder_name

MAX_PARTITIONS = 100_000
_PARTITION_COLUMN = "store_partition"
_UNPARTITIONED_KEY = ""


@dataclass(frozen=True)
class Table:
    """A table definition. `partition_by` is a date or integer expression; partitions can be replaced individually."""

    name: str
    partition_by: str | None = None

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in `df` as sorted strings."""
        keys_df = (
            df.selectExpr(f"{self.partition_by} AS value")
            .distinct()
            .selectExpr("string(value)")
        )
        return sorted(
            row[0]
            for row in collect_bounded(
                keys_df, MAX_PARTITIONS, f"the partition list of {self.name}"
            )
        )


class TableStore:
    """A folder of tables that are committed together atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.files = Files(spark, self.folder)
        self._seen_version = 0

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "TableStore":
        """Create an empty store in the session's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, prefix))

    def newest_commit(self) -> tuple[int, dict]:
        """Return the latest commit's version and manifest. Commits are listed once; later calls probe for new ones."""
        log_dir = f"{self.folder}/commits"
        version = self._seen_version
        if not version:
            version = max(
                (int(name.removesuffix(".json")) for name in self.files.names(log_dir)),
                default=0,
            )
        while self.files.exists(f"{log_dir}/{_commit_file_name(version + 1)}"):
            version += 1
        self._seen_version = version
        return version, (
            json.loads(self.files.read_text(f"{log_dir}/{_commit_file_name(version)}"))
            if version
            else {}
        )

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of the latest commit, isolated from later commits."""
        return Snapshot(self)

    def read(
        self, table: Table, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(table, partitions)

    @contextmanager
    def update(self) -> Iterator["Draft"]:
        """Open a transaction that commits all writes on exit, or none if the block raises."""
        draft = Draft(self)
        old_manifest = draft.to_json()
        yield draft
        new_manifest = draft.to_json()
        name = _commit_file_name(draft.version + 1)
        if new_manifest != old_manifest and not self.files.create_text(
            f"{self.folder}/commits", name, new_manifest
        ):
            raise ConcurrentUpdateError(
                f"{self.folder} was updated by another writer; run the job again"
            )

    def holds_other_files(self) -> bool:
        """Return whether the store folder contains anything other than data folders and commits."""
        return not set(self.files.names(self.folder)) <= {"commits", "data"}

    def unused_folders(self) -> list[str]:
        """List data folders the latest commit does not reference: superseded data and output of interrupted jobs."""
        snapshot = self.snapshot()
        live_paths = {
            path
            for name in snapshot.table_names()
            for path in snapshot.paths(Table(name))
        }
        live_parents = {path.rpartition("/")[0] for path in live_paths}
        unused_paths = []
        for name in self.files.names(f"{self.folder}/data"):
            folder = f"{self.folder}/data/{name}"
            paths = (
                [f"{folder}/{entry}" for entry in self.files.names(folder)]
                if folder in live_parents
                else [folder]
            )
            unused_paths += [path for path in paths if path not in live_paths]
        return unused_paths

    def release_own_folders(self) -> None:
        """Delete unreferenced folders written by this process. Unsafe while an update or older snapshot is in use."""
        data_prefix = f"{self.folder}/data/"
        for path in self.unused_folders():
            folder_name, _, partition = path.removeprefix(data_prefix).partition("/")
            self.files.remove_if_own(data_prefix + folder_name, partition)


class Snapshot:
    """The tables as of one commit. `notes` holds small JSON metadata such as fitted parameters or stream offsets."""

    def __init__(self, store: TableStore):
        self.store = store
        self.version, manifest = store.newest_commit()
        self.notes: dict = manifest.get("notes", {})
        self._schemas: dict[str, dict] = manifest.get("schemas", {})
        self._folders: dict[str, dict[str, list[str]]] = manifest.get("folders", {})

    def to_json(self) -> str:
        """Serialise the snapshot as a commit manifest."""
        return json.dumps(
            {"folders": self._folders, "schemas": self._schemas, "notes": self.notes}
        )

    def table_names(self) -> list[str]:
        """Return the names of all tables in the snapshot."""
        return list(self._schemas)

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self._schemas

    def partitions(self, table: Table) -> list[str]:
        """Return the values of the table's non-empty partitions as strings."""
        return list(self._folders.get(table.name, {}))

    def paths(
        self, table: Table, partitions: Iterable[object] | None = None
    ) -> list[str]:
        """Return the table's data folders, optionally limited to `partitions`."""
        if not self.has(table):
            raise SpindlecastError(f"{self.store.folder} has no table {table.name}")
        folders = self._folders[table.name]
        selected = folders if partitions is None else map(str, partitions)
        return [
            f"{self.store.folder}/{folder}"
            for partition in selected
            for folder in folders.get(partition, [])
        ]

    def read(
        self, table: Table, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Read a table. If `partitions` is given, all others are pruned without listing their files."""
        paths = self.paths(table, partitions)
        spark = self.store.spark
        schema = StructType.fromJson(self._schemas[table.name])
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else spark.createDataFrame([], schema).limit(0)
        )


class Draft(Snapshot):
    """A pending commit with read-your-writes semantics. Each write returns the partitions it wrote to.

    By default, rows are shuffled by partition before writing. `rebalance=False` skips the shuffle, so each task writes
    one file per table partition. This suits large results that are already evenly distributed.
    """

    def create(self, table: Table, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.has(table):
            self._point(table, schema, {})

    def replace(
        self,
        table: Table,
        df: DataFrame,
        skip_if_empty: bool = False,
        rebalance: bool = True,
    ) -> list[str]:
        """Overwrite the table with `df`. `skip_if_empty` leaves a partitioned table unchanged if `df` is empty."""
        written = self._write(table, df, rebalance)
        if written or not skip_if_empty:
            self._point(table, df.schema, written)
        return list(written)

    def replace_partitions(
        self, table: Table, df: DataFrame, rebalance: bool = True
    ) -> list[str]:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        written = self._write(table, df, rebalance)
        self._point(table, df.schema, self._folders.get(table.name, {}) | written)
        return list(written)

    def append(self, table: Table, df: DataFrame, rebalance: bool = True) -> list[str]:
        """Append `df` to the table."""
        written = self._write(table, df, rebalance)
        existing = self._folders.get(table.name, {})
        self._point(
            table,
            df.schema,
            existing
            | {key: existing.get(key, []) + paths for key, paths in written.items()},
        )
        return list(written)

    def drop_partitions(self, table: Table, partitions: Iterable[object]) -> None:
        """Drop partitions from the table without rewriting the others."""
        for partition in partitions:
            self._folders.get(table.name, {}).pop(str(partition), None)

    def _point(
        self, table: Table, schema: StructType, folders: dict[str, list[str]]
    ) -> None:
        self._schemas[table.name] = schema.jsonValue()
        self._folders[table.name] = folders

    def _write(
        self, table: Table, df: DataFrame, rebalance: bool
    ) -> dict[str, list[str]]:
        folder = f"data/{new_owned_folder_name(table.name)}"
        path = f"{self.store.folder}/{folder}"
        if table.partition_by is None:
            df.write.parquet(path)
            return {_UNPARTITIONED_KEY: [folder]}
        df = df.withColumn(_PARTITION_COLUMN, F.expr(table.partition_by))
        if rebalance:
            # Rebalancing coalesces small partitions and splits skewed ones across multiple tasks.
            df = df.hint("rebalance", _PARTITION_COLUMN)
        df.write.partitionBy(_PARTITION_COLUMN).parquet(path)
        return {
            name.partition("=")[2]: [f"{folder}/{name}"]
            for name in self.store.files.names(path)
        }


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"
