"""Tests for the table store and the runtime helpers used by stores and jobs."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from spindlecast.errors import ConcurrentUpdateError, SpindlecastError, TooManyRowsError
from spindlecast.runtime import collect_bounded, new_scratch_path, get_checkpoint_dir
from spindlecast.sources.store import Table
from tests.support import stopped_at_commit

UNPARTITIONED_TABLE = Table("plain")
PARTITIONED_TABLE = Table("by_tens", partition_by="id DIV 10")


def ids(df):
    return sorted(row.id for row in df.collect())


def test_partitions_are_replaced_appended_and_dropped_independently(spark, store):
    with store.update() as txn:
        assert txn.replace(PARTITIONED_TABLE, spark.range(-10, 30, 10)) == [
            "-1",
            "0",
            "1",
            "2",
        ]
    with store.update() as txn:
        txn.replace_partitions(PARTITIONED_TABLE, spark.range(11, 12))
        txn.append(PARTITIONED_TABLE, spark.range(21, 22))
        txn.drop_partitions(PARTITIONED_TABLE, [0])
    assert ids(store.read(PARTITIONED_TABLE)) == [-10, 11, 20, 21]
    assert ids(store.read(PARTITIONED_TABLE, [2, 7])) == [20, 21]
    assert [Path(folder).name for folder in store.unused_folders()] == [
        "store_partition=0",
        "store_partition=1",
    ]


def test_updates_are_atomic_and_reads_are_snapshot_isolated(spark, store):
    with store.update() as txn:
        txn.replace(UNPARTITIONED_TABLE, spark.range(1))
    snapshot_df = store.read(UNPARTITIONED_TABLE)
    with stopped_at_commit(store), store.update() as txn:
        txn.replace(UNPARTITIONED_TABLE, spark.range(2))
        txn.replace(PARTITIONED_TABLE, spark.range(2))
    assert ids(store.read(UNPARTITIONED_TABLE)) == [0]
    assert not store.snapshot().has(PARTITIONED_TABLE)
    assert len(store.unused_folders()) == 2

    with store.update() as txn:
        txn.replace(UNPARTITIONED_TABLE, spark.range(3))
    assert (ids(snapshot_df), ids(store.read(UNPARTITIONED_TABLE))) == ([0], [0, 1, 2])


def test_concurrent_update_rejects_later_commit(store):
    with pytest.raises(ConcurrentUpdateError), store.update() as slow_txn:
        slow_txn.notes["writer"] = "slow"
        with store.update() as fast_txn:
            fast_txn.notes["writer"] = "fast"
    assert store.snapshot().notes == {"writer": "fast"}


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(SpindlecastError, match="no table plain"):
        store.read(UNPARTITIONED_TABLE)


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_local_mode_creates_and_reuses_fallback_checkpoint_dir():
    checkpoint_dirs = [None]
    fake_sc = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    fake_spark = SimpleNamespace(sparkContext=fake_sc, conf={})
    assert get_checkpoint_dir(fake_spark) == get_checkpoint_dir(fake_spark)
    assert len(checkpoint_dirs) == 2 and Path(checkpoint_dirs[-1]).is_dir()


def test_cluster_requires_configured_checkpoint_dir():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SpindlecastError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=fake_sc, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(TooManyRowsError):
        collect_bounded(spark.range(4), 3, "ids")


def test_append_without_rebalance_partitions_rows_and_preserves_session_settings(
    spark, store
):
    original_settings = spark.conf.getAll
    with store.update() as txn:
        unsorted_df = spark.range(400, numPartitions=1).selectExpr(
            "id * 13 % 400 AS id"
        )
        assert len(txn.append(PARTITIONED_TABLE, unsorted_df, rebalance=False)) == 40
    assert ids(store.read(PARTITIONED_TABLE)) == list(range(400)) and ids(
        store.read(PARTITIONED_TABLE, [39])
    ) == list(range(390, 400))
    assert spark.conf.getAll == original_settings
