from collections import Counter

import pytest
from pyspark.sql import functions as F

from spindlecast.llm.sharding import (
    Shard,
    build_uniform_topology,
    locate_shard,
    assign_shards,
    write_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, with_clashing_columns


def count_shard_moves(spark, before, after):
    df = spark.range(40_000).select(
        *(locate_shard(F.col("id"), topology)["shard"] for topology in (before, after))
    )
    return Counter((old, new) for old, new in df.collect() if old != new)


def test_shard_sizes_are_proportional_to_weights(spark):
    topology = [
        Shard("east", "a", 0, 1),
        Shard("east", "a", 1, 3),
        Shard("east", "b", 2, 2),
        Shard("west", "a", 7, 4),
    ]
    counts = dict(
        spark.range(100_000)
        .groupBy(locate_shard(F.col("id"), topology)["shard"])
        .count()
        .collect()
    )
    assert counts == pytest.approx(
        {0: 10_000, 1: 30_000, 2: 20_000, 7: 40_000}, rel=0.03
    )


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(spark):
    moves = count_shard_moves(
        spark, build_uniform_topology(8), build_uniform_topology(9)
    )
    assert {new for _, new in moves} == {8}
    assert moves.total() == pytest.approx(40_000 / 9, rel=0.05)


def test_rows_move_only_to_subtrees_with_increased_weight(spark):
    reweighted = [
        leaf._replace(weight=3) if leaf.shard == 0 else leaf
        for leaf in build_uniform_topology(8)
    ]
    into_region = {(old, new) for old in range(4, 8) for new in range(4)}
    into_rack = {(2, 0), (2, 1), (3, 0), (3, 1)}
    assert set(
        count_shard_moves(spark, build_uniform_topology(8), reweighted)
    ) == into_region | into_rack | {(1, 0)}


def test_assignment_is_independent_of_topology_order(spark):
    assert not count_shard_moves(
        spark, build_uniform_topology(8), build_uniform_topology(8)[::-1]
    )


def test_slots_are_contiguous_and_independent_of_partitioning(spark, tmp_path):
    ids = [None, None, 5, 5, -1, 2**62, *range(6, 500)]
    docs = with_clashing_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS + ["same"] * 492, ids),
        "shard",
        "slot",
        "draw",
        "part",
    )
    sharded_df = assign_shards(docs, build_uniform_topology(3))
    write_shards(sharded_df, str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter(row.doc_id for row in rows) == Counter(ids)
    for shard, size in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(size)
        )
    rerun = assign_shards(docs.repartition(7), build_uniform_topology(3)).collect()
    assert {(row.doc_id, row.shard, row.slot) for row in rerun} == {
        (row.doc_id, row.shard, row.slot) for row in rows
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(make_documents_df(spark, []), build_uniform_topology(8)).count()
        == 0
    )


@pytest.mark.parametrize(
    "tree", [[], [Shard("r", "a", 0, 0)], [Shard("r", "a", 0), Shard("r", "b", 0)]]
)
def test_rejects_invalid_topology(spark, tree):
    with pytest.raises(ValueError, match="tree"):
        locate_shard(F.lit(1), tree)
