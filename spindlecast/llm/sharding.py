"""Assign documents to shards by traversing a weighted topology of regions, racks and shards.

At each level, every child draws an exponential variate from a hash of the document id and the child's path, at a rate
equal to its subtree's weight, and the child with the smallest draw is selected (the straw draws of Weil et al.,
"CRUSH", 2006). Each child therefore receives documents in proportion to its weight. Draws are independent of siblings,
so a topology change only moves documents into or out of subtrees whose weight changed.
"""

import math
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlecast.functions.sql import nested_literal
from spindlecast.llm.ranking import with_shuffled_row_number

PLACEMENT_COLUMNS = ("region", "rack", "shard", "slot")


class Shard(NamedTuple):
    """A leaf of the topology tree. Its weight is its capacity relative to the other shards."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


def build_uniform_topology(
    n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build a topology of equally weighted shards, filling racks and regions in order.

    Adding a shard in a new region only moves documents to that shard. Adding one to an existing rack increases the
    weight of the rack and its region, so documents also move to and from the other shards there.
    """
    racks = [shard // shards_per_rack for shard in range(n_shards)]
    return [
        Shard(f"region{rack // racks_per_region}", f"rack{rack}", shard)
        for shard, rack in enumerate(racks)
    ]


def locate_shard(key: Column, topology: Sequence[Shard]) -> Column:
    """Return the `region`, `rack` and `shard` for a key as a struct. Null keys are also assigned a shard."""
    if (
        not topology
        or len({leaf.shard for leaf in topology}) < len(topology)
        or not all(0 < leaf.weight < math.inf for leaf in topology)
    ):
        raise ValueError(
            "a tree needs at least one shard, distinct shard numbers and positive weights"
        )
    paths, node_index = [()], F.lit(0)
    for depth in (1, 2, 3):
        weights = Counter()
        for leaf in topology:
            weights[leaf[:depth]] += leaf.weight
        children = {parent: [] for parent in paths}
        for index, (path, weight) in enumerate(weights.items()):
            children[path[:-1]].append(
                {"index": index, "path": "/".join(map(str, path)), "weight": weight}
            )
        level = nested_literal(
            list(children.values()),
            "array<array<struct<index int, path string, weight double>>>",
        )
        paths, node_index = list(weights), _select_child(key, level[node_index])
    leaves = [dict(zip(PLACEMENT_COLUMNS, path, strict=False)) for path in paths]
    return nested_literal(
        leaves, "array<struct<region string, rack string, shard int>>"
    )[node_index]


def assign_shards(docs: DataFrame, topology: Sequence[Shard]) -> DataFrame:
    """Add `region`, `rack`, `shard` and `slot`, a zero-based row number within each shard in hash order.

    Placement depends only on `doc_id`, so null, empty and long texts need no special handling. Rows with the same id,
    including null, share a shard and get consecutive slots. Existing columns with any of the four names are replaced,
    and empty input gives empty output.
    """
    assigned = docs.drop(*PLACEMENT_COLUMNS).select(
        "*", F.inline(F.array(locate_shard(F.col("doc_id"), topology)))
    )
    return with_shuffled_row_number(assigned, "shard", ["doc_id"], "slot")


def write_shards(
    sharded_docs: DataFrame, output_dir: str, rows_per_task: int = 100_000
) -> None:
    """Write Parquet to a new directory, partitioned by `region`, `rack` and `shard`, each file sorted by `slot`."""
    repartitioned = sharded_docs.repartition(
        "shard", F.expr(f"slot DIV {rows_per_task}")
    )
    repartitioned.sortWithinPartitions(*PLACEMENT_COLUMNS).write.partitionBy(
        "region", "rack", "shard"
    ).parquet(output_dir)


def _select_child(key: Column, children: Column) -> Column:
    def draw_exponential(child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key.cast("string"), child["path"]), 12)
            + 0.5
        ) / 2.0**52
        return F.struct(
            (-F.ln(uniform) / child["weight"]).alias("wait"),
            child["index"].alias("index"),
        )

    return F.array_min(F.transform(children, draw_exponential))["index"]
