"""Cluster shingle sets from posting lists without generating all pairs in large groups of near-duplicates.

`shingle_sets` has `doc_id`, `band`, `size`, `slack`, `sketch` and `shingles`; see `jaccard_join` for definitions. Each
record in `rows` adds a set (`doc_id`, `band`, `slack`) to a posting `list` or, if `probes` is true, probes that list.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlecast.llm.components import contract_to_stars
from spindlecast.llm.shingle_sets import SKETCH_CELLS
from spindlecast.llm.tables import Stage

# Candidate pairs per posting list row in the first round, and the growth factor between rounds.
_FIRST_QUOTA, _QUOTA_GROWTH = 1024, 32
_SAMPLING_HASH = "shiftrightunsigned(xxhash64(doc_id), 11) / pow(2, 53)"


def link_candidates(
    rows: DataFrame, shingle_sets: DataFrame, percent: int, materialize: Stage
) -> DataFrame:
    """Return an edge (`high`, `low`) from each matched set to the lowest id in its cluster.

    Every set in a posting list is first compared with the list's pivot, the set with the most slack, which connects a
    group of near-duplicates in linear time. After that only cross-cluster pairs are generated, in rounds whose size is
    linear in the list's length. A list is resolved once all such pairs have been checked, so no match is missed.
    """
    pivots = rows.groupBy("list").agg(
        F.expr(f"max_by(doc_id, slack + {_SAMPLING_HASH}) AS other"),
        F.expr("any(probes) AS probed"),
    )
    rows = materialize(
        rows.join(materialize(pivots.filter("probed").drop("probed")), "list")
    )
    star_edges = contract_to_stars(
        materialize(_verify(rows.filter("doc_id <> other"), shingle_sets, percent)),
        materialize,
    )
    rows = rows.select("list", "doc_id", "band", "probes")
    quota = _FIRST_QUOTA
    while True:
        clusters = shingle_sets.join(
            star_edges, F.expr("doc_id = high"), "left"
        ).withColumn("class", F.expr("nvl(low, doc_id)"))
        clustered_rows = rows.join(
            clusters.select("doc_id", "band", "size", "slack", "sketch", "class"),
            ["doc_id", "band"],
        )
        unresolved_lists = materialize(_find_unresolved_lists(clustered_rows, quota))
        new_edges = materialize(
            _verify(
                _generate_cross_cluster_pairs(
                    materialize(clustered_rows.join(unresolved_lists, "list")), percent
                ),
                shingle_sets,
                percent,
            )
        )
        if not new_edges.isEmpty():
            star_edges = contract_to_stars(star_edges.union(new_edges), materialize)
        remaining_lists = unresolved_lists.filter("share < 1")
        if remaining_lists.isEmpty():
            return star_edges
        rows = materialize(rows.join(remaining_lists, "list", "semi"))
        quota = quota * _QUOTA_GROWTH


def _find_unresolved_lists(rows: DataFrame, quota: int) -> DataFrame:
    """Return the posting lists that contain cross-cluster pairs.

    `share` is the fraction of members that can be sampled within `quota`, and `largest` is the list's largest cluster.
    """
    role_counts = F.expr("double(count_if(probes)) AS n_probes"), F.expr(
        "double(count_if(!probes)) AS n_members"
    )
    cross_pair_count = "sum(n_probes) * sum(n_members) - sum(n_probes * n_members)"
    counts_by_list = rows.groupBy("list", "class").agg(*role_counts).groupBy("list")
    return counts_by_list.agg(
        F.expr(
            f"try_divide({quota} * sum(n_probes + n_members), {cross_pair_count}) AS share"
        ),
        F.max_by("class", "n_members").alias("largest"),
    ).filter("share IS NOT NULL")


def _generate_cross_cluster_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Generate candidate pairs of probes and sampled list members from different clusters.

    Probes in a list's largest cluster join only to members outside it; other probes join to all members. Pairs are
    pruned by size and by the Hamming distance between their sketches, which is a lower bound on the number of
    differing shingles (Sandes, Teodoro and Melo, 2020).
    """
    members = rows.filter(f"!probes AND {_SAMPLING_HASH} < share").selectExpr(
        "list",
        "explode(if(class = largest, array(false), array(false, true))) AS from_largest",
        "doc_id AS other",
        "struct(size, slack, sketch, class) AS member",
    )
    probes = rows.filter("probes").withColumn("from_largest", F.expr("class = largest"))
    hamming_distance = " + ".join(
        f"bit_count(sketch[{i}] ^ member.sketch[{i}])" for i in range(SKETCH_CELLS)
    )
    return probes.join(members, ["list", "from_largest"]).filter(
        f"""class <> member.class AND slack >= member.slack
            AND 100 * least(size, member.size) >= {percent} * greatest(size, member.size)
            AND {100 + percent} * ({hamming_distance}) <= slack + member.slack"""
    )


def _verify(pairs: DataFrame, shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return edges for the distinct (`doc_id`, `other`) pairs whose Jaccard similarity is at least `percent`%."""

    def filter_by_jaccard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            intersection_sizes = np.zeros(batch.num_rows, np.int64)
            for i, pair in enumerate(
                zip(batch["high_set"], batch["low_set"], strict=True)
            ):
                high_set, low_set = (
                    np.frombuffer(shingles.as_buffer(), np.uint64) for shingles in pair
                )
                intersection_sizes[i] = len(
                    np.intersect1d(high_set, low_set, assume_unique=True)
                )
            union_sizes = (
                batch["high_size"].to_numpy()
                + batch["low_size"].to_numpy()
                - intersection_sizes
            )
            yield batch.select(["high", "low"]).filter(
                100 * intersection_sizes >= percent * union_sizes
            )

    pairs = pairs.selectExpr(
        "greatest(doc_id, other) AS high", "least(doc_id, other) AS low", "band"
    ).distinct()
    for side in ("high", "low"):
        side_df = shingle_sets.select("doc_id", "band", "size", "shingles").toDF(
            side, "band", f"{side}_size", f"{side}_set"
        )
        pairs = pairs.join(side_df, [side, "band"])
    return pairs.mapInArrow(filter_by_jaccard, "high long, low long")
