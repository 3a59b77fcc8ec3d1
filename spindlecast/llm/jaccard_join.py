"""Cluster near-duplicates by the exact Jaccard similarity of word shingles (the partition join of Deng et al., 2015).

Two matching sets differ in at most H shingles, where H depends on their sizes. Within a size band, shingles are
hash-partitioned into segments. Each set allocates 0, 1 or 2 probe units per segment, H + 1 in total. One unit finds
sets with an identical subset in that segment, and a second also finds those whose subset differs by one shingle. Any
set missed by all probes differs in more than H shingles. Units go to the shortest posting lists, avoiding boilerplate.

1. Deduplicate identical sets, keeping the smallest id as the representative.
2. Count segment subsets. A set with H + 1 subsets unique to it cannot match anything and is dropped.
3. Prune shingles that occur in only one set. Each is a guaranteed mismatch, so it is subtracted from the set's share of
   H, and the remainder is the set's slack. Only the set with more slack needs to find a pair, so each set gets units
   for twice its own slack. Texts that only share a template have no slack left and issue no probes.
4. Index the sets by subsets and one-deletion neighbourhoods, and allocate probe units by cost.
5. Verify candidates exactly, skipping pairs that are already known to be connected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindlecast.functions.sql import nested_literal
from spindlecast.llm.arrays import (
    split_batches,
    from_binary,
    sizes_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    to_binary,
)
from spindlecast.llm.bitmaps import ID_KEY, KeyBitmap, split_by_id
from spindlecast.llm.candidate_links import link_candidates
from spindlecast.llm.shingle_sets import (
    BAND_BITS,
    compute_parity_sketches,
    compute_segment_signatures,
    shingle_sets,
)
from spindlecast.llm.tables import Stage, stage, temporary_stages
from spindlecast.llm.words import mix64

# The size ratio that a band spans, and its segment count as a multiple of what its largest sets require.
_BAND_GROWTH, _SPARE_SEGMENTS = 1.5, 1.25
_BAND = f"int(signature & {(1 << BAND_BITS) - 1}) AS band"
_SIGNATURE_SCHEMA = "doc_id long, segment int, whole boolean, signature long"


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    A text's shingles are its distinct n-grams of `shingle_words` ASCII-lowercased words; a shorter text forms a single
    shingle. Two texts match when 100 × intersection ≥ `percent` × union, so the threshold is inclusive.

    Texts are never truncated. A null or empty text has no shingles and forms its own cluster. A row with a null id
    matches nothing and has a null `component_id`. Rows that share an id are treated as one document, represented by the
    text with the smallest hash. Other columns are ignored, and empty input gives an empty result.
    """
    if shingle_words < 1 or not 1 <= percent <= 100:
        raise ValueError(
            "shingles need at least one word, and the similarity must be between 1 and 100 percent"
        )
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text"
    )
    with temporary_stages(docs.sparkSession) as stage_temp:
        fingerprints = stage_temp(_fingerprint_shingle_sets(texts, shingle_words))
        by_doc = fingerprints.filter("doc_id IS NOT NULL AND size > 0").groupBy(
            "doc_id"
        )
        doc_sets = stage_temp(
            by_doc.agg(F.min(F.struct("version", "size", "print")).alias("set")).select(
                "doc_id", "set.*"
            )
        )
        distinct_sets = doc_sets.groupBy("print").agg(
            F.min(F.struct("doc_id", "version", "size")).alias("first")
        )
        distinct_sets = stage_temp(distinct_sets.select("print", "first.*"))
        signatures = _compute_subset_signatures(
            texts, fingerprints, distinct_sets, shingle_words, percent
        )
        members = stage_temp(
            _drop_isolated_members(
                _assign_size_bands(distinct_sets.drop("print"), percent), signatures
            )
        )
        sets = stage_temp(_with_shingles(members, texts, shingle_words))
        sets = stage_temp(_prune_unshared_shingles(sets, percent))
        star_edges = link_candidates(
            _build_index_and_probes(sets, stage_temp), sets, percent, stage_temp
        )
        components = distinct_sets.join(
            star_edges, F.expr("doc_id = high"), "left"
        ).selectExpr("print", "nvl(low, doc_id) AS least")
        labels = doc_sets.join(components, "print").select("doc_id", "least")
        labelled = fingerprints.join(labels, "doc_id", "left")
        return stage(
            labelled.selectExpr(
                "doc_id", "size AS n_shingles", "nvl(least, doc_id) AS component_id"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep only the smallest id in each cluster, preserving all columns. Rows with a null id or no words are kept."""
    duplicates = cluster_near_duplicates(docs, shingle_words, percent).filter(
        "doc_id <> component_id"
    )
    candidates, non_candidates = split_by_id(docs, duplicates)
    return non_candidates.union(
        candidates.join(
            duplicates, candidates["doc_id"] == duplicates["doc_id"], "anti"
        )
    )


def _fingerprint_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the size and a 128-bit fingerprint of each shingle set."""

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            shingles, offsets = shingle_sets(batch["text"], shingle_words)
            sums = np.column_stack(
                (row_sums(shingles, offsets), row_sums(mix64(shingles), offsets))
            )
            fingerprints = to_binary(sums.ravel(), 2 * np.arange(len(offsets)))
            yield pa.record_batch(
                [*batch.columns[:2], np.diff(offsets), fingerprints],
                ["doc_id", "version", "size", "print"],
            )

    return texts.mapInArrow(
        compute_fingerprints, "doc_id long, version long, size long, print binary"
    )


def _build_size_bands(percent: int) -> list[dict[str, int]]:
    """Return each band's index, minimum and maximum set size, and segment count."""
    bands, min_size, max_size = [], 1, 8
    while min_size < 2**31:
        max_distance = (100 - percent) * max_size // percent
        bands.append(
            {
                "band": len(bands),
                "bottom": min_size,
                "top": max_size,
                "segments": int(_SPARE_SEGMENTS * max_distance) + 2,
            }
        )
        min_size = max_size + 1
        max_size = int(max_size * max(_BAND_GROWTH, 100 / percent)) + 1
    return bands


def _assign_size_bands(distinct_sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per set and band, with the number of probe `units` the set needs in that band.

    A pair is compared in the band of its smaller set, so a set near its band's lower bound is also assigned to the
    previous band.
    """
    size = F.col("size")
    eligible_bands = F.filter(
        nested_literal(
            _build_size_bands(percent),
            "array<struct<band int, bottom long, top long, segments long>>",
        ),
        lambda band: (band["bottom"] <= size) & (percent * size <= 100 * band["top"]),
    )
    max_match_size = f"if(size > top, top, 100 * size DIV {percent})"
    units = F.expr(
        f"{100 - percent} * (size + {max_match_size}) DIV {100 + percent} + 1"
    )
    return (
        distinct_sets.select("*", F.inline(eligible_bands))
        .withColumn("units", units)
        .drop("bottom", "top")
    )


def _compute_subset_signatures(
    texts: DataFrame,
    fingerprints: DataFrame,
    distinct_sets: DataFrame,
    shingle_words: int,
    percent: int,
) -> DataFrame:
    """Compute each distinct set's segment subset signatures, using the same bands as `_assign_size_bands`.

    Most texts are their set's representative and are processed without a shuffle. Only texts that pass a bitmap of the
    non-representatives are joined. That join shuffles regardless of input size, so that no task holds the memory of
    two Python workers.
    """
    join_keys = ["doc_id", "version"]
    bands = _build_size_bands(percent)
    excluded_bitmap = KeyBitmap(
        fingerprints.join(distinct_sets, join_keys, "anti"), ID_KEY
    )
    min_sizes, max_sizes, segments = (
        np.array([band[name] for band in bands])
        for name in ("bottom", "top", "segments")
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            shingles, offsets = shingle_sets(batch["text"], shingle_words)
            sizes = np.diff(offsets)
            rows, band_ids = np.nonzero(
                (min_sizes <= sizes[:, None])
                & (percent * sizes[:, None] <= 100 * max_sizes)
            )
            members = pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "band": band_ids,
                    "segments": segments[band_ids],
                }
            )
            member_shingles = shingles[
                concat_ranges(offsets[rows], sizes[rows])
            ], sizes_to_offsets(sizes[rows])
            yield compute_segment_signatures(
                members, *member_shingles, deletions=False
            ).select(["doc_id", "signature"])

    def filter_and_compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return compute_signatures(
            batch.filter(~excluded_bitmap.may_hold(batch["key"].to_numpy()))
            for batch in batches
        )

    schema = "doc_id long, signature long"
    joined_signatures = (
        texts.filter(excluded_bitmap.passes(ID_KEY))
        .join(distinct_sets.hint("merge"), join_keys, "semi")
        .mapInArrow(compute_signatures, schema)
    )
    return (
        texts.selectExpr("doc_id", "text", f"{ID_KEY} AS key")
        .mapInArrow(filter_and_compute_signatures, schema)
        .union(joined_signatures)
    )


def _drop_isolated_members(members: DataFrame, signatures: DataFrame) -> DataFrame:
    """Drop band members with at least `units` subsets unique to them, as they cannot match any other set."""
    signature_counts = signatures.groupBy("signature").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("owners")
    )
    unique_counts = (
        signature_counts.filter("owners = 1")
        .groupBy("doc_id", F.expr(_BAND))
        .agg(F.count("*").alias("own"))
    )
    members_with_counts = members.join(
        unique_counts, ["doc_id", "band"], "left"
    ).fillna({"own": 0})
    return members_with_counts.filter("own < units").drop("own", "units")


def _with_shingles(
    members: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Add a `shingles` column to `members`.

    Members are a small fraction of the corpus, so a bitmap prefilter avoids shuffling the remaining texts.
    """

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            shingles = to_binary(*shingle_sets(batch["text"], shingle_words))
            yield batch.drop_columns("text").append_column("shingles", shingles)

    candidates, _ = split_by_id(texts, members)
    joined = candidates.join(members, ["doc_id", "version"]).dropDuplicates(
        ["doc_id", "version", "band"]
    )
    return joined.mapInArrow(
        add_shingles, f"{joined.drop('text').schema.toDDL()}, shingles binary"
    )


def _prune_unshared_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Remove shingles unique to one set, and drop sets that can no longer match.

    Adds a `sketch` of the remaining `shingles`, plus `slack` and `units`. Slack is scaled to an integer: two sets match
    if (100 + `percent`) × the number of remaining shingles in which they differ is at most the sum of their slacks.
    """

    def tag_shingles_with_band(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and band-tagged shingles, as a shingle can be shared in one band but not in another."""
        shingles, offsets = from_binary(batch["shingles"], np.int64)
        return offsets_to_row_indices(offsets), shingles ^ np.repeat(
            batch["band"].to_numpy(), np.diff(offsets)
        )

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "shingles"):
            rows, shingles = tag_shingles_with_band(batch)
            yield batch.select(["doc_id", "band"]).take(rows).append_column(
                "shingle", shingles
            )

    def prune_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "shingles"):
            shingles, offsets = from_binary(batch["shingles"], np.uint64)
            shared_idx = np.flatnonzero(
                ~np.isin(
                    tag_shingles_with_band(batch)[1],
                    batch["unshared"].flatten().to_numpy(),
                )
            )
            shared = shingles[shared_idx], np.searchsorted(shared_idx, offsets)
            passthrough = batch.drop_columns(["shingles", "unshared"])
            yield passthrough.append_column(
                "shingles", to_binary(*shared)
            ).append_column("sketch", compute_parity_sketches(*shared))

    by_shingle = sets.mapInArrow(
        explode_shingles, "doc_id long, band int, shingle long"
    ).groupBy("band", "shingle")
    unshared = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("owners")
    ).filter("owners = 1")
    unshared = unshared.groupBy("doc_id", "band").agg(
        F.collect_list("shingle").alias("unshared")
    )
    n_unshared = "nvl(array_size(unshared), 0)"
    candidates = (
        sets.join(unshared, ["doc_id", "band"], "left")
        .filter(f"100 * (size - {n_unshared}) >= {percent} * size")
        .withColumn(
            "slack", F.expr(f"{100 - percent} * size - {100 + percent}L * {n_unshared}")
        )
        .withColumn(
            "units", F.expr(f"if(slack < 0, 0, 2 * slack DIV {100 + percent} + 1)")
        )
    )
    passthrough_schema = candidates.drop("shingles", "unshared").schema.toDDL()
    return candidates.mapInArrow(
        prune_shingles, f"{passthrough_schema}, shingles binary, sketch array<long>"
    )


def _build_index_and_probes(sets: DataFrame, stage_temp: Stage) -> DataFrame:
    """Build inverted index entries and probes, keyed by posting `list`. The `probes` column is true for probe rows."""

    def build_index_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "shingles"):
            yield compute_segment_signatures(
                batch, *from_binary(batch["shingles"], np.uint64), deletions=True
            )

    entries = sets.mapInArrow(build_index_entries, _SIGNATURE_SCHEMA)
    list_sizes = entries.groupBy("signature").agg(
        F.expr("count_if(whole) AS wholes"), F.expr("count_if(!whole) AS parts")
    )
    shared_entries = stage_temp(
        entries.join(
            stage_temp(list_sizes.filter("wholes > 0 AND wholes + parts > 1")),
            "signature",
        )
    )
    set_metadata = sets.select("doc_id", "band", "slack", "segments", "units")
    shared_entries = shared_entries.selectExpr("*", _BAND).join(
        set_metadata, ["doc_id", "band"]
    )
    # The first unit probes for the subset among full subsets. The second probes for it among one-deletion variants,
    # and for its own one-deletion variants among full subsets.
    costs = shared_entries.groupBy(*set_metadata.columns, "segment").agg(
        F.expr("sum(if(whole, wholes - 1, 0)) AS first_cost"),
        F.expr("sum(if(whole, parts, wholes)) AS second_cost"),
        F.expr(
            "collect_list(if(whole, xxhash64(signature, true), NULL)) AS first_lists"
        ),
        F.expr(
            "collect_list(if(parts > 0, xxhash64(signature, !whole), NULL)) AS second_lists"
        ),
    )
    unit_costs = costs.selectExpr(
        *set_metadata.columns,
        "segment",
        "stack(2, 1, first_cost, first_lists, 2, greatest(first_cost, second_cost), second_lists)"
        " AS (unit, cost, lists)",
    )
    # Both units of a segment with no shared signatures cost nothing. Allocate the remaining units cheapest first.
    member_window = Window.partitionBy("doc_id", "band")
    free_units = 2 * F.col("segments") - F.count("*").over(member_window)
    ranked = unit_costs.withColumn(
        "nth",
        free_units
        + F.row_number().over(member_window.orderBy("cost", "unit", "segment")),
    )
    passthrough_columns = ("doc_id", "band", "slack")
    probes = ranked.filter("nth <= units").selectExpr(
        "explode(lists) AS list", *passthrough_columns, "true AS probes"
    )
    return stage_temp(
        probes.union(
            shared_entries.selectExpr(
                "xxhash64(signature, whole)", *passthrough_columns, "false"
            )
        )
    )
