"""Detect benchmark contamination in a corpus using spaced seeds, which tolerate word substitutions.

A document overlaps a benchmark item if `window` aligned words contain at most `substitutions` mismatches. A seed is the
hash of the words at a mask's 1 positions; words at its 0 positions are ignored. The masks are lossless (Kucherov, Noé
and Roytberg, 2005): for any placement of the substitutions, at least one mask avoids them all. Documents and items are
joined on seed, and each hit is verified by comparing the surrounding words. An item shorter than every mask has a
single seed, the hash of all its words.

Almost no corpus seeds have a match, so a fixed-size bitmap filters them before the shuffle. A benchmark that saturates
the bitmap only sends more seeds to the join and does not change the result.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlecast.llm.arrays import split_batches
from spindlecast.llm.bitmaps import KeyBitmap
from spindlecast.llm.tables import stage, temporary_stages
from spindlecast.llm.words import hash_ngrams, split_normalized_words

_SEED_SCHEMA = "id long, seed long, position long, n_words long, around array<long>"


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria. The default requires 13 matching words out of 16, which covers every shared 13-gram.

    Positions past the end of a text count as substitutions. An item too short to reach the threshold must match in
    full, however few words it has. Raise `min_item_words` to ignore short items that are likely to be common phrases.
    """

    window: int = 16
    substitutions: int = 3
    masks: tuple[str, ...] = ("111111", "1101111", "1111011")
    min_item_words: int = 1

    def __post_init__(self):
        if not 0 <= self.substitutions < self.window <= 31:
            raise ValueError(
                "the window must hold at most 31 words, and more than the substitutions"
            )
        placements = [
            {start + i for i in mask}
            for mask in self.picks
            for start in range(self.window - mask[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks would miss an overlap with substitutions at {mismatches}"
                )

    @property
    def picks(self) -> list[tuple[int, ...]]:
        """The word offsets selected by each mask."""
        return [
            tuple(i for i, bit in enumerate(mask.strip("0")) if bit == "1")
            for mask in self.masks
        ]

    @property
    def shortest_mask(self) -> int:
        """The span of the shortest mask, in words."""
        return min(mask[-1] for mask in self.picks) + 1

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - self.shortest_mask


DEFAULT_RULE = OverlapRule()


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per overlapping document, benchmark item and alignment.

    The output columns are `doc_id`, `item_id`, `start`, `end`, `item_start` and `equal_words`. `start` and `end` bound
    the matching words in the document, and `equal_words` is the highest match count in any one window.

    Words are lowercased runs of letters and digits. The threshold is inclusive, and long texts are not truncated. Texts
    without words never match, null ids are treated like any other id, and duplicate input rows add no output rows.
    Other columns are ignored. The result is empty if either input is empty.
    """
    with temporary_stages(docs.sparkSession) as stage_temp:
        item_seeds = _generate_seeds(
            benchmark, "item_id", rule, range(1, rule.shortest_mask), only_whole=True
        )
        item_seeds = item_seeds.filter(F.col("n_words") >= rule.min_item_words)
        item_seeds = stage_temp(
            item_seeds.toDF(
                "item_id", "seed", "item_position", "item_words", "item_around"
            ).distinct()
        )
        short_lengths = (
            item_seeds.select("item_words")
            .filter(F.col("item_words") < rule.shortest_mask)
            .distinct()
        )
        lengths = sorted(row.item_words for row in short_lengths.collect())
        doc_seeds = _generate_seeds(
            docs, "doc_id", rule, lengths, KeyBitmap(item_seeds, "seed")
        ).withColumnRenamed("id", "doc_id")
        overlaps = (
            _verify(doc_seeds.join(item_seeds, "seed"), rule)
            .groupBy("doc_id", "item_id", "shift")
            .agg(
                F.min("start").alias("start"),
                F.max("end").alias("end"),
                F.max("equal_words").alias("equal_words"),
            )
        )
        return stage(
            overlaps.selectExpr(
                "doc_id",
                "item_id",
                "start",
                "end",
                "start - shift AS item_start",
                "equal_words",
            )
        )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Flag whether each row of `docs` overlaps the benchmark.

    Returns `doc_id`, `contaminated`, `n_items`, `first_item_id` and `overlap_words` (length of the longest overlap).
    """
    overlap_stats = (
        find_overlaps(docs, benchmark, rule)
        .groupBy("doc_id")
        .agg(
            F.count_distinct("item_id").alias("n_items"),
            F.min("item_id").alias("first_item_id"),
            F.max(F.col("end") - F.col("start")).alias("overlap_words"),
        )
    )
    joined = (
        docs.select("doc_id")
        .alias("doc")
        .join(
            overlap_stats.alias("found"), F.expr("doc.doc_id <=> found.doc_id"), "left"
        )
    )
    return joined.selectExpr(
        "doc.doc_id",
        "overlap_words IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "first_item_id",
        "nvl(overlap_words, 0) AS overlap_words",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Drop documents that overlap a benchmark item, keeping all columns. Rows that share an id are dropped together."""
    overlaps = find_overlaps(docs, benchmark, rule)
    return docs.join(overlaps, docs["doc_id"].eqNullSafe(overlaps["doc_id"]), "anti")


def _generate_seeds(
    texts: DataFrame,
    id_column: str,
    rule: OverlapRule,
    ngram_lengths: Sequence[int],
    bitmap: KeyBitmap | None = None,
    only_whole: bool = False,
) -> DataFrame:
    """Return the seeds that pass the bitmap filter, each with its context words, null-padded at text boundaries.

    Seeds come from the rule's masks and from contiguous n-grams of `ngram_lengths`. With `only_whole`, those n-grams
    are kept only if they span an entire text.
    """
    masks = [*rule.picks, *map(range, ngram_lengths)]
    context_offsets = np.arange(-rule.lead, rule.window)
    mask_ids = [*range(len(rule.masks)), *(-length for length in ngram_lengths)]

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            hashes, offsets = split_normalized_words(batch["text"])
            for mask_id, mask in zip(mask_ids, masks, strict=True):
                seeds = hash_ngrams(hashes, mask).view(np.int64) ^ mask_id
                starts = (
                    np.flatnonzero(bitmap.may_hold(seeds))
                    if bitmap
                    else np.arange(len(seeds))
                )
                rows = np.searchsorted(offsets, starts, "right") - 1
                is_valid = starts + mask[-1] < offsets[rows + 1]
                if only_whole and mask_id < 0:
                    is_valid &= np.diff(offsets)[rows] == len(mask)
                starts, rows = starts[is_valid], rows[is_valid]
                context_idx = starts[:, None] + context_offsets
                out_of_bounds = (context_idx < offsets[rows, None]) | (
                    context_idx >= offsets[rows + 1, None]
                )
                context = pa.array(
                    hashes.take(context_idx.ravel(), mode="clip").view(np.int64),
                    mask=out_of_bounds.ravel(),
                )
                yield pa.record_batch(
                    {
                        "id": batch["id"].take(rows),
                        "seed": seeds[starts],
                        "position": starts - offsets[rows],
                        "n_words": np.diff(offsets)[rows],
                        "around": pa.ListArray.from_arrays(
                            len(context_offsets) * np.arange(len(starts) + 1), context
                        ),
                    }
                )

    return texts.select(F.col(id_column).cast("long").alias("id"), "text").mapInArrow(
        extract_seeds, _SEED_SCHEMA
    )


def _verify(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return one row for each window around a seed hit that meets the match threshold.

    Bit k of the `equal` column is set if the k-th context word matches.
    """
    match_flags = "zip_with(around, item_around, (a, b) -> if(a = b, 1, 0))"
    match_bitmask = (
        f"aggregate(reverse({match_flags}), 0L, (bits, bit) -> 2 * bits + bit)"
    )
    windows = ", ".join(
        f"equal & {((1 << rule.window) - 1) << start}L"
        for start in range(rule.lead + 1)
    )
    return (
        hits.selectExpr(
            "doc_id",
            "item_id",
            "position",
            "item_position",
            "item_words",
            f"{match_bitmask} AS equal",
        )
        .selectExpr("*", f"explode(array({windows})) AS bits")
        .filter(
            f"bit_count(bits) >= least({rule.window - rule.substitutions}, item_words)"
        )
        .selectExpr(
            "doc_id",
            "item_id",
            "position - item_position AS shift",
            f"position - {rule.lead} + bit_count((bits & -bits) - 1) AS start",
            f"position - {rule.lead} + length(bin(bits)) AS end",
            "bit_count(bits) AS equal_words",
        )
    )
