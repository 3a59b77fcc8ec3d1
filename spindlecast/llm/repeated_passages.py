"""Exact substring deduplication of a corpus, using a word-level sparse suffix array.

Only suffixes that start at minimisers are sampled, about one word in eighteen. Suffixes with a unique prefix (the
`head` column) cannot match and are dropped, and those with identical context are deduplicated to the earliest. Spark
sorts the rest, then adjacent suffixes are compared and their matches extended left and right. No repeat of the minimum
length is missed.

All suffixes with the same prefix must be processed in one task. Skewed prefixes, with too many distinct contexts for
that, fall back to a dense array: each window becomes its own suffix and is matched by aggregation, without extension.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindlecast.functions.sql import to_aliased_columns
from spindlecast.functions.sql import text as sql_text
from spindlecast.llm.arrays import (
    split_batches,
    sizes_to_offsets,
    concat_ranges,
    to_binary,
)
from spindlecast.llm.bitmaps import split_by_id
from spindlecast.llm.sparse_suffixes import (
    select_minimiser_suffixes,
    expand_suffix_windows,
    match_adjacent_suffixes,
    rebatch_by_prefix,
)
from spindlecast.llm.tables import Stage, stage, temporary_stages
from spindlecast.llm.words import SPACE, WORD, split_words

MIN_WORDS = 50
MAX_SUFFIXES_PER_PREFIX = 10_000

_LOCATION_EXPR = "struct(doc_id, version, position) AS place"
_LOCATION_BOUNDS = {"earliest": "min(place)", "latest": "max(place)"}
_PREFIX_SCHEMA = "doc_id long, version long, position long, head long"
_SPAN_SCHEMA = "doc_id long, version long, start long, end long, removed boolean"


def find_repeats(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    max_per_prefix: int = MAX_SUFFIXES_PER_PREFIX,
) -> DataFrame:
    """Find repeated passages and return one row for each text that contains any.

    Each row has `doc_id`, `version` (the text's hash) and two arrays of word spans (`start`, `end`). `repeated` covers
    every run of `min_words` words that occurs elsewhere, including in the same text. `removed` covers the runs that
    also occur earlier, ordered by id and then position. Words are compared verbatim and whitespace is ignored.
    `max_per_prefix` bounds task memory and does not affect the result.

    Long texts are searched in full; null, empty and short texts have no repeats. Rows with a null id are skipped. Rows
    with the same id and text count as one document, and different texts with the same id are ordered by hash. Other
    columns are ignored, and empty input gives empty output.
    """
    if min_words < 1:
        raise ValueError("a passage needs at least one word")
    prefix_words = max(min_words // 3, 1)
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS version", "text"
    ).filter("doc_id IS NOT NULL")

    def match_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_prefix(batches):
            yield from match_adjacent_suffixes(batch, min_words, prefix_words)

    with temporary_stages(docs.sparkSession) as stage_temp:
        suffixes = stage_temp(
            _find_shared_prefix_suffixes(texts, min_words, prefix_words, stage_temp)
        )
        distinct, duplicate_spans = _deduplicate_suffixes(suffixes, stage_temp)
        skewed_prefixes = stage_temp(
            distinct.groupBy("head").count().filter(F.col("count") > max_per_prefix)
        )
        sorted_suffixes = (
            distinct.join(skewed_prefixes, "head", "anti")
            .repartition("head")
            .sortWithinPartitions("head", "after")
        )
        dense_spans = _find_dense_spans(
            distinct.join(skewed_prefixes, "head", "semi"), min_words, stage_temp
        )
        return stage(
            _merge_spans(
                sorted_suffixes.mapInArrow(match_suffixes, _SPAN_SCHEMA)
                .union(duplicate_spans)
                .union(dense_spans)
            )
        )


def with_deduplicated_text(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return each input row as a `row` struct, with its `find_repeats` spans and `text` without the removed spans.

    Removing a word also removes its trailing whitespace. Texts with no removed spans are unchanged.
    """
    rows = docs.select(
        F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("version")
    )
    repeats = find_repeats(docs, min_words)
    candidates, unmatched = split_by_id(rows, repeats)
    joined = candidates.join(repeats, ["doc_id", "version"], "left").select(
        "row", "repeated", "removed"
    )
    spans = joined.union(unmatched.selectExpr("row", "NULL", "NULL")).selectExpr(
        "row",
        "nvl(repeated, array()) AS repeated",
        "nvl(removed, array()) AS removed",
        f"if(size(removed) > 0, regexp_extract_all(row.text, {sql_text(f'{SPACE}*{WORD}{SPACE}*')}, 0), NULL) AS words",
    )
    gap_bounds = (
        "concat(array(0), removed.end), concat(removed.start, array(size(words)))"
    )
    retained_words = f"flatten(zip_with({gap_bounds}, (start, end) -> slice(words, int(start) + 1, int(end - start))))"
    return spans.selectExpr(
        "row",
        "repeated",
        "removed",
        f"if(words IS NULL, row.text, array_join({retained_words}, '')) AS text",
    )


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Keep only the first occurrence of each passage, preserving all columns and dropping fully removed texts."""
    first_span = F.get("removed", 0)
    is_fully_removed = first_span["start"].eqNullSafe(0) & (
        first_span["end"] == F.regexp_count("row.text", F.lit(WORD))
    )
    deduplicated = with_deduplicated_text(docs, min_words).filter(~is_fully_removed)
    return deduplicated.select(
        F.col("row").withField("text", F.col("text")).alias("cut")
    ).select("cut.*")


def _find_shared_prefix_suffixes(
    texts: DataFrame, min_words: int, prefix_words: int, stage_temp: Stage
) -> DataFrame:
    """Return suffixes whose prefix occurs more than once, with 32-bit hashes of the words their windows cover."""

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            suffixes = select_minimiser_suffixes(
                split_words(batch["text"]), min_words, prefix_words
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].take(suffixes.text), "head": suffixes.head}
            )

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            words = split_words(batch["text"])
            text_index, prefix, position, first, last = select_minimiser_suffixes(
                words, min_words, prefix_words
            ).having_heads(batch["shared"])
            hashes = words.hashes.astype(np.uint32)
            n_before = position - first
            n_after = last + min_words - position
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(text_index)
                        for name in ("doc_id", "version")
                    },
                    "position": position - words.offsets[text_index],
                    "head": prefix,
                    "before": to_binary(
                        hashes[-concat_ranges(1 - position, n_before)],
                        sizes_to_offsets(n_before),
                    ),
                    "after": to_binary(
                        hashes[concat_ranges(position, n_after)],
                        sizes_to_offsets(n_after),
                    ),
                }
            )

    prefixes = stage_temp(
        texts.drop("version").mapInArrow(extract_prefixes, "doc_id long, head long")
    )
    shared_prefixes = prefixes.join(
        stage_temp(prefixes.groupBy("head").count().filter("count > 1")), "head"
    )
    doc_prefixes = shared_prefixes.groupBy("doc_id").agg(
        F.collect_set("head").alias("shared")
    )
    return texts.join(doc_prefixes, "doc_id").mapInArrow(
        extract_contexts, f"{_PREFIX_SCHEMA}, before binary, after binary"
    )


def _deduplicate_suffixes(
    suffixes: DataFrame, stage_temp: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return the earliest suffix for each distinct context, and the spans of contexts that have duplicates."""
    keyed = suffixes.selectExpr(
        "*", "xxhash64(head, before, after) AS key", _LOCATION_EXPR
    )
    context_aggs = [F.any_value(name).alias(name) for name in ("before", "after")]
    deduplicated = stage_temp(
        keyed.groupBy("head", "key").agg(
            *to_aliased_columns(_LOCATION_BOUNDS), *context_aggs
        )
    )
    spans = keyed.selectExpr(
        "*",
        "position - length(before) DIV 4 AS start",
        "position + length(after) DIV 4 AS end",
    )
    return deduplicated.select(
        "earliest.*", "head", "before", "after"
    ), _find_duplicate_spans(spans, deduplicated, ["head", "key"])


def _find_dense_spans(
    suffixes: DataFrame, min_words: int, stage_temp: Stage
) -> DataFrame:
    windows = suffixes.mapInArrow(
        lambda batches: (expand_suffix_windows(batch, min_words) for batch in batches),
        _PREFIX_SCHEMA,
    )
    spans = windows.selectExpr(
        "*", _LOCATION_EXPR, "position AS start", f"position + {min_words} AS end"
    )
    return _find_duplicate_spans(
        spans,
        stage_temp(spans.groupBy("head").agg(*to_aliased_columns(_LOCATION_BOUNDS))),
        ["head"],
    )


def _find_duplicate_spans(
    spans: DataFrame, location_bounds: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Mark spans whose key occurs at multiple locations as repeated, and all but the earliest as removed too."""
    removed_expr = (
        "explode(if(place > earliest, array(false, true), array(false))) AS removed"
    )
    return spans.join(
        location_bounds.filter("earliest < latest"), join_keys
    ).selectExpr("doc_id", "version", "start", "end", removed_expr)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text."""
    window = Window.partitionBy("doc_id", "version", "removed").orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = (
        spans.repartition("doc_id", "version")
        .withColumn("opens", F.coalesce(F.col("start") > max_previous_end, F.lit(True)))
        .withColumn("number", F.count_if("opens").over(window))
    )
    span = F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
        "span"
    )
    return (
        numbered.groupBy("doc_id", "version", "removed", "number")
        .agg(span)
        .groupBy("doc_id", "version")
        .agg(
            F.expr(
                "sort_array(collect_list(span) FILTER (WHERE NOT removed)) AS repeated"
            ),
            F.expr("sort_array(collect_list(span) FILTER (WHERE removed)) AS removed"),
        )
    )
