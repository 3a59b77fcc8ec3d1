"""Distributed corpus-wide n-gram counts for every token, without exploding to one row per token or collecting a table.

Texts are tokenised once into blocks of a few megabytes. For each n-gram order, a block's distinct n-grams and their
counts in its training texts are shuffled to hash buckets. Each bucket sums the partial counts and returns the totals to
each block in request order. This pre-aggregation limits skew, since a frequent n-gram is shuffled only once per block.
The number of buckets scales with the corpus size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlecast.llm.arrays import split_batches, from_binary, run_start_mask, to_binary
from spindlecast.llm.tables import stage, temporary_stages
from spindlecast.llm.words import GOLDEN_RATIO_64, mix64, split_words

BLOCK_BYTES = 4 * 1024**2
TOKENS_PER_BUCKET = 500_000

# Word hashes are well mixed, so these small values are safe to use as begin and end sentinels.
_BEGIN, _END = np.uint64(1), np.uint64(2)
_TEXT_COLUMNS = ("doc_ids", "trains", "sizes")
_TEXT_SCHEMA = "doc_ids array<long>, trains array<boolean>, sizes array<long>"
# Counts are encoded as one byte each. This value means the count overflowed to a second column of 64-bit integers.
_OVERFLOW_MARKER = 255


@dataclass(frozen=True)
class Block:
    """Concatenated texts and their n-gram counts. `sizes` holds each text's token count, including its end token.

    Row n of `counts` holds the frequency, across all training texts, of the (n + 1)-gram ending at each token. Row n of
    `own_counts` holds its frequency within the token's own text. Each text is left-padded with begin markers.
    """

    doc_ids: pa.Array
    trains: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray
    own_counts: np.ndarray


@dataclass(frozen=True)
class CountedCorpus:
    """A DataFrame of counted blocks, with the number of texts, tokens and distinct tokens in the training set."""

    blocks: DataFrame
    order: int
    n_texts: int
    n_tokens: int
    n_types: int

    def map_blocks(
        self, func: Callable[[Block], pa.RecordBatch], schema: str, order: int
    ) -> DataFrame:
        """Apply `func` to each block, with counts decoded up to `order`, and return the resulting rows."""

        def process_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in _iter_single_row_batches(batches):
                train_mask, sizes = _list_column_to_numpy(
                    row, "trains"
                ), _list_column_to_numpy(row, "sizes")
                counts, own_counts = (
                    np.stack(
                        [
                            _decompress(blob, sizes.sum())
                            for blob in row[name][0].values[:order]
                        ]
                    )
                    for name in ("counts", "own_counts")
                )
                yield func(
                    Block(
                        row["doc_ids"][0].values, train_mask, sizes, counts, own_counts
                    )
                )

        return self.blocks.mapInArrow(process_blocks, schema)


def count_ngrams(
    texts: DataFrame,
    order: int,
    block_bytes: int = BLOCK_BYTES,
    tokens_per_bucket: int = TOKENS_PER_BUCKET,
) -> CountedCorpus:
    """Count n-grams up to `order` in the training rows, then look up those counts for every row.

    `texts` has the columns `doc_id`, `text` and `trains` (true for training rows). `block_bytes` and
    `tokens_per_bucket` bound per-task memory and do not affect the counts.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_tokenize_block, split_batches(batches, "text", block_bytes))

    with temporary_stages(texts.sparkSession) as stage_temp:
        blocks = texts.mapInArrow(
            tokenize, f"{_TEXT_SCHEMA}, vocabulary binary, tokens binary"
        )
        blocks = stage_temp(blocks.withColumn("block", F.monotonically_increasing_id()))
        agg_exprs = (
            "coalesce(sum(sizes), 0)",
            "count_if(trains)",
            "coalesce(sum(sizes) FILTER (WHERE trains), 0)",
        )
        total_tokens, n_texts, n_tokens = (
            blocks.select(F.inline(F.arrays_zip("trains", "sizes")))
            .selectExpr(*agg_exprs)
            .first()
        )
        lookups = [
            stage_temp(
                _lookup_corpus_counts(blocks, n, total_tokens // tokens_per_bucket + 2)
            )
            for n in range(1, order + 1)
        ]
        n_types = lookups[0].agg(F.sum("n_types")).first()[0] or 0
        cogrouped = blocks.groupBy("block").cogroup(
            reduce(DataFrame.union, lookups).groupBy("block")
        )
        counts_df = cogrouped.applyInArrow(
            _map_counts_to_tokens,
            f"{_TEXT_SCHEMA}, counts array<binary>, own_counts array<binary>",
        )
        return CountedCorpus(stage(counts_df), order, n_texts, n_tokens, n_types)


def lag_tokens(values: np.ndarray, sizes: np.ndarray, fill_value: int) -> np.ndarray:
    """Return the previous token's value for each token, or `fill_value` at the start of a text."""
    shifted = np.roll(values, 1)
    shifted[np.cumsum(sizes) - sizes] = fill_value
    return shifted


def _tokenize_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(batch["text"], lower=True)
    encoded = pa.array(
        np.insert(words.hashes, words.offsets[1:], _END)
    ).dictionary_encode()
    text_metadata = (
        batch["doc_id"],
        batch["trains"],
        pa.array(np.diff(words.offsets) + 1),
    )
    columns = [
        pa.ListArray.from_arrays([0, batch.num_rows], values)
        for values in text_metadata
    ]
    columns += [
        [encoded.dictionary.to_numpy().tobytes()],
        [_compress(encoded.indices.to_numpy())],
    ]
    return pa.record_batch(columns, [*_TEXT_COLUMNS, "vocabulary", "tokens"])


def _iter_ngram_hashes(
    row: pa.Table | pa.RecordBatch, order: int
) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token of a block, for n from 1 to `order`."""
    sizes = _list_column_to_numpy(row, "sizes")
    vocabulary = np.frombuffer(row["vocabulary"][0].as_buffer(), np.uint64)
    ngrams = tokens = vocabulary[_decompress(row["tokens"][0], sizes.sum())]
    yield ngrams
    for _ in range(order - 1):
        yield (
            ngrams := mix64(
                lag_tokens(ngrams, sizes, _BEGIN) * GOLDEN_RATIO_64 + tokens
            )
        )


def _lookup_corpus_counts(blocks: DataFrame, order: int, n_buckets: int) -> DataFrame:
    """Return corpus counts for each block's distinct n-grams, sorted by hash, with one row per block and bucket."""
    bucket_width = np.uint64((1 << 64) // n_buckets)

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_single_row_batches(batches):
            *_, ngrams = _iter_ngram_hashes(row, order)
            ngrams, inverse = np.unique(ngrams, return_inverse=True)
            train_mask = np.repeat(
                _list_column_to_numpy(row, "trains"),
                _list_column_to_numpy(row, "sizes"),
            )
            bucket_ids = (ngrams // bucket_width).astype(np.int64)
            offsets = np.append(np.flatnonzero(run_start_mask(bucket_ids)), len(ngrams))
            key_columns = {
                "block": pa.repeat(row["block"][0], len(offsets) - 1),
                "bucket": bucket_ids[offsets[:-1]],
            }
            counts = _encode_counts(
                np.bincount(inverse[train_mask], minlength=len(ngrams)), offsets
            )
            yield pa.record_batch(
                {**key_columns, "grams": to_binary(ngrams, offsets), **counts}
            )

    schema = "block long, bucket long, {}, small binary, large binary"
    partial_counts = blocks.mapInArrow(
        emit_partial_counts, schema.format("grams binary")
    ).groupBy("bucket")
    return partial_counts.applyInArrow(
        _aggregate_bucket_counts, schema.format("n_types long")
    ).withColumn("order", F.lit(order))


def _aggregate_bucket_counts(partial_counts: pa.Table) -> pa.Table:
    """Sum one bucket's partial counts. The first row's `n_types` is its number of distinct training n-grams."""
    ngrams, offsets = from_binary(partial_counts["grams"], np.uint64)
    _, inverse = np.unique(ngrams, return_inverse=True)
    totals = np.bincount(inverse, _decode_counts(partial_counts)).astype(np.int64)
    n_types = np.zeros(partial_counts.num_rows, np.int64)
    n_types[0] = np.count_nonzero(totals)
    key_columns = {name: partial_counts[name] for name in ("block", "bucket")}
    return pa.table(
        {**key_columns, "n_types": n_types, **_encode_counts(totals[inverse], offsets)}
    )


def _map_counts_to_tokens(row: pa.Table, answers: pa.Table) -> pa.Table:
    """Map the corpus counts in `answers` to a block's token positions and compute the within-text counts."""
    answers = answers.sort_by([("order", "ascending"), ("bucket", "ascending")])
    remaining = _decode_counts(answers)
    sizes = _list_column_to_numpy(row, "sizes")
    counts = []
    own_counts = []
    text_indices = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    for ngrams in _iter_ngram_hashes(row, answers["order"][-1].as_py()):
        distinct, inverse = np.unique(ngrams, return_inverse=True)
        counts.append(_compress(remaining[inverse]))
        remaining = remaining[len(distinct) :]
        _, inverse, per_text_counts = np.unique(
            ngrams + text_indices, return_inverse=True, return_counts=True
        )
        own_counts.append(_compress(per_text_counts[inverse]))
    return (
        row.select(_TEXT_COLUMNS)
        .append_column("counts", [[counts]])
        .append_column("own_counts", [[own_counts]])
    )


def _encode_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    overflow_indices = np.flatnonzero(counts >= _OVERFLOW_MARKER)
    small = to_binary(np.minimum(counts, _OVERFLOW_MARKER).astype(np.uint8), offsets)
    return {
        "small": small,
        "large": to_binary(
            counts[overflow_indices], np.searchsorted(overflow_indices, offsets)
        ),
    }


def _decode_counts(table: pa.Table) -> np.ndarray:
    counts = from_binary(table["small"], np.uint8)[0].astype(np.int64)
    counts[counts == _OVERFLOW_MARKER] = from_binary(table["large"], np.int64)[0]
    return counts


def _compress(values: np.ndarray) -> bytes:
    """Compress non-negative integers with Zstandard, split into byte planes so that zero high bytes compress well."""
    planes = [
        (values >> shift).astype(np.uint8)
        for shift in range(0, int(values.max()).bit_length() or 1, 8)
    ]
    return zstandard.compress(np.concatenate(planes), 1)


def _decompress(blob: pa.BinaryScalar, count: int) -> np.ndarray:
    values = np.zeros(count, np.int64)
    for plane in np.frombuffer(
        zstandard.decompress(blob.as_buffer()), np.uint8
    ).reshape(-1, count)[::-1]:
        values <<= 8
        values |= plane
    return values


def _iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(index, 1) for batch in batches for index in range(batch.num_rows)
    )


def _list_column_to_numpy(row: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return row[name][0].values.to_numpy(zero_copy_only=False)
