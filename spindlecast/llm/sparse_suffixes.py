"""Choosing suffixes by minimisers and comparing sorted neighbours, inside tasks.

A window is a run of `length` words. Its minimiser is the position in it whose next `head_words` words, the suffix's
head, have the least hash (the leftmost on a tie). That depends on the window's content alone, so equal windows choose
the same offset (Grabowski and Raniszewski, "Sampling the suffix array with minimizers", 2015).
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spindlecast.llm.arrays import (
    from_binary,
    concat_ranges,
    offsets_to_row_indices,
    run_start_mask,
)
from spindlecast.llm.words import GOLDEN_RATIO_64, WordHashes, hash_ngrams, mix64


class Suffixes(NamedTuple):
    """Per suffix: its text, head hash and position, and where the first and last windows that chose it start."""

    text: np.ndarray
    head: np.ndarray
    position: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def having_heads(self, heads: pa.ListArray) -> "Suffixes":
        """Those whose head is in any of the lists."""
        wanted = np.isin(self.head, heads.flatten().to_numpy())
        return Suffixes(*(column[wanted] for column in self))


def select_minimiser_suffixes(
    words: WordHashes, length: int, head_words: int
) -> Suffixes:
    """The minimisers of all windows. Positions are indexes into `words.hashes`."""
    heads = hash_ngrams(words.hashes, range(head_words))
    least = heads >> 32 << 32 | np.arange(len(heads), dtype=np.uint64)
    covered, choices = 1, length - head_words + 1
    while covered < choices:
        step = min(covered, choices - covered)
        least = np.minimum(least[:-step], least[step:])
        covered = covered + step
    starts, offsets = words.window_starts(length)
    chosen = (least[starts] & 0xFFFFFFFF).astype(np.int64)
    is_first = run_start_mask(chosen)
    position = chosen[is_first]
    first = starts[is_first]
    last = starts[np.roll(is_first, -1)]
    return Suffixes(
        offsets_to_row_indices(offsets)[is_first],
        heads[position].view(np.int64),
        position,
        first,
        last,
    )


def rebatch_by_prefix(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted suffixes in batches that never separate those with the same head."""
    waiting = []
    for batch in batches:
        if batch.num_rows:
            joined = pa.concat_batches([*waiting, batch])
            heads = joined["head"].to_numpy()
            complete = int(np.searchsorted(heads, heads[-1]))
            waiting = [joined.slice(complete)]
            if complete:
                yield joined.slice(0, complete)
    yield from waiting


def match_adjacent_suffixes(
    suffixes: pa.RecordBatch, length: int, head_words: int
) -> Iterator[pa.RecordBatch]:
    """The spans of repeated windows, and with `removed` of those that also occur earlier, from sorted suffixes.

    A suffix brings the words `after` and, nearest first, `before` its position as far as its windows reach. Neighbours
    are extended to the right. A run of neighbours that agree on `length - back` words there shares a window exactly
    where they also agree on the `back` words to the left, even if other suffixes sort between them.
    """
    after, n_after = _word_matrix(suffixes["after"], length + 1)
    before, n_before = _word_matrix(suffixes["before"], length - head_words + 1)
    doc_id, version, position, head = (
        suffixes[name].to_numpy() for name in ("doc_id", "version", "position", "head")
    )
    agree = (after[1:] == after[:-1]) & (
        np.arange(length + 1) < np.minimum(n_after[1:], n_after[:-1])[:, None]
    )
    common_right = np.append(0, agree.argmin(axis=1)) * ~run_start_mask(head)

    in_corpus_order = np.lexsort((position, version, doc_id))
    place = np.empty(len(head), np.int64)
    place[in_corpus_order] = np.cumsum(
        run_start_mask(
            *(column[in_corpus_order] for column in (doc_id, version, position))
        )
    )

    repeated, removed = np.zeros((2, *before.shape), bool)
    left = np.zeros(len(head), np.uint64)
    for back in range(before.shape[1]):
        rows = np.flatnonzero((n_before >= back) & (n_after >= length - back))
        run = np.cumsum(common_right < length - back, dtype=np.uint64)
        window = (
            pa.array(run[rows] * GOLDEN_RATIO_64 + left[rows])
            .dictionary_encode()
            .indices.to_numpy()
        )
        earliest = np.full(len(rows), len(head))
        np.minimum.at(earliest, window, place[rows])
        removed[rows, back] = is_later = place[rows] > earliest[window]
        repeated[rows, back] = np.bincount(window, is_later)[window] > 0
        left = mix64(left + before[:, back])

    for flag, marks in ((False, repeated), (True, removed)):
        row, edge = np.nonzero(np.diff(marks, prepend=False, append=False))
        row = row[::2]
        nearest = edge[::2]
        furthest = edge[1::2] - 1
        span = {
            "start": position[row] - furthest,
            "end": position[row] - nearest + length,
        }
        yield pa.record_batch(
            {
                "doc_id": doc_id[row],
                "version": version[row],
                **span,
                "removed": np.full(len(row), flag),
            }
        )


def expand_suffix_windows(suffixes: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Every window of the suffixes as a suffix of its own, whose `head` is the hash of all its words."""
    (before, n_before), (after, n_after) = (
        _word_matrix(suffixes[side], length) for side in ("before", "after")
    )
    hashes = hash_ngrams(
        mix64(np.hstack((before[:, ::-1], after)).astype(np.uint64).ravel()),
        range(length),
    )
    counts = n_before + n_after - length + 1
    row = np.repeat(np.arange(len(counts)), counts)
    shift = concat_ranges(-n_before, counts)
    return pa.record_batch(
        {
            **{name: suffixes[name].take(row) for name in ("doc_id", "version")},
            "position": suffixes["position"].to_numpy()[row] + shift,
            "head": hashes[(2 * row + 1) * length + shift].view(np.int64),
        }
    )


def _word_matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    values, offsets = from_binary(column, np.uint32)
    sizes = np.diff(offsets)
    matrix = np.zeros((len(sizes), width), np.uint32)
    matrix[np.arange(width) < sizes[:, None]] = values
    return matrix, sizes
