"""Shingle sets and their segment signatures, computed inside tasks."""

import numpy as np
import pyarrow as pa

from spindlecast.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_start_mask,
)
from spindlecast.llm.words import hash_ngrams, mix64, split_words

# The low bits of a signature hold its size band.
BAND_BITS = 6
SKETCH_CELLS = 8


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, as a ragged array. A shorter text is one shingle."""
    hashes, offsets = split_words(texts, lower=True)
    n_words, gap = np.diff(offsets), shingle_words - 1
    counts = np.where(n_words > 0, np.maximum(n_words - gap, 1), 0)
    spaced = np.insert(hashes, np.repeat(offsets[1:], gap), 0)
    shingles = hash_ngrams(spaced, range(shingle_words))[
        concat_ranges(offsets[:-1] + gap * np.arange(len(counts)), counts)
    ]
    bounds = sizes_to_offsets(counts)
    for own in np.split(shingles, bounds[1:-1]):
        own.sort()
    distinct = np.flatnonzero(run_start_mask(shingles, offsets_to_row_indices(bounds)))
    return shingles[distinct], np.searchsorted(distinct, bounds)


def compute_segment_signatures(
    members: pa.RecordBatch, shingles: np.ndarray, offsets: np.ndarray, deletions: bool
) -> pa.RecordBatch:
    """Rows of `doc_id`, `segment`, `whole` and `signature` for sets that each have a `band` with so many `segments`.

    A shingle's hash picks its segment. The signature of a subset is the sum of its shingles and a constant of band and
    segment, so that of a subset less one shingle is a subtraction away. Empty subsets have signatures too.
    """
    band = members["band"].to_numpy().astype(np.uint64)
    segments = members["segments"].to_numpy()
    first_cell = sizes_to_offsets(segments)
    shingle_owner = offsets_to_row_indices(offsets)
    owner = offsets_to_row_indices(first_cell)
    segment = concat_ranges(np.zeros_like(segments), segments)
    cell = first_cell[shingle_owner] + (
        (shingles >> 33).astype(np.int64) * segments[shingle_owner] >> 31
    )
    sums = mix64(band[owner] << 32 | segment.astype(np.uint64))
    np.add.at(sums, cell, shingles)
    if deletions:
        owner = np.append(owner, shingle_owner)
        segment = np.append(segment, segment[cell])
        sums = np.append(sums, sums[cell] - shingles)
    return pa.record_batch(
        {
            "doc_id": members["doc_id"].take(owner),
            "segment": segment.astype(np.int32),
            "whole": np.arange(len(sums)) < first_cell[-1],
            "signature": (sums << BAND_BITS | band[owner]).view(np.int64),
        }
    )


def compute_parity_sketches(shingles: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """For each set, `SKETCH_CELLS` 64-bit integers in which every shingle has flipped one bit."""
    cells = np.zeros((len(offsets) - 1, SKETCH_CELLS), np.uint64)
    np.bitwise_xor.at(
        cells,
        (offsets_to_row_indices(offsets), (shingles >> 6) % SKETCH_CELLS),
        1 << (shingles & 63),
    )
    return pa.ListArray.from_arrays(
        SKETCH_CELLS * np.arange(len(offsets)), cells.ravel().view(np.int64)
    )
