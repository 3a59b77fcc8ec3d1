"""Vectorized tokenization and 64-bit hashing of words and word n-grams over Arrow batches."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spindlecast.llm.arrays import (
    from_binary,
    sizes_to_offsets,
    concat_ranges,
    row_sums,
)

# Words are delimited by ASCII whitespace only.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"

_BLANK = ord(" ")
_WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_LOWERCASE_TABLE = _WHITESPACE_TABLE.lower()
_ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _BLANK for byte in range(256)
)
# UTF-8 prefixes and byte widths of the Latin-1, general and CJK punctuation blocks.
_MULTIBYTE_PUNCTUATION = ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class WordHashes(NamedTuple):
    """Word hashes for a batch of texts, stored as a ragged array."""

    hashes: np.ndarray
    offsets: np.ndarray

    def window_starts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indexes in `hashes` of each text's sliding windows of `length` words, as a ragged array."""
        counts = np.maximum(np.diff(self.offsets) - length + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), sizes_to_offsets(counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def split_words(texts: pa.Array, lower: bool = False) -> WordHashes:
    """Split each text on whitespace and hash the words, lowercasing A-Z if `lower` is set. Nulls yield no words."""
    return _hash_words(
        *_translate_bytes(texts, _LOWERCASE_TABLE if lower else _WHITESPACE_TABLE)
    )


def split_normalized_words(texts: pa.Array) -> WordHashes:
    """Split each text into alphanumeric words and hash them, ignoring case and punctuation."""
    data, offsets = _translate_bytes(pc.utf8_lower(texts), _ALPHANUMERIC_TABLE)
    for prefix, width in _MULTIBYTE_PUNCTUATION:
        matches = np.flatnonzero(data == prefix[0])
        matches = matches[data[matches + len(prefix) - 1] == prefix[-1]]
        data[matches[:, None] + np.arange(width)] = _BLANK
    return _hash_words(data, offsets)


def hash_ngrams(
    hashes: np.ndarray, word_offsets: range | tuple[int, ...]
) -> np.ndarray:
    """Hash the n-gram formed by the words at `word_offsets` from each index. N-grams may cross text boundaries."""
    padded = np.concatenate((hashes, np.zeros(max(word_offsets), np.uint64)))
    ngram_hashes = np.zeros(len(hashes), np.uint64)
    for offset in word_offsets:
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += padded[offset : offset + len(hashes)]
    return mix64(ngram_hashes)


def _translate_bytes(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the translated bytes and text offsets, padding with a space before each text and eight after the last."""
    prefixed = pc.binary_join_element_wise(
        b"", texts.cast(pa.binary()).fill_null(b""), b" "
    )
    data, offsets = from_binary(prefixed, np.uint8)
    return np.frombuffer(bytearray(data).translate(table) + b" " * 8, np.uint8), offsets


def _hash_words(data: np.ndarray, text_offsets: np.ndarray) -> WordHashes:
    """Hash each space-delimited word in 8-byte blocks."""
    in_word = data != _BLANK
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    u64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(
        u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_idx = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_idx] - 1) // 8
    word_idx = np.repeat(long_idx, extra_blocks)
    pos = 8 * concat_ranges(np.ones_like(long_idx), extra_blocks)
    blocks = (
        u64_view[starts[word_idx] + pos]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - pos, 8)]
    )
    hashes[long_idx] += row_sums(
        mix64(blocks + pos.astype(np.uint64) * GOLDEN_RATIO_64),
        sizes_to_offsets(extra_blocks),
    )
    return WordHashes(mix64(hashes), np.searchsorted(starts, text_offsets))
