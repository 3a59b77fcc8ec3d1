"""Encode whole Arrow batches to token ids, using any tokenizer file from the `tokenizers` library.

Byte-level BPE never merges across the start of a whitespace run. For these tokenizers, texts are split at those
boundaries and only a batch's distinct segments are encoded, using `tiktoken` with the tokenizer's own vocabulary. This
produces the same ids at a fraction of the cost.
"""

import json
from itertools import chain, count

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from spindlecast.llm.arrays import (
    from_binary,
    sizes_to_offsets,
    concat_ranges,
    to_binary,
)

# The byte-level pre-tokenizer's split pattern, and the bytes that map to themselves in its vocabularies.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_LONGEST_JOINED_SEGMENT = 1000


class BatchEncoder:
    """Encodes like `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        spec = json.loads(tokenizer_json)
        self._encoding = (
            _byte_level_encoding(spec) if _is_plain_byte_level(spec) else None
        )
        if self._encoding:
            decoded_tokens = map(
                self._encoding.decode_single_token_bytes, range(self._encoding.n_vocab)
            )
            self._token_bytes = np.array([len(token) for token in decoded_tokens])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token ids as a ragged array. Null texts produce no tokens."""
        texts = texts.fill_null("")
        if self._encoding is None:
            return self._encode_each(texts)
        data, text_offsets = from_binary(texts, np.uint8)
        spaces = np.flatnonzero(_is_blank(data))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[_follows_non_space(data, spaces)]] = is_boundary[
            text_offsets
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary(data, boundaries).dictionary_encode()
        ids = self._encode_segments(segments.dictionary).take(segments.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(boundaries, text_offsets)
        ].astype(np.int64)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), sizes_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        """Return each segment's token ids.

        Segments that start with a space or newline and end in non-whitespace cannot affect each other's tokens, so
        they are concatenated and encoded in one call.
        """
        data, offsets = from_binary(segments, np.uint8)
        sizes = np.diff(offsets)
        can_concat = _is_blank(data[offsets[:-1]]) & _follows_non_space(
            data, offsets[1:]
        )
        can_concat &= sizes <= _LONGEST_JOINED_SEGMENT
        joined = (
            data[concat_ranges(offsets[:-1][can_concat], sizes[can_concat])]
            .tobytes()
            .decode()
        )
        ids = (
            self._encoding.encode_to_numpy(joined, allowed_special="all")
            if joined
            else np.zeros(0, np.uint32)
        )
        id_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]),
            sizes_to_offsets(sizes[can_concat]),
        )
        other_ids, other_offsets = self._encode_each(
            segments.filter(~can_concat).cast(pa.string())
        )
        all_ids = pa.ListArray.from_arrays(
            np.append(id_offsets[:-1], len(ids) + other_offsets),
            np.append(ids, other_ids),
        )
        return all_ids.take(
            np.where(
                can_concat,
                np.cumsum(can_concat),
                can_concat.sum() + np.cumsum(~can_concat),
            )
            - 1
        )


def _is_blank(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))


def _follows_non_space(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether the character before each position is guaranteed not to be whitespace."""
    last = data.take(positions - 1, mode="clip")
    second_last = data.take(positions - 2, mode="clip")
    return (last > ord(" ")) & (
        (last < 0x80) | ~np.isin(second_last, _MULTIBYTE_SPACE_BYTES)
    )


def _is_plain_byte_level(spec: dict) -> bool:
    """Return whether the tokenizer is byte-level BPE with no extra options and with ids in merge-priority order."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if (
        spec["normalizer"]
        or model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    unsupported = [
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    for added in spec["added_tokens"]:
        unsupported += [
            added["single_word"],
            added["lstrip"],
            added["rstrip"],
            added["content"].split() != [added["content"]],
        ]
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return not any(unsupported) and merge_ids == list(range(256, 256 + len(merge_ids)))


def _byte_level_encoding(spec: dict) -> tiktoken.Encoding:
    unused_codepoints = count(256)
    codepoint_to_byte = {
        byte if byte in _PRINTABLE_BYTES else next(unused_codepoints): byte
        for byte in range(256)
    }
    special_tokens = {added["content"]: added["id"] for added in spec["added_tokens"]}
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in spec["model"]["vocab"].items()
        if token not in special_tokens
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
