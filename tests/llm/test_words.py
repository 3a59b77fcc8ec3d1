import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spindlecast.llm.arrays import split_batches
from spindlecast.llm.words import split_normalized_words, split_words
from tests.llm.support import words_of

TEXTS = st.lists(
    st.none() | st.text("aAbÉé\x00 \n\t 😀", max_size=40) | st.text("ab", max_size=30),
    max_size=8,
)


@settings(deadline=None)
@given(TEXTS, st.booleans())
def test_words_and_hashes_map_one_to_one(texts, lower):
    actual = split_words(pa.array(["skipped", *texts], pa.string())[1:], lower)
    expected = [words_of(text, lower) for text in texts]
    all_words = [word for words in expected for word in words]
    assert np.diff(actual.offsets).tolist() == [len(words) for words in expected]
    assert (
        len(set(all_words))
        == len(set(actual.hashes))
        == len(set(zip(all_words, actual.hashes, strict=True)))
    )


def test_normalized_words_ignore_case_and_punctuation():
    hashes, offsets = split_normalized_words(
        pa.array(["«Éte», DON’T stop—now。", "éte don't stop now"])
    )
    assert offsets.tolist() == [0, 5, 10]
    assert hashes[:5].tolist() == hashes[5:].tolist()


@settings(deadline=None)
@given(TEXTS)
def test_split_batches_preserves_rows_and_respects_limits(texts):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    parts = [
        part["text"].to_pylist()
        for part in split_batches([batch], "text", most_bytes=30, most_rows=3)
    ]
    assert sum(parts, []) == texts
    assert all(
        len(part) <= 3 and len("".join(filter(None, part[:-1])).encode()) < 30
        for part in parts
    )
