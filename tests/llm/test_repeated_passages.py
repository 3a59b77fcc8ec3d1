import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from spindlecast.llm.repeated_passages import find_repeats, remove_repeats
from spindlecast.llm.sparse_suffixes import select_minimiser_suffixes, rebatch_by_prefix
from spindlecast.llm.words import split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_clashing_columns,
    words_of,
)


def brute_force(texts, length):
    occurrences = defaultdict(list)
    for doc_id, words in enumerate(map(words_of, texts)):
        for start in range(len(words) - length + 1):
            occurrences[tuple(words[start : start + length])].append((doc_id, start))
    repeats = [matches for matches in occurrences.values() if len(matches) > 1]
    return [
        {
            (doc_id, start + i)
            for matches in repeats
            for doc_id, start in matches[n_skipped:]
            for i in range(length)
        }
        for n_skipped in (0, 1)
    ]


def generate_overlapping_texts(rng, length):
    """Generate texts from overlapping excerpts of one source, with many excerpts close to the minimum length."""
    source = generate_words(rng, 12 * length)
    texts = []
    for _ in range(120):
        words = []
        for _ in range(rng.randint(0, 4)):
            pos = rng.randrange(len(source))
            words += (
                generate_words(rng, rng.randint(0, 20))
                + source[pos : pos + length + rng.randint(-length // 2, 3)]
            )
        texts.append(" ".join(words))
    return (
        EDGE_CASE_TEXTS
        + texts
        + texts[:3]
        + [" ".join(rng.choices("ab", k=300)) for _ in range(5)]
    )


@pytest.mark.parametrize(
    ("length", "most_per_head"), [(50, 10_000), (50, 6), (9, 10_000), (1, 3)]
)
def test_spans_match_brute_force(spark, length, most_per_head):
    texts = generate_overlapping_texts(random.Random(length), length)
    rows = find_repeats(
        make_documents_df(spark, texts), length, most_per_head
    ).collect()
    for column, expected in zip(
        ("repeated", "removed"), brute_force(texts, length), strict=True
    ):
        actual = [
            (row.doc_id, pos)
            for row in rows
            for span in row[column]
            for pos in range(span.start, span.end)
        ]
        assert sorted(actual) == sorted(expected)


def test_keeps_only_first_occurrence_and_preserves_edge_case_rows_and_columns(spark):
    passage = " ".join(generate_words(random.Random(1), 50))
    first = f"Start {passage}\n"
    second = f" Before\n{passage.replace(' ', '  ')} after.\n"
    texts = [second, first, first, passage, passage, None, ""]
    ids = [2, 1, 1, 3, None, 4, 5]
    docs = with_clashing_columns(
        make_documents_df(spark, texts, ids), "removed", "words"
    )
    cleaned_df = remove_repeats(docs)
    assert cleaned_df.columns == docs.columns
    expected = {
        (1, first): 2,
        (2, " Before\nafter.\n"): 1,
        (None, passage): 1,
        (4, None): 1,
        (5, ""): 1,
    }
    assert Counter((row.doc_id, row.text) for row in cleaned_df.collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).count() == 0


def test_minimiser_suffixes_have_expected_density():
    words = split_words(pa.array([" ".join(generate_words(random.Random(2), 20_000))]))
    assert len(select_minimiser_suffixes(words, 50, 16).head) == pytest.approx(
        20_000 / 18, rel=0.1
    )


def test_rebatching_keeps_equal_prefixes_in_same_batch():
    batches = [
        pa.record_batch({"head": prefixes})
        for prefixes in ([1, 2], [2, 2], [2, 3, 4], [4])
    ]
    assert [batch["head"].to_pylist() for batch in rebatch_by_prefix(batches)] == [
        [1],
        [2, 2, 2, 2, 3],
        [4, 4],
    ]
