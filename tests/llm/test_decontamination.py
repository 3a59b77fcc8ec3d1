import random
from collections import Counter

import pytest

from spindlecast.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_clashing_columns,
)


def items(spark, texts, ids=None):
    return make_documents_df(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def brute_force(doc, item):
    for offset in range(-len(item), len(doc)):
        match_positions = [
            pos
            for pos, word in enumerate(item, offset)
            if 0 <= pos < len(doc) and doc[pos] == word
        ]
        windows = [
            [pos for pos in match_positions if start <= pos < start + 16]
            for start in match_positions
        ]
        if matches := [
            window for window in windows if len(window) >= min(13, len(item))
        ]:
            yield matches[0][0], matches[-1][-1] + 1, matches[0][0] - offset, max(
                map(len, matches)
            )


def test_overlaps_match_brute_force(spark):
    rng = random.Random(1)
    benchmark_items = [
        generate_words(rng, size) for size in (5, 7, 8, 12, 13, 14, 16, 16, 17, 20, 40)
    ]
    docs = []
    for _ in range(500):
        words = list(rng.choice(benchmark_items))
        for pos in rng.sample(range(len(words)), rng.randint(0, 5)):
            words[pos] = "changed"
        docs.append(
            generate_words(rng, rng.choice([0, 1, 20]))
            + words
            + generate_words(rng, rng.choice([0, 2, 20]))
        )
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(benchmark_items)
        for overlap in brute_force(doc, item)
    ]
    actual_df = find_overlaps(
        make_documents_df(spark, map(" ".join, docs)),
        items(spark, map(" ".join, benchmark_items)),
    )
    assert 100 < len(expected) < 400
    assert sorted(actual_df.collect()) == expected


def test_finds_fully_quoted_items_of_any_length(spark):
    benchmark_items = [
        [f"item{size}word{pos}" for pos in range(size)] for size in range(1, 10)
    ]
    contaminated = [
        words
        for item in benchmark_items
        for words in (item, ["Before:", *map(str.upper, item), "(after)"])
    ]
    # The first two variants contain all of an item's words in order, but split across a document boundary.
    clean = [
        words
        for item in benchmark_items[1:]
        for words in (item[:-1], item[-1:], [item[0], "between", *item[1:]])
    ]
    docs_df = make_documents_df(spark, map(" ".join, contaminated + clean))
    benchmark_df = items(spark, [*map(" ".join, benchmark_items), "?!"])
    expected = [
        (i, i // 2, i % 2, i % 2 + i // 2 + 1, 0, i // 2 + 1)
        for i in range(len(contaminated))
    ]
    assert sorted(find_overlaps(docs_df, benchmark_df).collect()) == expected
    assert drop_contaminated(docs_df, benchmark_df).count() == len(clean)
    assert (
        sorted(
            find_overlaps(
                docs_df, benchmark_df, OverlapRule(min_item_words=8)
            ).collect()
        )
        == expected[-4:]
    )


def test_ignores_case_and_punctuation_and_preserves_edge_case_rows(spark):
    words = generate_words(random.Random(2), 20)
    reformatted = "Question: " + ",\n".join(words).upper()
    docs_df = make_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, reformatted, reformatted, reformatted],
        [*range(8), 8, 8, None],
    )
    docs_df = with_clashing_columns(docs_df, "contaminated", "item_id", "seed")
    benchmark_df = with_clashing_columns(
        items(spark, [" ".join(words)] * 3 + [None, ""], [4, 4, None, 5, 6]), "doc_id"
    )
    flagged_counts = Counter(
        map(
            tuple,
            flag_contaminated(docs_df, benchmark_df).filter("contaminated").collect(),
        )
    )
    assert flagged_counts == {(8, True, 1, 4, 20): 2, (None, True, 1, 4, 20): 1}
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert [row.text for row in clean_df.orderBy("doc_id").collect()] == EDGE_CASE_TEXTS


def test_empty_tables(spark):
    text = " ".join(generate_words(random.Random(3), 20))
    assert (
        drop_contaminated(make_documents_df(spark, [text]), items(spark, [])).count()
        == 1
    )
    assert (
        flag_contaminated(make_documents_df(spark, []), items(spark, [text])).count()
        == 0
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("111111",))
