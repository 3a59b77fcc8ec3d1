import random
from collections import Counter
from itertools import combinations

import pytest

from spindlecast.llm import bitmaps, candidate_links
from spindlecast.llm.components import contract_to_stars
from spindlecast.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from spindlecast.llm.tables import stage
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_clashing_columns,
    words_of,
)


def brute_force(texts, shingle_words, percent):
    shingle_sets = []
    for words in (words_of(text, lower=True) for text in texts):
        starts = range(max(len(words) - shingle_words + 1, 1)) if words else []
        shingle_sets.append(
            {tuple(words[start : start + shingle_words]) for start in starts}
        )
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            labels[i] != labels[j]
            and left
            and 100 * len(left & right) >= percent * len(left | right)
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (index, len(shingles), labels[index])
        for index, shingles in enumerate(shingle_sets)
    ]


def generate_borderline_texts(rng, shingle_words, percent):
    """Generate short chains of edited texts with Jaccard similarities on either side of the threshold.

    About half of the chains share a boilerplate prefix.
    """
    boilerplate, texts = generate_words(rng, 60), []
    for _ in range(220):
        words = boilerplate * rng.randint(0, 1) + generate_words(
            rng, rng.choice([1, 3, 8, 15, 30, 70, 200]) + rng.randrange(9)
        )
        for _ in range(3):
            texts.append(" ".join(words))
            n_edits = round(len(words) * (100 - percent) / 100 * rng.uniform(0.4, 1.3))
            pos = rng.choice([0, rng.randrange(len(words) + 1)])
            n_removed = rng.randint(0, n_edits)
            words = (
                words[:pos]
                + generate_words(
                    rng, max(n_edits - n_removed - shingle_words * (pos > 0), 0)
                )
                + words[pos + n_removed :]
            )
    texts += EDGE_CASE_TEXTS * 2 + [text.upper() for text in texts[:9]]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("shingle_words", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_clusters_match_brute_force(spark, shingle_words, percent):
    texts = generate_borderline_texts(random.Random(percent), shingle_words, percent)
    expected = brute_force(texts, shingle_words, percent)
    assert 150 < len({label for *_, label in expected}) < 600
    assert (
        sorted(
            cluster_near_duplicates(
                make_documents_df(spark, texts), shingle_words, percent
            ).collect()
        )
        == expected
    )


def test_verified_pair_count_is_linear_for_near_duplicates_and_near_misses(
    spark, monkeypatch
):
    rng = random.Random(1)
    pair_counts = []
    original_verify = candidate_links._verify

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.select("doc_id", "other").distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(candidate_links, "_verify", verify_spy)
    base = generate_words(rng, 150)
    positions = [rng.randrange(150) for _ in range(1500)]
    near_duplicates = [
        " ".join([*base[:pos], f"new{index}", *base[pos + 1 :]])
        for index, pos in enumerate(positions)
    ]
    near_misses = [" ".join(base[:133] + generate_words(rng, 17)) for _ in range(500)]
    rows = cluster_near_duplicates(
        make_documents_df(spark, near_duplicates + near_misses), 4, 85
    ).collect()
    assert Counter(row.component_id for row in rows) == {0: 1500} | dict.fromkeys(
        range(1500, 2000), 1
    )
    assert sum(pair_counts) < 20 * 1500


def test_finds_all_matches_across_multiple_verification_rounds(spark, monkeypatch):
    monkeypatch.setattr(candidate_links, "_FIRST_QUOTA", 0.2)
    rng = random.Random(3)
    texts = [" ".join(map(str, rng.sample(range(26), 13))) for _ in range(400)]
    expected = brute_force(texts, 1, 70)
    assert 300 < len({label for *_, label in expected}) < 390
    assert (
        sorted(
            cluster_near_duplicates(make_documents_df(spark, texts), 1, 70).collect()
        )
        == expected
    )


def test_finds_all_matches_with_saturated_bitmaps(spark, monkeypatch):
    monkeypatch.setattr(bitmaps, "BITS", 64)
    texts = generate_borderline_texts(random.Random(4), 5, 80)
    assert sorted(
        cluster_near_duplicates(make_documents_df(spark, texts)).collect()
    ) == brute_force(texts, 5, 80)


def test_threshold_is_inclusive_and_edge_case_rows_and_columns_are_preserved(spark):
    words = [f"w{index}" for index in range(24)]
    texts = [
        " ".join(words),
        " ".join(words),
        " ".join(words[:20]),
        " ".join(words[5:]),
        " ".join(words),
        None,
        None,
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, texts, [1, 1, 2, 3, None, 4, 5]),
        "component_id",
        "band",
        "high",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        1: 2,
        3: 1,
        None: 1,
        4: 1,
        5: 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_long_shuffled_path_contracts_to_single_star(spark):
    nodes = random.Random(2).sample(range(-5, 95), 100)
    edges = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])],
        "high long, low long",
    )
    assert sorted(contract_to_stars(edges, stage).collect()) == [
        (node, -5) for node in range(-4, 95)
    ]
