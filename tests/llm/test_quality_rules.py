import random
import re
from collections import Counter

import pytest

from spindlecast.llm.quality_rules import (
    RULES,
    apply_labelling_rules,
    fit_label_model,
    score_quality,
    keep_good_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_words,
    with_clashing_columns,
    words_of,
)


def compute_base_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    covered = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(["a ", "b\n", "#<é "], [9, 3, 1], k=rng.randint(5, 90)))
        for _ in range(150)
    ]
    for doc_id, row in collect_by_id(
        score_quality(make_documents_df(spark, texts))
    ).items():
        expected = compute_base_metrics(texts[doc_id])
        assert (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        ) == expected
        assert row.base_failed == (
            expected[0] < 20 or 100 * expected[4] > 30 * expected[0]
        )
        assert not (row.base_failed and row.kept)


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = random.Random(2)
    good_accuracies = (0.95, 0.9, 0.8, 0.97, 0.5)
    bad_accuracies = (0.9, 0.6, 0.8, 0.7, 0.5)

    def sample_votes():
        label, accuracies = (
            (1, good_accuracies) if rng.random() < 0.7 else (-1, bad_accuracies)
        )
        return [
            0 if rng.random() < 0.2 else label if rng.random() < accuracy else -label
            for accuracy in accuracies
        ]

    model = fit_label_model(
        spark.createDataFrame(
            [(sample_votes(),) for _ in range(20_000)], "votes array<int>"
        ),
        5,
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.on_good == pytest.approx(good_accuracies, abs=0.03)
    assert model.on_bad == pytest.approx(bad_accuracies, abs=0.03)


def test_rejects_low_quality_text_but_tolerates_single_negative_vote(spark):
    rng = random.Random(3)
    good_texts = [
        " ".join(generate_words(rng, 120)) + "." * (index % 10 > 0)
        for index in range(200)
    ]
    # Synthetic, deliberately corrupted text.
    corruptions = (
        lambda word: word + "$$$",
        lambda word: word.upper() + "!!",
        lambda word: " ".join([word] * 6),
    )
    bad_texts = [
        " ".join(map(corrupt, generate_words(rng, 60)))
        for corrupt in corruptions
        for _ in range(12)
    ]
    scored = collect_by_id(
        score_quality(make_documents_df(spark, good_texts + bad_texts))
    )
    assert [scored[index].kept for index in range(236)] == [True] * 200 + [False] * 36
    assert scored[0].objections == ["sentence_ends"]


def test_insult_detection_ignores_case_and_punctuation(spark):
    # Synthetic abusive text, written for this test.
    counts = {
        "You IDIOT, you Moron!": 2,
        "trash### (loser)": 2,
        "idiot Idiot idiot.": 1,
        "dumbbell jerky éscum": 0,
    }
    scored = score_quality(make_documents_df(spark, counts)).orderBy("doc_id").collect()
    assert [row.n_insults for row in scored] == list(counts.values())
    assert ["insults" in row.objections for row in scored] == [True, True, False, False]


def test_filter_preserves_null_ids_duplicate_rows_and_extra_columns(spark):
    text = " ".join(generate_words(random.Random(4), 80)) + "."
    docs = with_clashing_columns(
        make_documents_df(spark, [text, text, text, None], [1, 1, None, 2]),
        "kept",
        "votes",
        "words",
    )
    filtered_df = keep_good_documents(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {1: 2, None: 1}


def test_empty_input_returns_no_rows(spark):
    assert score_quality(make_documents_df(spark, [])).count() == 0


def test_labelling_plan_has_no_python_udfs_or_shuffles(spark, small_data, capsys):
    apply_labelling_rules(
        spark.read.parquet(f"{small_data}/documents.parquet")
    ).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_rejects_too_many_rules(spark):
    with pytest.raises(ValueError, match="rules"):
        apply_labelling_rules(make_documents_df(spark, []), RULES * 2)
