import random
import re
from collections import Counter

import numpy as np
import pytest

from spindlecast.llm.language_id import (
    KernelSettings,
    fit_language_model,
    predict_languages,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    with_clashing_columns,
)

ALPHABETS = {"aa": "abcdeé", "bb": "cdefgh", "cc": "абвгде"}


def generate_text(rng, lang):
    words = (
        "".join(rng.choices(ALPHABETS[lang], k=rng.randint(2, 6)))
        for _ in range(rng.randint(3, 12))
    )
    return " ".join(words).title() + "."


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


def kernel(texts_a, texts_b):
    def ngrams(text):
        padded = " " + re.sub(r"[^a-z\x80-\U0010ffff]", " ", text.lower()) + " "
        return {
            padded[start : start + size]
            for size in range(1, 5)
            for start in range(len(padded) - size + 1)
        }

    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in map(ngrams, texts_b)]
            for a in map(ngrams, texts_a)
        ]
    )


def test_scores_match_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rng = random.Random(1)
    rows = [(generate_text(rng, lang), lang) for lang in ALPHABETS for _ in range(10)]
    train = [text for text, _ in rows]
    held_out = [generate_text(rng, lang) for lang in ALPHABETS for _ in range(8)]
    alpha = np.linalg.solve(
        kernel(train, train) + 0.1 * np.eye(30), np.repeat(np.eye(3), 10, axis=0)
    )
    model = fit_language_model(
        make_labelled_df(spark, rows * 2), KernelSettings(ridge=0.1)
    )
    predictions = collect_by_id(
        predict_languages(make_documents_df(spark, held_out), model)
    )
    for index, scores in enumerate(kernel(held_out, train) @ alpha):
        assert predictions[index].lang_pred == list(ALPHABETS)[scores.argmax()]
        assert predictions[index].score == pytest.approx(min(scores.max(), 1), abs=0.01)


def test_held_out_accuracy_with_small_sample_and_few_landmarks(spark, medium_data):
    docs = spark.read.parquet(f"{medium_data}/documents.parquet")
    model = fit_language_model(
        docs.filter("doc_id % 4 > 0"), KernelSettings(training_rows=200, landmarks=40)
    )
    held_out = docs.filter("doc_id % 4 = 0")
    assert (
        predict_languages(held_out, model)
        .join(held_out, "doc_id")
        .filter("lang = lang_pred")
        .count()
        >= 0.98 * 250
    )


def test_fit_and_predict_handle_edge_case_rows(spark):
    rng = random.Random(2)
    rows = [(generate_text(rng, lang), lang) for lang in ALPHABETS] + [
        (None, "aa"),
        ("123", "zz"),
        ("abc", None),
    ]
    model = fit_language_model(
        with_clashing_columns(make_labelled_df(spark, rows), "label", "draw")
    )
    assert model.languages == tuple(ALPHABETS)
    digit_prefixed_text = "1234 " * 50_000 + generate_text(rng, "cc")
    docs = make_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, "12 + 3 😀", *[digit_prefixed_text] * 3, *[""] * 2500],
        [*range(9), 9, 9, None, *[10] * 2500],
    )
    predictions = predict_languages(
        with_clashing_columns(docs, "score"), model
    ).collect()
    undetermined = Counter(
        row.doc_id for row in predictions if (row.lang_pred, row.score) == ("und", 0)
    )
    assert undetermined == {0: 1, 1: 1, 2: 1, 8: 1, 10: 2500}
    assert [row.lang_pred for row in predictions if row.doc_id in (9, None)] == [
        "cc"
    ] * 3
    assert all(0 <= row.score <= 1 for row in predictions)
    assert predict_languages(make_documents_df(spark, []), model).count() == 0


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(make_labelled_df(spark, []))
    assert predict_languages(make_documents_df(spark, ["abc"]), model).collect() == [
        (0, "und", 0.0)
    ]
