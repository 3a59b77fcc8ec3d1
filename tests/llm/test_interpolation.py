import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spindlecast.llm.interpolation import (
    fit_interpolation_model,
    score_corpus,
    score_documents,
)
from spindlecast.llm.ngram_counts import count_ngrams
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    with_clashing_columns,
    words_of,
)


def generate_markov_text(rng):
    words = [rng.randrange(40), rng.randrange(40)]
    for _ in range(rng.randint(0, 120)):
        words.append(
            rng.choices(
                [(words[-2] + words[-1]) % 40, words[-1] * 7 % 40, rng.randrange(400)],
                [5, 3, 2],
            )[0]
        )
    return " ".join(f"{rng.choice('wW')}{word}" for word in words)


def extract_ngrams(text):
    """Return the unigram, bigram and trigram ending at each token, as (context, token) pairs."""
    tokens = [" begin", " begin", *words_of(text, lower=True), " end"]
    return [
        [(tuple(tokens[pos - size : pos]), tokens[pos]) for size in range(3)]
        for pos in range(2, len(tokens))
    ]


def tally(texts):
    ngrams = [
        ngram
        for text in texts
        for token_ngrams in extract_ngrams(text)
        for ngram in token_ngrams
    ]
    return Counter(ngrams), Counter(context for context, _ in ngrams)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return EDGE_CASE_TEXTS + [generate_markov_text(rng) for _ in range(300)]


@pytest.fixture(scope="module")
def fitted(spark, texts):
    docs = make_documents_df(spark, texts).withColumn("trains", F.col("doc_id") % 5 > 0)
    corpus = count_ngrams(docs, 3, block_bytes=9000, tokens_per_bucket=3000)
    model = fit_interpolation_model(corpus)
    return model, collect_by_id(score_corpus(corpus, model))


def test_scores_match_brute_force(texts, fitted):
    model, scored = fitted
    ngrams, contexts = tally(text for index, text in enumerate(texts) if index % 5)
    n_types = sum(not context for context, _ in ngrams)

    def probability(token_ngrams):
        prob = 1 / (n_types + 1)
        for weights, ngram in zip(model.weights, token_ngrams, strict=True):
            if context_count := contexts[ngram[0]]:
                prob += weights[context_count.bit_length()] * (
                    ngrams[ngram] / context_count - prob
                )
        return prob

    for index, text in enumerate(texts):
        row, counts = scored[index], [
            ngrams[grams[0]] for grams in extract_ngrams(text)
        ]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(counts),
            sum(map(bool, counts)),
            contexts[()],
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / (contexts[()] + n_types + 1)) for c in counts)
        )
        assert row.score == pytest.approx(
            sum(math.log10(probability(grams)) for grams in extract_ngrams(text))
        )
    vocabulary = [token for context, token in ngrams if not context] + [" unknown"]
    total = sum(
        probability([((), token), (("w2",), token), (("w1", "w2"), token)])
        for token in vocabulary
    )
    assert total == pytest.approx(1)


def test_weights_match_unrounded_expectation_maximisation(texts, fitted):
    model, _ = fitted
    train_texts = [text for index, text in enumerate(texts) if index % 5]
    ngrams, contexts = tally(train_texts)
    held_out = []
    for text in train_texts:
        doc_ngrams, doc_contexts = tally([text])
        for grams in extract_ngrams(text):
            held_out.append(
                [
                    (
                        ngrams[ngram] - doc_ngrams[ngram],
                        contexts[ngram[0]] - doc_contexts[ngram[0]],
                    )
                    for ngram in grams
                ]
            )
    lower_order_probs = np.full(len(held_out), 1 / (model.n_types + 1))
    for weights, (count, context_count) in zip(
        model.weights, np.transpose(held_out, (1, 2, 0)), strict=True
    ):
        buckets = np.frexp(context_count)[1]
        mle_probs = count / np.maximum(context_count, 1)
        for bucket in set(buckets) - {0}:
            weight = 0.5
            mle = mle_probs[buckets == bucket]
            backoff = lower_order_probs[buckets == bucket]
            for _ in range(300):
                weight = (
                    np.sum(weight * mle / (weight * mle + (1 - weight) * backoff)) + 1
                ) / (len(mle) + 2)
            assert weights[bucket] == pytest.approx(weight, abs=0.02)
        lower_order_probs += weights[buckets] * (mle_probs - lower_order_probs)


def test_model_outperforms_unigram_baseline_on_held_out_texts(fitted):
    held_out = [row for row in fitted[1].values() if not row.trains]
    assert sum(row.score for row in held_out) > 0.8 * sum(
        row.base_score for row in held_out
    )


def test_scores_null_ids_and_duplicate_rows(spark):
    docs = with_clashing_columns(
        make_documents_df(spark, ["a b", "a b", "a", None], [1, 1, None, 2]),
        "trains",
        "block",
    )
    rows = score_documents(docs, F.col("doc_id") == 1, order=2).collect()
    actual = Counter(
        (row.doc_id, row.trains, row.n_tokens, row.train_tokens) for row in rows
    )
    assert actual == {(1, True, 3, 6): 2, (None, False, 2, 6): 1, (2, False, 1, 6): 1}


@pytest.mark.parametrize("some", [[], ["a b", None]])
def test_empty_training_set_gives_zero_scores(spark, some):
    rows = score_documents(make_documents_df(spark, some), F.lit(False)).collect()
    assert [(row.n_known, row.base_score, row.score) for row in rows] == [
        (0, 0, 0)
    ] * len(some)
