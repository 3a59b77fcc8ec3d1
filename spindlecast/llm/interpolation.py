"""Score texts with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

    P₀(w) = 1 / (V + 1)        Pₙ(w | h) = λ · c(h w) / c(h) + (1 − λ) · Pₙ₋₁(w | h without its oldest token)

λ depends on the order and on the context's frequency bucket ⌊log₂ c(h)⌋, and is 0 for an unseen context. The
weights are fitted from the lowest order up, by expectation-maximisation (EM) on leave-one-out counts: each training
text is subtracted from the counts in turn, and its tokens are predicted from the remainder.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlecast.llm.arrays import sizes_to_offsets, row_sums
from spindlecast.llm.ngram_counts import Block, CountedCorpus, count_ngrams, lag_tokens

# Bucket 0 is for unseen contexts, and bucket k for those seen from 2 ** (k - 1) to 2 ** k - 1 times.
BUCKETS = 65
# The fit depends only on each held-out token's bucket and gain, the ratio of the current order's estimate to the
# lower-order probability. Gains are binned on a log scale, so the histogram has a fixed size.
_STEPS_PER_DOUBLING, _DOUBLINGS = 32, 32
_GAINS = np.exp2(
    np.linspace(-_DOUBLINGS, _DOUBLINGS, 2 * _DOUBLINGS * _STEPS_PER_DOUBLING + 1)
)
_TOLERANCE, _MAX_ITERATIONS = 1e-9, 1000
_SCORE_SCHEMA = "doc_id long, trains boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class InterpolationModel:
    """Training corpus totals and per-bucket interpolation weights for each order, starting with unigrams."""

    n_texts: int
    n_tokens: int
    n_types: int
    weights: tuple[np.ndarray, ...] = ()

    def predict(
        self, block: Block, held_out: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's probability under the fitted orders, and its context count for the next order.

        A context is the shorter n-gram ending at the previous token. It is always followed by a token, so its context
        count equals its n-gram count. With `held_out`, the block's counts must already exclude each token's own text.
        """
        probs = np.full(block.sizes.sum(), 1 / (self.n_types + 1))
        context_counts = np.repeat(self.n_tokens - block.sizes * held_out, block.sizes)
        for weights, counts in zip(self.weights, block.counts, strict=False):
            probs += weights[_bucketize_counts(context_counts)] * (
                counts / np.maximum(context_counts, 1) - probs
            )
            context_counts = lag_tokens(counts, block.sizes, self.n_texts - held_out)
        return probs, context_counts

    def tally_gains(self, block: Block) -> pa.RecordBatch:
        """Count a block's training tokens by bucket and gain bin for the lowest unfitted order."""
        train_mask = np.repeat(block.trains, block.sizes)
        held_out_block = replace(
            block,
            sizes=block.sizes[block.trains],
            counts=(block.counts - block.own_counts).compress(train_mask, 1),
        )
        lower_probs, context_counts = self.predict(held_out_block, held_out=True)
        gains = np.clip(
            held_out_block.counts[-1] / np.maximum(context_counts, 1) / lower_probs,
            _GAINS[0],
            _GAINS[-1],
        )
        gain_bins = np.rint((np.log2(gains) + _DOUBLINGS) * _STEPS_PER_DOUBLING).astype(
            np.int64
        )
        histogram = np.bincount(
            _bucketize_counts(context_counts) * len(_GAINS) + gain_bins
        )
        return pa.record_batch(
            {"cell": np.flatnonzero(histogram), "tokens": histogram[histogram > 0]}
        )


def score_documents(docs: DataFrame, trains: Column, order: int = 3) -> DataFrame:
    """Fit a model on the rows where `trains` is true, then score every row.

    Tokens are the ASCII-lowercased words followed by one end token. Returns `doc_id`, `trains`, `n_tokens`,
    `n_known` (tokens seen in training), `base_score` (log₁₀ probability under add-one unigrams), `score` (under the
    fitted model) and `train_tokens`.

    Texts are never truncated, and a null or empty text is a single end token. Duplicate rows and rows with a null id
    are each counted and scored, and a null `trains` is treated as false. Without training data, all scores are 0. Other
    columns are ignored, and empty input gives an empty result.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.coalesce(trains, F.lit(False)).alias("trains"),
    )
    corpus = count_ngrams(texts, order)
    return score_corpus(corpus, fit_interpolation_model(corpus))


def score_corpus(corpus: CountedCorpus, model: InterpolationModel) -> DataFrame:
    """Score a corpus from precomputed counts and a fitted model. See `score_documents` for the output columns."""

    def score_block(block: Block) -> pa.RecordBatch:
        offsets = sizes_to_offsets(block.sizes)
        counts = block.counts
        unigram_probs = (counts[0] + 1) / (model.n_tokens + model.n_types + 1)
        return pa.record_batch(
            {
                "doc_id": block.doc_ids,
                "trains": block.trains,
                "n_tokens": block.sizes,
                "n_known": row_sums(np.sign(counts[0]), offsets),
                "base_score": row_sums(np.log10(unigram_probs), offsets),
                "score": row_sums(np.log10(model.predict(block)[0]), offsets),
            }
        )

    scored = corpus.map_blocks(score_block, _SCORE_SCHEMA, corpus.order)
    return scored.withColumn("train_tokens", F.lit(model.n_tokens).cast("long"))


def fit_interpolation_model(corpus: CountedCorpus) -> InterpolationModel:
    """Fit the interpolation weights on all training tokens, holding out each token's own text."""
    model = InterpolationModel(corpus.n_texts, corpus.n_tokens, corpus.n_types)
    for order in range(1, corpus.order + 1):
        block_histograms = corpus.map_blocks(
            model.tally_gains, "cell long, tokens long", order
        )
        histogram = (
            block_histograms.groupBy("cell")
            .agg(F.sum("tokens").alias("tokens"))
            .toArrow()
            .sort_by("cell")
        )
        buckets, gain_bins = np.divmod(histogram["cell"].to_numpy(), len(_GAINS))
        weights = _fit_weights(
            buckets, _GAINS[gain_bins], histogram["tokens"].to_numpy()
        )
        model = replace(model, weights=(*model.weights, weights))
    return model


def _bucketize_counts(context_counts: np.ndarray) -> np.ndarray:
    return np.frexp(context_counts)[1]


def _fit_weights(
    buckets: np.ndarray, gains: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Estimate each bucket's weight by EM. Add-one smoothing keeps it below 1, so no text has zero probability."""
    totals = np.bincount(buckets, token_counts, BUCKETS)
    weights = np.full(BUCKETS, 0.5)
    for _ in range(_MAX_ITERATIONS):
        posteriors = (
            weights[buckets] * gains / (weights[buckets] * gains + 1 - weights[buckets])
        )
        prev_weights = weights
        weights = (np.bincount(buckets, token_counts * posteriors, BUCKETS) + 1) / (
            totals + 2
        )
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    weights[0] = 0
    return weights
