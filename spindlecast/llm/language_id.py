"""Language identification by kernel ridge regression on a string kernel (Ionescu, Popescu and Cahill, 2014).

The blended-spectrum presence kernel counts the distinct character n-grams, up to a maximum length, that two texts
share, normalised by the geometric mean of their distinct n-gram counts. A one-vs-rest regression is fitted for each
language on the kernel values against a small set of landmark texts (the Nyström method):

    α = (KᵀK + λ · K_landmarks)⁻¹ KᵀY

Each task computes its rows of K and returns only the two small matrix products. Since the kernel is an inner product of
presence vectors, the landmarks and α can be combined into one weight matrix, so scoring a batch takes a single sparse
matrix multiplication.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindlecast.llm.arrays import (
    split_batches,
    from_binary,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
    to_binary,
)
from spindlecast.llm.tables import temporary_stages
from spindlecast.runtime import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# N-grams are hashed to 22 bits, which bounds the model size and leaves 10 bits of the sort key for the row index.
_GRAM_BITS = 22
_BATCH_LIMITS = {"most_bytes": 256 * 1024, "most_rows": 1 << (32 - _GRAM_BITS)}
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER = r"\p{L}"
# Target landmark length: long enough to cover much of a language, short enough to keep the model small.
_LANDMARK_CHARS = 3000


@dataclass(frozen=True)
class KernelSettings:
    """Training hyperparameters. `training_rows` (the sample cap) and `landmarks` are split evenly across languages."""

    longest_gram: int = 4
    training_rows: int = 8192
    landmarks: int = 256
    ridge: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. `weights` has one row per landmark n-gram and one column per language."""

    languages: tuple[str, ...]
    longest_gram: int
    grams: np.ndarray
    weights: np.ndarray


def fit_language_model(
    labelled: DataFrame, settings: KernelSettings | None = None
) -> LanguageModel:
    """Fit a classifier on `text` and `lang`, sampling the distinct texts with the smallest hashes in each language.

    Rows with a null language or no letters are skipped. If no rows remain, the model has no languages.
    """
    settings = settings or KernelSettings()
    spark = labelled.sparkSession
    valid_docs = (
        labelled.select("text", F.col("lang").cast("string"))
        .dropna()
        .filter(F.col("text").rlike(_LETTER))
    )
    lang_counts = valid_docs.groupBy("lang").agg(F.approx_count_distinct("text"))
    lang_counts = dict(
        sorted(collect_bounded(lang_counts, MAX_LANGUAGES, "the list of languages"))
    )
    if not lang_counts:
        return LanguageModel(
            (),
            settings.longest_gram,
            np.zeros(0, np.uint32),
            np.zeros((0, 1), np.float32),
        )
    with temporary_stages(spark) as stage_temp:
        sample = stage_temp(_sample_per_language(valid_docs, lang_counts, settings))
        landmark_window = Window.partitionBy("label").orderBy(
            F.abs(F.log(F.col("chars") / _LANDMARK_CHARS)), "draw"
        )
        ranked = sample.withColumn("rank", F.row_number().over(landmark_window))
        landmark_rows = ranked.filter(
            F.col("rank") <= max(settings.landmarks // len(lang_counts), 1)
        ).toArrow()
        grams, offsets = from_binary(
            landmark_rows.sort_by([("label", "ascending"), ("rank", "ascending")])[
                "grams"
            ],
            np.uint32,
        )
        landmarks = _Landmarks(grams, offsets)
        gram_matrix, moments = _compute_normal_equations(
            sample, landmarks, len(lang_counts)
        )
    alpha = np.linalg.lstsq(
        gram_matrix + settings.ridge * landmarks.kernel(grams, offsets),
        moments,
        rcond=1e-12,
    )[0]
    return LanguageModel(
        tuple(lang_counts),
        settings.longest_gram,
        landmarks.grams,
        landmarks.multiply_out(alpha),
    )


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, `lang_pred` and `score`, the predicted language's regression value clipped to [0, 1].

    Predictions use only the text, which is never truncated. The result is 'und' with score 0 if the text is null or has
    no letters, or if the model has no languages. Ties go to the language that sorts first. Duplicate rows and rows with
    a null id each produce an output row.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.grams, model.weights)
    )
    languages = pa.array([*model.languages, UNDETERMINED])
    max_ngram_length = model.longest_gram

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights = broadcast_model.value
        ngram_lookup = _build_ngram_lookup(vocabulary)
        weights = np.vstack((weights, np.zeros_like(weights, shape=weights.shape[1])))
        for batch in split_batches(batches, "text", **_BATCH_LIMITS):
            grams, offsets = extract_distinct_ngrams(batch["text"], max_ngram_length)
            lang_scores = (
                row_sums(weights.take(ngram_lookup.take(grams), axis=0), offsets)
                / np.sqrt(np.diff(offsets))[:, None]
            )
            has_letter = (
                pc.match_substring_regex(batch["text"], _LETTER)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            predictions = languages.take(
                np.where(has_letter, lang_scores.argmax(axis=1), len(languages) - 1)
            )
            scores = np.where(has_letter, lang_scores.max(axis=1).clip(0, 1), 0)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": predictions, "score": scores}
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def extract_distinct_ngrams(
    texts: pa.Array, max_ngram_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram hashes as a ragged array. Supports at most 1,024 texts per call.

    Texts are lowercased and padded with a space on each side. Non-letter ASCII characters are replaced with spaces.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).fill_null("").to_pylist()]
    sizes = np.array([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    code_points = np.where(
        (code_points >= 128) | (code_points - ord("a") < 26),
        code_points,
        np.uint32(ord(" ")),
    )
    row_prefixes = np.arange(len(sizes), dtype=np.uint32) << _GRAM_BITS
    char_prefixes = np.repeat(row_prefixes, sizes)
    keys = []
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for shift in range(max_ngram_length):
        hashes = (hashes[:-1] + code_points[shift:]) * _HASH_MULTIPLIER
        hashes ^= hashes >> 15
        same_text = char_prefixes[: len(hashes)] == char_prefixes[shift:]
        keys.append(
            (char_prefixes[shift:] | hashes * _HASH_MULTIPLIER >> (32 - _GRAM_BITS))[
                same_text
            ]
        )
    keys = np.sort(np.concatenate(keys))
    keys = keys[run_start_mask(keys)]
    return keys & ((1 << _GRAM_BITS) - 1), np.append(
        np.searchsorted(keys, row_prefixes), len(keys)
    )


class _Landmarks:
    """A bit-packed presence matrix of n-grams by landmarks. The last row represents out-of-vocabulary n-grams."""

    def __init__(self, grams: np.ndarray, offsets: np.ndarray):
        self.grams, rows = np.unique(grams, return_inverse=True)
        self.norms = np.sqrt(np.diff(offsets))
        presence = np.zeros((len(self.grams) + 1, len(self.norms)), bool)
        presence[rows, offsets_to_row_indices(offsets)] = True
        self._bits = np.packbits(presence, axis=1)

    def kernel(self, grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix between the given texts and the landmarks."""
        rows_per_text = np.split(_build_ngram_lookup(self.grams)[grams], offsets[1:-1])
        shared_counts = np.array(
            [self._presence(rows).sum(axis=0, dtype=np.int32) for rows in rows_per_text]
        )
        return shared_counts / self.norms / np.sqrt(np.diff(offsets))[:, None]

    def multiply_out(self, alpha: np.ndarray) -> np.ndarray:
        """Convert the per-landmark coefficients `alpha` to equivalent per-n-gram weights."""
        blocks = np.array_split(
            np.arange(len(self.grams)), len(self.grams) // 10_000 + 1
        )
        return np.vstack(
            [self._presence(rows) @ (alpha / self.norms[:, None]) for rows in blocks]
        ).astype(np.float32)

    def _presence(self, rows: np.ndarray) -> np.ndarray:
        return np.unpackbits(self._bits[rows], axis=1, count=len(self.norms))


def _build_ngram_lookup(grams: np.ndarray) -> np.ndarray:
    """Build a lookup table from every possible hash to its index in `grams`, or to `len(grams)` if absent."""
    table = np.full(1 << _GRAM_BITS, len(grams), np.int32)
    table[grams] = np.arange(len(grams))
    return table


def _sample_per_language(
    docs: DataFrame, lang_counts: dict[str, int], settings: KernelSettings
) -> DataFrame:
    """Sample each language's quota of texts and extract their n-grams.

    A hash threshold prefilters each language to about twice its quota before ranking.
    """
    quota = max(settings.training_rows // len(lang_counts), 1)
    max_ngram_length = settings.longest_gram
    label = (F.array_position(F.lit(list(lang_counts)), F.col("lang")) - 1).cast("int")
    hashed = docs.select(
        "text",
        label.alias("label"),
        (F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53).alias("draw"),
    )
    candidates = hashed.filter(
        F.col("draw")
        < F.lit([(2 * quota + 30) / count for count in lang_counts.values()])[
            F.col("label")
        ]
    )
    ranked = candidates.distinct().withColumn(
        "rank", F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", **_BATCH_LIMITS):
            grams = to_binary(*extract_distinct_ngrams(batch["text"], max_ngram_length))
            n_chars = pc.utf8_length(batch["text"])
            yield pa.record_batch(
                [batch["label"], batch["draw"], n_chars, grams],
                ["label", "draw", "chars", "grams"],
            )

    return ranked.filter(F.col("rank") <= quota).mapInArrow(
        extract_features, "label int, draw double, chars int, grams binary"
    )


def _compute_normal_equations(
    sample: DataFrame, landmarks: _Landmarks, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute KᵀK and KᵀY, where Y holds the one-hot encoded language labels."""
    n_landmarks = len(landmarks.norms)

    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_landmarks, n_landmarks + n_languages))
        for batch in split_batches(batches, "grams", 8 * 1024**2):
            kernel = landmarks.kernel(*from_binary(batch["grams"], np.uint32))
            total += kernel.T @ np.hstack(
                (kernel, np.eye(n_languages)[batch["label"].to_numpy()])
            )
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "value": total.ravel()[cells]})

    partial_products = sample.mapInArrow(
        compute_partial_products, "cell long, value double"
    )
    sums = partial_products.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros((n_landmarks, n_landmarks + n_languages))
    total.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total[:, :n_landmarks], total[:, n_landmarks:]
