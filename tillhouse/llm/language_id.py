"""Language identification using kernel ridge regression with a string kernel.

The kernel counts the character n-grams, up to a maximum length, that two texts have in common,
normalised so that a text has similarity 1 with itself (Ionescu, Popescu and Cahill, 2014).
The Nystroem approximation restricts the solution to a few landmark texts. A one-vs-rest regression
is fitted for each language from normal equations aggregated across Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, row_number, xxhash64

from tillhouse.llm.sets import pairwise_intersection_sizes
from tillhouse.llm.tasks import Batches, as_bytes, map_batches, slice_batches
from tillhouse.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

# N-grams are hashed to this many bits to bound the size of each spectrum and of the model.
_NGRAM_HASH_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARACTERS_AT_ONCE = 1 << 18
_TEXT_BATCH_SIZE = 128
_SLICE_BYTES = 2 << 20
_FITTING_TASKS = 12
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The document and landmark limits are split evenly across languages.

    At most `max_documents` distinct labelled texts are sampled, and `landmarks` of them form the
    model's basis. Training data with more languages than landmarks is rejected.
    """

    max_documents: int = 8000
    landmarks: int = 512
    longest_gram: int = 4
    ridge: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model, with the landmark coefficients combined into one weight row per n-gram.

    Multiplying the n-gram presence matrix by the weights is equivalent to multiplying the kernel
    against the landmarks by their coefficients.
    """

    languages: tuple[str, ...]
    longest_gram: int
    grams: np.ndarray
    weights: np.ndarray

    def scores(self, spectra: Sequence[np.ndarray]) -> np.ndarray:
        """Compute per-language regression scores for a batch of texts in one matrix product."""
        sizes = np.array([len(ngrams) for ngrams in spectra])
        ngrams = np.concatenate(spectra)
        vocab_indices = np.minimum(
            np.searchsorted(self.grams, ngrams), len(self.grams) - 1
        )
        is_known = self.grams[vocab_indices] == ngrams
        doc_indices = np.repeat(np.arange(len(spectra)), sizes)[is_known]
        vocab_indices = vocab_indices[is_known]

        is_used = np.bincount(vocab_indices, minlength=len(self.grams)) > 0
        presence = np.zeros((len(spectra), is_used.sum()), np.float32)
        presence[doc_indices, np.cumsum(is_used)[vocab_indices] - 1] = 1
        return presence @ self.weights[is_used] / np.sqrt(sizes)[:, None]


def compute_ngram_spectrum(text: str, max_ngram_length: int) -> np.ndarray:
    """Return a text's sorted, unique n-gram hashes after lowercasing and collapsing whitespace."""
    spectrum = np.empty(0, np.uint32)
    code_points = np.frombuffer(
        f" {' '.join(text.lower().split())} ".encode("utf-32-le"), "<u4"
    )
    for start in range(0, len(code_points), _CHARACTERS_AT_ONCE):
        chunk = code_points[start : start + _CHARACTERS_AT_ONCE + max_ngram_length - 1]
        hashes = np.ones(len(chunk) + 1, np.uint32)
        ngrams = [spectrum]
        for offset in range(max_ngram_length):
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> 15) ^ chunk[offset:]
            ) * _HASH_MULTIPLIER
            ngrams.append(hashes >> (32 - _NGRAM_HASH_BITS))
        spectrum = np.sort(np.concatenate(ngrams))
        spectrum = spectrum[np.append(True, spectrum[1:] != spectrum[:-1])]
    return spectrum


def compute_kernel(
    spectra: Sequence[np.ndarray], landmarks: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the normalised presence kernel between each spectrum and each landmark."""
    intersection_sizes = pairwise_intersection_sizes([*spectra, *landmarks])
    norms = np.sqrt(intersection_sizes.diagonal())
    return (intersection_sizes / norms / norms[:, None])[: len(spectra), len(spectra) :]


def fit_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model on a bounded sample of the documents (`doc_id`, `text`, `lang`).

    The id is only used for sampling. Rows with a null `lang` or no letters are skipped, and
    duplicate texts count once. If no rows remain, the returned model has no languages.
    """
    spark = labelled_df.sparkSession
    with scratch_scope(spark):
        sample_df, languages = _draw_sample(labelled_df, config)
        if not languages:
            return LanguageModel((), config.longest_gram, np.empty(0), np.empty((0, 0)))
        landmark_rows = sample_df.filter(
            col("draw") <= config.landmarks // len(languages)
        )
        landmark_rows = landmark_rows.toArrow().sort_by(
            [("lang", "ascending"), ("draw", "ascending")]
        )
        landmarks = list(landmark_rows["grams"].to_numpy())
        products = _normal_equations(sample_df, landmarks, languages)

    gram_matrix, targets = np.hsplit(products, [len(landmarks)])
    system_matrix = gram_matrix + config.ridge * compute_kernel(landmarks, landmarks)
    coefficients = np.linalg.pinv(system_matrix, rcond=1e-12, hermitian=True) @ targets

    vocabulary = np.unique(np.concatenate(landmarks))
    weights = np.zeros((len(vocabulary), len(languages)))
    for landmark, landmark_coefficients in zip(landmarks, coefficients):
        weights[
            np.searchsorted(vocabulary, landmark)
        ] += landmark_coefficients / np.sqrt(len(landmark))
    return LanguageModel(
        languages,
        config.longest_gram,
        vocabulary.astype(np.uint32),
        weights.astype(np.float32),
    )


def predict_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each document's full `text`, returning `doc_id`, `lang_pred` and a 0-1 `score`.

    The score is the highest regression output, with ties broken by language name. A text that is
    null or has no letters gets `und` and 0, as do all texts if the model has no languages. Each
    input row produces one output row, regardless of its id or any duplicates. Other columns are
    ignored, and empty input produces an empty result.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            for start in range(0, len(batch), _TEXT_BATCH_SIZE):
                yield _predict_batch(
                    batch.slice(start, _TEXT_BATCH_SIZE), broadcast_model.value
                )

    texts_df = docs_df.select(col("doc_id").cast("long"), "text")
    return map_batches(texts_df, predict, "doc_id long, lang_pred string, score double")


def _decode_texts(batch: pa.RecordBatch) -> Iterator[str]:
    return (text.decode(errors="replace") for text in as_bytes(batch["text"]))


def _predict_batch(batch: pa.RecordBatch, model: LanguageModel) -> pa.RecordBatch:
    predictions = np.full(len(batch), UNDETERMINED, object)
    scores = np.zeros(len(batch))
    spectra = {
        row_index: compute_ngram_spectrum(text, model.longest_gram)
        for row_index, text in enumerate(_decode_texts(batch))
        if model.languages and regex.search(_LETTER, text)
    }
    if spectra:
        outputs = model.scores(list(spectra.values()))
        predictions[list(spectra)] = np.array(model.languages, object)[
            outputs.argmax(axis=1)
        ]
        scores[list(spectra)] = outputs.max(axis=1).clip(0, 1)
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "lang_pred": predictions, "score": scores}
    )


def _draw_sample(
    labelled_df: DataFrame, config: TrainingConfig
) -> tuple[DataFrame, tuple[str, ...]]:
    """Return a materialized sample stratified by language, along with the languages.

    The sample has the columns `grams`, `lang` and `draw` (1-based row number per language).
    """
    valid_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    ).select(
        col("lang").cast("string"), "text", xxhash64("doc_id", "text").alias("lot")
    )
    counts_df = materialize(valid_df.groupBy("lang").count())
    languages = tuple(sorted(row.lang for row in counts_df.take(config.landmarks + 1)))
    if len(languages) > config.landmarks:
        raise ValueError(
            f"the labels name more languages than the {config.landmarks} landmarks"
        )

    # Downsample to about twice the quota first, so a dominant language does not skew one task.
    quota = max(config.max_documents // max(len(languages), 1), 1)
    sampled_texts_df = (
        valid_df.join(counts_df, "lang")
        .filter(pmod("lot", col("count")) < 2 * quota)
        .groupBy("lang", "text")
        .agg(F.min("lot").alias("lot"))
        .withColumn(
            "draw", row_number().over(Window.partitionBy("lang").orderBy("lot"))
        )
        .filter(col("draw") <= quota)
        .repartition(_FITTING_TASKS, "lot")
    )

    def extract_ngrams(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            spectra = [
                compute_ngram_spectrum(text, config.longest_gram)
                for text in _decode_texts(batch)
            ]
            ngrams = pa.array(
                [spectrum.view(np.int32) for spectrum in spectra], pa.list_(pa.int32())
            )
            yield batch.select(["lang", "draw"]).append_column("grams", ngrams)

    sample_df = map_batches(
        sampled_texts_df, extract_ngrams, "lang string, draw int, grams array<int>"
    )
    return materialize(sample_df), languages


def _normal_equations(
    sample_df: DataFrame, landmarks: Sequence[np.ndarray], languages: Sequence[str]
) -> np.ndarray:
    """Return [K'K | K'Y], where K is the sample-landmark kernel and Y holds the one-hot labels."""
    broadcast_landmarks = sample_df.sparkSession.sparkContext.broadcast(landmarks)
    shape = len(landmarks), len(landmarks) + len(languages)

    def compute_partial_sums(batches: Batches) -> Batches:
        products = np.zeros(shape)
        for batch in batches:
            for start in range(0, len(batch), shape[0]):
                chunk = batch.slice(start, shape[0])
                spectra = chunk["grams"].to_numpy(zero_copy_only=False)
                kernel = compute_kernel(spectra, broadcast_landmarks.value)
                targets = np.array(chunk["lang"].to_pylist())[:, None] == np.array(
                    languages
                )
                products += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"products": [products.tobytes()]})

    partial_sums = map_batches(
        sample_df.coalesce(_FITTING_TASKS), compute_partial_sums, "products binary"
    ).collect()
    broadcast_landmarks.destroy()
    return sum(np.frombuffer(row.products).reshape(shape) for row in partial_sums)
