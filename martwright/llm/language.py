"""Language identification with a string kernel.

The kernel counts the distinct character n-grams (n = 1 to 4) shared by two texts, normalized so that self-similarity
is 1. One-vs-rest kernel ridge regression is solved in the span of a few hundred landmark passages (the Nystrom
method), so neither model size nor per-text inference cost grows with the training set.
"""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.columns import deterministic_uniform, with_struct_fields
from martwright.llm.sampling import get_distinct_labels, sample_per_label
from martwright.llm.tasks import Batches, map_arrow_partitions, apply_text_udf
from martwright.llm.words import (
    GOLDEN_RATIO,
    SPACE,
    to_code_points,
    iter_text_chunks,
    matrix_to_list_array,
    sorted_distinct,
)

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
MAX_NGRAM_LENGTH = 4
NGRAM_HASH_BITS = 56
MATMUL_BATCH_SIZE = 64

MAX_TRAINING_ROWS = 8_000
NUM_LANDMARKS = 256
LANDMARK_CHARS = 500
SNIPPET_CHARS = (12, 60)
RIDGE_PENALTY = 0.01
TRAINING_TASKS = 8


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else SPACE
            for c in characters
        ],
        np.uint32,
    )


def extract_char_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct character n-grams as (text indices, n-gram hashes). Supports up to 256 texts."""
    code_points, offsets = to_code_points(texts)
    padded = np.insert(
        _build_lowercase_table()[code_points], np.repeat(offsets, 2)[1:-1], SPACE
    ).astype(np.uint64)
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.uint64) << NGRAM_HASH_BITS, np.diff(offsets) + 2
    )
    hashes = np.zeros(len(padded) + 1, np.uint64)
    keys_by_length = []
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + padded[shift:]) * GOLDEN_RATIO
        in_same_text = text_ids[shift:] == text_ids[: len(hashes)]
        keys_by_length.append(
            sorted_distinct(
                (text_ids[shift:] | hashes >> (64 - NGRAM_HASH_BITS))[in_same_text]
            )
        )
    keys = np.concatenate(keys_by_length)
    return (keys >> NGRAM_HASH_BITS).astype(np.intp), keys & (
        (1 << NGRAM_HASH_BITS) - 1
    )


def project_presence_vectors(
    texts: pa.Array, vocabulary: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Multiply the texts' L2-normalized n-gram presence vectors by `matrix`.

    `vocabulary` must contain sorted n-gram hashes, one per row of `matrix`.
    """
    projections = []
    for start in range(0, len(texts), MATMUL_BATCH_SIZE):
        batch = texts[start : start + MATMUL_BATCH_SIZE]
        text_ids, hashes = extract_char_ngrams(batch)
        vocab_indices = np.minimum(
            np.searchsorted(vocabulary, hashes), len(vocabulary) - 1
        )
        in_vocab = vocabulary[vocab_indices] == hashes
        in_batch = np.zeros(len(vocabulary), bool)
        vocab_indices = vocab_indices[in_vocab]
        in_batch[vocab_indices] = True
        presence = np.zeros(
            (len(batch), in_batch.sum()), np.result_type(matrix, np.float32)
        )
        presence[text_ids[in_vocab], (np.cumsum(in_batch) - 1)[vocab_indices]] = 1
        projections.append(
            presence @ matrix[in_batch] / np.sqrt(np.bincount(text_ids))[:, None]
        )
    return np.vstack(projections)


class Landmarks:
    """Nystrom landmark passages, stored as a boolean n-gram-by-passage presence matrix."""

    def __init__(self, passages: Sequence[str]):
        passage_ngrams = [
            extract_char_ngrams(pa.array([passage]))[1] for passage in passages
        ]
        self.grams = sorted_distinct(np.concatenate(passage_ngrams))
        self.holds = np.zeros((len(self.grams), len(passages)), bool)
        for column, ngrams in enumerate(passage_ngrams):
            self.holds[np.searchsorted(self.grams, ngrams), column] = True
        self.lengths = np.sqrt(self.holds.sum(axis=0))

    def kernel(self, texts: pa.Array) -> np.ndarray:
        return project_presence_vectors(texts, self.grams, self.holds) / self.lengths

    def weights(self, dual_coefs: np.ndarray) -> np.ndarray:
        """Convert dual coefficients to equivalent primal weights that score presence vectors directly."""
        scaled_coefs = dual_coefs / self.lengths[:, None]
        return np.vstack(
            [
                rows @ scaled_coefs
                for rows in np.array_split(self.holds, len(self.lengths))
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier: its labels, the landmark n-grams and an n-gram-by-language weight matrix."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        outputs = project_presence_vectors(texts, self.grams, self.weights)
        clipped = np.maximum(outputs, 1e-12)
        preds = pa.array(self.languages).take(outputs.argmax(axis=1))
        scores = clipped.max(axis=1) / clipped.sum(axis=1)
        return pa.StructArray.from_arrays(
            [preds, pa.array(scores.round(6))], ["lang_pred", "score"]
        )


def fit_language_model(
    df: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    num_landmarks: int = NUM_LANDMARKS,
    ridge: float = RIDGE_PENALTY,
) -> LanguageModel:
    """Fit a model on a sample of at most `max_rows` rows that have a `lang` and a `text` containing a letter.

    Each sampled text yields three training examples: the full text and two snippets that represent short inputs.
    Landmarks are split evenly across languages; increase `num_landmarks` for more than about ten languages.
    """
    sample_df = sample_per_label(
        df.filter(F.col("text").rlike(LETTER_PATTERN)), "lang", max_rows
    )
    languages = get_distinct_labels(sample_df)
    if not languages:
        return LanguageModel([], np.empty(0, np.uint64), np.empty((0, 0)))

    passages = _select_landmark_passages(
        sample_df, max(num_landmarks // len(languages), 1)
    )
    landmarks = Landmarks(passages)
    snippets = F.array("text", *map(_sample_passage, SNIPPET_CHARS))
    train_df = sample_df.repartition(TRAINING_TASKS).select(
        "label", F.explode(snippets).alias("text")
    )
    gram_matrix, moments = np.hsplit(
        _compute_normal_equations(train_df, landmarks, languages), [len(passages)]
    )
    dual_coefs = np.linalg.lstsq(
        gram_matrix + ridge * landmarks.kernel(pa.array(passages)), moments, rcond=1e-12
    )[0]
    return LanguageModel(languages, landmarks.grams, landmarks.weights(dual_coefs))


def identify_language(documents_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of the full `text`, adding or replacing `lang_pred` and `score`.

    `score` is the predicted language's share of the positive model outputs. Texts that are null or have no letters
    get 'und' and 0, as do all texts if the model had no training data. Ties are broken alphabetically. Rows are
    scored independently, without a shuffle.
    """
    prediction = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if model.languages:
        spark = documents_df.sparkSession
        model_bc = spark.sparkContext.broadcast(model)
        predicted = apply_text_udf(
            spark,
            lambda texts: model_bc.value.predict(texts),
            "lang_pred string, score double",
        )
        prediction = F.when(F.col("text").rlike(LETTER_PATTERN), predicted).otherwise(
            prediction
        )
    return with_struct_fields(documents_df, prediction, ("lang_pred", "score"))


def _sample_passage(length: int) -> Column:
    """Return up to `length` characters of `text`, starting at a deterministic, hash-based offset."""
    max_offset = F.greatest(F.length("text") - length, F.lit(0))
    return F.substring(
        "text",
        (deterministic_uniform("text", F.lit(length)) * max_offset).cast("int") + 1,
        length,
    )


def _select_landmark_passages(sample_df: DataFrame, per_language: int) -> list[str]:
    passages_df = sample_df.select(
        "label", _sample_passage(LANDMARK_CHARS).alias("passage")
    )
    longest_first = Window.partitionBy("label").orderBy(
        F.length("passage").desc(), F.xxhash64("passage")
    )
    top_df = passages_df.withColumn("place", F.row_number().over(longest_first)).filter(
        F.col("place") <= per_language
    )
    return sorted({row.passage for row in top_df.collect()})


def _compute_normal_equations(
    train_df: DataFrame, landmarks: Landmarks, languages: list[str]
) -> np.ndarray:
    """Return the augmented matrix [K'K | K'Y] for the training kernel matrix K and one-vs-rest targets Y."""
    landmarks_bc = train_df.sparkSession.sparkContext.broadcast(landmarks)
    shape = (len(landmarks.lengths), len(landmarks.lengths) + len(languages))

    def aggregate_partition(batches: Batches) -> Batches:
        total = np.zeros(shape)
        for batch in batches:
            kernel = np.vstack(
                [
                    landmarks_bc.value.kernel(texts)
                    for texts in iter_text_chunks(batch["text"])
                ]
            )
            targets = np.equal.outer(
                batch["label"].to_numpy(zero_copy_only=False),
                np.array(languages, object),
            )
            total += kernel.T @ np.hstack((kernel, targets))
        yield pa.record_batch({"total": matrix_to_list_array(total.reshape(1, -1))})

    partial_sums = map_arrow_partitions(
        train_df, aggregate_partition, "total array<double>"
    ).toArrow()["total"]
    return (
        partial_sums.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, *shape)
        .sum(axis=0)
    )
