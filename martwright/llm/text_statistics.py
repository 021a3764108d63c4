"""Document statistics for the quality classifier, transformed to be roughly normal on high-quality text."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from martwright.llm.words import Words, to_code_points, sum_segments, mix64

# Ratios are noisy for short texts, so smooth them with a pseudocount of this many neutral words.
PRIOR_WORDS = 10
TYPICAL_WORD_CHARS = 5
SHORT_WORD_BYTES = 3

OTHER, BLANK, CAPITAL, DIGIT, PAUSE, EXCLAMATION, SYMBOL = KINDS = range(7)
STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "short_words",
    "capitals",
    "digits",
    "pauses",
    "exclamations",
    "symbols",
    "stutters",
    "repeated_words",
    "repeated_triples",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in `STATISTIC_NAMES` order.

    Features are logarithms of sizes and square roots of ratios, computed on the full text. Nulls are treated as empty.
    """
    words = Words.of(texts)
    code_points, offsets = to_code_points(texts)
    bin_indices = (
        np.repeat(np.arange(len(texts)) * len(KINDS), np.diff(offsets))
        + _build_char_class_table()[code_points]
    )
    char_counts = (
        np.bincount(bin_indices, minlength=len(texts) * len(KINDS))
        .reshape(len(texts), len(KINDS))
        .T
    )

    n_words = words.counts + PRIOR_WORDS
    n_chars = np.diff(offsets) - char_counts[BLANK] + PRIOR_WORDS * TYPICAL_WORD_CHARS
    text_indices = np.repeat(np.arange(len(texts)), words.counts)
    is_adjacent_repeat = np.zeros(len(words), bool)
    is_adjacent_repeat[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    ratios = (
        (
            sum_segments(words.ends - words.starts <= SHORT_WORD_BYTES, words.offsets)
            + PRIOR_WORDS / 3
        )
        / n_words,
        char_counts[CAPITAL] / n_chars,
        char_counts[DIGIT] / n_chars,
        char_counts[PAUSE] / n_chars,
        char_counts[EXCLAMATION] / n_chars,
        char_counts[SYMBOL] / n_chars,
        sum_segments(is_adjacent_repeat, words.offsets) / n_words,
        _count_repeated_ngrams(words, text_indices, 1) / n_words,
        _count_repeated_ngrams(words, text_indices, 3) / n_words,
    )
    return np.column_stack(
        (np.log1p(words.counts), np.log(n_chars / n_words), *np.sqrt(ratios))
    )


def _count_repeated_ngrams(
    words: Words, text_indices: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count the word n-grams in each text that duplicate an earlier n-gram in the same text."""
    ngram_starts = np.flatnonzero(
        np.arange(len(words)) + ngram_size <= words.offsets[text_indices + 1]
    )
    index_bits = len(words.counts).bit_length()
    hashes = mix64(words.phrase_hashes(ngram_starts, ngram_size)) >> index_bits
    keys = np.sort(
        text_indices[ngram_starts].astype(np.uint64) << (64 - index_bits) | hashes
    )
    repeat_text_indices = keys[1:][keys[1:] == keys[:-1]] >> (64 - index_bits)
    return np.bincount(repeat_text_indices.astype(np.intp), minlength=len(words.counts))


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from Unicode code point to character class."""

    def classify_char(character: str) -> int:
        category = unicodedata.category(character)
        if character.isspace():
            return BLANK
        if character in ".,;:。、，":
            return PAUSE
        if character in "!?！？":
            return EXCLAMATION
        if category[0] == "S" or character in "#%&*@\\_{}[]":
            return SYMBOL
        return CAPITAL if category == "Lu" else DIGIT if category == "Nd" else OTHER

    return np.array(
        [classify_char(chr(code_point)) for code_point in range(sys.maxunicode + 1)],
        np.uint8,
    )
