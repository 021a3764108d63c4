"""Word shingling and MinHash LSH keys using tensored banding (Christiani, 2019)."""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash

from martwright.llm.words import (
    Words,
    to_list_array,
    lengths_to_offsets,
    matrix_to_list_array,
    expand_ranges,
    mix64,
    sorted_distinct,
)

SIGNATURE_SCHEMA = "n_shingles bigint, digest binary, half_keys array<bigint>"
BITMAP_WORDS = 32


@dataclass(frozen=True)
class JaccardSimilarity:
    """Near-duplicate criterion: two texts match if their shingle sets have a Jaccard similarity of at least `percent`.

    Words are split on ASCII whitespace and only A-Z is lowercased. A text with fewer than `shingle_words` words forms
    a single shingle. A text with no words has no shingles and never matches.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be above 0 and at most 100 percent"
            )

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingles of each text as sorted 64-bit hashes."""
        words = Words.of(texts)
        lengths = np.minimum(words.counts, self.shingle_words)
        sets = [np.empty(0, np.uint64)] * len(texts)
        for length in np.unique(lengths[lengths > 0]).tolist():
            text_ids = np.flatnonzero(lengths == length)
            counts = words.counts[text_ids] - length + 1
            hashes = words.phrase_hashes(
                expand_ranges(words.offsets[text_ids], counts), length
            )
            for text_id, shingles in zip(
                text_ids, np.split(hashes, lengths_to_offsets(counts)[1:-1])
            ):
                sets[text_id] = sorted_distinct(shingles)
        return sets

    def hashed_lists(self, texts: pa.Array) -> pa.Array:
        sets = self.hashed_sets(texts)
        return to_list_array(
            np.concatenate(sets).view(np.int64),
            np.array([len(shingles) for shingles in sets]),
        )

    def parity_bitmaps(self, texts: pa.Array) -> pa.Array:
        """Return one bitmap per text, in which each shingle toggles one bit.

        The Hamming distance of two bitmaps is a lower bound on the size of their shingle sets' symmetric difference.
        """
        bits = 64 * BITMAP_WORDS
        flips = (
            np.bincount((shingles % bits).astype(np.intp), minlength=bits)
            for shingles in self.hashed_sets(texts)
        )
        return matrix_to_list_array(
            np.array([np.packbits(counts & 1) for counts in flips]).view(np.int64)
        )

    def holds(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Return whether each text pair meets the similarity threshold, comparing exact shingles rather than hashes."""

        @lru_cache(maxsize=4)
        def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
            words = text.lower().split()
            return set(
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    )
                )
            )

        def is_match(left: set, right: set) -> bool:
            overlap = len(left & right)
            return overlap > 0 and 100 * overlap >= self.percent * (
                len(left) + len(right) - overlap
            )

        pairs = zip(
            left_texts.cast(pa.large_binary()), right_texts.cast(pa.large_binary())
        )
        return pa.array(
            [
                is_match(*(get_shingles(text.as_py() or b"") for text in pair))
                for pair in pairs
            ],
            pa.bool_(),
        )


@dataclass(frozen=True)
class TensoredBands:
    """LSH banding scheme with `size` left and `size` right half keys, each combining `minhashes` MinHash values.

    Each (left, right) pair of half keys is the bucket key of one hash table. The defaults produce 1,024 tables with
    ten-value keys from 320 MinHash values, whereas independent bands would need 10,240.
    """

    size: int = 32
    minhashes: int = 5

    def miss_probability(self, jaccard: float) -> float:
        """Return the probability that two sets collide in no table (6e-6 at Jaccard 0.8 with the defaults)."""
        return 1 - (1 - (1 - jaccard**self.minhashes) ** self.size) ** 2

    def signatures(self, sets: list[np.ndarray]) -> pa.Array:
        """Return each shingle set's size, 128-bit digest and half keys. Left half keys are even and right ones odd."""
        sizes = np.array([len(shingles) for shingles in sets])
        key_indices = np.arange(2 * self.size, dtype=np.uint64)
        keys = np.tile(mix64(key_indices + 1), (len(sets), 1))
        for minhash_values in np.split(self._minima(sets, sizes), self.minhashes):
            keys = mix64(keys + minhash_values.T)
        keys = (keys << 1) | (key_indices & 1)
        digests = pa.array(
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            pa.binary(),
        )
        fields = [pa.array(sizes), digests, matrix_to_list_array(keys.view(np.int64))]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "digest", "half_keys"])

    def _minima(self, sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
        """Compute the MinHash matrix, with one row per hash function and one column per shingle set.

        Each hash function multiplies by an odd factor, which permutes the odd 32-bit integers.
        """
        factors = (
            mix64(
                np.arange(1, 2 * self.size * self.minhashes + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        shingles = np.concatenate(sets).astype(np.uint32) | 1
        non_empty = sizes > 0
        starts = lengths_to_offsets(sizes[non_empty])[:-1]
        minima = np.zeros((len(factors), len(sets)), np.uint32)
        for row, factor in zip(minima, factors):
            row[non_empty] = np.minimum.reduceat(shingles * factor, starts)
        return minima
