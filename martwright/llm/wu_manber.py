"""Word-level Wu-Manber multi-pattern matching (Wu and Manber, 1994)."""

from collections.abc import Iterator

import numpy as np

from martwright.llm.words import Words

BLOCK_WORDS = 3
# Word positions per search lane. All lanes advance together in one vectorized operation.
LANE_WORDS = 64


class WuManber:
    """Matcher for patterns of `length` words, taken from `source` at the positions in `pattern_starts`."""

    def __init__(self, source: Words, pattern_starts: np.ndarray, length: int):
        self.source, self.length = source, length
        self.block = min(BLOCK_WORDS, (length + 1) // 2)
        self.lead = length - self.block

        # Shift table: how far the search window can safely advance, given the hash of its last block.
        self.slot_mask = (1 << max(16, (4 * len(pattern_starts)).bit_length())) - 1
        self.shifts = np.full(
            self.slot_mask + 1, self.lead + 1, np.min_scalar_type(length)
        )
        for offset in range(self.lead + 1):
            self.shifts[
                source.phrase_hashes(pattern_starts + offset, self.block)
                & self.slot_mask
            ] = (self.lead - offset)

        keys = self._bucket_keys(source, pattern_starts)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.firsts = pattern_starts[order]

    def occurrences(self, words: Words) -> Iterator[tuple[list[int], list[int]]]:
        """Yield the start positions in `words` and in the source for each distinct matched phrase."""
        candidates = self._stops(words)
        candidates = candidates[
            words.text_of(candidates) == words.text_of(candidates + self.length - 1)
        ]
        keys = self._bucket_keys(words, candidates)
        bucket_starts = np.searchsorted(self.keys, keys)
        bucket_ends = np.searchsorted(self.keys, keys, "right")

        indices_by_phrase: dict[bytes, list[int]] = {}
        for index in np.flatnonzero(bucket_starts < bucket_ends).tolist():
            indices_by_phrase.setdefault(
                words.phrase(candidates[index], self.length), []
            ).append(index)
        for phrase, indices in indices_by_phrase.items():
            bucket = self.firsts[
                bucket_starts[indices[0]] : bucket_ends[indices[0]]
            ].tolist()
            if matches := [
                start
                for start in bucket
                if self.source.phrase(start, self.length) == phrase
            ]:
                yield candidates[indices].tolist(), matches

    def _stops(self, words: Words) -> np.ndarray:
        """Return the candidate match positions that the shift table does not rule out."""
        num_positions = len(words) - self.length + 1
        cursors = np.arange(0, num_positions, LANE_WORDS)
        lane_ends = np.minimum(cursors + LANE_WORDS, num_positions)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                words.phrase_hashes(cursors + self.lead, self.block) & self.slot_mask
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, lane_ends = (
                cursors[cursors < lane_ends],
                lane_ends[cursors < lane_ends],
            )
        return np.concatenate(candidates)

    def _bucket_keys(self, words: Words, positions: np.ndarray) -> np.ndarray:
        """Build lookup keys in which the suffix block's hash selects the bucket and the prefix hash sorts within it."""
        suffix = words.phrase_hashes(positions + self.lead, self.block)
        prefix = words.phrase_hashes(positions, self.lead)
        return (suffix << 32) | (prefix >> 32)
