"""The words and characters of a batch of texts as flat arrays, for work inside a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20
TEXT_CHUNK_BYTES = 1 << 19
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def build_normalization_table(*separators: range) -> bytes:
    """A byte table that lower-cases A-Z and turns the separators into spaces."""
    return bytes(
        SPACE if any(byte in span for span in separators) else byte
        for byte in range(256)
    ).lower()


# Words end at ASCII white space, or at every ASCII character that is neither a letter nor a digit.
WHITESPACE_TABLE = build_normalization_table(range(0x09, 0x0E))
PUNCTUATION_TABLE = build_normalization_table(
    range(0x00, 0x30), range(0x3A, 0x41), range(0x5B, 0x61), range(0x7B, 0x80)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit numbers, with the constants of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, followed by the end of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each run, one run after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the values between each two offsets, which cover all values. An empty run sums to 0."""
    filled = np.diff(offsets) > 0
    sums = np.zeros((len(filled), *values.shape[1:]))
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=np.float64)
    return sums


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Runs of these lengths as one Arrow list each."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def list_array_to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), width)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of all texts end to end, with the offsets of the texts. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, positions, data = texts.buffers()
    offsets = np.frombuffer(positions, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts end to end, with the offsets of the texts. Null is empty."""
    decoded = [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return np.frombuffer(
        "".join(decoded).encode("utf-32-le"), np.uint32
    ), lengths_to_offsets([len(text) for text in decoded])


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = TEXT_CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Consecutive slices of at most `max_bytes`, or of one longer text, which keep working arrays small."""
    ends = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    first = 0
    while first < len(texts):
        last = max(
            int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1, first + 1
        )
        yield texts[first:last]
        first = last


@dataclass(frozen=True)
class Words:
    """Word i is data[starts[i]:ends[i]], and text t has the words offsets[t] to offsets[t + 1]."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes = WHITESPACE_TABLE) -> "Words":
        raw, bounds = to_utf8_buffer(texts)
        apart = np.insert(np.frombuffer(raw, np.uint8), bounds, SPACE)
        # The padding lets the last word be read eight bytes at a time.
        data = apart.tobytes().translate(table) + b" " * 8
        inside = np.frombuffer(data, np.uint8) != SPACE
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return cls(
            data, starts, ends, np.searchsorted(starts, bounds + np.arange(len(bounds)))
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all bytes of each word."""
        octets = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hashed(starts: np.ndarray, left: np.ndarray) -> np.ndarray:
            left = left.astype(np.uint64)
            return mix64(
                (octets[starts] << (64 - 8 * np.minimum(left, 8))) + left * GOLDEN_RATIO
            )

        lengths = self.ends - self.starts
        hashes = hashed(self.starts, lengths)
        long = np.flatnonzero(lengths > 8)
        more = (lengths[long] - 1) // 8
        owner = np.repeat(long, more)
        skipped = 8 * expand_ranges(np.ones_like(long), more)
        tails = hashed(self.starts[owner] + skipped, lengths[owner] - skipped)
        hashes[long] += np.add.reduceat(tails, lengths_to_offsets(more)[:-1])
        return hashes

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text that holds each word."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def phrase(self, first: int, length: int) -> bytes:
        """Consecutive words, joined by one space."""
        return b" ".join(
            self.data[self.starts[first] : self.ends[first + length - 1]].split()
        )

    def phrase_hashes(self, firsts: np.ndarray, length: int) -> np.ndarray:
        """A 64-bit hash of the `length` words from each position on."""
        combined = np.full(len(firsts), length, np.uint64)
        for step in range(length):
            combined = combined * GOLDEN_RATIO + self.hashes[firsts + step]
        return mix64(combined)
