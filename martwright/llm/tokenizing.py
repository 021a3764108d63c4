"""Encode texts as token IDs using a Hugging Face `tokenizers` JSON definition."""

import json
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from martwright.llm.words import (
    SPACE,
    lengths_to_offsets,
    expand_ranges,
    to_utf8_buffer,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
NEWLINE = 0x0A
MAX_CACHE_BYTES = 12 << 20
SEGMENTS_PER_TEXT = 256
TEXTS_PER_CALL = 64

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


class Encoder:
    """Produces the tokenizer's exact token IDs, without adding special tokens, truncating or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and each text's offset into them. Nulls are treated as empty."""
        return self._encode_between(*to_utf8_buffer(texts))

    def _encode_between(
        self, data: bytes, byte_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        texts = [
            data[start:end].decode() for start, end in pairwise(byte_offsets.tolist())
        ]
        ids, lengths = [np.empty(0, TOKEN_ID_DTYPE)], []
        for batch_start in range(0, len(texts), TEXTS_PER_CALL):
            batch = texts[batch_start : batch_start + TEXTS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    TOKEN_ID_DTYPE,
                )
            )
            lengths += map(len, encodings)
        return np.concatenate(ids), lengths_to_offsets(lengths)


class ByteLevelEncoder(Encoder):
    """Caching encoder for tokenizers that never merge across the start of a word.

    Splits texts into segments at those boundaries and tokenizes only the cache misses. This produces the same
    token IDs as `Encoder`, several times faster.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._token_bytes = np.zeros(self.largest_id + 1, np.int32)
        for token, token_id in self._tokenizer.get_vocab().items():
            self._token_bytes[token_id] = len(token)
        # The tokenizer extracts added tokens first, so whitespace before one is encoded as trailing whitespace.
        added_lead_bytes = [
            ord(token.content[0])
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._begins_word = np.arange(256) > SPACE
        self._begins_word[_UNICODE_SPACE_LEAD_BYTES + added_lead_bytes] = False
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._known.nbytes > MAX_CACHE_BYTES:
            self._forget()
        data, byte_offsets = to_utf8_buffer(texts)
        is_line_break = self._before_word(data, byte_offsets, NEWLINE)
        is_boundary = (
            self._before_word(data, byte_offsets, SPACE)
            | is_line_break
            | np.roll(is_line_break, 1)
        )
        is_boundary[byte_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, *map(pa.py_buffer, (boundaries, data))],
        )

        dict_encoded = pa.concat_arrays([self._known, segments]).dictionary_encode()
        cache_indices = dict_encoded.indices[len(self._known) :].to_numpy()
        self._learn(dict_encoded.dictionary)
        starts = self._offsets[cache_indices]
        lengths = np.diff(self._offsets)[cache_indices]
        return (
            self._ids[expand_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, byte_offsets)],
        )

    def _before_word(
        self, data: bytes, byte_offsets: np.ndarray, separator: int
    ) -> np.ndarray:
        """Return a mask of the `separator` positions that are guaranteed to precede a word in the same text."""
        byte_values = np.frombuffer(data, np.uint8)
        mask = np.zeros(len(data) + 1, bool)
        mask[:-2] = (byte_values[:-1] == separator) & self._begins_word[byte_values[1:]]
        mask[byte_offsets - 1] = False
        return mask

    def _forget(self) -> None:
        self._known, self._ids, self._offsets = (
            pa.array([], pa.large_binary()),
            np.empty(0, TOKEN_ID_DTYPE),
            lengths_to_offsets([]),
        )

    def _learn(self, all_segments: pa.Array) -> None:
        """Tokenize and cache the new segments, which follow the cached ones in `all_segments`.

        Segments that start a word are concatenated into longer tokenizer inputs. Token byte lengths are then used
        to recover the segment boundaries.
        """
        data, byte_offsets = to_utf8_buffer(all_segments[len(self._known) :])
        can_concat = self._before_word(data, byte_offsets, SPACE)[byte_offsets[:-1]]
        can_concat[::SEGMENTS_PER_TEXT] = False
        ids, _ = self._encode_between(
            data, np.append(byte_offsets[:-1][~can_concat], len(data))
        )
        ends = len(self._ids) + np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), byte_offsets[1:]
        )
        self._known, self._ids, self._offsets = (
            all_segments,
            np.append(self._ids, ids),
            np.append(self._offsets, ends),
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return an encoder for a tokenizer's JSON definition, cached per process."""
    return (
        ByteLevelEncoder(definition)
        if _is_plain_byte_level(json.loads(definition))
        else Encoder(definition)
    )


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer splits only on the byte-level regex and each token character is one input byte."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]

    def is_plain_token(token: dict) -> bool:
        content = token["content"]
        return (
            content.isascii()
            and content.split() == [content]
            and not (token["lstrip"] or token["rstrip"])
        )

    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer.get("add_prefix_space", True) or definition.get("normalizer")
        )
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and all(map(is_plain_token, definition.get("added_tokens", ())))
    )
