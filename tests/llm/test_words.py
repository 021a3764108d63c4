"""Test vectorized word tokenization against a regex reference implementation."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.words import (
    PUNCTUATION_TABLE,
    WHITESPACE_TABLE,
    Words,
    iter_text_chunks,
)
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    PUNCTUATION_DELIMITED_WORD,
    WHITESPACE_DELIMITED_WORD,
    tokenize_words,
)

batches = st.lists(
    st.sampled_from(EDGE_CASE_TEXTS)
    | st.text("aAbz09 _.\t\n\x00é😀", max_size=40)
    | st.text(),
    min_size=2,
)


@pytest.mark.parametrize(
    ("table", "pattern"),
    [
        (WHITESPACE_TABLE, WHITESPACE_DELIMITED_WORD),
        (PUNCTUATION_TABLE, PUNCTUATION_DELIMITED_WORD),
    ],
    ids=["spaces", "punctuation"],
)
@settings(deadline=None, database=None)
@given(texts=batches)
def test_words_match_regex_and_map_one_to_one_to_hashes(table, pattern, texts):
    words = Words.of(pa.array(texts, pa.string())[1:], table)
    expected = [tokenize_words(text, pattern) for text in texts[1:]]
    all_words = [word for text_words in expected for word in text_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert [words.phrase(index, 1).decode() for index in range(len(words))] == all_words
    assert (
        len(set(zip(all_words, words.hashes.tolist())))
        == len(set(all_words))
        == len(set(words.hashes.tolist()))
    )


def test_chunks_are_bounded_and_preserve_text_boundaries():
    texts = ["a" * 4, None, "b" * 50, "", "c" * 4, "d" * 4]
    chunks = [chunk.to_pylist() for chunk in iter_text_chunks(pa.array(texts), 10)]
    assert chunks == [texts[:2], texts[2:3], texts[3:5], texts[5:]]
