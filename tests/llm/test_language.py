"""Tests for the string kernel and for language identification on held-out texts."""

import math
import re

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm.language import (
    Landmarks,
    fit_language_model,
    identify_language,
    project_presence_vectors,
)
from martwright.llm.queries import read_corpus_table
from martwright.llm.sampling import sample_per_label
from tests.llm.plain import EDGE_CASE_TEXTS
from tests.support import to_multiset, column, frame

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return fit_language_model(
        read_corpus_table(spark, data_dir, "documents").filter("doc_id < 700"),
        max_rows=400,
    )


def test_kernel_and_scores_match_normalised_ngram_overlap():
    def extract_ngrams(text):
        padded = " " + re.sub(r"[\W\d]", " ", text.lower()) + " "
        return {
            padded[start : start + size]
            for size in range(1, 5)
            for start in range(len(padded) - size + 1)
        }

    passages = ["The cat sat.", "Über die Brücke"]
    texts = ["the bridge", "", "a", "Brücke 12 cat"] * 20
    expected = [
        [
            len(extract_ngrams(a) & extract_ngrams(b))
            / math.sqrt(len(extract_ngrams(a)) * len(extract_ngrams(b)))
            for b in passages
        ]
        for a in texts
    ]
    landmarks = Landmarks(passages)
    dual_coefs = np.array([[1.0, -2.0], [0.5, 3.0]])
    assert np.allclose(landmarks.kernel(pa.array(texts)), expected)
    assert np.allclose(
        project_presence_vectors(
            pa.array(texts), landmarks.grams, landmarks.weights(dual_coefs)
        ),
        expected @ dual_coefs,
    )


@pytest.mark.parametrize(("chars", "accuracy"), [(100_000, 0.99), (40, 0.95)])
def test_held_out_accuracy(spark, model, sample, chars, accuracy):
    held_out = [row for row in sample("documents") if row["doc_id"] >= 700]
    rows = [
        (row["lang"], row["text"][len(row["text"]) // 2 :][:chars]) for row in held_out
    ]
    predictions = identify_language(
        frame(spark, rows, LABELLED_SCHEMA), model
    ).collect()
    assert np.mean([row.lang == row.lang_pred for row in predictions]) >= accuracy


def test_texts_without_letters_are_undetermined(spark, model):
    for row in identify_language(
        frame(spark, zip(EDGE_CASE_TEXTS), "text string"), model
    ).collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred in model.languages and 0 < row.score <= 1)
            if has_letter
            else row[1:] == ("und", 0)
        )


def test_very_long_text_is_not_truncated(spark, model, sample):
    german_text = max(
        (row["text"] for row in sample("documents") if row["lang"] == "de"), key=len
    )
    documents = frame(
        spark, [("1 " * 400_000 + german_text, "mine")] * 2, "text string, score string"
    )
    predictions_df = identify_language(documents, model)
    assert (
        column(predictions_df, "lang_pred"),
        dict(predictions_df.dtypes)["score"],
    ) == (["de", "de"], "double")
    assert identify_language(documents.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], "und"),
        ([(None, "a"), ("en", None), ("de", "1")], "und"),
        ([("fr", "a")] * 3, "fr"),
    ],
)
def test_empty_or_minimal_training_data(spark, rows, expected):
    model = fit_language_model(frame(spark, rows, LABELLED_SCHEMA))
    assert column(
        identify_language(frame(spark, [(None, "word")], LABELLED_SCHEMA), model),
        "lang_pred",
    ) == [expected]


def test_sample_is_bounded_keeps_rare_labels_and_ignores_row_order(spark):
    rows = (
        [("en", "copy")] * 3000
        + [("en", f"text {i}") for i in range(3000)]
        + [("cy", "rare")] * 2
    )
    sample_df, reversed_sample_df = (
        sample_per_label(frame(spark, input_rows, LABELLED_SCHEMA), "lang", 100)
        for input_rows in (rows, rows[::-1])
    )
    assert to_multiset(sample_df) == to_multiset(reversed_sample_df) and (
        "cy",
        "rare",
    ) in to_multiset(sample_df)
    assert 10 < sample_df.count() == len(to_multiset(sample_df)) <= 100
