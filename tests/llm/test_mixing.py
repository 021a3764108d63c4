"""Tests that fitted sampling rates meet per-domain token targets in expectation. Domains and texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.llm.domains import fit_domain_model
from martwright.llm.mixing import fit_mixture, resample_corpus, with_sampling_rates
from tests.llm.plain import EDGE_CASE_TEXTS, generate_text
from tests.support import to_multiset, frame

SOURCED_DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def about(source, seed, num_words):
    return generate_text(seed, num_words, vocabulary=20).replace("w", source)


@pytest.fixture(scope="module")
def documents(spark):
    doc_counts = {"books": 100, "code": 50, "web": 400}
    rows = [
        (about(source, seed, 10 + seed % 30), source)
        for source, count in doc_counts.items()
        for seed in range(count)
    ]
    rows += [
        (f"{about('code', seed, 10)} {about('web', seed, 9 + seed % 3)}", None)
        for seed in range(150)
    ]
    rows += [(text, None) for text in EDGE_CASE_TEXTS]
    return frame(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        SOURCED_DOCUMENTS_SCHEMA,
    ).coalesce(2)


@pytest.fixture(scope="module")
def model(documents):
    return fit_domain_model(documents, "source")


def expected_tokens(rows, weight_col="rate"):
    return sum(
        row[weight_col] * row.n_tokens * np.array(row.posteriors) for row in rows
    )


def test_expected_and_sampled_token_counts_are_close_to_targets(documents, model):
    mixture = fit_mixture(
        documents, model, {"books": 2, "code": 2, "web": 1}, total_tokens=15_000
    )
    rows = with_sampling_rates(documents, mixture).collect()
    assert expected_tokens(rows) == pytest.approx([6000, 6000, 3000], rel=1e-3)
    assert expected_tokens(rows, "copies") == pytest.approx(
        [6000, 6000, 3000], rel=0.15
    )
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows)
    assert all(row.domain == row.source for row in rows if row.source)
    assert sum(0.1 < row.posteriors[1] < 0.9 for row in rows if row.n_tokens > 15) > 30


def test_infeasible_targets_yield_least_squares_optimum(documents, model, caplog):
    mixture = fit_mixture(documents, model, {"code": 1}, max_rate=2)
    gradient = (mixture.expected - mixture.targets) / mixture.available
    for row in with_sampling_rates(documents, mixture).filter("n_tokens > 5").collect():
        assert (
            abs(np.clip(row.rate - gradient @ row.posteriors, 0, 2) - row.rate) < 0.01
        )
    assert "instead of" in caplog.text


def test_default_weights_upsample_small_domains_using_provided_token_counts(
    documents, model
):
    token_counts_df = documents.withColumn(
        "n_tokens", F.when(F.col("doc_id") > 0, F.length("text"))
    )
    mixture = fit_mixture(token_counts_df, model, tokens="n_tokens")
    sqrt_tokens = np.sqrt(mixture.available)
    assert mixture.expected == pytest.approx(
        sqrt_tokens
        / sqrt_tokens.sum()
        * token_counts_df.agg(F.sum("n_tokens")).first()[0],
        rel=1e-3,
    )


def test_resampling_preserves_row_values_and_is_independent_of_partitioning(
    spark, documents, model
):
    mixture = fit_mixture(documents, model)
    edge_case_df = frame(
        spark,
        [(None, about("books", 1, 200_000), None), *[(7, "books1", None)] * 2],
        SOURCED_DOCUMENTS_SCHEMA,
    )
    conflicting_df = documents.union(edge_case_df).withColumns(
        {"copies": F.lit("mine"), "rate": F.lit(-1)}
    )
    expected = [
        (*row[:3], "mine", -1)
        for row in with_sampling_rates(conflicting_df, mixture).collect()
        for _ in range(row.copies)
    ]
    assert (
        to_multiset(resample_corpus(conflicting_df.repartition(3), mixture))
        == to_multiset(expected)
        != to_multiset(resample_corpus(conflicting_df, mixture, seed=1))
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, "web")], [(1, "no label", None), (2, "", None)]]
)
def test_corpus_without_labelled_text_is_unchanged(spark, rows):
    documents = frame(spark, rows, SOURCED_DOCUMENTS_SCHEMA)
    assert (
        resample_corpus(
            documents, fit_mixture(documents, fit_domain_model(documents, "source"))
        ).collect()
        == rows
    )


@pytest.mark.parametrize("weights", [{}, {"web": -1}, {"web": 0}, {"wob": 1}])
def test_rejects_invalid_weights(documents, model, weights):
    with pytest.raises(ValueError):
        fit_mixture(documents, model, weights)
