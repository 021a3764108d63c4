"""Tests for exact text counts and per-group quality thresholds."""

import random

import numpy as np
from pyspark.sql import functions as F

from martwright.llm import quality_rules
from martwright.llm.quality_rules import apply_quality_rules, with_text_counts
from martwright.llm.quantiles import (
    RELATIVE_ERROR,
    RESOLUTION,
    estimate_quantiles,
    sketch,
)
from tests.llm import plain
from tests.llm.plain import EDGE_CASE_TEXTS, generate_text
from tests.support import final_plan, frame

GROUPED_DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"


def run_quality_rules(spark, rows, **options):
    documents = frame(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        GROUPED_DOCUMENTS_SCHEMA,
    )
    return sorted(
        apply_quality_rules(documents, **options).collect(), key=lambda row: row.doc_id
    )


def generate_hashtag_text(seed):
    return generate_text(seed, 60).replace(" ", " #", 30)


def test_counts_equal_brute_force(spark):
    repetitive_texts = [
        generate_text(seed, 5 * seed, vocabulary=2).replace(" w1 w1 ", "\n")
        for seed in range(40)
    ]
    long_texts = [generate_text(1, 50_000) + " a b c d e f g h" * 2, "x " * 50_000]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        *long_texts,
        "a " * 8,
        "a " * 9,
        "A a a a a a a a a",
        "<#*$%&|>\\",
    ]
    counts_df = with_text_counts(frame(spark, zip(texts), "text string"))
    assert [row[1:6] for row in counts_df.collect()] == list(
        map(plain.text_counts, texts)
    )
    assert "Python" not in final_plan(counts_df)


def test_window_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    monkeypatch.setattr(
        quality_rules,
        "_window_hashes",
        lambda words: F.array_repeat(F.lit(-1), F.size(words) - 7),
    )
    texts = [
        generate_text(1, 50),
        f"{generate_text(2, 9)} {generate_text(3, 20)} {generate_text(2, 9)}",
    ]
    counts_df = with_text_counts(frame(spark, zip(texts), "text string"))
    assert [row.n_repeat_words for row in counts_df.collect()] == [0, 18]


def test_base_rule_boundary_values(spark):
    repeated_text = " ".join([generate_text(0, 15)] * 2)
    texts = [
        None,
        "",
        generate_text(1, 19),
        generate_text(1, 20),
        f"{repeated_text} {generate_text(2, 70)}",
        f"{repeated_text} {generate_text(2, 69)}",
    ]
    rows = run_quality_rules(spark, [(text, None, None) for text in texts])
    assert [row.base_failed for row in rows] == [True, True, True, False, False, True]
    assert [row.kept for row in rows] == [False, False, False, True, True, False]


def test_outlier_thresholds_are_computed_per_group(spark):
    baseline_rows = [
        (generate_text(seed, 60), "en", source)
        for seed in range(40)
        for source in ("news", None)
    ]
    baseline_rows += [
        (generate_hashtag_text(seed), lang, "forum")
        for seed in range(10)
        for lang in ("en", "de")
    ]
    expected_by_group = {
        ("en", "news"): False,
        ("en", None): False,
        ("en", "forum"): True,
    }
    expected_by_group |= {
        ("en", "rare"): False,
        ("de", "rare"): True,
        (None, "rare"): False,
    }
    rows = run_quality_rules(
        spark,
        baseline_rows
        + [(generate_hashtag_text(99), *group) for group in expected_by_group],
        min_group_documents=10,
    )
    assert all(row.kept for row in rows[: len(baseline_rows)])
    assert {
        (row.lang, row.source): row.kept for row in rows[len(baseline_rows) :]
    } == expected_by_group
    assert rows[-1].failed_rules == ["symbols"]


def test_sketches_merge_exactly_and_stay_within_error_bound(spark):
    rng = random.Random(0)
    quantiles = {"low": 0.05, "middle": 0.5, "high": 0.99}
    values = [0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(2700)]
    full_sketch, left_sketch, right_sketch = (
        sketch(frame(spark, zip(subset), "value double"), [], "value")
        for subset in (values, values[:1000], values[1000:])
    )
    estimated = estimate_quantiles(full_sketch, [], quantiles).first()
    exact = np.quantile(values, list(quantiles.values()), method="inverted_cdf")
    assert (
        estimate_quantiles(left_sketch.union(right_sketch), [], quantiles).first()
        == estimated
    )
    assert all(abs(estimated[1:] - exact) <= RELATIVE_ERROR * (exact + RESOLUTION))


def test_duplicate_rows_conflicting_columns_and_empty_input(spark):
    documents = frame(
        spark,
        [(None, generate_text(1, 30), "en", "a", "mine", 0)] * 3,
        f"{GROUPED_DOCUMENTS_SCHEMA}, kept string, n_words int",
    )
    assert (
        apply_quality_rules(documents).select("n_words", "kept").collect()
        == [(30, True)] * 3
    )
    assert apply_quality_rules(documents.limit(0)).collect() == []
