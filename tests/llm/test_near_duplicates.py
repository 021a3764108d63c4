"""Tests that near-duplicate groups match the all-pairs result while using far fewer comparisons."""

import random

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import components, near_duplicates
from martwright.llm.components import connected_components
from martwright.llm.minhash import JaccardSimilarity, TensoredBands
from martwright.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from martwright.operators.joins import MAX_BROADCAST_ROWS_CONFIG_KEY
from martwright.sources.scratch import materialize
from tests.llm import plain
from tests.llm.plain import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
)
from tests.support import to_multiset, final_plan, frame


def find_duplicate_groups(spark, documents, shingle_length):
    rows = near_duplicate_groups(
        frame(spark, documents, DOCUMENTS_SCHEMA), JaccardSimilarity(shingle_length)
    ).collect()
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: (row.n_shingles, row.component_id) for row in rows}


def assign_random_ids(texts):
    return list(zip(random.Random(0).sample(range(-5000, 5000), len(texts)), texts))


@pytest.mark.parametrize("length", [2, 5])
def test_clusters_near_similarity_threshold(spark, setting, monkeypatch, length):
    monkeypatch.setattr(near_duplicates, "CELL_DOCUMENTS", 4)
    if length == 5:
        setting(MAX_BROADCAST_ROWS_CONFIG_KEY, "0")
        setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng, texts = random.Random(length), []
    for cluster in range(8):
        members = [generate_text(cluster, 40 * length)]
        for member in range(50):
            members.append(
                replace_random_words(
                    rng.choice(members), 100 * cluster + member, rng.randrange(7)
                )
            )
        texts += members
    documents = assign_random_ids(texts)
    assert find_duplicate_groups(spark, documents, length) == plain.near_duplicates(
        documents, length
    )


@pytest.mark.parametrize(
    "pairs", [[(0, 1, True), (0, 2, True), (0, 3, True)], [(0, 2, True), (1, 2, False)]]
)
def test_finds_edges_between_members_and_to_unchecked_pivots(spark, monkeypatch, pairs):
    texts = [
        generate_text(0, 100),
        generate_text(1, 100),
        replace_random_words(generate_text(1, 100), 2, 3),
        generate_text(3, 100),
    ]
    pivot_pairs_df = frame(spark, pairs, "one bigint, other bigint, is_tried boolean")
    monkeypatch.setattr(
        near_duplicates, "_pivot_pairs", lambda signatures_df: pivot_pairs_df
    )
    assert [
        root
        for _, (_, root) in sorted(
            find_duplicate_groups(spark, enumerate(texts), 2).items()
        )
    ] == [0, 1, 1, 3]


def test_candidate_filters_alone_have_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PIVOTS_TRIED", 0)
    texts = [
        replace_random_words(
            generate_text(seed % 5, 50 + seed % 17, vocabulary=30), seed, 1 + seed % 4
        )
        for seed in range(200)
    ]
    documents = assign_random_ids([*texts, "a b c d e", "a b c d e f"])
    assert find_duplicate_groups(spark, documents, 2) == plain.near_duplicates(
        documents, 2
    )


def test_edge_case_texts_exact_thresholds_and_very_long_pair(spark):
    long_text = generate_text(1, 120_000)
    boundary_texts = [
        "a b c d e",
        "a b c d e f",
        "p q r s",
        "p q r s t",
        "k l k l k l",
        "K  l\nk",
    ]
    documents = assign_random_ids(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *boundary_texts,
            "a",
            long_text,
            replace_random_words(long_text, 2, 3000),
            long_text[:400_000],
        ]
    )
    assert find_duplicate_groups(spark, documents, 2) == plain.near_duplicates(
        documents, 2
    )


def test_comparisons_grow_linearly_with_large_groups(spark, monkeypatch):
    base_text = generate_text(1, 200)
    shared_prefix = generate_text(2, 120)
    pair_counts = []
    original_confirmed = near_duplicates._confirmed
    texts = (
        [base_text] * 600
        + [replace_random_words(base_text, seed, 3) for seed in range(600)]
        + [replace_random_words(base_text, 0, 14)]
    )
    texts += [
        f"{shared_prefix} {generate_text(seed, 20, vocabulary=10**9)}"
        for seed in range(600)
    ]
    texts += [
        replace_random_words(generate_text(3, 200), 1000 + seed, 10)
        for seed in range(600)
    ]
    monkeypatch.setattr(
        near_duplicates,
        "_confirmed",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_confirmed(pairs, *args),
    )
    roots = [
        root
        for _, (_, root) in sorted(
            find_duplicate_groups(spark, enumerate(texts), 2).items()
        )
    ]
    assert roots == [0] * 1200 + list(range(1200, 2401))
    assert sum(pair_counts) < 3 * len(texts)


def test_small_files_do_not_trigger_auto_broadcast(spark, setting, monkeypatch):
    setting(MAX_BROADCAST_ROWS_CONFIG_KEY, "-1")
    plans = []
    for module in (near_duplicates, components):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: plans.append(final_plan(df)) or materialize(df),
        )
    documents = assign_random_ids(
        [
            generate_text(1, 100),
            *(
                replace_random_words(generate_text(1, 100), seed, seed)
                for seed in range(9)
            ),
        ]
    )
    assert find_duplicate_groups(spark, documents, 2) == plain.near_duplicates(
        documents, 2
    )
    assert plans and not any("BroadcastExchange" in plan for plan in plans)


def test_lsh_miss_rate_matches_theoretical_probability():
    bands = TensoredBands(size=4, minhashes=5)
    rng = np.random.default_rng(0)
    unions = rng.integers(0, 1 << 64, (2000, 100), np.uint64)
    signatures = (
        bands.signatures(list(sets)) for sets in (unions[:, 10:], unions[:, :90])
    )
    left_keys, right_keys = (
        np.array(signature.field("half_keys").to_pylist()) for signature in signatures
    )
    has_collision = (left_keys == right_keys)[:, 0::2].any(axis=1) & (
        left_keys == right_keys
    )[:, 1::2].any(axis=1)
    assert 1 - has_collision.mean() == pytest.approx(
        bands.miss_probability(0.8), abs=0.04
    )
    assert TensoredBands().miss_probability(0.8) < 1e-5


def test_connected_components_spanning_multiple_tasks(spark):
    rng = random.Random(1)
    path = rng.sample(range(1000), 150)
    star_edges = [(5000, leaf) for leaf in range(4900, 5100)]
    edges = [
        *zip(path, path[1:]),
        *star_edges,
        *star_edges[:5],
        *((node, node + 1) for node in range(2000, 2100)),
    ]
    roots = plain.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        frame(spark, edges, "one bigint, other bigint"), links_per_task=120
    )
    assert to_multiset(components_df) == to_multiset(
        (node, root) for node, root in roots.items() if node != root
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    expected = [
        ("x", 1, text, 7),
        ("y", 3, other_text, None),
        ("z", 4, None, 7),
        ("z", 5, None, 7),
        (None, None, text, 7),
    ]
    duplicates = [
        ("x", 2, f"{text} end", 7),
        expected[1],
        expected[1],
        ("y", 3, None, 0),
        *[("y", 6, other_text.upper(), 7)] * 2,
    ]
    documents = frame(
        spark,
        duplicates + expected,
        "kept string, doc_id bigint, text string, place int",
    )
    assert to_multiset(drop_near_duplicates(documents)) == to_multiset(expected)


def test_empty_input(spark):
    assert find_duplicate_groups(spark, [], 2) == {}


def test_null_and_blank_texts_never_match():
    assert JaccardSimilarity().holds(
        pa.array(["", None, "a"]), pa.array(["", " ", "A"])
    ).to_pylist() == [False, False, True]
