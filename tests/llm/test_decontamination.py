"""Tests that Wu-Manber contamination search matches a brute-force search."""

import pyarrow as pa
import pytest

from martwright.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
)
from martwright.llm.words import Words
from martwright.llm.wu_manber import WuManber
from tests.llm import plain
from tests.llm.plain import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import frame

ITEMS_SCHEMA = "item_id bigint, text string"


def assert_equals_brute_force(spark, texts, items, length=10, **options):
    documents = frame(spark, enumerate(texts), DOCUMENTS_SCHEMA)
    rows = sorted(
        find_contamination(
            documents, frame(spark, items, ITEMS_SCHEMA), length, **options
        ).collect()
    )
    for row, (n_words, hit_positions, item_ids) in zip(
        rows, plain.compute_contamination(texts, items, length), strict=True
    ):
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert [
            position for span in row.hit_spans for position in range(*span)
        ] == sorted(hit_positions)
        assert not any(span.end in hit_positions for span in row.hit_spans)


def test_matching_ignores_case_and_punctuation(spark):
    items = [
        (9, "one two three four five six seven eight nine ten eleven"),
        (10, "Short item!"),
    ]
    text = "x ONE, two;three\nfour five_six seven eight nine ten. y short-item"
    text += " one two three four five six seven eight nine"
    [row] = find_contamination(
        frame(spark, [(1, text)], DOCUMENTS_SCHEMA), frame(spark, items, ITEMS_SCHEMA)
    ).collect()
    assert (row.n_words, row.n_hit, row.hit_spans, row.item_ids) == (
        23,
        12,
        [(1, 11), (12, 14)],
        ["10", "9"],
    )


@pytest.mark.parametrize("options", [{}, {"portion_bytes": 500}, {"length": 4}])
def test_dense_overlapping_matches(spark, options):
    items = [(i, generate_text(i, 5 + i, vocabulary=3)) for i in range(20)]
    texts = [generate_text(100 + i, 30 * i, vocabulary=3) for i in range(30)]
    assert_equals_brute_force(
        spark,
        [*texts, *texts[-3:], None, *(text for _, text in items)],
        items,
        **options,
    )


def test_edge_case_texts_and_items(spark):
    items = [*enumerate(EDGE_CASE_TEXTS), (3, "A"), (None, "without id")]
    assert_equals_brute_force(
        spark, [*EDGE_CASE_TEXTS, "an item without id", "12", "34"], items
    )


def test_finds_match_at_end_of_very_long_text(spark):
    item = generate_text(1, 12)
    assert_equals_brute_force(
        spark,
        [f"{generate_text(2, 200_000)} {item}", "a " * 20_000],
        [(1, item), (2, "a " * 500)],
    )


def test_empty_inputs(spark):
    assert_equals_brute_force(spark, EDGE_CASE_TEXTS, [])
    assert_equals_brute_force(spark, [], [(1, "a")])


def test_shifts_skip_most_positions(monkeypatch):
    items = Words.of(pa.array([generate_text(1, 10)]))
    text = Words.of(pa.array([generate_text(2, 10_000)]))
    searcher = WuManber(items, items.offsets[:1], 10)
    hashed_positions = []
    original_hashes = Words.phrase_hashes
    monkeypatch.setattr(
        Words,
        "phrase_hashes",
        lambda words, starts, size: hashed_positions.extend(starts)
        or original_hashes(words, starts, size),
    )
    assert not list(searcher.occurrences(text))
    assert len(hashed_positions) < len(text) / 7


def test_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    monkeypatch.setattr(
        Words,
        "phrase_hashes",
        lambda words, starts, size: (starts * 0).astype("uint64"),
    )
    index = BenchmarkIndex(
        frame(
            spark, [("1", "a b"), ("2", "c d")], "item_id string, text string"
        ).collect(),
        10,
    )
    assert index.hits(pa.array(["a c d b", "b a"])).field("item_ids").to_pylist() == [
        ["2"],
        [],
    ]


def test_conflicting_columns_are_overwritten_by_search_and_preserved_by_filter(spark):
    rows = [
        ("mine", "clean", 1, "a"),
        ("mine", "the item", 2, "b"),
        (None, None, None, None),
    ]
    documents = frame(
        spark, rows, "n_hit string, text string, others int, fields string"
    )
    benchmark = frame(spark, [(1, "the item")], ITEMS_SCHEMA)
    annotated_df = find_contamination(documents, benchmark)
    assert annotated_df.select("n_hit", "fields").collect() == [
        (0, "a"),
        (2, "b"),
        (0, None),
    ]
    assert drop_contaminated(documents, benchmark).collect() == [rows[0], rows[2]]
