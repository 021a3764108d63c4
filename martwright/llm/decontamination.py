"""Detect n-gram overlap between documents and benchmarks, so that a model is not trained on its test data."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from martwright.llm.columns import bind, get_unique_column_name, with_struct_fields
from martwright.llm.tasks import apply_text_udf
from martwright.llm.words import PUNCTUATION_TABLE, Words, expand_ranges
from martwright.llm.wu_manber import WuManber
from martwright.sources.scratch import materialize

WINDOW_WORDS = 10
# The search index takes about nine times as much memory as the items it is built from.
BENCHMARK_CHUNK_BYTES = 16 << 20
ITEM_OVERHEAD_BYTES = 16

HITS_SCHEMA = "n_words bigint, hit_spans array<struct<start: bigint, end: bigint>>, item_ids array<string>"
_SPAN_ARROW_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_HITS_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "hit_spans": pa.list_(_SPAN_ARROW_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    portion_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Annotate each document with the overlap between its `text` and the benchmark (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram is
    `ngram_size` consecutive words of an item, or the whole of a shorter item. Adds or replaces these columns:

        n_words    the document's word count; 0 for null text
        hit_spans  the maximal word spans covered by matching n-grams, zero-based and end-exclusive
        n_hit      the number of words in those spans
        item_ids   the IDs of items with a matching n-gram, as sorted distinct strings

    Items without words match nothing. An item with a null ID contributes spans but is not listed. Duplicate
    rows get the same result.

    The benchmark is broadcast in chunks of at most `portion_bytes`; a larger item gets its own chunk. Each chunk
    takes one pass over the documents. A single chunk needs no shuffle; hits from additional chunks are joined
    to those of the first.
    """
    if ngram_size < 1:
        raise ValueError("a window needs at least one word")
    spark = documents.sparkSession
    search_columns = (
        _build_search_column(spark, items, ngram_size)
        for items in _iter_benchmark_chunks(benchmark, portion_bytes)
    )
    annotated_df = with_struct_fields(
        documents, next(search_columns), _HITS_ARROW_TYPE.names
    )
    if extra_hits := [
        materialize(_find_matching_texts(documents, search_column))
        for search_column in search_columns
    ]:
        annotated_df = _merge_hits(
            annotated_df, reduce(DataFrame.unionByName, extra_hits)
        )
    n_hit = F.aggregate(
        "hit_spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return annotated_df.withColumn("n_hit", n_hit)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows whose text contains no benchmark n-gram, unchanged. Null and empty texts are kept."""
    packed_df = documents.select(
        "text", F.struct(documents.drop("text")["*"]).alias("others")
    )
    clean_df = find_contamination(packed_df, benchmark, ngram_size).filter(
        F.col("n_hit") == 0
    )
    return clean_df.select("text", "others.*").to(documents.schema)


class BenchmarkIndex:
    """An n-gram index of benchmark items, with one searcher per length so short items do not limit all shifts."""

    def __init__(self, items: Sequence[Row], ngram_size: int):
        self.item_ids = [item.item_id for item in items]
        self.words = Words.of(
            pa.array([item.text for item in items], pa.string()), PUNCTUATION_TABLE
        )
        counts = self.words.counts
        starts = self.words.offsets[:-1]
        lengths = np.minimum(counts, ngram_size)
        self.searchers = [
            WuManber(
                self.words,
                expand_ranges(
                    starts[lengths == length], counts[lengths == length] - length + 1
                ),
                length,
            )
            for length in np.unique(lengths[lengths > 0]).tolist()
        ]

    def hits(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts, PUNCTUATION_TABLE)
        # One padding slot after each text prevents a hit span from extending into the next text.
        is_hit = np.zeros(len(words) + len(texts), bool)
        padded_offsets = words.offsets + np.arange(len(texts) + 1)
        item_ids = defaultdict(set)
        for searcher in self.searchers:
            for match_positions, item_positions in searcher.occurrences(words):
                text_indices = words.text_of(match_positions)
                is_hit[
                    np.add.outer(
                        match_positions + text_indices, np.arange(searcher.length)
                    )
                ] = True
                matched_ids = {
                    self.item_ids[item_index]
                    for item_index in self.words.text_of(item_positions)
                } - {None}
                for text_index in set(text_indices.tolist()):
                    item_ids[text_index] |= matched_ids

        spans = defaultdict(list)
        boundaries = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2)
        for text_index, span in zip(
            np.searchsorted(padded_offsets, boundaries[:, 0], "right") - 1, boundaries
        ):
            spans[text_index].append(tuple(span - padded_offsets[text_index]))
        results = [
            (count, spans[text_index], sorted(item_ids[text_index]))
            for text_index, count in enumerate(words.counts)
        ]
        return pa.array(results, _HITS_ARROW_TYPE)


def _iter_benchmark_chunks(benchmark: DataFrame, max_bytes: int) -> Iterator[list[Row]]:
    """Yield benchmark items in size-limited chunks. An empty benchmark yields one empty chunk."""
    item_id = F.col("item_id").cast("string")
    text = F.col("text").cast("string")
    item_bytes = F.octet_length(F.concat_ws("", item_id, text)) + ITEM_OVERHEAD_BYTES
    chunk, chunk_bytes = [], 0
    for item in benchmark.select(
        item_id, text, item_bytes.alias("size")
    ).toLocalIterator():
        if chunk and chunk_bytes + item.size > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(item)
        chunk_bytes += item.size
    yield chunk


def _build_search_column(
    spark: SparkSession, items: Sequence[Row], ngram_size: int
) -> Column:
    index = spark.sparkContext.broadcast(BenchmarkIndex(items, ngram_size))
    return apply_text_udf(spark, lambda texts: index.value.hits(texts), HITS_SCHEMA)


def _find_matching_texts(documents: DataFrame, search_column: Column) -> DataFrame:
    hits = with_struct_fields(
        documents.select("text"), search_column, _HITS_ARROW_TYPE.names
    ).filter(F.size("hit_spans") > 0)
    return hits.select(F.sha2("text", 256).alias("digest"), "hit_spans", "item_ids")


def _merge_hits(annotated_df: DataFrame, hits: DataFrame) -> DataFrame:
    """Merge in the hits from other chunks. Each text has at most one distinct row of hits per chunk."""
    temp_column = get_unique_column_name(annotated_df, "more")
    aggregations = (
        F.flatten(F.collect_set(name)).alias(name) for name in ("hit_spans", "item_ids")
    )
    hits_by_text = materialize(
        hits.groupBy("digest")
        .agg(*aggregations)
        .select(F.struct("*").alias(temp_column))
    )

    def concat_hits(name: str) -> Column:
        return F.coalesce(F.concat(name, F.col(temp_column)[name]), name)

    joined_df = annotated_df.join(
        hits_by_text, F.sha2("text", 256) == F.col(temp_column)["digest"], "left"
    )
    merged_columns = {
        "hit_spans": _merge_spans(concat_hits("hit_spans")),
        "item_ids": F.sort_array(F.array_distinct(concat_hits("item_ids"))),
    }
    return joined_df.withColumns(merged_columns).drop(temp_column)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. With starts and ends each sorted, a start past the previous end is a gap."""

    def build_merged_spans(boundaries: Column) -> Column:
        starts = boundaries["starts"]
        ends = boundaries["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == F.size(ends) - 1) | (end < F.get(starts, i + 1))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    boundaries = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    return bind(boundaries, build_merged_spans)
