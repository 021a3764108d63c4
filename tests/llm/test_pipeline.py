"""Tests that each pipeline stage drops the injected documents it targets and leaves the remaining rows unchanged."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run
from martwright.llm.token_shards import read_token_shards
from martwright.sources.scratch import materialize
from tests.llm.plain import EDGE_CASE_TEXTS
from tests.support import to_multiset, column


@pytest.fixture
def corpus(data_dir, tmp_path):
    """Return a function that writes a documents table alongside copies of the sample labels and benchmark."""
    for name in ("labels", "benchmark"):
        shutil.copyfile(f"{data_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    extra_schema = pa.schema(
        dict.fromkeys(["score", "kept", "n_hit", "rate", "start"], pa.string())
    )
    schema = pa.unify_schemas(
        [
            pq.read_schema(f"{data_dir}/documents.parquet").remove_metadata(),
            extra_schema,
        ]
    )

    def write_documents(rows):
        pq.write_table(
            pa.Table.from_pylist(rows, schema), tmp_path / "documents.parquet"
        )
        return str(tmp_path)

    return write_documents


def test_injected_documents_are_dropped_at_expected_stage(spark, sample, corpus):
    # Build the injected documents from high-quality text; the low-quality one is deliberately corrupted.
    documents = sample("documents")
    high_quality_ids = {
        row["doc_id"] for row in sample("labels") if row["quality"] == 1
    }
    words = " ".join(
        row["text"]
        for row in documents
        if row["doc_id"] in high_quality_ids and row["lang"] == "en"
    ).split()
    clean_text, text_to_contaminate, text_to_corrupt = (
        " ".join(words[start::97]) for start in range(3)
    )
    injected_texts = {
        -5: clean_text,
        -4: clean_text,
        -3: f"{clean_text} and a few more words.",
        -2: f"{text_to_contaminate}\n{sample('benchmark')[0]['text']}",
        -1: text_to_corrupt.replace(" ", "$$$ "),
    }
    rows = [
        {"doc_id": doc_id, "text": text, "score": "mine"}
        for doc_id, text in injected_texts.items()
    ]
    rows += [
        rows[0],
        {},
        *(
            {"doc_id": 10**6 + i, "text": text}
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ),
    ]
    corpus_dir = corpus(documents + rows)

    input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    remaining_ids_by_stage = {}
    for name, stage in STAGES[:-1]:
        output_df = materialize(stage(spark, input_df, corpus_dir))
        assert (
            output_df.dtypes == input_df.dtypes
            and to_multiset(output_df).keys() <= to_multiset(input_df).keys()
        )
        assert output_df.count() > 0.8 * input_df.count()
        input_df, remaining_ids_by_stage[name] = output_df, sorted(
            column(output_df.filter("doc_id < 0"), "doc_id")
        )
    assert list(remaining_ids_by_stage.values())[:3] == [
        [-5, -5, -4, -3, -2],
        [-5, -2],
        [-5],
    ]
    assert to_multiset(
        STAGES[-1][1](spark, input_df, corpus_dir).select("doc_id")
    ) == to_multiset(input_df.select("doc_id"))


def test_run_writes_shards_to_target(spark, small_dir, target):
    manifest_df = run(spark, small_dir, target).drop("ids_crc32")
    assert (
        to_multiset(manifest_df)
        == to_multiset(read_token_shards(spark, target).drop("ids"))
        != to_multiset([])
    )


def test_empty_corpus_returns_no_rows(spark, corpus):
    assert run(spark, corpus([])).collect() == []
