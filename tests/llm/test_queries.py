"""Validate the LLM jobs on the sample tables against SQL, brute-force references or held-out labels."""

import html
import re
import struct
import subprocess
import sys
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from martwright.jobs import get_sql_statement
from martwright.llm import queries
from tests.llm import plain
from tests.support import assert_same_rows, to_multiset


def fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def collect_by_id(df):
    return {row[0]: row for row in df.collect()}


@pytest.mark.parametrize("job", [job for job in queries.JOBS if get_sql_statement(job)])
def test_job_matches_reference_sql(spark, data_dir, job):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    connection.register("result", job(spark, data_dir).toArrow())
    assert_same_rows(connection, "FROM result", get_sql_statement(job))


def test_detects_all_license_declarations(spark, data_dir, sample):
    expected_ids = {
        row["doc_id"]
        for row in sample("documents")
        if re.search("Licen|rights reserved", row["text"])
    }
    assert {
        row.doc_id
        for row in queries.document_licenses(spark, data_dir).collect()
        if row.license
    } == expected_ids


def test_near_duplicate_components_match_brute_force(spark, data_dir, sample):
    expected = plain.near_duplicates(
        [(row["doc_id"], row["text"]) for row in sample("documents")], 2
    )
    assert {
        row[0]: row[1:3]
        for row in queries.near_duplicate_components(spark, data_dir).collect()
    } == expected


def test_quality_rules_match_reference_counts_and_labels(spark, data_dir, sample):
    verdicts = collect_by_id(queries.quality_rule_verdicts(spark, data_dir))
    assert all(
        verdicts[row["doc_id"]][1:6] == plain.text_counts(row["text"])
        for row in sample("documents")
    )
    eligible_labels = [
        row for row in sample("labels") if not verdicts[row["doc_id"]].base_failed
    ]
    assert (
        np.mean(
            [verdicts[row["doc_id"]].kept == row["quality"] for row in eligible_labels]
        )
        > 0.98
    )


def test_language_predictions_are_accurate_without_label_leakage(
    spark, data_dir, sample, tmp_path
):
    documents = sample("documents")
    predictions = collect_by_id(queries.document_languages(spark, data_dir))
    held_out = [row for row in documents if fold(row["doc_id"], 4) == 2]
    assert {row["doc_id"] for row in held_out} == {
        row.doc_id for row in predictions.values() if row.held_out
    }
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        > 0.99
    )

    for row in held_out:
        row["lang"] = "xx"
    pq.write_table(pa.Table.from_pylist(documents), tmp_path / "documents.parquet")
    assert (
        collect_by_id(queries.document_languages(spark, str(tmp_path))) == predictions
    )


def test_quality_predictions_are_accurate_without_label_leakage(
    spark, data_dir, sample, tmp_path
):
    labels = sample("labels")
    scores = collect_by_id(queries.document_quality_scores(spark, data_dir))
    held_out = [row for row in labels if fold(row["doc_id"], 5) == 0]
    assert all(row.held_out == (fold(row.doc_id, 5) == 0) for row in scores.values())
    assert (
        np.mean([scores[row["doc_id"]].predicted == row["quality"] for row in held_out])
        > 0.97
    )

    for row in held_out:
        row["quality"] = 1 - row["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(sample("documents")), tmp_path / "documents.parquet"
    )
    assert (
        collect_by_id(queries.document_quality_scores(spark, str(tmp_path))) == scores
    )


def test_token_checksums_match_reference_tokenizer(
    spark, data_dir, sample, tokenizer_file
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    start = 0
    expected = []
    for row in sorted(sample("documents"), key=lambda row: row["doc_id"]):
        ids = [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2]
        expected.append(
            (
                row["doc_id"],
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        start += len(ids)
    assert to_multiset(queries.document_token_ids(spark, data_dir)) == to_multiset(
        expected
    )


def test_mixing_rates_achieve_target_language_weights(spark, data_dir, sample):
    weights = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
    rates = collect_by_id(
        queries.document_mixing_rates(spark, data_dir, weights=weights)
    )
    shares = dict.fromkeys(weights, 0)
    total_tokens = sum(row.n_tokens for row in rates.values())
    for row in sample("documents"):
        shares[row["lang"]] += (
            rates[row["doc_id"]].rate * rates[row["doc_id"]].n_tokens / total_tokens
        )
    assert shares == pytest.approx(weights, abs=0.01)


def test_extracted_main_text_matches_article_content(spark, data_dir, sample):
    def get_article(page):
        parts = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )

    expected = [
        (row["page_id"], row["url"], text := get_article(row["html"]), len(text))
        for row in sample("pages")
    ]
    assert to_multiset(queries.page_main_texts(spark, data_dir)) == to_multiset(
        expected
    )


def test_cli_help_lists_all_jobs():
    command = [sys.executable, "-m", "martwright.llm", "--help"]
    usage = subprocess.check_output(command, cwd=Path(__file__).parents[2], text=True)
    assert all(job.__name__ in usage for job in queries.JOBS)
