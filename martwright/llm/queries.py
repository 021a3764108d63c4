"""Jobs that run the operators on a directory of tables, each stored as NAME.parquet:

documents (doc_id, text, lang, source), labels (doc_id, quality), benchmark (item_id, text), pages (page_id, url, html)
"""

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.decontamination import WINDOW_WORDS, find_contamination
from martwright.llm.domains import fit_domain_model
from martwright.llm.language import fit_language_model, identify_language
from martwright.llm.licenses import LICENSE_COLUMNS, scan_licenses
from martwright.llm.main_text import (
    extract_main_text,
    fit_block_tree,
    load_labelled_examples,
)
from martwright.llm.minhash import JaccardSimilarity
from martwright.llm.mixing import fit_mixture, with_sampling_rates
from martwright.llm.near_duplicates import near_duplicate_groups
from martwright.llm.quality_classifier import (
    QUALITY_THRESHOLD,
    fit_quality_model,
    score_quality,
)
from martwright.llm.quality_rules import apply_quality_rules
from martwright.llm.token_shards import read_token_shards, write_token_shards
from martwright.llm.warc import read_warc, resolve_revisits, write_warc
from martwright.session import configure
from martwright.sources.inputs import input_path
from martwright.sources.scratch import materialize

TOKENIZER_FILE_NAME = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
DOMAIN_LABEL_COLUMN = "lang"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return configure(spark).read.parquet(input_path(data_dir, table_name))


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and hash the matching item ids."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark, window_words).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the ids of the sentences that matched."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", *reversed(LICENSE_COLUMNS)
    )
    return scanned.withColumns(
        {name: F.array_join(name, ",") for name in ("licenses", "sentence_ids")}
    )


def near_duplicate_components(
    spark: SparkSession, data_dir: str, shingle_words: int = 2, percent: int = 80
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag one document per group to keep."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"),
        JaccardSimilarity(shingle_words, percent),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base rule and the thresholds for its language and source."""
    rule_results = apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return rule_results.select(
        "doc_id", *count_columns, "base_failed", "kept", failed_rules
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document. A quarter of the documents are held out to measure accuracy."""
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    model = fit_language_model(documents.filter(~F.col("held_out")))
    return identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Score the quality of each document. A fifth of the documents are held out to measure accuracy."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _assign_fold(5) == 0
    model = fit_quality_model(documents.filter(~held_out), labels.filter(~held_out))
    return score_quality(documents, model, threshold).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def document_token_ids(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents to token shards, then read them back and return each document's offset and checksum."""
    return store_token_ids(
        read_corpus_table(spark, data_dir, "documents"), target, tokenizer_file
    )


def store_token_ids(
    documents: DataFrame, target: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write token shards and return (doc_id, start, n_tokens, ids_crc32). The default tokenizer is in TOKENIZER_DIR."""
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_FILE_NAME
    )
    stored_tokens = read_token_shards(
        documents.sparkSession,
        write_token_shards(documents, tokenizer_file, EOS_TOKEN_ID, target),
    )
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_mixing_rates(
    spark: SparkSession,
    data_dir: str,
    domain_label: str = DOMAIN_LABEL_COLUMN,
    weights: Mapping[str, float] | None = None,
    total_tokens: float | None = None,
) -> DataFrame:
    """Compute each document's sampling rate and sampled copy count to match the target domain weights."""
    documents = read_corpus_table(spark, data_dir, "documents")
    mixture = fit_mixture(
        documents, fit_domain_model(documents, domain_label), weights, total_tokens
    )
    posterior = F.round(F.array_max("posteriors"), 9).alias("posterior")
    return with_sampling_rates(documents, mixture).select(
        "doc_id", "source", "n_tokens", "domain", posterior, "rate", "copies"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing menus, adverts, comments and markup."""
    tree = fit_block_tree(load_labelled_examples(spark))
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"), tree)
    return extracted.select("page_id", "url", "text", "n_chars")


def page_archive_records(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back and return the record metadata."""
    archive_dir = write_warc(
        read_corpus_table(spark, data_dir, "pages"), target, min_revisit_bytes
    )
    output_columns = ("page_id", "payload_bytes", "payload_digest", "record_type")
    records = read_warc(spark, archive_dir, with_payloads=False).select(
        *output_columns, "record_id", "refers_to_record"
    )
    return resolve_revisits(materialize(records)).select(*output_columns, "refers_to")


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


JOBS = (
    benchmark_contamination,
    document_licenses,
    near_duplicate_components,
    quality_rule_verdicts,
    document_languages,
    document_quality_scores,
    document_token_ids,
    document_mixing_rates,
    page_main_texts,
    page_archive_records,
)
