"""Turn raw documents into training tokens: filter by quality, deduplicate, decontaminate, mix and tokenize.

Each stage takes the Spark session, the previous stage's output, and the directory of the input tables.
All but the last return input rows unchanged, whatever their schema; empty input gives empty output. See each
operator's docstring for how it handles nulls, empty texts and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from martwright.llm.decontamination import drop_contaminated
from martwright.llm.domains import fit_domain_model
from martwright.llm.mixing import fit_mixture, resample_corpus
from martwright.llm.near_duplicates import drop_near_duplicates
from martwright.llm.quality_classifier import drop_low_quality, fit_quality_model
from martwright.llm.queries import (
    DOMAIN_LABEL_COLUMN,
    read_corpus_table,
    store_token_ids,
)
from martwright.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingle similarity of 0.8 or more)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or the whole of a shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large domains and upsample small ones, preserving the expected total word count."""
    return resample_corpus(
        docs, fit_mixture(docs, fit_domain_model(docs, DOMAIN_LABEL_COLUMN))
    )


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write the token shards and return (doc_id, start, n_tokens, ids_crc32) for each row written."""
    return store_token_ids(docs, target)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_domains),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet. Shards are written to `target`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *selection_stages, (_, last_stage) = STAGES
    for _, stage in selection_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return materialize(last_stage(spark, docs, sf_dir, target))
