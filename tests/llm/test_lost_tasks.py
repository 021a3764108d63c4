"""Tests that WARC archives and token shards are complete after worker crashes and Spark task retries."""

import os
from concurrent.futures import ProcessPoolExecutor
from contextlib import contextmanager
from multiprocessing import get_context

import numpy as np
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from martwright.llm import token_shards, warc
from martwright.llm.tasks import publishing
from martwright.session import build_session
from tests.llm.plain import DOCUMENTS_SCHEMA, generate_text
from tests.support import frame

TEXTS = [generate_text(seed, 30) for seed in range(60)]
NUM_TASKS = 3
EOS_TOKEN_ID = 2


def write_and_read_with_dying_writers(folder, tokenizer_file):
    """Write shards and archives with injected worker crashes, then read them back.

    Must run in a separate process because the shared test SparkSession does not retry tasks.
    """

    @contextmanager
    def crash_before_then_after_rename(path):
        attempt = TaskContext.get().attemptNumber()
        with publishing(path) as stream:
            yield stream
            if attempt == 0:
                os._exit(1)
        if attempt == 1:
            os._exit(1)

    warc.publishing = token_shards.publishing = crash_before_then_after_rename
    settings = {
        "spark.master": f"local[{NUM_TASKS},3]",
        "spark.checkpoint.dir": f"{folder}/checkpoints",
        "spark.sql.warehouse.dir": f"{folder}/warehouse",
        "spark.sql.shuffle.partitions": str(NUM_TASKS),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with build_session("lost tasks", settings) as spark:
        spark.sparkContext.setLogLevel("OFF")
        documents = frame(spark, enumerate(TEXTS), DOCUMENTS_SCHEMA).repartition(
            NUM_TASKS
        )
        token_shards.write_token_shards(
            documents, tokenizer_file, EOS_TOKEN_ID, f"{folder}/shards"
        )
        warc.write_warc(
            documents.selectExpr("doc_id AS page_id", "'' AS url", "text AS html"),
            f"{folder}/archives",
        )
        shards = token_shards.read_token_shards(spark, f"{folder}/shards").select(
            "start", "doc_id", "ids"
        )
        records = warc.read_warc(spark, f"{folder}/archives").select(
            "page_id", "payload"
        )
        return sorted(shards.collect()), sorted(records.collect())


@pytest.fixture(scope="module")
def written(tmp_path_factory, tokenizer_file):
    folder = tmp_path_factory.mktemp("lost tasks")
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return (
            folder,
            *pool.submit(
                write_and_read_with_dying_writers, folder, tokenizer_file
            ).result(),
        )


def test_each_crashed_task_leaves_one_temp_file(written):
    folder, _, _ = written
    assert [
        len(list(folder.glob(f"{name}/.*.draft"))) for name in ("shards", "archives")
    ] == [NUM_TASKS, NUM_TASKS]


def test_shards_contain_each_document_exactly_once_in_order(written, tokenizer_file):
    _, shards, _ = written
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        TEXTS, add_special_tokens=False
    )
    expected = [
        (doc_id, [*encoding.ids, EOS_TOKEN_ID])
        for doc_id, encoding in enumerate(encodings)
    ]
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in shards
    ] == expected


def test_archives_contain_each_page_exactly_once(written):
    _, _, records = written
    assert records == list(enumerate(map(str.encode, TEXTS)))
