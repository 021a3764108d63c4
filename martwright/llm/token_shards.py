"""Write a corpus as shards of compressed token IDs and read it back.

The output folder contains one shard per task (see `token_format`) and a Parquet `manifest` table with each shard's
offset in the global token stream. The manifest is written last, so a folder without one is incomplete.
"""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.llm.tasks import (
    Batches,
    prepare_output_folder,
    open_file,
    map_arrow_partitions,
    publishing,
    get_task_file_name,
)
from martwright.llm.token_format import BitPlaneCodec, ShardReader, ShardWriter
from martwright.llm.tokenizing import TOKEN_ID_DTYPE, encoder_for
from martwright.llm.words import iter_text_chunks
from martwright.operators.layouts import with_salt
from martwright.sources.files import HadoopFileSystem
from martwright.sources.table import WRITE_BUCKET

BLOCK_TOKENS = 1 << 16
COMPRESSION_LEVEL = 3
ENCODE_BATCH_BYTES = 3 << 20
READ_BATCH_TOKENS = 1 << 19


def write_token_shards(
    documents: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    folder: str | None = None,
    plane_bits: int = 8,
    block_tokens: int = BLOCK_TOKENS,
    level: int = COMPRESSION_LEVEL,
) -> str:
    """Tokenize each `text` in full, append `eos_token_id`, and write the token IDs sorted by integer `doc_id`.

    Returns the output folder, which must be new or empty and defaults to scratch space. A null text is treated as
    empty and produces only the EOS token. No rows are dropped: the sort is ascending with null IDs first, and ties
    are broken by text hash. Other columns are ignored. Texts go through a single shuffle, before tokenization.
    """
    if eos_token_id < 0:
        raise ValueError("the end id must not be negative")
    spark = documents.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    codec = BitPlaneCodec(
        max(encoder_for(tokenizer_json.value).largest_id, eos_token_id, 1).bit_length(),
        plane_bits,
        block_tokens,
    )
    folder = prepare_output_folder(spark, folder)

    def write_shard(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        file_name = get_task_file_name(".tokens")
        encoder = encoder_for(tokenizer_json.value)
        with publishing(f"{folder}/{file_name}") as stream:
            writer = ShardWriter(stream, codec, level)
            for batch in chain([first_batch], batches):
                doc_ids = batch["doc_id"]
                for texts in iter_text_chunks(batch["text"], ENCODE_BATCH_BYTES):
                    ids, offsets = encoder.encode(texts)
                    writer.add(
                        doc_ids[: len(texts)],
                        np.diff(offsets) + 1,
                        np.insert(ids, offsets[1:], eos_token_id),
                    )
                    doc_ids = doc_ids[len(texts) :]
            writer.finish()
        pa.default_memory_pool().release_unused()
        yield pa.record_batch(
            {
                "file": [file_name],
                "n_documents": [writer.n_documents],
                "n_tokens": [writer.n_tokens],
            }
        )

    text_col = F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    salted_df = with_salt(documents.select(F.col("doc_id").cast("bigint"), text_col))
    sort_keys = ("doc_id", F.xxhash64("text"))
    sorted_df = (
        salted_df.repartitionByRange(*sort_keys, WRITE_BUCKET)
        .drop(WRITE_BUCKET)
        .sortWithinPartitions(*sort_keys)
    )
    shards = map_arrow_partitions(
        sorted_df, write_shard, "file string, n_documents bigint, n_tokens bigint"
    )
    # An unpartitioned window is safe here because there is only one row per task.
    shard_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    shards.withColumn("start", shard_offset).write.parquet(f"{folder}/manifest")
    return folder


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read shards into one (doc_id, start, n_tokens, ids) row per document, using one task per shard.

    `start` is the document's offset in the global token stream, and `ids` holds its token IDs as little-endian
    unsigned 32-bit integers. A corrupt or truncated shard fails the job.
    """
    folder = HadoopFileSystem(spark, folder).absolute(folder)
    manifest = spark.read.parquet(f"{folder}/manifest")

    def read_shards(batches: Batches) -> Batches:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{shard['file']}") as file:
                reader = ShardReader(file)
                if (len(reader.doc_ids), reader.starts[-1]) != (
                    shard["n_documents"],
                    shard["n_tokens"],
                ):
                    raise ValueError(
                        f"{shard['file']} does not hold what the manifest says"
                    )
                yield from _documents(reader, shard["start"])

    shards = manifest.repartition(max(manifest.count(), 1))
    return map_arrow_partitions(
        shards, read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _documents(reader: ShardReader, shard_offset: int) -> Batches:
    start_doc = 0
    while start_doc < len(reader.doc_ids):
        end_doc = max(
            np.searchsorted(
                reader.starts, reader.starts[start_doc] + READ_BATCH_TOKENS, "right"
            )
            - 1,
            start_doc + 1,
        )
        offsets = reader.starts[start_doc : end_doc + 1]
        buffers = (offsets - offsets[0]) * TOKEN_ID_DTYPE.itemsize, reader.ids(
            offsets[0], offsets[-1]
        )
        ids = pa.Array.from_buffers(
            pa.large_binary(), end_doc - start_doc, [None, *map(pa.py_buffer, buffers)]
        )
        columns = [
            reader.doc_ids[start_doc:end_doc],
            shard_offset + offsets[:-1],
            np.diff(offsets),
            ids.cast(pa.binary()),
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
        start_doc = end_doc
