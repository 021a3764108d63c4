"""Helpers to run a streaming query over all available data and to replay a stored table as a stream."""

import json
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.layouts import merge_additions
from martwright.session import fewer_shuffle_partitions
from martwright.sources.files import HadoopFileSystem
from martwright.sources.inputs import SUCCESS_MARKER, read_input
from martwright.sources.scratch import create_scratch_folder
from martwright.sources.table import Table

NUM_DELIVERIES = 2
FOLDERS_PER_DELIVERY = 4


class CheckpointMismatchError(RuntimeError):
    """Raised when a table contains batches that are not recorded in the stream's checkpoint."""


def process_available_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    target: str,
    tables: Sequence[Table],
    max_state_stores: int | None = None,
) -> None:
    """Call `process_batch` with each available micro-batch of new or updated rows and its commit marker, then stop.

    The checkpoint is stored in `target`. Spark reprocesses the last batch after a crash, so `process_batch` must
    be idempotent. A commit marker identifies the checkpoint and the batch. The stream fails if any of `tables`
    has a marker from another checkpoint or a later batch, since continuing would skip or duplicate rows.
    Afterwards, partitions that have accumulated many batches are compacted.

    Spark keeps one state store per shuffle partition and writes a file for each on every batch;
    `max_state_stores` limits that overhead for streams with little state.
    """
    spark = stream_df.sparkSession
    checkpoint_path = f"{target}/checkpoint"

    def validate_and_process(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            HadoopFileSystem(spark, target).read_text(f"{checkpoint_path}/metadata")
        )["id"]
        marker = f"{query_id}-{batch_id:012d}"
        for table in tables:
            if table.mark is not None and not query_id < str(table.mark) <= marker:
                raise CheckpointMismatchError(
                    f"{table.path} was not filled from the checkpoint in {checkpoint_path}"
                )
        process_batch(batch_df, marker)

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(validate_and_process)
        .trigger(availableNow=True)
    )
    with (
        fewer_shuffle_partitions(spark, max_state_stores)
        if max_state_stores
        else nullcontext()
    ):
        query = writer.start(checkpointLocation=checkpoint_path)
    query.awaitTermination()
    for table in tables:
        merge_additions(table)


def replay(
    spark: SparkSession,
    data_dir: str,
    input_name: str,
    update_fn: Callable[[SparkSession, str, str], DataFrame],
    target: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Replay a stored input through `update_fn(spark, landing, target)` as a series of multi-file deliveries.

    Rows are randomly assigned to deliveries, so many arrive late. The stream stops after each delivery and
    resumes from its checkpoint for the next.
    """
    target = target or create_scratch_folder(spark)
    fs = HadoopFileSystem(spark, target)
    staging = f"{target}/waiting"
    landing = f"{target}/landing"
    if not fs.exists(f"{staging}/{SUCCESS_MARKER}"):
        partition_columns = {
            "delivery": F.floor(F.rand(0) * deliveries),
            "part": F.floor(F.rand(1) * FOLDERS_PER_DELIVERY),
        }
        read_input(spark, data_dir, input_name).withColumns(
            partition_columns
        ).write.parquet(staging, partitionBy=list(partition_columns))
    fs.make_folder(landing)
    for delivery in range(deliveries):
        if fs.exists(f"{staging}/delivery={delivery}"):
            fs.rename(f"{staging}/delivery={delivery}", f"{landing}/{delivery}")
        result_df = update_fn(spark, landing, target)
    return result_df
