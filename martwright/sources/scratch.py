"""Working space on shared storage, so that intermediate results outlive a lost executor."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from martwright.session import is_local_mode
from martwright.sources.files import HadoopFileSystem


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder under `spark.checkpoint.dir` that lasts as long as the application."""
    root = _get_checkpoint_root(spark)
    return HadoopFileSystem(spark, root).temporary_folder(root, "martwright")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once by writing them to Parquet in scratch space and reading them back.

    This truncates the lineage, freezes nondeterministic values, and provides accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the context and unpersist on exit. Lost cache blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
