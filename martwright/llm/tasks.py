"""Utilities for running this package's Python code in Spark tasks and accessing shared storage from executors."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.words import iter_text_chunks
from martwright.sources.files import HadoopFileSystem
from martwright.sources.scratch import create_scratch_folder

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20

_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_package: WeakSet = WeakSet()
_package_lock = threading.Lock()


def prepare_session(spark: SparkSession) -> None:
    """Distribute the package to executors and set a small Arrow batch size unless one is already configured.

    Batches are kept small because both the JVM and the Python worker hold each full batch in memory.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    _distribute_package(spark)


def _distribute_package(spark: SparkSession) -> None:
    """Zip the package and ship it to executors, once per SparkContext.

    Skipped if the package was imported from an archive, since it was then already submitted with the job.
    """
    with _package_lock:
        if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
            return
        with zipfile.ZipFile(zip_buffer := io.BytesIO(), "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{create_scratch_folder(spark)}/{_PACKAGE_DIR.name}-{uuid4().hex}.zip"
        HadoopFileSystem(spark, path).write_bytes(path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _contexts_with_package.add(spark.sparkContext)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: str = "text",
) -> Column:
    """Apply `func` to a text column as a scalar Arrow UDF.

    `func` receives size-bounded chunks of complete texts and must return one value per text.
    """

    def process_text_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_text_chunks(texts))

    prepare_session(spark)
    return F.arrow_udf(process_text_chunks, return_type)(F.col(text_col).cast("string"))


def apply_arrow_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    *input_cols: str | Column,
) -> Column:
    """Apply `func` as an Arrow UDF, passing it one Arrow array per input column."""

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    prepare_session(spark)
    return F.arrow_udf(process_batch, return_type)(*input_cols)


def map_arrow_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Prepare the session and apply `func` to each partition's iterator of Arrow batches."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def prepare_output_folder(spark: SparkSession, folder: str | None) -> str:
    """Create the output folder and return its absolute path. It must be new or empty and defaults to scratch space."""
    folder = folder or create_scratch_folder(spark)
    file_system = HadoopFileSystem(spark, folder)
    if file_system.exists(folder) and file_system.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    file_system.make_folder(folder)
    return file_system.absolute(folder)


def get_task_file_name(suffix: str) -> str:
    """Return a file name that is stable across task retries and sorts in partition order."""
    return f"part-{TaskContext.get().partitionId():08d}{suffix}"


@contextmanager
def publishing(address: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a hidden temporary file, and rename the file to `address` on success.

    Readers never see partial output from a failed task, and a retry writes the same rows to the same path.
    """
    file_system, path = _resolve_filesystem(address)
    folder, _, file_name = path.rpartition("/")
    temp_path = f"{folder}/.{file_name}.{uuid4().hex}.draft"
    try:
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        file_system.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise


def open_file(address: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(address)
    return file_system.open_input_file(path)


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URI, which is not percent-encoded."""
    scheme, _, rest = address.partition(":")
    if scheme == "file" or not rest:
        return LocalFileSystem(), rest.removeprefix("//") or address
    host, _, path = rest.removeprefix("//").partition("/")
    file_system, root = FileSystem.from_uri(f"{scheme}://{host}/")
    return file_system, f"{root.rstrip('/')}/{path}"
