"""Spark session helpers and the configuration that jobs require."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# Minimum and target sizes, in bytes, that adaptive query execution (AQE) uses to coalesce shuffle partitions.
PARTITION_SIZE_SETTINGS = (
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

REQUIRED_SETTINGS = {
    # Timestamps are stored without a time zone and interpreted as UTC.
    "spark.sql.session.timeZone": "UTC",
    # Fail the job on decimal overflow instead of turning monetary amounts into null.
    "spark.sql.ansi.enabled": "true",
    # Accept payloads with duplicate keys and keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These settings do not affect results and can only be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads, iterations and micro-batches repeat the same plans, so let them share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_default_tuning(cores: int) -> dict[str, str]:
    """Return the tuning defaults that `build_session` applies where the session has no explicit value."""
    return {
        # Scale with the core count so small shuffles use every core on small clusters but avoid tiny tasks on large ones.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": f"{min(8 * cores, 32 * 1024)}k",
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        # Split skewed join partitions even if that adds a shuffle downstream.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Hot-key rows compress well, so partition size understates skew. Lower the thresholds to compensate.
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    }


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correct results to any existing session, leaving its tuning unchanged."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "martwright", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resource sizing come from `settings` or spark-submit."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for key, value in get_default_tuning(spark.sparkContext.defaultParallelism).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return configure(spark)


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the settings of `spark` plus `overrides`, without affecting other jobs in `spark`."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, preferring the AQE initial partition count if set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


@contextmanager
def fewer_shuffle_partitions(spark: SparkSession, at_most: int) -> Iterator[None]:
    """Temporarily cap the shuffle partition count. A streaming query started in the block keeps the capped value."""
    original_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
    spark.conf.set(SHUFFLE_PARTITIONS_SETTING, min(original_partitions, at_most))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS_SETTING, original_partitions)


@contextmanager
def smaller_tasks(spark: SparkSession, factor: int) -> Iterator[None]:
    """Temporarily divide the `PARTITION_SIZE_SETTINGS` values by `factor`, the row fan-out after a shuffle."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    original_sizes = {key: spark.conf.get(key, None) for key in PARTITION_SIZE_SETTINGS}
    try:
        for key in PARTITION_SIZE_SETTINGS:
            spark.conf.set(key, max(parse_bytes(spark.conf.get(key)) // factor, 1))
        yield
    finally:
        for key, size in original_sizes.items():
            if size is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, size)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps as parallel Spark jobs and return their results in order.

    Waits for all steps to finish before raising the first failure, so no writes continue in the background.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
