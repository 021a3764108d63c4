"""Tests for inputs, scratch storage, locks, catalog tables, file formats and databases."""

import os
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import orc
from pyspark.sql.types import IntegerType, VarcharType

from martwright.session import run_concurrently, configure
from martwright.sources.catalog import Database
from martwright.sources.formats import write_copy
from martwright.sources.inputs import (
    InputNotReadyError,
    mark_landed,
    read_input,
    require_landed,
)
from martwright.sources.lock import AlreadyRunningError, exclusive_run
from martwright.sources.schemas import MissingColumnsError, build_schema
from martwright.sources.scratch import materialize
from martwright.sources.table import Layout, Table
from tests.support import at, column, list_data_files, frame, count_rows_per_file


def test_read_input_enforces_declared_schema(spark, tmp_path):
    path = tmp_path / "customer_referrals.parquet"
    pq.write_table(
        pa.table({"extra": [1], "referrer_id": ["C1"], "customer_id": ["C2"]}), path
    )
    assert read_input(spark, str(tmp_path), "customer_referrals").collect() == [
        ("C2", "C1")
    ]

    pq.write_table(pa.table({"customer_id": ["C2"]}), path)
    with pytest.raises(MissingColumnsError, match="referrer_id"):
        read_input(spark, str(tmp_path), "customer_referrals")


def test_configure_preserves_tuning_but_overrides_settings_that_affect_results(spark):
    session = spark.newSession()
    skew_factor_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    session.conf.set(skew_factor_key, "9")
    session.conf.set("spark.sql.ansi.enabled", "false")
    configure(session)
    assert (
        session.conf.get(skew_factor_key),
        session.conf.get("spark.sql.ansi.enabled"),
    ) == ("9", "true")
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"


def test_require_landed_fails_until_directory_is_marked(spark, tmp_path):
    with pytest.raises(InputNotReadyError):
        require_landed(spark, str(tmp_path))
    mark_landed(spark, str(tmp_path))
    require_landed(spark, str(tmp_path))


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = list_data_files(materialize(spark.range(5)))
    assert files and all(
        file.is_relative_to(checkpoint_dir.removeprefix("file:")) for file in files
    )


def test_lock_stays_exclusive_past_initial_lease_until_released(spark, target):
    with exclusive_run(spark, target, lease_seconds=2):
        time.sleep(2.5)
        with pytest.raises(AlreadyRunningError), exclusive_run(
            spark, target, lease_seconds=2
        ):
            pass
    assert not list(Path(target).glob("run-*"))


def test_stale_lock_expires_and_is_not_deleted(spark, tmp_path):
    lock_file = tmp_path / "run-crashed"
    lock_file.touch()
    os.utime(lock_file, (time.time() - 600,) * 2)
    with exclusive_run(spark, str(tmp_path)):
        pass
    assert lock_file.exists()


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


def test_create_and_load_matches_columns_by_position_and_keeps_data_on_failed_reload(
    spark, target
):
    catalog = Database(spark, target)
    schema = build_schema(code=VarcharType(2), amount=IntegerType())
    catalog.create_and_load(
        "rates", schema, frame(spark, [("DE", 1)], "amount string, code bigint")
    )
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        catalog.create_and_load(
            "rates", schema, frame(spark, [("DEU", 2)], "code string, amount int")
        )
    assert catalog.read("rates").select("code", "amount").collect() == [("DE", 1)]
    table_types = [
        table.tableType
        for table in spark.catalog.listTables(catalog.name)
        if not table.isTemporary
    ]
    assert sorted(table_types) == ["EXTERNAL", "VIEW"]


def test_replaced_table_drops_old_partitions_and_is_readable_by_path(spark, target):
    catalog = Database(spark, target)
    catalog.replace_as("days", spark.range(1), Layout())
    for day in ("saturday", "sunday", "monday", "tuesday"):
        catalog.replace_as(
            "days", frame(spark, [(1, day)], "orders int, day string"), Layout("day")
        )
    assert catalog.read("days").collect() == [(1, "tuesday")]
    assert (
        sum(not table.isTemporary for table in spark.catalog.listTables(catalog.name))
        == 2
    )

    spark.sql(f"DROP VIEW {catalog.qualified('days')}")
    assert Table(spark.newSession(), f"{target}/days").read().collect() == [
        (1, "tuesday")
    ]
    assert sum(count_rows_per_file(target).values()) == 2


def test_replace_as_rejects_managed_table(spark, target):
    catalog = Database(spark, target)
    spark.range(3).write.saveAsTable(catalog.qualified("owned"))
    with pytest.raises(ValueError, match="not built by this library"):
        catalog.replace_as("owned", spark.range(1), Layout())
    assert catalog.read("owned").count() == 3


@pytest.mark.parametrize(
    ("codec", "in_parquet", "in_orc"),
    [
        ("snappy", "SNAPPY", "SNAPPY"),
        ("gzip", "GZIP", "ZLIB"),
        ("none", "UNCOMPRESSED", "UNCOMPRESSED"),
    ],
)
def test_write_copy_uses_requested_format_and_codec(
    spark, target, codec, in_parquet, in_orc
):
    df = spark.range(0, 10, numPartitions=1)
    [parquet_file] = list_data_files(write_copy(df, target, "parquet", codec).rows)
    [orc_file] = list_data_files(write_copy(df, target, "orc", codec).rows)
    assert (
        pq.read_metadata(parquet_file).row_group(0).column(0).compression == in_parquet
    )
    assert orc.ORCFile(orc_file).compression == in_orc
