import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from martwright.operators.windows import MIN_SLICE_ROWS_SETTING
from martwright.session import build_session
from martwright.sources.table import Table
from tests.awkward import generate_edge_case_tables
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "martwright tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def samples():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(samples):
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def setting(spark):
    """Override Spark session settings for the duration of one test."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tiny_slices(setting):
    """Lower the minimum slice size so that a key with a few dozen rows is treated as a hot key."""
    setting(MIN_SLICE_ROWS_SETTING, "5")


@pytest.fixture
def stop_changes(monkeypatch):
    """Inject a failure between write and commit for the table at a given path, and expect the block to raise it."""
    original_publish = Table._publish

    @contextmanager
    def fail_before_commit(path):
        def publish_or_fail(table, *args):
            if table.path == path:
                raise InterruptedError(path)
            return original_publish(table, *args)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Table, "_publish", publish_or_fail)
            yield

    return fail_before_commit
