import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martwright.llm.queries import TOKENIZER_FILE_NAME


@pytest.fixture(scope="session")
def sample(data_dir):
    """Return a function that reads a sample table as a list of dicts."""
    return lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="session")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE_NAME}",
            pytrace=False,
        )
    return str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE_NAME))
