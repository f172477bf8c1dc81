import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def table(data_dir):
    """Return a function that reads a shared test table as a list of dictionaries."""
    return lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
