import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from milkshed import skew
from milkshed.sources.folders import Folder
from milkshed.sources.stored_table import BUCKET_ROWS
from milkshed.sources.warehouse import Warehouse
from tests import awkward, builders

MOUNT_POINT = "fs.viewfs.mounttable.store.link./tests"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "512")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        # Mount the temp directory at viewfs://store/tests, a URI that only Spark can access.
        .config(f"spark.hadoop.{MOUNT_POINT}", tmp_path_factory.getbasetemp().as_uri())
        # Use a non-UTC zone to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Santiago")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to the shared test tables, which cover about fifty markets."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return builders.write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return builders.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.at(spark, tmp_path / "warehouse")


@pytest.fixture
def remote_path(tmp_path) -> str:
    """Return ``tmp_path`` as a URI that only Spark's Hadoop file systems can resolve."""
    return f"viewfs://store/tests/{tmp_path.name}"


@pytest.fixture
def as_if_large(spark):
    """Simulate large tables: no auto-broadcast or coalescing, and a low hot-key threshold."""
    settings = {
        skew.HOT_KEY_ROWS[0]: "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def small_buckets(spark):
    """Configure stored tables to use one bucket per ten rows in a month."""
    spark.conf.set(BUCKET_ROWS[0], "10")
    yield
    spark.conf.unset(BUCKET_ROWS[0])


@pytest.fixture
def stopped_at_commit(monkeypatch):
    """Return a context manager that allows ``survived`` commits to ``table`` and fails the next.

    The failure is raised just before that commit, or just after it if ``after`` is true.
    """

    @contextmanager
    def inject_commit_failure(table: str, survived: int = 0, after: bool = False):
        original_publish = Folder.publish_text
        commit_counter = count()

        def publish_or_fail(folder, name, text):
            should_fail = (
                folder.path.endswith(f"/{table}/commits")
                and next(commit_counter) >= survived
            )
            if after or not should_fail:
                original_publish(folder, name, text)
            if should_fail:
                raise RuntimeError("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(Folder, "publish_text", publish_or_fail)
            yield

    return inject_commit_failure
