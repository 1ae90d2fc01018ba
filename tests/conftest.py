import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from taplake.lake import Lake
from taplake.runtime import SESSION_SETTINGS
from taplake.sources import tables
from tests.odd_data import EdgeCaseGenerator, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Retry a failed task once, to mirror task retries on a cluster.
        SparkSession.builder.master("local[*,2]")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # Tests run many short-lived queries, which suits the JVM's C1 compiler better.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[dict]]:
    return EdgeCaseGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_tables) -> str:
    return write_dataset(tmp_path_factory.mktemp("odd"), odd_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def lake(spark) -> Lake:
    return Lake.scratch(spark, "test")


@pytest.fixture
def rows_opened(monkeypatch) -> list[int]:
    """Record the total row count of the input files for each read of a stored table."""
    row_counts = []
    original_read = tables._Table._read

    def read_and_count(table, folders, *args, **kwargs):
        df = original_read(table, folders, *args, **kwargs)
        row_counts.append(
            sum(
                pq.read_metadata(path.removeprefix("file:")).num_rows
                for path in df.inputFiles()
            )
        )
        return df

    monkeypatch.setattr(tables._Table, "_read", read_and_count)
    return row_counts
