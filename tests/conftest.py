import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tagtide.sources import tables
from tagtide.storage.folders import Folder
from tests import odd_rows
from tests.helpers import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Results must not depend on the session time zone, so test with an unusual UTC offset.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """The directory of sample tables at scale factors `sf0.001`, `sf0.01` and `sf0.1`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples: Path) -> str:
    """Sample tables that are large enough to train models on."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(
    spark: SparkSession, samples: Path, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """The smallest sample tables plus the edge-case rows from `odd_rows`."""
    data_dir = tmp_path_factory.mktemp("odd")
    for table, edge_case_rows in (
        (tables.POSTS, odd_rows.posts()),
        (tables.POST_DELETES, odd_rows.deletes()),
        (tables.FEED_LINES, odd_rows.lines()),
        (tables.RELAY_MESSAGES, odd_rows.messages()),
        (tables.LANG_DIM, []),
        (tables.LANG_BLACKLIST, []),
    ):
        write_table(
            data_dir, table, pq.read_table(table.path(samples / "sf0.001")).to_pylist()
        )
        write_table(data_dir, table, edge_case_rows)
    return str(data_dir)


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    """A new output folder."""
    return Folder(spark, str(tmp_path / "output"))
