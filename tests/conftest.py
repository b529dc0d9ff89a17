import os
import shutil
from collections.abc import Iterator
from pathlib import Path
from urllib.parse import quote

import pytest
from pyspark.sql import DataFrame, SparkSession

from deedlake.lake import Lake
from deedlake.session import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS, build_session
from tests import brute_force, messy


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            # Retry a failed task once, to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a data directory of realistic sample tables."""
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Create a small data directory of mostly malformed and edge-case rows."""
    return messy.write(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def downloads_dir(messy_dir, tmp_path_factory) -> str:
    """Create a variant of ``messy_dir`` with catalogs and archives stored as individual files."""
    folder = tmp_path_factory.mktemp("downloads")
    for name, suffix in {"catalogs": ".json", "archives": ""}.items():
        (folder / name).mkdir()
        for key, content in map(dict.values, brute_force.table(messy_dir, name)):
            data = content.encode() if isinstance(content, str) else content or b"-"
            (folder / name / (quote(key, safe="") + suffix)).write_bytes(data)
    for name in ("zone_snapshots", "market_snapshots"):
        shutil.copy(Path(messy_dir, f"{name}.parquet"), folder)
    return str(folder)


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def limits(spark):
    """Yield a function that lowers the size limits so small inputs exercise skew handling."""

    def set_limits(group_rows: int, broadcast_rows: int = 1000) -> None:
        spark.conf.set(MAX_GROUP_ROWS, group_rows)
        spark.conf.set(MAX_BROADCAST_ROWS, broadcast_rows)

    yield set_limits
    spark.conf.unset(MAX_GROUP_ROWS)
    spark.conf.unset(MAX_BROADCAST_ROWS)


@pytest.fixture
def checkpointed(spark, monkeypatch) -> list[DataFrame]:
    """Capture the DataFrames checkpointed in a test, since the final plan omits their lineage."""
    captured_dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: captured_dfs.append(df) or original_checkpoint(df),
    )
    return captured_dfs
