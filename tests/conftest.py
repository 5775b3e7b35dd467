"""Shared pytest fixtures: a local Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from uuid import uuid4

import duckdb
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from somnolake.operators.skew import HOT_ROWS_SETTING
from somnolake.session import start_session
from somnolake.storage.folders import Folder
from somnolake.warehouse import Warehouse
from tests.support.compare import open_duckdb
from tests.support.odd_data import write_edge_case_data
from tests.support.plans import get_physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone far from UTC to expose time zone dependencies."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.session.timeZone": "America/Toronto",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def small_keys_are_hot(setting: Callable[[str, str], None]) -> None:
    """Lower the hot key threshold to 12 rows so that small tables exercise skew handling."""
    setting(HOT_ROWS_SETTING, "12")


@pytest.fixture
def plain_shuffles(setting: Callable[[str, str], None]) -> None:
    """Disable auto-broadcast to mimic large tables, and AQE to prevent partition rebalancing."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_data(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample", "odd"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize over the sample data and the edge-case data, the latter with skew handling."""
    if request.param == "odd":
        request.getfixturevalue("small_keys_are_hot")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def database(data_dir: str) -> Iterator[duckdb.DuckDBPyConnection]:
    with open_duckdb(data_dir) as connection:
        yield connection


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path / "store"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid4().hex[:12]}")
