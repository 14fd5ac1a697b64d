from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokehouse.lakehouse import MERGE_LAYOUTS, Lakehouse
from spokehouse.session import build_session
from tests.edge_data import write_edge_data, write_empty_data

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving time to expose time-zone-dependent results.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds DataFrames from literal rows. Uses Arrow so later scans need no Python worker."""

    def create_df(rows, schema: str) -> DataFrame:
        spark_schema = StructType.fromDDL(schema)
        records = [dict(zip(spark_schema.names, row)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
        )

    return create_df


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def edge_dir(tmp_path_factory) -> str:
    return write_edge_data(tmp_path_factory.mktemp("edge"))


@pytest.fixture(scope="session")
def nan_dir(tmp_path_factory) -> str:
    return write_edge_data(tmp_path_factory.mktemp("nan"), seed=8, with_nan_sales=True)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_data(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request) -> str:
    """Resolve the data directory fixture named by an indirect parameter."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def house(spark) -> Lakehouse:
    return Lakehouse.isolated(spark, MERGE_LAYOUTS)


@pytest.fixture
def landing(tmp_path) -> Path:
    return tmp_path / "landing area+1"
