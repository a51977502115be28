"""Shared fixtures for Spark sessions and test data directories."""

import os
import re
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from linekeeper.operators.running import HOT_GROUP_SETTING
from linekeeper.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_tables


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--sample", default="sf0.01", help="subfolder of TEST_DATA_DIR to check on"
    )
    parser.addoption("--seed", default=1, type=int, help="seed of the awkward tables")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", spark_conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a non-UTC session that forces small tables through the large-table code paths."""
    session = spark.newSession()
    session.conf.set(HOT_GROUP_SETTING, "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the root directory of the sample tables for all scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(spark, samples, pytestconfig, tmp_path_factory) -> dict[str, str]:
    """Return the directories of the datasets every job is tested against, keyed by name."""
    edge_case_tables = generate_edge_case_tables(pytestconfig.getoption("seed"))
    return {
        "sample": str(samples / pytestconfig.getoption("sample")),
        "awkward": write_tables(tmp_path_factory.mktemp("awkward"), **edge_case_tables),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["sample", "awkward", "empty"])
def dataset(request: pytest.FixtureRequest) -> str:
    return request.param


@pytest.fixture
def data_dir(dataset: str, folders: dict[str, str]) -> str:
    return folders[dataset]


@pytest.fixture
def tables(spark: SparkSession, tmp_path: Path) -> Callable[..., str]:
    """Provide a factory that writes rows as input tables to a new directory and returns it."""
    counter = count()
    return lambda **rows: write_tables(tmp_path / f"tables-{next(counter)}", **rows)


@pytest.fixture
def shuffles(monkeypatch, capsys) -> Callable[[], list[float]]:
    """Provide a function that returns per-shuffle row counts for the writes since its last call."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.collect()
        writer._df.explain("formatted")
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    row_count_pattern = re.compile(r"ShuffleQueryStage .*rowCount=([^)]+)\)")
    return lambda: [
        float(row_count)
        for row_count in row_count_pattern.findall(capsys.readouterr().out)
    ]


@pytest.fixture
def out_dir(tmp_path: Path) -> str:
    return str(tmp_path / "out")
