"""Shared fixtures. TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fundloom.session import CHECKPOINT_DIR_SETTING, build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_raw_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "fundloom-tests",
        {
            # Allow two attempts per task so that tests can exercise task retries.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_raw_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_raw_folder(tmp_path_factory.mktemp("empty"))
