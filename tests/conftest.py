"""Shared fixtures for the Spark session and sample tables."""

import os
from pathlib import Path

import pandas as pd
import pytest

from emberline.session import build_session, temporary_settings
from tests.messy import write_messy_dataset
from tests.scale import LARGE_INPUT_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            # Tests run hundreds of short queries, so the JVM's C1 JIT compiler is sufficient.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with temporary_settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_plan(request):
    """Run a test with both the small-input and the large-input query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_messy_dataset(tmp_path_factory.mktemp("messy"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def people(sample_dir) -> pd.DataFrame:
    """Return the sample respondents as a pandas DataFrame with `flag` and `held_out` columns."""
    respondents = pd.read_parquet(f"{sample_dir}/respondents.parquet")
    return respondents.assign(
        flag=(
            respondents.burnout_score >= respondents.burnout_score.quantile(0.75)
        ).astype(int),
        held_out=respondents.respondent_id.str.endswith(("0", "1")),
    )
