"""Shared fixtures: a session-scoped SparkSession, sample data paths and size threshold overrides."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from cohortwatch.ml import baseline, preparation
from cohortwatch.operators import harmonize, joins, quantiles, ranking
from cohortwatch.session import build_session

# Each example runs a Spark job over a long list of values, so limit the examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=5,
    phases=[Phase.explicit, Phase.generate],
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower every size threshold so that small tables exercise the code paths for very large ones."""
    monkeypatch.setattr(ranking, "MAX_UNSLICED_ROWS", 3)
    monkeypatch.setattr(ranking, "ROWS_PER_SLICE", 7)
    monkeypatch.setattr(harmonize, "COMMON_HEADER_ROWS", 1)
    monkeypatch.setattr(baseline, "MAX_NEWTON_WIDTH", 0)
    monkeypatch.setattr(preparation, "MAX_DENSE_WIDTH", 0)
    monkeypatch.setattr(quantiles, "MAX_VALUES_IN_ONE_TASK", 2)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)


@pytest.fixture(params=["small", "huge"])
def at_any_size(request):
    """Run the test once with the default size thresholds and once with ``as_if_huge``."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
