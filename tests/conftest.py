import os
from pathlib import Path

import pytest

from swathmart.operators import joins
from tests.support import awkward
from tests.support.sessions import create_local_session, create_no_broadcast_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the sample data directory, which has one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward.write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def salting_spark(spark, monkeypatch):
    """Return a session that forces the large-data code paths: no broadcasts, and salted hot keys."""
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    return create_no_broadcast_session(spark)
