"""Fixtures of the corpus tests."""

import os

import pytest


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
