"""Fixtures for the corpus operator tests."""

import pytest

from tests.support.fixtures import get_sample_dir


@pytest.fixture(scope="session")
def corpus_dir():
    return str(get_sample_dir())
