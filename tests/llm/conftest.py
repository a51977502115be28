"""Fixture for the sample corpus directory."""

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def sample(samples: Path, pytestconfig: pytest.Config) -> Path:
    return samples / pytestconfig.getoption("sample")
