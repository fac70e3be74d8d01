"""Fixtures for the corpus tests."""

import pytest

from tarnflow.operators.joins import BROADCAST_LIMIT_SETTING, GROUP_LIMIT_SETTING


@pytest.fixture
def nothing_fits_a_broadcast(setting):
    """Force every join to use the salted shuffle path intended for large lookup tables and hot keys."""
    setting(BROADCAST_LIMIT_SETTING, "0")
    setting(GROUP_LIMIT_SETTING, "20")
