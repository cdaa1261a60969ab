"""Fixtures for the corpus tests."""

import pytest

from gridprep.llm import corpus


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Disable the broadcast threshold so that every join uses the large-corpus code path."""
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", -1)
