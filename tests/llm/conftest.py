import pytest

from spellgrid.llm import frames


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Disable broadcasting so that every lookup uses the salted join for large tables."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
