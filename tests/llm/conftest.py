import pytest

from wardbook.llm import frames


@pytest.fixture
def no_broadcasts(configure, monkeypatch):
    """Disable broadcast joins to simulate lookup tables that are too large to broadcast."""
    monkeypatch.setattr(frames, "_BROADCAST_ROWS", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
