import pytest

from tallyhouse.llm import staging
from tests.support import settings


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins so every join uses the same strategy as it would on a large corpus."""
    monkeypatch.setattr(staging, "BROADCAST_SIZE", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
