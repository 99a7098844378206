import pytest

from orderloom.llm import documents
from tests.building import settings
from tests.llm.corpus import LARGE_DATA_SETTINGS


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force small inputs through the large-data code path: shuffle joins and multiple range partitions."""
    monkeypatch.setattr(documents, "BROADCAST_ROWS", -1)
    with settings(spark, LARGE_DATA_SETTINGS):
        yield
