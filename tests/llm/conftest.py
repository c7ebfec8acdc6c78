import pytest

from tests.support import settings


@pytest.fixture(scope="session")
def sample(data_root):
    """Return the directory of the 1,000-document sample corpus."""
    return data_root / "sf0.01"


@pytest.fixture
def uncoalesced(spark):
    """Simulate large tables by using more shuffle partitions and disabling coalescing and auto-broadcast joins."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 12,
    }
    with settings(spark, conf):
        yield
