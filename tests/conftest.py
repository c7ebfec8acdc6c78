import os
from pathlib import Path

import pytest

from hitwatch.session import build_session
from hitwatch.sources.tables import load_log
from tests.support import LARGE_INPUT_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Deliberately use a non-UTC session time zone: no result may depend on it.
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # These settings only reduce the overhead of running thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_log(spark, data_root):
    """Load a sample access log with two weeks of requests to one site."""
    return load_log(spark, str(data_root / "sf0.1"))


@pytest.fixture
def as_if_huge(spark):
    """Force the code paths used for large inputs."""
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(params=["small", "huge"])
def any_size(request, spark):
    """Parametrize a test over the small-input and large-input code paths."""
    with settings(spark, LARGE_INPUT_CONF if request.param == "huge" else {}):
        yield
