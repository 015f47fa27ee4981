import pytest

from reeltally.session import create_local_session
from tests.awkward_dataset import write_dataset
from tests.support import LARGE_DATA_SETTINGS, get_dataset_dir, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a large UTC offset, to catch results that depend on the time zone.

    JIT compilation is limited to the fast C1 tier, which suits many small jobs.
    """
    session = create_local_session(
        settings={
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return get_dataset_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_dataset_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def as_if_large(spark):
    """Run a test with automatic broadcast joins disabled and a low hot-key threshold."""
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def either_scale(request):
    """Run a test once on the default code paths and once on the large-scale ones."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")
