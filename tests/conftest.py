from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from crosswake.session import build_session
from crosswake.sources.inputs import Inputs
from crosswake.sources.warehouse import Warehouse
from tests import awkward
from tests.compare import sample_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone with DST, since no result may depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def other_warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "other"))


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(folder, awkward.make_tables(seed=1))
    return str(folder)


@pytest.fixture(scope="session")
def awkward_inputs(spark, awkward_folder) -> Inputs:
    return Inputs(spark, awkward_folder)


@pytest.fixture(scope="session")
def sample_inputs(spark) -> Inputs:
    return Inputs(spark, sample_folder("sf0.01"))


def pytest_collection_modifyitems(items) -> None:
    items.sort(key=lambda item: item.get_closest_marker("background") is not None)


@pytest.fixture(scope="session", autouse=True)
def background_work(request):
    """Submit the jobs of tests marked `background` up front; the tests themselves run last.

    Jobs this small leave most cores idle, so they finish while the other tests run.
    They use a separate Spark session to isolate them from tests that change settings.
    """
    background_items = [
        item for item in request.session.items if item.get_closest_marker("background")
    ]
    if not background_items:
        yield {}
        return
    session = request.getfixturevalue("spark").newSession()
    folder = request.getfixturevalue("awkward_folder")
    pool = ThreadPoolExecutor(max_workers=3)
    yield {
        item: pool.submit(
            item.get_closest_marker("background").args[0],
            session,
            folder,
            **item.callspec.params
        )
        for item in background_items
    }
    pool.shutdown(cancel_futures=True)
