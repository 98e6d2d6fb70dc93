import os

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_feeds
from tests.building import write_feeds
from tests.large_feeds import make_events_with_long_ids
from tillhouse.incremental import events
from tillhouse.session import STARTUP_SETTINGS, configure_session
from tillhouse.sources import tables
from tillhouse.sources.feeds import FeedReader
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = STARTUP_SETTINGS | {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    return configure_session(session)


@pytest.fixture
def override(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def tables_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder that holds sf0.01 and sf0.1.")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(tables_dir):
    return os.path.join(tables_dir, "sf0.01")


@pytest.fixture(scope="session")
def large_dir(tables_dir):
    return os.path.join(tables_dir, "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_feeds(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_feeds(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["awkward_dir", "empty_dir", "small_dir"])
def data_dir(request):
    """Parametrize a test over the edge-case, empty and realistic datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def large_feeds(spark, tmp_path, monkeypatch):
    """Return a reader for events with long ids, lowering thresholds to force large-input paths."""
    monkeypatch.setattr(tables, "MIN_GROUPED_ROWS", 1)
    monkeypatch.setattr(events, "MIN_SIFTED_COPIES", 1)
    return FeedReader(
        spark, write_feeds(tmp_path / "feeds", web_events=make_events_with_long_ids())
    )
