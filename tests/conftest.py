import os
from pathlib import Path

import pytest

from pitchmart import schemas
from pitchmart.session import build_session, using_settings
from tests import awkward, league
from tests.support import LARGE_DATA_SETTINGS, write_landed_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny stages, where the optimizing JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # DST transitions in this zone skip midnight, which exposes results that depend on the time zone.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    # Retry failed tasks once to mimic a cluster.
    return build_session("local[*,2]", settings)


@pytest.fixture
def as_if_large(spark):
    with using_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request, spark):
    with using_settings(
        spark, LARGE_DATA_SETTINGS if request.param == "as_if_large" else {}
    ):
        yield


@pytest.fixture(scope="session")
def small_sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def league_dir(tmp_path_factory) -> str:
    return _write_landing_dir(tmp_path_factory.mktemp("league"), league.TABLES)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return _write_landing_dir(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return _write_landing_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def data_dir(tmp_path) -> str:
    return str(tmp_path / "landing")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


def _write_landing_dir(landing_dir: Path, tables: dict) -> str:
    for table_name in schemas.LANDED_TABLES:
        write_landed_file(landing_dir, table_name, tables.get(table_name, []))
    return str(landing_dir)
