from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from hirehouse.plans.storage import Storage
from hirehouse.session import build_session, session_settings
from tests import awkward_tables
from tests.support import STRESS_TEST_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # The suite runs thousands of tiny queries, too short to benefit from the C2 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def harsh(spark) -> Iterator[SparkSession]:
    """Yield the session with stress-test settings: tiny slices, no auto-broadcast joins and a time zone with DST."""
    with session_settings(spark, STRESS_TEST_SETTINGS):
        yield spark


@pytest.fixture
def storage(spark) -> Storage:
    return Storage.fresh(spark)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), with_rows=False)
