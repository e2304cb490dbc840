import os
from pathlib import Path

import pytest

from reelrank.session import build_session
from tests import sites
from tests.sites import TIGHT_LIMITS, settings

pytest.register_assert_rewrite("tests.comparison")

# The test tables are tiny, so the optimizing JIT compiler would cost more time than it saves.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "reelrank tests",
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.log.level": "ERROR",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a large UTC offset to catch jobs that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def tight_limits(spark):
    with settings(spark, TIGHT_LIMITS):
        yield


@pytest.fixture(params=["roomy", "tight"])
def any_limits(request):
    """Run a test with the default limits and again with tight limits."""
    if request.param == "tight":
        request.getfixturevalue("tight_limits")


def get_test_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_site() -> str:
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def site() -> str:
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_site(tmp_path_factory) -> str:
    return sites.write_input_tables(
        tmp_path_factory.mktemp("odd"), **sites.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_site(tmp_path_factory) -> str:
    return sites.write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "warehouse")
