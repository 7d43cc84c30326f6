import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from voltwarden.plans.slices import MIN_ROWS_SETTING
from voltwarden.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session whose time zone has a half-hour offset and DST, to catch time zone bugs.

    Results must not depend on the session time zone. Each task may be retried once, as it would be
    after executor loss.
    """
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.log.level": "OFF",
    }
    return build_session("tests", "local[*, 2]", settings)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, small_dir: str) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, models_from=small_dir)
    return str(data_dir)


@pytest.fixture
def finely_sliced(spark: SparkSession) -> Iterator[None]:
    """Lower the row threshold so that small inputs are sliced like large tables."""
    spark.conf.set(MIN_ROWS_SETTING, "1")
    yield
    spark.conf.unset(MIN_ROWS_SETTING)
