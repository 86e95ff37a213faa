from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cartcast.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "cartcast tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "2m",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    yield session
    session.stop()


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
