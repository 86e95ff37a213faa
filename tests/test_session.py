from pathlib import Path
from unittest.mock import Mock

import pytest

from cartcast.queries import runs
from cartcast.session import (
    run_concurrently,
    make_scratch_path,
    get_scratch_root,
    session_settings,
)
from tests.support import assert_matches_sql, data_dir


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.side_effect = {"spark.checkpoint.dir": checkpoint_dir}.get
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_path_uses_configured_checkpoint_dir():
    spark = make_mock_session("yarn", "hdfs:///shared/")
    first_path = make_scratch_path(spark, "folds")
    second_path = make_scratch_path(spark, "folds")
    assert (
        first_path.startswith("hdfs:///shared/cartcast/folds-")
        and first_path != second_path
    )
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_mock_session("yarn", None))


def test_scratch_root_falls_back_to_temp_dir_in_local_mode():
    assert Path(get_scratch_root(make_mock_session("local[2]", None))).is_dir()


def test_materialized_totals_join_to_source_with_aqe_disabled(spark):
    tables = data_dir("sf0.001")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_matches_sql(
            runs.run_majority_vote(spark, tables), runs.RUN_MAJORITY_VOTE_SQL, tables
        )


def test_run_concurrently_preserves_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("cartcast.test", "inherited")

    def run_job(num_rows: int) -> tuple:
        return spark.range(num_rows).count(), sc.getLocalProperty("cartcast.test")

    assert run_concurrently(spark, run_job, [3, 1]) == [
        (3, "inherited"),
        (1, "inherited"),
    ]
