"""Spark session helpers and the shared scratch directory, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")
R = TypeVar("R")

MAX_CONCURRENT_JOBS = 12

ROWS_PER_TASK_SETTING = "spark.cartcast.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000
MIN_ROWS_PER_TASK = 20_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "cartcast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. The library also works with any existing session."""
    conf = SparkConf().setAll(list({**SESSION_DEFAULTS, **(settings or {})}.items()))
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_session_conf(rows: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind `rows` to a cloned session with `settings` applied. Concurrent jobs are unaffected."""
    spark = rows.sparkSession
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(settings)
    )
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(cloned_session._jsparkSession, rows._jdf.logicalPlan()),
        cloned_session,
    )


def get_scratch_root(spark: SparkSession) -> str:
    """The shared folder named in `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="cartcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_root(spark).rstrip('/')}/cartcast/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory to avoid recomputation and survive executor loss."""
    get_scratch_root(rows.sparkSession)
    # toDF assigns new expression IDs to the columns. Without it Spark can fail to join the checkpoint to its source.
    return rows.toDF(*rows.columns).checkpoint()


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the initial number of shuffle partitions for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(rows: DataFrame, weight_column: str | None = None) -> int:
    """Count `rows` and return enough partitions to use the cores, with at most `spark.cartcast.rowsPerTask` rows each.

    Spark sizes tasks by compressed bytes, a poor estimate of the memory that narrow rows need in an aggregation.
    For pre-aggregated input, `weight_column` holds the number of original rows that each row represents.
    """
    spark = rows.sparkSession
    n_rows = (
        rows.count()
        if weight_column is None
        else rows.agg(F.zeroifnull(F.sum(weight_column))).first()[0]
    )
    max_rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    return max(
        -(-n_rows // max_rows_per_task),
        min(spark.sparkContext.defaultParallelism, n_rows // MIN_ROWS_PER_TASK + 1),
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so that reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply `func` to each item, submitting the Spark jobs concurrently under the caller's job group."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
