"""Schemas of the Parquet input tables, and helpers to load, write, register and query tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartcast.schema import ACTION_DDL, COUNT_COLUMNS, DELIVERY_DDL, PAIR_DDL, build_ddl
from cartcast.sources.folders import Folder

SOURCE_FILE = "_source.txt"
LABELLED_TEXT_COLUMNS = ["type_1", "type_2", "type_3", "type_4_x", "type_4_y", "labels"]

# The columns read from each input table. Any additional columns are ignored.
TABLE_SCHEMAS = {
    "behavior_log": ACTION_DDL,
    "behavior_feed": DELIVERY_DDL,
    "item_catalog": "item_id bigint",
    "catalog_updates": "update_id bigint, item_id bigint, change_type string, updated_at timestamp_ntz",
    "csv_files": "file_name string, file_kind string, file_text string",
    "sampled_examples": f"row_id bigint, sample_name string, {PAIR_DDL}, {build_ddl(LABELLED_TEXT_COLUMNS, 'string')}",
    "scoring_examples": f"row_id bigint, {PAIR_DDL}, {build_ddl(COUNT_COLUMNS, 'string')}",
    "past_runs": "run_id bigint, target_day date",
    "past_predictions": f"run_id bigint, {PAIR_DDL}, prediction double",
    "past_holdouts": f"run_id bigint, fold int, {PAIR_DDL}, label double, prediction double, probability double",
}


def require_columns(df: DataFrame, columns: Sequence[str], source: str) -> None:
    """Raise a ValueError identifying `source` if `df` is missing any of `columns`."""
    if missing := [name for name in columns if name not in df.columns]:
        raise ValueError(f"{source} lacks the columns {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: str, source: str) -> DataFrame:
    """Select the columns of `schema` by name and cast them. Raise an error identifying `source` if any is missing."""
    fields = StructType.fromDDL(schema)
    require_columns(df, fields.names, source)
    return df.select([F.col(field.name).cast(field.dataType) for field in fields])


def get_table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the named table under `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load `<data_dir>/<name>.parquet` and conform it to its schema in `TABLE_SCHEMAS`."""
    return conform_to_schema(
        spark.read.parquet(get_table_path(data_dir, name)), TABLE_SCHEMAS[name], name
    )


def build_overwrite_writer(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer that overwrites the entire table.

    Rebalancing writes a small partition as one file and splits a large one across multiple tasks.
    """
    balanced_df = df.hint("rebalance", *partition_by) if partition_by else df
    return (
        balanced_df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the table at `path` and read it back. CSV output includes a header."""
    build_overwrite_writer(df, partition_by).save(path, file_format, header=True)
    return df.sparkSession.read.load(path, file_format, df.schema, header=True).select(
        df.columns
    )


def checkpoint_stage(
    folder: Folder,
    schema: str,
    build: Callable[[], DataFrame],
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    source: str = "",
) -> DataFrame:
    """Return a job stage's output table, building it unless a previous attempt completed with the same `source`."""
    if not (folder.is_finished() and folder.read_text(SOURCE_FILE) == source):
        write_table(
            conform_to_schema(build(), schema, folder.path),
            folder.path,
            partition_by,
            file_format,
        )
        folder.write_text(SOURCE_FILE, source)
        folder.mark_finished()
    return conform_to_schema(
        folder.spark.read.load(folder.path, file_format, schema, header=True),
        schema,
        folder.path,
    )


def create_table_as(df: DataFrame, name: str, path: str) -> DataFrame:
    """Save `df` at `path` as the catalog table `name`, and return that table."""
    # Use an absolute URI: the catalog would resolve a relative path against the warehouse directory.
    build_overwrite_writer(df).saveAsTable(
        name, "parquet", path=Folder(df.sparkSession, path).uri()
    )
    return df.sparkSession.table(name)


def run_sql_with_views(
    spark: SparkSession, query: str, **views: DataFrame
) -> DataFrame:
    """Register the DataFrames as temporary views and run `query`. The views last for the rest of the session."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
