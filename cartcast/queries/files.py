"""Queries that ingest the landing zone files archived in `csv_files`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.plans import ingest, prepare
from cartcast.queries import sql
from cartcast.queries.season import TARGET_DAY
from cartcast.session import make_scratch_path
from cartcast.sources.landing import ArchivedFiles
from cartcast.sources.tables import load_table


def _files(spark: SparkSession, data_dir: str, kind: str) -> ArchivedFiles:
    return ArchivedFiles(
        load_table(spark, data_dir, "csv_files").filter(F.col("file_kind") == kind)
    )


_WITH_LINES = rf"""
WITH texts AS (
    SELECT file_name, file_kind, list_filter(regexp_split_to_array(file_text, '\r?\n'), lambda x: x <> '') AS parts
    FROM csv_files),
lines AS (
    SELECT file_name, file_kind, string_split(parts[1], ',') AS header,
           unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM texts),
records AS (
    SELECT file_name, file_kind, string_split(line, ',') AS fields,
           fields[list_position(header, 'user_id')] AS user_text,
           fields[list_position(header, 'item_id')] AS item_text,
           fields[list_position(header, 'behavior_type')] AS code_text,
           fields[list_position(header, 'time')] AS event_time
    FROM lines
    WHERE line_no > 1 AND len(fields) = len(header) AND regexp_full_match(item_text, '[0-9]{{1,18}}')),
listings AS (SELECT try_cast(item_text AS BIGINT) AS item_id FROM records WHERE file_kind = 'catalog'),
actions AS (
    SELECT file_name, try_cast(user_text AS BIGINT) AS user_id, try_cast(item_text AS BIGINT) AS item_id,
           try_cast(code_text AS INT) AS behavior_type, event_time
    FROM records
    WHERE file_kind = 'log' AND regexp_full_match(user_text, '[0-9]{{1,18}}')
      AND code_text IN ('1', '2', '3', '4') AND {sql.EVENT_HOUR} IS NOT NULL)"""


def ingest_behavior_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all behaviour files into typed events. Invalid records are quarantined."""
    output_dir = make_scratch_path(spark, "behavior_files")
    return ingest.load_behavior_files(
        spark, _files(spark, data_dir, "log"), output_dir
    ).accepted


INGEST_BEHAVIOR_FILES_SQL = f"""{_WITH_LINES}
SELECT file_name, user_id, item_id, behavior_type, {sql.EVENT_HOUR} AS event_hour, event_hour::DATE AS time_day
FROM actions"""


def ingest_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all catalogue files and count listings per item. Invalid records are quarantined."""
    output_dir = make_scratch_path(spark, "catalog_files")
    return ingest.load_catalog_files(
        _files(spark, data_dir, "catalog"), output_dir
    ).accepted


INGEST_CATALOG_FILES_SQL = (
    f"{_WITH_LINES} SELECT item_id, count(*) AS listings FROM listings GROUP BY ALL"
)


def import_saved_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the predicted pairs, embedded metrics and invalid lines in each saved result file."""
    return ingest.import_saved_runs(
        _files(spark, data_dir, "run"), make_scratch_path(spark, "saved_runs")
    )


def _last_metric_sql(label: str) -> str:
    is_metric = rf"regexp_full_match(line, 'test {label}:[0-9]+\.[0-9]+')"
    return f"(arg_max(split_part(line, ':', 2), line_no) FILTER ({is_metric}))::DOUBLE"


IMPORT_SAVED_RUNS_SQL = rf"""{_WITH_LINES},
kinds AS (
    SELECT *, regexp_full_match(line, '[0-9]{{1,18}},[0-9]{{1,18}}') AS is_pair,
           regexp_full_match(line, 'test (f1|weightedPrecision|weightedRecall):[0-9]+\.[0-9]+') AS is_metric
    FROM lines WHERE line <> 'user_id,item_id')
SELECT file_name, count(*) FILTER (is_pair) AS pair_lines,
       count(DISTINCT CASE WHEN is_pair THEN string_split(line, ',')::BIGINT[] END) AS distinct_pairs,
       count(*) FILTER (NOT is_pair AND NOT is_metric) AS bad_lines,
       {_last_metric_sql("f1")} AS weighted_f1,
       {_last_metric_sql("weightedPrecision")} AS weighted_precision,
       {_last_metric_sql("weightedRecall")} AS weighted_recall
FROM csv_files LEFT JOIN kinds USING (file_name) WHERE csv_files.file_kind = 'run' GROUP BY ALL"""


def prepare_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training, test and scoring tables from landing zone files in resumable stages."""
    files = _files(spark, data_dir, "log"), _files(spark, data_dir, "catalog")
    return prepare.prepare_from_files(
        spark, *files, TARGET_DAY, make_scratch_path(spark, "prepared")
    )


PREPARE_FROM_FILES_SQL = f"""{_WITH_LINES},
events AS MATERIALIZED ({sql.select_events("actions", "item_id IN (FROM listings)")})
SELECT 'train' AS dataset, * FROM {sql.totals_subquery("2014-12-17")}
UNION ALL SELECT 'test', * FROM {sql.totals_subquery("2014-12-18")}
UNION ALL SELECT 'predict', * REPLACE (NULL AS label_purchases, NULL AS label) FROM {sql.totals_subquery("2014-12-19")}"""
