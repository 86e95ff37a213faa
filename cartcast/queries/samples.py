"""Queries on externally prepared example tables, which store numeric values as strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions.numbers import readable_count, readable_label
from cartcast.models import encoding
from cartcast.operators import prepared, sampling
from cartcast.operators.examples import project_model_columns, with_features
from cartcast.queries import sql
from cartcast.queries.season import (
    POOLED_SAMPLES,
    load_sample_examples,
    load_sample_rows,
)
from cartcast.reports.audits import compute_sample_overlap
from cartcast.schema import FEATURE_COLUMNS, PAIR_KEY
from cartcast.session import materialize
from cartcast.sources.tables import load_table, run_sql_with_views


def read_example_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all prepared examples with typed columns and an `is_complete` flag."""
    return prepared.mark_incomplete(
        prepared.coerce_numeric(load_table(spark, data_dir, "sampled_examples"))
    )


READ_EXAMPLE_TABLE_SQL = f"""
SELECT *, {sql.HAS_IDS_AND_COUNTS} AND label IS NOT NULL AS is_complete FROM (
    SELECT row_id, sample_name, user_id, item_id, {sql.parse_count_columns("type_4_x")},
           if(coalesce(type_4_y, '') = '', 0, {sql.parse_count("type_4_y")}) AS label_purchases,
           CASE {sql.parse_count("labels")} WHEN 0 THEN 0 WHEN 1 THEN 1 END::DOUBLE AS label
    FROM sampled_examples)"""


def pooled_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the `train_features` and `test_features` views and union their labels and feature vectors."""
    views = {
        f"{name}_features": with_features(load_sample_examples(spark, data_dir, [name]))
        for name in POOLED_SAMPLES
    }
    pooled_df = run_sql_with_views(
        spark, "TABLE train_features UNION ALL TABLE test_features", **views
    )
    return project_model_columns(pooled_df, ["row_id", "sample_name"])


POOLED_FEATURE_VECTORS_SQL = f"""
SELECT row_id, sample_name, label, [{sql.FEATURE_COLUMNS}] AS features FROM {sql.POOLED_EXAMPLES}"""


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each sample's labels by descending frequency."""
    label = readable_count(F.col("labels")).alias("label")
    labels_df = load_table(spark, data_dir, "sampled_examples").select(
        "sample_name", label
    )
    return encoding.index_labels(labels_df, "sample_name")


INDEX_LABELS_SQL = f"""
SELECT sample_name, label, count(*) AS examples,
       (row_number() OVER (PARTITION BY sample_name ORDER BY count(*) DESC, label) - 1)::INT AS label_index
FROM {sql.PARSED_SAMPLES} WHERE label IS NOT NULL GROUP BY sample_name, label"""


def index_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode candidate features as category indices where they have low cardinality in the pooled examples."""
    candidates_df = prepared.prepared_candidates(
        load_table(spark, data_dir, "scoring_examples")
    )
    return encoding.index_features(
        load_sample_examples(spark, data_dir), candidates_df
    ).select("row_id", *FEATURE_COLUMNS)


INDEX_FEATURES_SQL = f"""
WITH known AS (
    SELECT *, row_number() OVER (PARTITION BY feature ORDER BY value <> 0, value) - 1 AS category
    FROM (SELECT DISTINCT feature, value
          FROM {sql.POOLED_EXAMPLES} UNPIVOT (value FOR feature IN ({sql.FEATURE_COLUMNS})))),
candidates AS (
    SELECT row_id, {sql.FEATURE_EXPRS}
    FROM (SELECT row_id, user_id, item_id, {sql.parse_count_columns("type_4")} FROM scoring_examples)
    WHERE {sql.HAS_IDS_AND_COUNTS} AND type_4 < 5),
recoded AS (
    SELECT row_id, feature, if(feature IN (SELECT feature FROM known WHERE category >= 20), value, category) AS code
    FROM (FROM candidates UNPIVOT (value FOR feature IN ({sql.FEATURE_COLUMNS})))
    LEFT JOIN known USING (feature, value))
SELECT row_id, {", ".join(f"max(code) FILTER (feature = '{name}') AS {name}" for name in FEATURE_COLUMNS)}
FROM recoded GROUP BY row_id HAVING count(code) = 9"""


def split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically split the pooled examples 70/30 by user-item pair."""
    return sampling.split_examples(
        load_sample_rows(spark, data_dir)
        .select("row_id", *PAIR_KEY)
        .dropna(subset=PAIR_KEY)
    )


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sample's examples to five folds, stratified by label."""
    label = readable_label(F.col("labels")).alias("label")
    labelled_df = (
        load_table(spark, data_dir, "sampled_examples")
        .select("row_id", "sample_name", label)
        .dropna()
    )
    return sampling.assign_folds(
        materialize(labelled_df), ["row_id"], strata=["sample_name", "label"]
    )


def train_test_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure leakage between prepared samples by counting rows with shared pairs and identical examples."""
    return compute_sample_overlap(load_table(spark, data_dir, "sampled_examples"))


TRAIN_TEST_OVERLAP_SQL = f"""
WITH usable AS MATERIALIZED (
    SELECT sample_name, [user_id, item_id] AS pair, [{sql.COUNT_COLUMNS}, label] AS numbers
    FROM {sql.PARSED_SAMPLES} WHERE {sql.HAS_IDS_AND_COUNTS} AND label IS NOT NULL)
SELECT a.sample_name AS sample_a, sample_b, count(*) AS rows_a,
       count(*) FILTER (EXISTS (FROM usable b WHERE b.sample_name = sample_b AND b.pair = a.pair))
           AS same_pair_rows,
       count(*) FILTER (EXISTS (FROM usable b WHERE b.sample_name = sample_b AND b.pair = a.pair
                                                AND b.numbers = a.numbers)) AS identical_rows
FROM usable a JOIN (SELECT DISTINCT sample_name AS sample_b FROM usable) ON a.sample_name <> sample_b
GROUP BY a.sample_name, sample_b"""
