import math

import pytest
from pyspark.sql import functions as F

from cartcast.operators.sampling import (
    assign_folds,
    downsample_negatives,
    split_examples,
)
from cartcast.queries import samples, sql, windows
from cartcast.schema import PAIR_KEY
from cartcast.session import session_settings
from tests.support import data_dir, connect_duckdb, rows

POSITIVES, EXAMPLES = 400, 20_000


@pytest.fixture
def examples(spark):
    """Return skewed examples in which item 0 accounts for a third of the user-item pairs."""
    row_id = F.col("id")
    return spark.range(EXAMPLES).select(
        row_id.alias("user_id"),
        F.when(row_id % 3 == 0, 0).otherwise(row_id % 101 + 1).alias("item_id"),
        (row_id < POSITIVES).cast("double").alias("label"),
    )


def test_downsampling_keeps_all_positives_and_approximates_negative_ratio(examples):
    sampled_pdf = downsample_negatives(examples, [10, 20, 60]).toPandas()
    users_by_ratio = {
        ratio: set(sample.user_id) for ratio, sample in sampled_pdf.groupby("ratio")
    }
    assert (
        set(range(POSITIVES))
        < users_by_ratio[10]
        < users_by_ratio[20]
        < users_by_ratio[60]
        == set(range(EXAMPLES))
    )
    for ratio in (10, 20):
        assert abs(
            len(users_by_ratio[ratio]) - POSITIVES - ratio * POSITIVES
        ) < 5 * math.sqrt(ratio * POSITIVES)


def test_downsampling_handles_single_class_input(examples):
    assert downsample_negatives(examples.where("label = 0"), [10]).isEmpty()
    assert downsample_negatives(examples.where("label = 1"), [10]).count() == POSITIVES


@pytest.mark.parametrize("part", ["true", "item_id = 0", "label = 1"])
def test_holdout_fraction_is_preserved_in_subsets_after_downsampling(examples, part):
    splits = (
        split_examples(downsample_negatives(examples, [10])).where(part).toPandas().side
    )
    assert abs((splits == "holdout").mean() - 0.3) < 2.5 / math.sqrt(len(splits))


def test_folds_differ_by_at_most_one_row_per_class(examples):
    uneven_df = examples.where("user_id >= 397 AND user_id < 19999")
    fold_sizes = (
        assign_folds(uneven_df, PAIR_KEY).groupBy("label", "fold").count().toPandas()
    )
    assert sorted(fold_sizes[fold_sizes.label == 1]["count"]) == [1, 1, 1]
    assert sorted(fold_sizes[fold_sizes.label == 0]["count"]) == [
        3919,
        3920,
        3920,
        3920,
        3920,
    ]


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: downsample_negatives(df, [10], seed=seed),
        lambda df, seed: split_examples(df, seed=seed),
        lambda df, seed: assign_folds(df, PAIR_KEY, seed=seed),
    ],
    ids=["sample", "split", "folds"],
)
def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(
    spark, examples, draw
):
    expected = rows(draw(examples, 1))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            rows(draw(examples.orderBy(F.desc("item_id")).repartition(5), 1))
            == expected
        )
    assert rows(draw(examples, 2)) != expected


def test_downsampling_query_returns_subset_of_source_examples(spark):
    tables = data_dir("sf0.01")
    statement = f"{sql.WITH_EVENTS} SELECT * EXCLUDE (label_purchases) FROM {sql.totals_subquery('2014-12-17')}"
    all_examples = set(connect_duckdb(tables).sql(statement).fetchall())
    positives = {example for example in all_examples if example[-1] == 1}
    sampled_rows = rows(windows.downsample_negatives(spark, tables))
    for ratio in (10, 20, 30):
        sample = [row[1:] for row in sampled_rows if row[0] == ratio]
        expected_negatives = min(ratio * len(positives), len(all_examples - positives))
        assert positives <= set(sample) <= all_examples
        assert abs(len(sample) - len(positives) - expected_negatives) <= 5 * math.sqrt(
            expected_negatives
        )


def test_prepared_pairs_do_not_overlap_between_train_and_holdout(spark):
    split_pdf = samples.split_examples(spark, data_dir("sf0.01")).toPandas()
    pair_splits_pdf = split_pdf.drop_duplicates([*PAIR_KEY, "side"])
    assert split_pdf.duplicated(PAIR_KEY).any()
    assert not pair_splits_pdf.duplicated(PAIR_KEY).any()
    assert abs((pair_splits_pdf.side == "holdout").mean() - 0.3) < 2.5 / math.sqrt(
        len(pair_splits_pdf)
    )


def test_each_prepared_sample_has_balanced_folds(spark):
    tables = data_dir("sf0.01")
    folds_pdf = samples.assign_folds(spark, tables).toPandas()
    labelled_pdf = (
        connect_duckdb(tables)
        .sql(f"SELECT row_id FROM {sql.PARSED_SAMPLES} WHERE label IN (0, 1)")
        .df()
    )
    assert sorted(folds_pdf.row_id) == sorted(labelled_pdf.row_id)
    fold_sizes = (
        folds_pdf.groupby(["sample_name", "label"]).fold.value_counts().unstack()
    )
    assert list(fold_sizes.columns) == [0, 1, 2, 3, 4]
    assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1)).max() <= 1
