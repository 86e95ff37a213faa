"""Distribution reports for the nine features. Each report takes totals with columns type_1..type_4.

Examples are first aggregated by their combination of counts. Each count is at most 24 per day of the window,
so feature cardinality is bounded regardless of log size and the reports can be computed exactly.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.models.tally import aggregate_examples
from cartcast.operators.examples import union_datasets, with_features
from cartcast.operators.frames import union_all
from cartcast.schema import COUNT_COLUMNS, FEATURE_COLUMNS
from cartcast.session import materialize, create_small_df

NUM_BINS = 32


def _build_value_histogram(**datasets: DataFrame) -> DataFrame:
    """Count each dataset's rows per feature and value.

    Each dataset gets a count (`<name>`), a cumulative count (`<name>_so_far`) and a total (`<name>_total`).
    """
    combined_df = union_datasets(
        **{name: totals.select(COUNT_COLUMNS) for name, totals in datasets.items()}
    )
    counts_df = combined_df.groupBy(COUNT_COLUMNS).agg(
        *[F.count_if(F.col("dataset") == name).alias(name) for name in datasets]
    )
    feature_window = Window.partitionBy("feature")
    return (
        with_features(counts_df)
        .unpivot(list(datasets), FEATURE_COLUMNS, "feature", "value")
        .groupBy("feature", "value")
        .agg(*[F.sum(name).alias(name) for name in datasets])
        .withColumns(
            {
                f"{name}_so_far": F.sum(name).over(feature_window.orderBy("value"))
                for name in datasets
            }
        )
        .withColumns(
            {f"{name}_total": F.sum(name).over(feature_window) for name in datasets}
        )
    )


def compute_quantile_bins(examples: DataFrame, num_bins: int = NUM_BINS) -> DataFrame:
    """Compute equal-frequency bin edges for each feature. A very frequent value can appear as several edges."""

    def count_edges(cumulative_count: Column) -> Column:
        return F.least(
            F.call_function("div", cumulative_count * num_bins, F.col("rows_total")),
            F.lit(num_bins - 1),
        ).cast("int")

    first_edge = count_edges(F.col("rows_so_far") - F.col("rows")) + 1
    last_edge = count_edges(F.col("rows_so_far"))
    return (
        _build_value_histogram(rows=examples)
        .filter(first_edge <= last_edge)
        .select(
            "feature",
            F.explode(F.sequence(first_edge, last_edge)).alias("edge_no"),
            F.col("value").alias("edge_value"),
        )
    )


def compute_feature_drift(train_df: DataFrame, score_df: DataFrame) -> DataFrame:
    """Compute each feature's training and scoring means and the maximum gap between their CDFs (KS statistic)."""
    cdfs = {
        dataset: F.try_divide(f"{dataset}_so_far", f"{dataset}_total")
        for dataset in ("train", "score")
    }
    means = [
        F.try_divide(F.sum(F.col("value") * F.col(dataset)), F.sum(dataset)).alias(
            f"{dataset}_mean"
        )
        for dataset in cdfs
    ]
    feature_names_df = create_small_df(
        train_df.sparkSession, [(name,) for name in FEATURE_COLUMNS], "feature string"
    )
    return (
        _build_value_histogram(train=train_df, score=score_df)
        .unionByName(feature_names_df, allowMissingColumns=True)
        .groupBy("feature")
        .agg(*means, F.max(F.abs(cdfs["train"] - cdfs["score"])).alias("max_gap"))
    )


def compute_feature_correlations(examples: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the features and the label, null if either variable is constant."""
    variables = [*FEATURE_COLUMNS, "label"]
    weight = F.col("weight")
    weighted_df = with_features(materialize(aggregate_examples(examples)))
    # Use a null mean for constant columns so that floating-point error is not mistaken for variance.
    means = weighted_df.agg(
        *[
            F.when(
                F.min(name) < F.max(name), F.sum(F.col(name) * weight) / F.sum(weight)
            )
            for name in variables
        ]
    ).first()
    centred_df = weighted_df.withColumns(
        {name: F.col(name) - mean for name, mean in zip(variables, means)}
    )
    # An all-null row does not affect the sums, but ensures every variable pair appears even for empty input.
    centred_df = union_all(
        centred_df, create_small_df(examples.sparkSession, [(None,)], "weight bigint")
    )
    variable_pairs = [
        F.struct(
            F.lit(a).alias("variable_a"),
            F.lit(b).alias("variable_b"),
            F.col(a).alias("a"),
            F.col(b).alias("b"),
        )
        for a, b in combinations(variables, 2)
    ]
    a, b = F.col("a"), F.col("b")
    correlation = F.try_divide(
        F.sum(weight * a * b), F.sqrt(F.sum(weight * a * a) * F.sum(weight * b * b))
    )
    return (
        centred_df.select(weight, F.inline(F.array(*variable_pairs)))
        .groupBy("variable_a", "variable_b")
        .agg(correlation.alias("correlation"))
    )
