"""Feature vector assembly, label indexing and categorical feature indexing."""

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexer, VectorIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.operators.examples import with_features
from cartcast.operators.ordering import number_rows, slice_by_range
from cartcast.schema import COUNT_COLUMNS, FEATURE_COLUMNS
from cartcast.session import materialize
from cartcast.settings import MAX_CATEGORIES


def assemble_features(
    df: DataFrame, input_cols: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Assemble `input_cols` into the vector column `features`.

    The vector is always dense, because the category indexer does not check the zeros of a sparse one.
    """
    vector = array_to_vector(
        F.array(*[F.col(name).cast("double") for name in input_cols])
    )
    return df.select(
        "*",
        vector.alias("features", metadata={"ml_attr": {"num_attrs": len(input_cols)}}),
    )


def label_indexer() -> StringIndexer:
    """Build an indexer that orders labels by value, not frequency, so buyers stay class 1 even as the majority."""
    return StringIndexer(
        inputCol="label", outputCol="label_index", stringOrderType="alphabetAsc"
    )


def category_indexer(max_categories: int, unseen: str) -> VectorIndexer:
    """Build an indexer for low-cardinality features. Zero is indexed first, then the other values ascending."""
    return VectorIndexer(
        inputCol="features",
        outputCol="indexed_features",
        maxCategories=max_categories,
        handleInvalid=unseen,
    )


def index_labels(df: DataFrame, *keys: str, by_frequency: bool = True) -> DataFrame:
    """Return each group's labels with their `examples` count and a zero-based `label_index`.

    Labels are ordered by descending frequency if `by_frequency` is set, then by value.
    """
    label_counts = (
        df.groupBy(*keys, "label")
        .agg(F.count("label").alias("examples"))
        .filter(F.col("examples") > 0)
    )
    sort_cols = [F.desc("examples"), "label"] if by_frequency else ["label"]
    indexed = number_rows(
        slice_by_range(label_counts, keys, sort_cols), keys, sort_cols, "label_index"
    )
    return indexed.withColumn("label_index", (F.col("label_index") - 1).cast("int"))


def learn_categories(
    examples: DataFrame, max_categories: int = MAX_CATEGORIES
) -> dict[str, list[float]]:
    """Map each low-cardinality feature in `examples` to its values, ordered by category index."""
    combinations = materialize(examples.select(COUNT_COLUMNS).distinct())
    if combinations.isEmpty():
        return {name: [] for name in FEATURE_COLUMNS}
    indexer = category_indexer(max_categories, "keep").fit(
        assemble_features(with_features(combinations))
    )
    return {
        FEATURE_COLUMNS[index]: sorted(mapping, key=mapping.get)
        for index, mapping in indexer.categoryMaps.items()
    }


def index_features(
    examples: DataFrame,
    candidates: DataFrame,
    max_categories: int = MAX_CATEGORIES,
    unseen: str = "skip",
) -> DataFrame:
    """Add t1..t9 to `candidates`, encoding features with low cardinality in `examples` as category indices.

    Candidates with an unseen value are dropped. If `unseen` is "keep", the value gets the next free index instead.
    """
    indexed = with_features(candidates)
    for name, values in learn_categories(examples, max_categories).items():
        categories = F.lit(values).cast("array<double>")
        if unseen == "skip":
            indexed = indexed.filter(F.array_contains(categories, F.col(name)))
        position = F.nullif(F.array_position(categories, F.col(name)), F.lit(0))
        indexed = indexed.withColumn(
            name, F.coalesce(position - 1, F.lit(len(values))).cast("double")
        )
    return indexed
