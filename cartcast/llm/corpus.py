"""Table schemas for a text corpus and the row-handling helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.operators.joins import lookup
from cartcast.session import materialize
from cartcast.sources.tables import conform_to_schema, get_table_path

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir` and conform it to its schema in `CORPUS_TABLES`."""
    return conform_to_schema(
        spark.read.parquet(get_table_path(data_dir, name)), CORPUS_TABLES[name], name
    )


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def deduplicate_by_key(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per key, preserving all columns.

    Rows with a null key are dropped. Among duplicates, the row whose text sorts last is kept.
    Only the keys and the rows with duplicate keys are shuffled.
    """
    keyed_df = df.filter(F.col(key).isNotNull())
    duplicate_keys_df = materialize(
        keyed_df.groupBy(key).count().filter(F.col("count") > 1)
    )
    if duplicate_keys_df.isEmpty():
        return keyed_df
    packed_df = keyed_df.select(
        key, text_or_empty().alias("text"), F.struct("*").alias("row")
    )
    last_row = F.max_by("row", F.struct("text", F.to_json("row"))).alias("row")
    deduplicated_df = (
        lookup(packed_df, duplicate_keys_df, [key], "left_semi")
        .groupBy(key)
        .agg(last_row)
    )
    return (
        lookup(packed_df, duplicate_keys_df, [key], "left_anti")
        .drop("text")
        .union(deduplicated_df)
        .select("row.*")
    )


def document_texts(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `doc_id`, `text` and `columns`, replace null text with an empty string and apply `deduplicate_by_key`."""
    return deduplicate_by_key(
        docs.select("doc_id", text_or_empty().alias("text"), *columns)
    )


def join_documents(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join on `doc_id`, packing each document into a `row` struct to avoid column name collisions."""
    return lookup(
        docs.select("doc_id", F.struct("*").alias("row")),
        materialize(results),
        ["doc_id"],
        how,
    )


def drop_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Deduplicate `docs` and drop the rows whose `doc_id` is in `rejected`."""
    return join_documents(
        deduplicate_by_key(docs), rejected.select("doc_id"), "left_anti"
    ).select("row.*")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for up to `max_examples` documents, sampled by a hash of `doc_id`.

    Labels other than 0 and 1 are ignored, and documents with conflicting labels are excluded.
    """
    texts_df = document_texts(docs)
    valid_labels_df = (
        labels.filter(F.col(label_column).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label_column).alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    sample_df = (
        valid_labels_df.join(texts_df, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return lookup(texts_df, materialize(sample_df), ["doc_id"])
