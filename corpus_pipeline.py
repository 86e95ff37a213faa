"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing `labels` and `benchmark`. All
but the last preserve their input columns, including any extra ones. Every stage drops rows with a null `doc_id`,
deduplicates on `doc_id` by keeping the row whose text sorts last, processes long texts without truncation, and
returns an empty table for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm.contamination import find_leaks
from cartcast.llm.corpus import drop_documents, load_corpus_table, deduplicate_by_key
from cartcast.llm.near_duplicates import group_near_duplicates
from cartcast.llm.packing import pack_pieces, tokenize_pieces
from cartcast.llm.pii import find_personal_data, redact
from cartcast.llm.queries import QUALITY_CUTOFF, quality_model
from cartcast.llm.vocabularies import BytePairs
from cartcast.session import build_session, make_scratch_path
from cartcast.sources.tables import write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the line-level quality model.

    Null and blank texts are dropped. If there are no labels, all other documents are kept.
    """
    return deduplicate_by_key(docs).filter(
        quality_model(docs, sf_dir).score(F.col("text")) >= QUALITY_CUTOFF
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest `doc_id` in each group of near duplicates. All null and blank texts are kept."""
    return drop_documents(docs, group_near_duplicates(docs).filter(~F.col("kept")))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by a benchmark item. Null and blank texts are kept."""
    return drop_documents(
        docs, find_leaks(docs, load_corpus_table(spark, sf_dir, "benchmark"))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. Null text stays null."""
    return redact(docs, find_personal_data(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token `ids`, checksum and sequence position. Null text is treated as empty."""
    return pack_pieces(
        tokenize_pieces(docs, BytePairs.load()).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to `documents`, and return the packed pieces.

    Each stage's output is written as Parquet to `<output_dir>/<name>` and read back for the next stage.
    `output_dir` defaults to a new directory under `spark.checkpoint.dir`.
    """
    output_dir = output_dir or make_scratch_path(spark, "corpus")
    docs = load_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder of the corpus tables, as <name>.parquet",
    )
    parser.add_argument(
        "--output-dir", required=True, help="folder for the table of each stage"
    )
    args = parser.parse_args()
    run(build_session("cartcast corpus"), args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
