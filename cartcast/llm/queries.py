"""Predefined queries that run the text operators on a directory of corpus tables.

Vocabulary files are loaded from the directory specified by `TOKENIZER_DIR`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm.contamination import find_leaks
from cartcast.llm.corpus import document_texts, in_fold, load_corpus_table
from cartcast.llm.fertility import apply_fertility_rules
from cartcast.llm.language_model import PieceModel, score_documents
from cartcast.llm.license_templates import common_licenses
from cartcast.llm.licenses import find_licenses
from cartcast.llm.line_quality import LineQualityModel, fit_line_quality
from cartcast.llm.near_duplicates import group_near_duplicates
from cartcast.llm.packing import pack_pieces, tokenize_pieces
from cartcast.llm.pii import KINDS, find_personal_data
from cartcast.llm.toxicity import fit_toxicity
from cartcast.llm.vocabularies import BytePairs, SentencePieces

# (number of folds, index of the fold held out from training) for each model.
QUALITY_HOLDOUT = (5, 0)
TOXICITY_HOLDOUT = (3, 1)
LANGUAGE_MODEL_HOLDOUT = (5, 1)

QUALITY_CUTOFF = 0.3
TOXICITY_CUTOFF = 0.7


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_corpus_table(spark, data_dir, "documents")


def _left_join_to_doc_ids(docs: DataFrame, results: DataFrame) -> DataFrame:
    return docs.select("doc_id").dropna().distinct().join(results, "doc_id", "left")


def _with_predictions(
    scores: DataFrame, holdout: tuple[int, int], cutoff: float
) -> DataFrame:
    predicted = (F.col("score") >= cutoff).cast("int")
    return scores.select(
        "doc_id",
        in_fold(*holdout).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's standard PII spans as per-kind counts and a digest, and all spans as `kind:start:end`."""
    docs = _load_documents(spark, data_dir)
    is_standard = F.col("standard")
    label = F.concat_ws(":", "kind", "start", "end").alias("label")
    span = F.struct(F.array_position(F.lit(list(KINDS)), F.col("kind")), "start", label)

    def format_spans(condition: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.when(condition, span))).label, ","
        )

    return (
        _left_join_to_doc_ids(docs, find_personal_data(docs))
        .groupBy("doc_id")
        .agg(
            *[
                F.count_if(is_standard & (F.col("kind") == kind)).alias(f"n_{kind}")
                for kind in KINDS
            ],
            F.sha2(format_spans(is_standard), 256).alias("base_sha256"),
            format_spans(is_standard.isNotNull()).alias("spans"),
            F.count_if(~is_standard).alias("n_discovered"),
        )
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token sequences, with a checksum of its token IDs."""
    pieces = tokenize_pieces(_load_documents(spark, data_dir), BytePairs.load())
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 75% Jaccard similarity over five-word shingles and flag the one to keep in each group."""
    return group_near_duplicates(_load_documents(spark, data_dir))


def fertility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word counts, metrics for two public vocabularies, and whether it passes the filters."""
    vocabularies = {"piece": SentencePieces.load(), "bpe": BytePairs.load()}
    return apply_fertility_rules(_load_documents(spark, data_dir), vocabularies)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated toxicity score, using a model trained with one third of the labels held out."""
    docs = _load_documents(spark, data_dir)
    train_labels = load_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(*TOXICITY_HOLDOUT)
    )
    return _with_predictions(
        fit_toxicity(docs, train_labels).score(docs), TOXICITY_HOLDOUT, TOXICITY_CUTOFF
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains leaked benchmark items, how many, and the one with the highest coverage."""
    docs = _load_documents(spark, data_dir)
    return (
        _left_join_to_doc_ids(
            docs, find_leaks(docs, load_corpus_table(spark, data_dir, "benchmark"))
        )
        .groupBy("doc_id")
        .agg(
            (F.count("item_id") > 0).alias("contaminated"),
            F.count("item_id").alias("n_items"),
            F.coalesce(F.max("coverage"), F.lit(0.0)).alias("coverage"),
            F.min(F.struct(-F.col("coverage"), "item_id")).item_id.alias("item_id"),
        )
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's `licenses` and its longest match, with family, Dice coefficient and line range."""
    docs = _load_documents(spark, data_dir)
    longest_match = F.max(
        F.struct("shared", "dice", "license", "family", "first_line", "last_line")
    )
    return (
        _left_join_to_doc_ids(docs, find_licenses(docs, common_licenses(spark)))
        .groupBy("doc_id")
        .agg(
            F.array_join(F.sort_array(F.collect_set("license")), ",").alias("licenses"),
            longest_match.alias("longest"),
        )
        .select("doc_id", "licenses", "longest.*")
        .select(
            "doc_id", "license", "family", "dice", "first_line", "last_line", "licenses"
        )
    )


def quality_model(docs: DataFrame, data_dir: str) -> LineQualityModel:
    """Fit the line quality model on the `docs` that have labels in `data_dir`, excluding the held-out fifth."""
    labels = load_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_line_quality(docs, labels.filter(~in_fold(*QUALITY_HOLDOUT)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fraction of good lines, using a model trained with one fifth of the labels held out."""
    docs = _load_documents(spark, data_dir)
    scores = document_texts(docs).withColumn(
        "score", quality_model(docs, data_dir).score(F.col("text"))
    )
    return _with_predictions(scores, QUALITY_HOLDOUT, QUALITY_CUTOFF)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability over all subword segmentations, with a word unigram baseline."""
    is_held_out = in_fold(*LANGUAGE_MODEL_HOLDOUT)
    model = PieceModel.from_scores(SentencePieces.load().scores())
    scores = score_documents(_load_documents(spark, data_dir), model, ~is_held_out)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])
