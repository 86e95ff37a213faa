"""Synthetic test documents, including deliberately corrupted ones."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.operators.joins import BROADCAST_BYTES_SETTING
from cartcast.session import create_small_df

SYLLABLES = (
    "an ber con de en for gar hol in lan mer nor or per ran sel ter un ver wen".split()
)
NO_BROADCAST_CONF = {
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row spans score count word kind value label fold length offset size _salt _key _slice".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, with about 40 words per line."""
    rng, text = random.Random(seed), ""
    for position in range(1, n_words + 1):
        word = (
            rng.choice(["the", "of", "and"])
            if position % 4 == 2
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        suffix = (
            "."
            if position == n_words
            else ".\n" if position % 40 == 0 else ". " if position % 10 == 0 else " "
        )
        text += (word.capitalize() if position % 10 == 1 else word) + suffix
    return text


def generate_low_quality_text(seed: int, n_words: int) -> str:
    """Generate prose with one of four types of corruption, selected by the seed."""
    words = generate_prose(seed, n_words).split()
    corrupted_texts = [
        " ".join(f"{word}$$$" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(words[:1] * n_words),
    ]
    return corrupted_texts[seed % 4]


EDGE_CASE_TEXTS = {
    900: None,
    901: "",
    902: " \t\r\n\n ",
    903: "one",
    904: 'Ünï 😀 漢字 wide space \0 \\ "quoted"',
    905: generate_prose(905, 60_000),
    906: "x" * 50_000,
    907: "the same short text, twice",
    908: "the same short text, twice",
}


def make_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[str | None]
) -> DataFrame:
    records = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return create_small_df(spark, records, "doc_id bigint, text string")


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of `EDGE_CASE_TEXTS` plus rows that should not affect results.

    The extra rows are an exact duplicate, a duplicate ID whose text sorts earlier, and rows with null IDs.
    """
    extra_rows = [
        (907, EDGE_CASE_TEXTS[907]),
        (903, "another"),
        (None, "no id"),
        (None, None),
    ]
    df = create_small_df(
        spark, [*EDGE_CASE_TEXTS.items(), *extra_rows], "doc_id bigint, text string"
    )
    null_column_types = {"lang": "string", "source": "string", "n_chars": "bigint"}
    return with_conflicting_columns(
        df.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in null_column_types.items()}
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )
