"""Quality rules based on tokenizer fertility, or how efficiently public tokenizers encode a text.

Noise, markup and broken encodings need more tokens per character than prose or fall back to raw bytes, and
repetitive text has low token entropy. Typical values depend on the language, so the bands of accepted values are
estimated from the corpus, per language and script.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.corpus import document_texts, text_or_empty
from cartcast.llm.vocabularies import Vocabulary
from cartcast.llm.words import Words, positions_within_groups, duplicate_mask
from cartcast.llm.workers import map_texts, to_struct_array
from cartcast.operators.joins import lookup
from cartcast.session import materialize

SCRIPTS = (
    "Latin",
    "Cyrillic",
    "Greek",
    "Arabic",
    "Hebrew",
    "Devanagari",
    "Thai",
    "Hangul",
    "Han",
    "Hiragana",
)
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 5
ENTROPY_WINDOW_TOKENS = 128

# Minimum band margins (below, above) around the median of each metric. None leaves that side unbounded.
MIN_BAND_MARGINS = {
    "chars_per_token": (0.4, 0.8),
    "byte_share": (None, 0.1),
    "token_entropy": (0.04, None),
}


@dataclass(frozen=True)
class FertilityRules:
    """Thresholds for the base rules and the bands of accepted values.

    A band extends `spread` interquartile ranges to either side of the median, and at least `MIN_BAND_MARGINS`.
    Short texts vary more, so their band is widened by sqrt(1 + steady_words / words). A language with fewer than
    `min_band_documents` distinct documents falls back to its script's band; a script below that count has no band.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    spread: float = 3.5
    steady_words: int = 50
    min_band_documents: int = 30


def apply_fertility_rules(
    docs: DataFrame,
    vocabularies: Mapping[str, Vocabulary],
    rules: FertilityRules = FertilityRules(),
) -> DataFrame:
    """Compute tokenizer metrics for each document and check them against `rules`.

    Returns `doc_id`, the `COUNTS`, `base_failed`, `kept`, `outside_bands`, `script` and each vocabulary's metrics.
    `base_failed` flags documents with too few words, or too many in repeated five-word windows. `outside_bands`
    lists the out-of-band metrics as `<vocabulary>_<metric>`. A document is `kept` if it passes both checks.

    Null or empty texts have zero counts and fail the base rules; long texts are not truncated. A null or missing
    `lang` is treated as a separate language. Duplicates count once when estimating a band, and its bounds are
    inclusive. Input rows are prepared by `document_texts`; empty input returns no rows.
    """
    metrics = {
        f"{name}_{metric}": metric
        for name in vocabularies
        for metric in MIN_BAND_MARGINS
    }
    schema_fields = (
        [f"{name} bigint" for name in COUNTS]
        + ["script string"]
        + [f"{name} double" for name in metrics]
    )
    metrics_col = map_texts(
        partial(_compute_text_metrics, vocabularies=dict(vocabularies)),
        F.col("text"),
        ", ".join(schema_fields),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    metrics_df = materialize(
        document_texts(
            docs if "lang" in docs.columns else docs.withColumn("lang", F.lit("")),
            "lang",
        )
        .select(
            "doc_id", text_or_empty("lang").alias("lang"), metrics_col.alias("measured")
        )
        .select("doc_id", "lang", "measured.*")
        .withColumn(
            "base_failed", (F.col("n_words") < rules.min_words) | too_repetitive
        )
    )
    bands_df = materialize(
        _quartiles(
            metrics_df.filter(~F.col("base_failed")),
            list(metrics),
            rules.min_band_documents,
        )
    )
    violations = [
        F.when(_is_outside_band(name, *MIN_BAND_MARGINS[metric], rules), name)
        for name, metric in metrics.items()
    ]
    return (
        lookup(metrics_df, bands_df, ["lang", "script"], "left")
        .withColumn("outside_bands", F.concat_ws(",", *violations))
        .withColumn("kept", ~F.col("base_failed") & (F.col("outside_bands") == ""))
        .select(
            "doc_id",
            *COUNTS,
            "base_failed",
            "kept",
            "outside_bands",
            "script",
            *metrics,
        )
    )


def _quartiles(df: DataFrame, metrics: list[str], min_documents: int) -> DataFrame:
    """Compute each metric's `quartiles` per `lang` and `script`. Rounding limits the exact percentile's memory use."""
    distinct_df = df.select("lang", "script", "word_chars", *metrics).distinct()
    quartiles = F.struct(
        *[
            F.percentile(F.round(name, 3), [0.25, 0.5, 0.75]).alias(name)
            for name in metrics
        ]
    )
    quartiles_or_null = F.when(F.count("*") >= min_documents, quartiles)
    script_quartiles_df = distinct_df.groupBy("script").agg(
        quartiles_or_null.alias("of_script")
    )
    return (
        distinct_df.groupBy("lang", "script")
        .agg(quartiles_or_null.alias("of_language"))
        .join(F.broadcast(script_quartiles_df), "script")
        .select(
            "lang", "script", F.coalesce("of_language", "of_script").alias("quartiles")
        )
    )


def _is_outside_band(
    metric: str,
    lower_margin: float | None,
    upper_margin: float | None,
    rules: FertilityRules,
) -> Column:
    q1, median, q3 = (F.col("quartiles")[metric][i] for i in range(3))
    distance = (F.col(metric) - median) / F.sqrt(
        1 + rules.steady_words / F.greatest("n_words", F.lit(1))
    )

    def exceeds_threshold(signed_distance: Column, margin: float | None) -> Column:
        threshold = F.greatest(rules.spread * (q3 - q1), F.lit(margin))
        return F.lit(False) if margin is None else signed_distance > threshold

    return exceeds_threshold(-distance, lower_margin) | exceeds_threshold(
        distance, upper_margin
    )


def _compute_text_metrics(
    texts: pa.Array, vocabularies: Mapping[str, Vocabulary]
) -> pa.Array:
    words = Words(texts)
    fields = {
        "n_words": words.counts,
        "word_chars": words.total(words.lengths()),
        "n_symbols": words.total(
            pc.count_substring_regex(words.vocabulary, SYMBOLS).to_numpy()[words.ids]
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": words.total(_in_repeated_window(words)),
        "script": _dominant_script(words),
    }
    for name, vocabulary in vocabularies.items():
        tokens = vocabulary.encode_words(words.vocabulary).take(words.ids)
        token_ids = tokens.values.to_numpy()
        n_tokens = words.total(tokens.value_lengths().to_numpy())
        rows = np.repeat(np.arange(len(texts)), n_tokens)
        unique_ids = np.flatnonzero(np.bincount(token_ids))
        is_byte = np.isin(
            token_ids,
            unique_ids[np.array(vocabulary.is_byte(unique_ids.tolist()), bool)],
            kind="table",
        )
        fields[f"{name}_chars_per_token"] = fields["word_chars"] / np.maximum(
            n_tokens, 1
        )
        fields[f"{name}_byte_share"] = np.bincount(
            rows[is_byte], minlength=len(texts)
        ) / np.maximum(n_tokens, 1)
        fields[f"{name}_token_entropy"] = _token_entropy(token_ids, rows, n_tokens)
    return to_struct_array(fields)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.values, r"[^ \t-\r]")
    rows = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids = lines.values.filter(has_word).dictionary_encode().indices.to_numpy()
    return np.bincount(rows[duplicate_mask(rows, line_ids)], minlength=len(texts))


def _in_repeated_window(words: Words) -> np.ndarray:
    starts = np.flatnonzero(words.remaining >= REPEAT_WINDOW_WORDS)
    repeat_starts = starts[
        duplicate_mask(
            words.rows[starts], words.grams(REPEAT_WINDOW_WORDS)[starts], first_too=True
        )
    ]
    is_covered = np.zeros(len(words.ids), bool)
    is_covered[repeat_starts[:, None] + np.arange(REPEAT_WINDOW_WORDS)] = True
    return is_covered


def _dominant_script(words: Words) -> pa.Array:
    """Return the script whose words have the most characters in each text, or "other" if none of `SCRIPTS` occurs."""
    lengths = words.lengths()
    script_masks = (words.matching(rf"\p{{{script}}}") for script in SCRIPTS)
    char_counts = [
        np.bincount(words.rows[mask], lengths[mask], words.n_texts)
        for mask in script_masks
    ]
    return pa.array(["other", *SCRIPTS]).take(
        np.argmax([np.zeros(words.n_texts), *char_counts], axis=0)
    )


def _token_entropy(
    token_ids: np.ndarray, rows: np.ndarray, n_tokens: np.ndarray
) -> np.ndarray:
    """Compute token entropy over short windows, normalised by its maximum to be independent of text length."""
    is_window_start = positions_within_groups(n_tokens) % ENTROPY_WINDOW_TOKENS == 0
    window_ids = np.cumsum(is_window_start) - 1
    window_rows = rows[is_window_start]
    window_token_keys, counts = np.unique(
        window_ids << 32 | token_ids, return_counts=True
    )
    window_sizes = np.bincount(window_ids)
    entropy_deficit = np.bincount(
        window_rows[window_token_keys >> 32], counts * np.log(counts), len(n_tokens)
    )
    max_entropy = np.bincount(
        window_rows, window_sizes * np.log(window_sizes), len(n_tokens)
    )
    return 1 - entropy_deficit / np.where(max_entropy > 0, max_entropy, 1.0)
