"""Score document quality by labelling each line good or bad with a conditional random field (CRF).

Each line is represented by its own features and those of the previous and next lines. A document's score is the
mean of its lines' forward-backward marginals, weighted by line length.

Lines inherit their document's label. To expose the CRF to label transitions, the training documents are
concatenated in pseudo-random order and split into chains of equal length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.llm.chain import LinearChainCRF, fit_chain
from cartcast.llm.corpus import labelled_sample
from cartcast.llm.words import Words, positions_within_groups, duplicate_mask
from cartcast.llm.workers import to_list_array, map_texts, to_struct_array
from cartcast.session import materialize

# Regex for each word category. The fraction of a line's words in each category is a feature.
WORD_KINDS = {
    "plain": r"^\pL[\p{Ll}\p{Lo}\pM'’-]*[.,;:!?]?$",
    "short": r"^\pL{1,3}$",
    "capitalised": r"^\p{Lu}",
    "shouted": r"\p{Lu}\p{Lu}",
    "letterless": r"^\PL+$",
    "numeric": r"\pN",
    "symbolic": r"[#*%&@_\pS]",
    "overpunctuated": r"[\pP\pS]{2}",
    "closing": r"\pL[.!?。]$",
}
LINE_FEATURES = [
    *WORD_KINDS,
    "stuttered",
    "repeated",
    "repeated_phrase",
    "words",
    "word_length",
    "closed",
    "copy",
]


@dataclass(frozen=True)
class LineTrainingSettings:
    """Settings for single-process training on at most `max_examples` labelled documents and `max_lines` total lines."""

    max_examples: int = 10_000
    max_lines: int = 100_000
    chain_lines: int = 16
    penalty: float = 1.0


class Lines:
    """The non-blank lines in a chunk of texts. `texts[i]` is line `numbers[i]` of input row `rows[i]`."""

    def __init__(self, texts: pa.Array) -> None:
        lines = pc.split_pattern(texts, "\n")
        has_word = pc.match_substring_regex(lines.values, r"[^ \t-\r]").to_numpy(
            zero_copy_only=False
        )
        self.texts = lines.values.filter(has_word)
        self.rows = pc.list_parent_indices(lines).to_numpy()[has_word]
        self.numbers = (
            positions_within_groups(lines.value_lengths().to_numpy())[has_word] + 1
        )
        self.lengths = pc.utf8_length(self.texts).to_numpy().astype(np.int64)
        self.per_text = np.bincount(self.rows, minlength=len(texts))

    def features(self) -> np.ndarray:
        """Return one row of `LINE_FEATURES` per line, with each feature at roughly unit scale."""
        words = Words(self.texts)
        masks = {kind: words.matching(pattern) for kind, pattern in WORD_KINDS.items()}
        masks["stuttered"] = (words.ids == np.roll(words.ids, 1)) & (
            words.positions > 0
        )
        masks["repeated"] = duplicate_mask(words.rows, words.ids)
        masks["repeated_phrase"] = duplicate_mask(
            self.rows[words.rows], words.grams(3)
        ) & (words.remaining >= 3)
        columns = {
            name: words.total(mask) / words.counts for name, mask in masks.items()
        }
        columns["words"] = np.log(words.counts) / 4
        columns["word_length"] = np.log(self.lengths / words.counts / 6)
        columns["closed"] = masks["closing"][words.remaining == 1]
        columns["copy"] = duplicate_mask(
            self.rows, self.texts.dictionary_encode().indices.to_numpy()
        )
        return np.stack([columns[name] for name in LINE_FEATURES], axis=1).astype(
            np.float32
        )


@dataclass(frozen=True)
class LineQualityModel:
    """A fitted line quality model whose output columns depend only on each row's full, untruncated text.

    Duplicate rows get identical results, other columns may be null or have any name, and the input may be empty.
    """

    chain: LinearChainCRF

    def score(self, text: Column) -> Column:
        """Return the expected fraction of the text in good lines, from 0 to 1. Null and blank texts score 0."""
        return map_texts(self._scores, text, "double")

    def label_lines(self, text: Column) -> Column:
        """Return each non-blank line's 1-based number and the probability that it is `good`."""
        return map_texts(
            self._labelled_lines, text, "array<struct<line bigint, good double>>"
        )

    def _marginals(self, lines: Lines) -> np.ndarray:
        return self.chain.marginals(
            _with_neighbour_features(lines.features(), lines.per_text), lines.per_text
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        lines = Lines(texts)
        expected_good_chars = np.bincount(
            lines.rows, lines.lengths * self._marginals(lines), len(texts)
        )
        return pa.array(
            expected_good_chars
            / np.maximum(np.bincount(lines.rows, lines.lengths, len(texts)), 1)
        )

    def _labelled_lines(self, texts: pa.Array) -> pa.Array:
        lines = Lines(texts)
        return to_list_array(
            to_struct_array({"line": lines.numbers, "good": self._marginals(lines)}),
            lines.rows,
            len(texts),
        )


def fit_line_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: LineTrainingSettings = LineTrainingSettings(),
) -> LineQualityModel:
    """Fit a model on the `labelled_sample` for `labels.quality`. With no labelled lines, every line scores 0.5."""
    sample_df = labelled_sample(docs, labels, "quality", settings.max_examples)
    features = map_texts(_flat_features, F.col("text"), "array<float>")
    examples_df = materialize(
        sample_df.select(
            F.xxhash64("doc_id").alias("draw"), "label", features.alias("features")
        )
    )
    line_counts_df = examples_df.select(
        "draw", (F.size("features") / len(LINE_FEATURES)).alias("lines")
    )
    within_limit_df = (
        line_counts_df.filter(F.col("lines") <= settings.max_lines)
        .withColumn("lines", F.sum("lines").over(Window.orderBy("draw")))
        .filter(F.col("lines") <= settings.max_lines)
    )
    train_table = (
        examples_df.join(F.broadcast(within_limit_df), "draw", "left_semi")
        .toArrow()
        .sort_by("draw")
    )
    line_features = (
        pc.list_flatten(train_table["features"])
        .to_numpy()
        .reshape(-1, len(LINE_FEATURES))
    )
    n_lines = pc.list_value_length(train_table["features"]).to_numpy() // len(
        LINE_FEATURES
    )
    line_labels = np.repeat(train_table["label"].to_numpy().astype(np.int64), n_lines)
    sizes = np.bincount(np.arange(len(line_features)) // settings.chain_lines)
    return LineQualityModel(
        fit_chain(
            _with_neighbour_features(line_features, sizes),
            line_labels,
            sizes,
            settings.penalty,
        )
    )


def _flat_features(texts: pa.Array) -> pa.Array:
    lines = Lines(texts)
    return to_list_array(
        lines.features().ravel(), np.repeat(lines.rows, len(LINE_FEATURES)), len(texts)
    )


def _with_neighbour_features(features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate a bias term, each line's features and those of the previous and next lines.

    At a chain boundary, the line's own features replace those of the missing neighbour.
    """
    indices = np.arange(len(features))
    positions = positions_within_groups(sizes)
    prev_indices = indices - (positions > 0)
    next_indices = indices + (positions < np.repeat(sizes, sizes) - 1)
    return np.hstack(
        [
            np.ones((len(features), 1)),
            features,
            features[prev_indices],
            features[next_indices],
        ]
    )
