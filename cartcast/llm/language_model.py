"""Text likelihood under a unigram language model of subword pieces, marginalised over all segmentations.

The model generates a text piece by piece until an end token. The pieces come from an existing vocabulary and are
fixed. Their probabilities are initialised from its scores and can be adapted to a corpus by expectation
maximisation (EM).

No piece spans two words, so the sum over a document's lattice factorises into a product over its words. Each
distinct word in the corpus is therefore scored once, and the word scores are summed per document.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.corpus import document_texts
from cartcast.llm.lattice import Lattice, PieceTrie
from cartcast.llm.workers import chunk_slices, map_texts, prepare_workers
from cartcast.session import materialize

LATTICE_BYTES = 2**17
RANK_OFFSET = 10
BYTE_WEIGHT = 1e-7
END_WEIGHT = 1e-3
WORD_SMOOTHING = 0.5

# Broadcast the most frequent words to avoid shuffling hot keys. A word qualifies if it accounts for more than
# 1 / COMMON_WORD_SLOTS of all tokens per slot it occupies, which caps the broadcast at this many slots.
COMMON_WORD_SLOTS = 2**20
SLOT_BYTES = 32

# End-of-text token. Words contain no whitespace, so it cannot collide with a real word.
END = "\n"


@dataclass(frozen=True)
class PieceModel:
    """A unigram language model over subword pieces.

    `probabilities` has one entry per piece, followed by the end token. Every byte is a piece, so any text can be
    scored.
    """

    pieces: list[bytes]
    trie: PieceTrie
    probabilities: np.ndarray

    @classmethod
    def from_scores(cls, scores: Mapping[str, float]) -> "PieceModel":
        """Build a model from a vocabulary that marks the start of a word with a leading space.

        A unigram vocabulary's scores are log probabilities. If all scores are integers, they are treated as BPE
        merge ranks instead and weighted by Zipf's law.
        """
        values = np.array(list(scores.values()))
        if np.array_equal(values, values.round()):
            values = -np.log(
                RANK_OFFSET + np.argsort(np.argsort(-values, kind="stable"))
            )
        weights = {bytes([byte]): BYTE_WEIGHT for byte in range(256)}
        weights |= zip(map(str.encode, scores), np.exp(values) / np.exp(values).sum())
        all_weights = np.array([*weights.values(), END_WEIGHT])
        return cls(
            list(weights), PieceTrie(list(weights)), all_weights / all_weights.sum()
        )

    def adapt(
        self, word_counts: DataFrame, passes: int, prior_weight: float
    ) -> "PieceModel":
        """Run EM on `word` and `count`, using this model as a prior worth `prior_weight` pseudo-counts in total."""
        prepare_workers()
        model = self
        observed_df = word_counts.filter(F.col("count") > 0).select("word", "count")
        for _ in range(passes):
            partial_counts_df = observed_df.mapInArrow(
                model._expected_uses, "piece bigint, uses double"
            )
            expected_counts = (
                partial_counts_df.groupBy("piece")
                .agg(F.sum("uses").alias("uses"))
                .toArrow()
            )
            counts = prior_weight * self.probabilities
            counts[expected_counts["piece"].to_numpy()] += expected_counts[
                "uses"
            ].to_numpy()
            model = replace(self, probabilities=counts / counts.sum())
        return model

    def log10_probability(self, word: Column) -> Column:
        """Return the log10 probability of a word with a leading space, or of the `END` token."""
        return map_texts(self._log10_probabilities, word, "double")

    def _lattices(self, words: pa.Array) -> Iterator[tuple[slice, Lattice]]:
        strings = words.to_numpy(zero_copy_only=False)
        for chunk in chunk_slices(words, LATTICE_BYTES):
            encoded_words = [
                b"" if word == END else f" {word}".encode() for word in strings[chunk]
            ]
            yield chunk, Lattice(encoded_words, self.trie, np.log(self.probabilities))

    def _log10_probabilities(self, words: pa.Array) -> pa.Array:
        log_probs = np.concatenate(
            [lattice.log_probabilities() for _, lattice in self._lattices(words)]
        )
        is_end = words.to_numpy(zero_copy_only=False) == END
        return pa.array(
            np.where(is_end, math.log(self.probabilities[-1]), log_probs) / math.log(10)
        )

    def _expected_uses(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(self.probabilities))
        for batch in batches:
            word_counts = batch["count"].to_numpy()
            piece_counts[-1] += word_counts[
                batch["word"].to_numpy(zero_copy_only=False) == END
            ].sum()
            for chunk, lattice in self._lattices(batch["word"]):
                piece_counts += lattice.expected_counts(word_counts[chunk])
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )


def score_documents(
    docs: DataFrame,
    model: PieceModel,
    is_train: Column,
    passes: int = 2,
    prior_weight: float = 10_000.0,
) -> DataFrame:
    """Return `n_tokens`, `n_known`, `train_tokens` and the log10 probabilities `base_score` and `score` per document.

    Texts are split on ASCII whitespace, A-Z is lower-cased, and an end token is appended. Training counts come from
    all documents whose `doc_id` satisfies `is_train`. `score` uses `model` after `passes` EM iterations on those
    counts; with zero passes it depends only on the vocabulary. `base_score` is a word-level baseline with add-half
    smoothing.

    Null or empty texts contain only the end token, and long texts are not truncated. Without training documents the
    model is unchanged. Input rows are prepared by `document_texts`; empty input returns no rows.
    """
    tokens_df = _explode_tokens(document_texts(docs))
    counts_df = materialize(
        tokens_df.groupBy("word").agg(
            F.count_if(is_train).alias("count"), F.count("*").alias("uses")
        )
    )
    totals = counts_df.agg(
        F.sum("count"), F.count_if(F.col("count") > 0), F.sum("uses")
    ).first()
    train_tokens, train_vocab_size, total_tokens = (total or 0 for total in totals)
    model = model.adapt(counts_df, passes, prior_weight)
    is_common = F.col("uses") > total_tokens / COMMON_WORD_SLOTS * F.ceil(
        F.octet_length("word") / SLOT_BYTES
    )

    def score_words(words: DataFrame) -> DataFrame:
        return words.select(
            "word", "count", model.log10_probability(F.col("word")).alias("score")
        )

    common_df = F.broadcast(materialize(score_words(counts_df.filter(is_common))))
    rare_df = tokens_df.join(common_df, "word", "left_anti").join(
        score_words(counts_df.filter(~is_common)), "word"
    )
    base_score = F.log10(
        (F.col("count") + WORD_SMOOTHING)
        / (train_tokens + WORD_SMOOTHING * (train_vocab_size + 1))
    )
    return (
        tokens_df.join(common_df, "word")
        .unionByName(rare_df)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_tokens"),
            F.count_if(F.col("count") > 0).alias("n_known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            F.sum(base_score).alias("base_score"),
            F.sum("score").alias("score"),
        )
    )


def _explode_tokens(texts: DataFrame) -> DataFrame:
    words = map_texts(_lower_case_words, F.col("text"), "array<string>")
    return texts.select(
        "doc_id", F.explode(F.array_append(words, END)).alias("word")
    ).filter(F.col("word") != "")


def _lower_case_words(texts: pa.Array) -> pa.Array:
    return pc.ascii_split_whitespace(pc.ascii_lower(texts))
