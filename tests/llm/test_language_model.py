import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartcast.llm import language_model
from cartcast.llm.language_model import PieceModel, score_documents
from cartcast.llm.lattice import Lattice
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_prose,
)
from tests.support import rows

# Synthetic unigram vocabulary.
SCORES = {
    " ": -2.5,
    "a": -2.1,
    "b": -2.2,
    " a": -1.7,
    "ab": -1.9,
    "ba": -3.3,
    "aba": -2.8,
    " é": -4.1,
    "bbbb": -3.5,
}
WORDS = ["a", "ababab", "bbbbbab", "éaé", "a漢ba"]


@pytest.fixture(scope="module")
def model():
    return PieceModel.from_scores(SCORES)


def enumerate_weighted_segmentations(
    model: PieceModel, text: str
) -> list[tuple[list[int], float]]:
    segmentations = brute_force.enumerate_segmentations(text.encode(), model.pieces)
    return [
        (piece_ids, model.probabilities[piece_ids].prod())
        for piece_ids in segmentations
    ]


def test_expected_counts_equal_sums_over_all_segmentations(model):
    expected = np.zeros(len(model.probabilities))
    for count, word in enumerate(WORDS, 1):
        segmentations = enumerate_weighted_segmentations(model, word)
        for piece_ids, weight in segmentations:
            np.add.at(
                expected,
                piece_ids,
                count * weight / sum(weight for _, weight in segmentations),
            )
    lattice = Lattice(
        [word.encode() for word in WORDS], model.trie, np.log(model.probabilities)
    )
    assert lattice.expected_counts(np.arange(1, 6)) == pytest.approx(expected)


def test_score_marginalizes_over_all_segmentations_of_full_text(spark, model):
    texts = [*WORDS, "ABA  ab\nbbbb"]
    normalized_texts = [
        "".join(f" {word}" for word in brute_force.split_lowercase_words(text))
        for text in texts
    ]
    likelihoods = [
        sum(weight for _, weight in enumerate_weighted_segmentations(model, text))
        for text in normalized_texts
    ]
    scores = rows(
        score_documents(make_documents_df(spark, texts), model, F.lit(True), passes=0),
        "doc_id",
        "score",
    )
    assert [score for _, score in scores] == pytest.approx(
        [math.log10(p * model.probabilities[-1]) for p in likelihoods]
    )


def test_from_scores_accepts_log_probabilities_or_merge_ranks(model, sentence_pieces):
    piece_probs = dict(zip(model.pieces, model.probabilities))
    assert piece_probs[b"ab"] / piece_probs[b"ba"] == pytest.approx(
        math.exp(SCORES["ab"] - SCORES["ba"])
    )
    rank_model = PieceModel.from_scores(sentence_pieces.scores())
    piece_probs = dict(zip(rank_model.pieces, rank_model.probabilities))
    assert piece_probs[b" the"] > piece_probs[
        b" Harbor"
    ] > 0 and rank_model.probabilities.sum() == pytest.approx(1)


@pytest.mark.parametrize("common_words", [1, 50, language_model.COMMON_WORD_SLOTS])
def test_word_baseline_matches_brute_force_on_edge_cases(
    spark, model, monkeypatch, common_words
):
    monkeypatch.setattr(language_model, "COMMON_WORD_SLOTS", common_words)
    scores = rows(
        score_documents(
            make_edge_case_documents_df(spark),
            model,
            F.col("doc_id") % 2 == 1,
            passes=1,
        )
    )
    expected = brute_force.compute_word_unigram_scores(
        EDGE_CASE_TEXTS, lambda doc_id: doc_id % 2 == 1
    )
    assert np.array(scores)[:, :-1] == pytest.approx(np.array(expected), rel=1e-9)
    assert all(-math.inf < score < 0 for *_, score in scores)


def test_adaptation_improves_held_out_score_and_ranks_reversed_text_lower(
    spark, sentence_pieces
):
    docs_df = make_documents_df(
        spark,
        [
            generate_prose(0, 300),
            generate_prose(0, 300)[::-1],
            *[generate_prose(seed, 300) for seed in range(1, 60)],
        ],
    )
    base_model = PieceModel.from_scores(sentence_pieces.scores())
    base_scores, adapted_scores = (
        dict(
            rows(
                score_documents(docs_df, base_model, F.col("doc_id") > 1, passes),
                "doc_id",
                "score",
            )
        )
        for passes in (0, 2)
    )
    assert adapted_scores[0] > base_scores[0] > adapted_scores[1]


def test_handles_empty_training_set_and_empty_input(spark, model):
    scores_df = score_documents(make_documents_df(spark, [None]), model, F.lit(False))
    assert rows(scores_df) == [
        (0, 1, 0, 0, 0.0, pytest.approx(math.log10(model.probabilities[-1])))
    ]
    assert score_documents(make_documents_df(spark, []), model, F.lit(True)).isEmpty()
