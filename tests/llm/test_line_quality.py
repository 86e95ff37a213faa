from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartcast.llm import line_quality
from cartcast.llm.chain import LinearChainCRF, negative_log_likelihood
from cartcast.llm.line_quality import LineTrainingSettings, fit_line_quality
from cartcast.session import create_small_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_low_quality_text,
    make_edge_case_documents_df,
    generate_prose,
)
from tests.support import rows

LABEL_DDL = "doc_id bigint, quality int"


def sample_text(seed: int) -> str:
    """Return low-quality text if the seed is a multiple of 3, and clean prose otherwise."""
    return (
        generate_prose(seed, 5 + seed % 150)
        if seed % 3
        else "\n".join(
            generate_low_quality_text(seed + 4 * line, 30) for line in range(3)
        )
    )


def make_training_tables(spark):
    labels_df = create_small_df(
        spark, [(seed, int(seed % 3 > 0)) for seed in range(600)], LABEL_DDL
    )
    return make_documents_df(spark, map(sample_text, range(600))), labels_df


@pytest.fixture(scope="module")
def model(spark):
    return fit_line_quality(*make_training_tables(spark))


@pytest.fixture
def chains():
    rng = np.random.default_rng(1)
    chain_lengths = np.array([3, 0, 1, 5])
    crf = LinearChainCRF(rng.normal(size=2), rng.normal(size=(2, 2)))
    return crf, rng.normal(size=(9, 2)), rng.integers(2, size=9), chain_lengths


def test_marginals_and_likelihood_match_brute_force(chains):
    crf, features, labels, chain_lengths = chains
    label_sequences = np.array(list(product([0, 1], repeat=9)))
    split_indices = np.cumsum(chain_lengths)

    def compute_weight(label_sequence: np.ndarray) -> float:
        label_pairs = [
            pair
            for chain in np.split(label_sequence, split_indices)
            for pair in pairwise(chain)
        ]
        return np.exp(
            features @ crf.weights @ label_sequence
            + sum(crf.transitions[pair] for pair in label_pairs)
        )

    weights = np.array(
        [compute_weight(label_sequence) for label_sequence in label_sequences]
    )
    assert crf.marginals(features, chain_lengths) == pytest.approx(
        weights @ label_sequences / weights.sum()
    )
    assert negative_log_likelihood(*chains)[0] == pytest.approx(
        -np.log(compute_weight(labels) / weights.sum())
    )


def test_gradient_matches_finite_differences(chains):
    crf, *data = chains
    loss, gradient = negative_log_likelihood(*chains)
    deltas = np.eye(6) / 1e6
    perturbed_crfs = [
        LinearChainCRF(
            crf.weights + delta[:2], crf.transitions + delta[2:].reshape(2, 2)
        )
        for delta in deltas
    ]
    numerical_gradient = [
        (negative_log_likelihood(perturbed_crf, *data)[0] - loss) * 1e6
        for perturbed_crf in perturbed_crfs
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_classifies_held_out_documents(spark, model):
    docs_df = make_documents_df(
        spark, {seed: sample_text(seed) for seed in range(600, 800)}
    )
    assert rows(docs_df.filter(model.score(F.col("text")) >= 0.3), "doc_id") == [
        (n,) for n in range(600, 800) if n % 3
    ]


def test_mixed_document_gets_per_line_labels_and_length_weighted_score(spark, model):
    lines = [
        *generate_prose(1, 160).splitlines(),
        "",
        *[generate_low_quality_text(seed, 30) for seed in range(4)],
    ]
    text_col = F.col("text")
    line_probs, score = (
        make_documents_df(spark, ["\n".join(lines)])
        .select(model.label_lines(text_col), model.score(text_col))
        .first()
    )
    assert [(line, prob > 0.5) for line, prob in line_probs] == [
        (line, line < 5) for line in (1, 2, 3, 4, 6, 7, 8, 9)
    ]
    assert score == pytest.approx(
        sum(len(lines[line - 1]) * prob for line, prob in line_probs)
        / len("".join(lines))
    )


def test_training_sample_respects_size_limits(spark, monkeypatch):
    monkeypatch.setattr(line_quality, "fit_chain", lambda features, *_: len(features))
    assert (
        95
        < fit_line_quality(
            *make_training_tables(spark), LineTrainingSettings(max_lines=100)
        ).chain
        <= 100
    )
    assert (
        10
        <= fit_line_quality(
            *make_training_tables(spark), LineTrainingSettings(max_examples=10)
        ).chain
        <= 40
    )


def test_training_and_scoring_handle_edge_case_rows(spark, model):
    docs_df = make_edge_case_documents_df(spark)
    text_col = F.col("text")
    labels_df = create_small_df(
        spark,
        [(doc_id, doc_id % 2) for doc_id in EDGE_CASE_TEXTS] + [(None, 1), (903, None)],
        LABEL_DDL,
    )
    for trained_model in (model, fit_line_quality(docs_df, labels_df)):
        scores = dict(rows(docs_df.select("doc_id", trained_model.score(text_col))))
        assert (
            scores[900] == scores[901] == scores[902] == 0
            and scores[907] == scores[908]
            and 0.5 < scores[905] <= 1
        )
    untrained_model = fit_line_quality(docs_df.limit(0), labels_df)
    assert rows(docs_df.select(untrained_model.score(text_col)).distinct()) == [
        (0.0,),
        (0.5,),
    ]
