import math
import random

import numpy as np
import pyarrow as pa
import pytest

from cartcast.llm import near_duplicates
from cartcast.llm.components import connected_components
from cartcast.llm.near_duplicates import (
    MinHashSettings,
    group_near_duplicates,
    link_posterior,
)
from cartcast.session import session_settings, create_small_df
from tests.llm import brute_force
from tests.llm.samples import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_prose,
)
from tests.support import rows


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def assert_matches_brute_force(spark, texts: list[str]) -> list[tuple]:
    random.Random(0).shuffle(texts)
    groups = rows(group_near_duplicates(make_documents_df(spark, texts)))
    assert groups == brute_force.find_near_duplicate_groups(dict(enumerate(texts)))
    return groups


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_groups_match_brute_force_near_similarity_threshold(spark, settings):
    rng, texts = random.Random(1), []
    for seed in range(6):
        variants = [generate_prose(seed, 100)]
        for _ in range(40):
            variants.append(
                apply_random_edits(rng.choice(variants), rng.randint(0, 4), rng)
            )
        texts += variants
    with session_settings(spark, settings):
        assert (
            6
            < sum(
                is_representative
                for *_, is_representative in assert_matches_brute_force(spark, texts)
            )
            < 150
        )


def test_threshold_is_inclusive_and_lowercasing_is_ascii_only(spark):
    texts = [
        "a b c d e f g",
        "A b\tc d e f g h",
        "p q r s t u",
        "p q r s t u v",
        "é x",
        "É x",
        "é  X",
    ]
    assert [
        row[2] for row in rows(group_near_duplicates(make_documents_df(spark, texts)))
    ] == [0, 0, 2, 3, 4, 5, 4]


def test_large_groups_and_shared_passages_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(2)
    pair_counts = []
    original_prune = near_duplicates._prune
    texts = [generate_prose(1, 50)] * 200 + [
        apply_random_edits(generate_prose(2, 150), 1, rng) for _ in range(200)
    ]
    texts += [
        f"{generate_prose(3, 60)} {generate_prose(100 + i, 12)}" for i in range(200)
    ]
    texts += [f"{text} more" for text in texts[-5:]]

    def prune_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_prune(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_prune", prune_spy)
    assert_matches_brute_force(spark, texts)
    assert sum(pair_counts) < 4 * len(texts)


def test_signature_match_counts_have_binomial_mean_and_variance():
    texts = [
        " ".join(f"{pair_id}w{i}" for i in range(size))
        for pair_id in range(2000)
        for size in (34, 44)
    ]
    signatures = np.array(
        near_duplicates._compute_sketches(pa.array(texts), MinHashSettings())
        .field("signature")
        .to_pylist()
    )
    match_counts = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(
        MinHashSettings().hashes * 0.75, rel=0.005
    )
    assert match_counts.var() == pytest.approx(
        MinHashSettings().hashes * 0.75 * 0.25, rel=0.1
    )


def test_link_posterior_matches_beta_tail_probability():
    density = [
        (step / 10_000) ** 20 * (1 - step / 10_000) ** 12 for step in range(10_000)
    ]
    assert link_posterior(20, 32, 0.75) == pytest.approx(
        sum(density[7500:]) / sum(density), rel=5e-3
    )


def test_prunes_dissimilar_pairs_early_with_low_false_negative_rate():
    def compute_prune_probability(
        min_matches: int, n_hashes: int, similarity: float
    ) -> float:
        return sum(
            math.comb(n_hashes, k) * similarity**k * (1 - similarity) ** (n_hashes - k)
            for k in range(min_matches)
        )

    settings = MinHashSettings()
    required_matches = settings.required_matches()
    assert (
        sum(
            compute_prune_probability(min_matches, n_hashes, 0.75)
            for n_hashes, min_matches in required_matches.items()
        )
        < 3e-6
    )
    assert compute_prune_probability(required_matches[64], 64, 0.25) > 0.99
    assert (1 - 0.75**settings.band_size) ** settings.bands <= settings.miss_probability


def test_connected_components_match_brute_force_on_long_path_and_random_edges(spark):
    rng = random.Random(3)
    path_nodes = rng.sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[rng.sample(range(300, 600), 2) for _ in range(160)],
        (5, 5),
    ]
    expected = [
        (node, root)
        for node, root in brute_force.find_connected_components(
            range(600), edges
        ).items()
        if node != root
    ]
    assert (
        rows(connected_components(create_small_df(spark, edges, "a bigint, b bigint")))
        == expected
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    assert rows(
        group_near_duplicates(make_edge_case_documents_df(spark))
    ) == brute_force.find_near_duplicate_groups(EDGE_CASE_TEXTS)
    assert rows(group_near_duplicates(make_documents_df(spark, [None, ""]))) == [
        (0, 0, 0, True),
        (1, 0, 1, True),
    ]
    assert group_near_duplicates(make_documents_df(spark, [])).isEmpty()
