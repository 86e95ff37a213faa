import random
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartcast.llm import contamination
from cartcast.llm.contamination import find_leaks
from cartcast.llm.tiling import greedy_tiles
from cartcast.session import session_settings, create_small_df
from tests.llm import brute_force
from tests.llm.samples import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import rows

TOKEN_LIST_STRATEGY = st.lists(
    st.sampled_from([1, 1, 1, 1, 1, 2, -(2**63), None]), max_size=45
)


def make_benchmark_df(spark, texts):
    return with_conflicting_columns(
        create_small_df(spark, enumerate(texts), "item_id bigint, text string")
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(test=TOKEN_LIST_STRATEGY, text=TOKEN_LIST_STRATEGY, min_length=st.integers(1, 4))
def test_greedy_tiles_match_brute_force(test, text, min_length):
    contaminated_text = text + test[5:]
    assert greedy_tiles(
        test, contaminated_text, min_length
    ) == brute_force.find_greedy_tiles(test, contaminated_text, min_length)


def test_detects_copied_reformatted_and_reordered_items(spark):
    item = generate_prose(1, 40).split()
    reordered = " filler ".join(
        " ".join(item[start : start + 5]) for start in range(35, -1, -5)
    )
    leaked_passages = [
        " ".join(item),
        " | ".join(item).upper(),
        reordered,
        " ".join(item[:20]),
    ]
    clean_passages = [
        " ".join(item[:19]),
        " ".join(item[:10] * 4),
        " ".join(reversed(item)),
    ]
    docs_df = make_documents_df(
        spark,
        [
            f"{generate_prose(2, 30)} {passage} {generate_prose(3, 30)}"
            for passage in leaked_passages + clean_passages
        ],
    )
    leaks = rows(
        find_leaks(
            docs_df,
            make_benchmark_df(spark, [generate_prose(0, 30), generate_prose(1, 40)]),
        )
    )
    assert [leak[:3] for leak in leaks] == [
        (0, 1, 1.0),
        (1, 1, 1.0),
        (2, 1, 1.0),
        (3, 1, 0.5),
    ]
    assert leaks[0][3] == [(0, 30, 40)] and leaks[2][3][-1] == (35, 30, 5)


@pytest.mark.parametrize(
    "session", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_leaks_match_all_pairs_tiling(spark, session):
    rng = random.Random(1)
    items, texts = (
        [rng.choices("abc", k=rng.randint(3, max_length)) for _ in range(25)]
        for max_length in (16, 40)
    )
    coverage_by_pair = {
        (doc_id, item_id): sum(
            length for *_, length in brute_force.find_greedy_tiles(item, text, 4)
        )
        / len(item)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    with session_settings(spark, session):
        leaks_df = find_leaks(
            make_documents_df(spark, map(" ".join, texts)),
            make_benchmark_df(spark, map(" ".join, items)),
        )
        assert (
            rows(leaks_df.drop("tiles"))
            == [
                (*pair, coverage)
                for pair, coverage in coverage_by_pair.items()
                if coverage >= 0.5
            ]
            != []
        )


def test_boilerplate_phrase_does_not_generate_candidate_pairs(spark, monkeypatch):
    boilerplate = "which of the following is the best answer to"
    materialize_spy = Mock(wraps=contamination.materialize)
    monkeypatch.setattr(contamination, "materialize", materialize_spy)
    items = [f"{boilerplate} {generate_prose(seed, 20)}" for seed in range(30)]
    docs_df = make_documents_df(
        spark,
        [
            *items,
            *[f"{boilerplate} {generate_prose(seed, 20)}" for seed in range(100, 300)],
        ],
    )
    assert find_leaks(docs_df, make_benchmark_df(spark, items)).count() == 30
    [tiled_pairs_df] = materialize_spy.call_args.args
    assert tiled_pairs_df.select("doc_id", "item_id").count() == 30


def test_detects_every_item_when_document_contains_entire_benchmark(spark):
    items = [generate_prose(seed, 20) for seed in range(3000)]
    leaks_df = find_leaks(
        make_documents_df(spark, [" ".join(items)]), make_benchmark_df(spark, items)
    )
    assert rows(leaks_df, "item_id", "tiles") == [
        (item_id, [(0, 20 * item_id, 20)]) for item_id in range(3000)
    ]


def test_handles_edge_case_rows_and_empty_input_on_both_sides(spark):
    items_df = make_benchmark_df(
        spark, [EDGE_CASE_TEXTS[905][-200:], EDGE_CASE_TEXTS[907], None, "", "one"]
    )
    leaks_df = find_leaks(make_edge_case_documents_df(spark), items_df.union(items_df))
    assert rows(leaks_df, "doc_id", "item_id") == [(905, 0), (907, 1), (908, 1)]
    assert find_leaks(make_edge_case_documents_df(spark), items_df.limit(0)).isEmpty()
    assert find_leaks(make_documents_df(spark, []), items_df).isEmpty()
