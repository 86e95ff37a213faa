"""Tests for PII detection and redaction. All addresses and numbers are fictitious."""

import random

import pytest

from cartcast.llm.pii import BootstrapSettings, find_personal_data, redact
from cartcast.session import session_settings, create_small_df
from tests.llm import brute_force
from tests.llm.samples import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_prose,
)
from tests.support import get_physical_plan, rows, stored_plans

EDGE_CASES = [
    "😀 é a@b.c_d@e.f and x@y and x@y..z",
    "1.2.3.4.5 256.1.1.1 999.1.2.3.4 0000000000001.2.3.004 1.2.3.99999999999999999999",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 4111  1111 1111 1111, 4111 1111 1111 1111 0000",
    "+1 (555) 010-9999... +12 345 +4222222222222 10.0.0.1@10.0.0.2",
]


def collect_pii_matches(spans_df, texts):
    return sorted(
        (span.kind, texts[span.doc_id][span.start : span.end])
        for span in spans_df.collect()
    )


def test_standard_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "4111",
        "1111",
        " ",
        "-",
        ".",
        "+",
        "@",
        "a",
        "é",
        "(",
        "25",
        "7",
        "\n",
        "x.y",
        "1.2",
    ]
    texts = EDGE_CASES + ["".join(rng.choices(fragments, k=200)) for _ in range(200)]
    expected = [
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in brute_force.find_standard_pii_spans(text)
    ]
    spans_df = find_personal_data(make_documents_df(spark, texts)).filter("standard")
    assert rows(spans_df, "doc_id", "kind", "start", "end") == sorted(expected)
    assert {kind for _, kind, *_ in expected} == set(brute_force.PII_PATTERNS)


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_bootstrapping_iteratively_discovers_identifiers_and_patterns(spark, settings):
    local_numbers = [f"030 555 01{i:02}" for i in range(8)]
    texts = [f"please call +49 30 555 02{i:02}" for i in range(60)]
    texts += [f"please call {number}" for number in local_numbers] + [
        f"fax {number}" for number in [*local_numbers, "040/5550300"]
    ]
    texts += [f"mail user{i}@example.com" for i in range(9)] + [
        "mail kim [at] example [dot] org"
    ]
    texts += ["order 12345678 has shipped"]
    first_iteration_matches = sorted(
        [
            ("email", "kim [at] example [dot] org"),
            *[("phone", number) for number in local_numbers * 2],
        ]
    )
    with session_settings(spark, settings):
        for iterations, expected in (
            (1, first_iteration_matches),
            (3, [*first_iteration_matches, ("phone", "040/5550300")]),
        ):
            spans_df = find_personal_data(
                make_documents_df(spark, texts),
                settings=BootstrapSettings(iterations=iterations),
            )
            assert (
                collect_pii_matches(spans_df.filter("NOT standard"), texts) == expected
            )


def test_learns_no_patterns_from_common_words_ambiguous_contexts_or_duplicates(spark):
    texts = [f"{generate_prose(i, 2000)} the 10.0.0.{i}" for i in range(9)] + [
        "the 123456789"
    ]
    texts += [f"see 10.0.1.{i}" for i in range(4)] + [f"see 55501{i}" for i in range(9)]
    texts += ["host 10.0.2.1"] * 50 + ["host 987654321"]
    assert (
        find_personal_data(make_documents_df(spark, texts))
        .filter("NOT standard")
        .isEmpty()
    )


def test_custom_seeds_bootstrap_new_pii_kind(spark):
    texts = [f"passport C0{i}X00T47" for i in range(6)]
    seeds_df = create_small_df(
        spark,
        [(text.split()[1], "passport") for text in texts[1:]],
        "value string, kind string",
    )
    assert collect_pii_matches(
        find_personal_data(make_documents_df(spark, texts), seeds_df), texts
    ) == [tuple(text.split()) for text in texts]


def test_redaction_replaces_spans_and_merges_overlaps(spark):
    docs_df = make_documents_df(
        spark,
        ["é a@b.c 😀 1.2.3.4", "+4222222222222!", "10.0.0.1@10.0.0.2 x", "clean", None],
    )
    redacted_rows = rows(redact(docs_df, find_personal_data(docs_df)))
    assert [text for _, text in redacted_rows] == [
        "é <EMAIL> 😀 <IP>",
        "<PHONE>!",
        "<EMAIL> x",
        "clean",
        None,
    ]


def test_scans_long_runs_and_many_spans_without_truncation(spark):
    long_runs = "1x @ ".join(
        fragment * 300_000 for fragment in ("1", "a", "1 ", "a:", "a.")
    )
    docs_df = make_documents_df(spark, [f"{long_runs} a@b.c", "é 1.2.3.4 " * 30_000])
    assert rows(redact(docs_df, find_personal_data(docs_df))) == [
        (0, f"{long_runs} <EMAIL>"),
        (1, "é <IP> " * 30_000),
    ]


def test_preserves_edge_case_rows_and_uses_no_python_udfs(spark):
    docs_df = make_edge_case_documents_df(spark)
    with stored_plans(spark) as plans:
        redacted_df = redact(docs_df, find_personal_data(docs_df))
    assert redacted_df.columns == docs_df.columns
    assert dict(rows(redacted_df, "doc_id", "text")) == EDGE_CASE_TEXTS
    assert not [
        plan
        for plan in [*plans, get_physical_plan(redacted_df)]
        if "Python" in plan or "InArrow" in plan
    ]
    assert find_personal_data(docs_df.limit(0)).isEmpty()
