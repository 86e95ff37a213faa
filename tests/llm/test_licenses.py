"""Tests for license detection. All copyright holders are fictitious."""

import random
import re
import textwrap
from itertools import combinations, pairwise

import pytest

from cartcast.llm.license_templates import (
    END_OF_TERMS,
    GRANTS,
    LICENSES,
    common_licenses,
    full_license_texts,
)
from cartcast.llm.licenses import find_licenses
from cartcast.session import session_settings, create_small_df
from tests.llm.samples import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_prose,
)
from tests.support import rows

TEMPLATE_DDL = "license string, family string, text string"


def find_last_line_with_new_bigram(text: str) -> int:
    lines = enumerate(text.lower().split("\n"), 1)
    first_seen = {}
    words = [
        (word, line_number)
        for line_number, line in lines
        for word in re.findall(r"[^\W_]+", line)
    ]
    for (left, _), (right, line_number) in pairwise(words):
        first_seen.setdefault((left, right), line_number)
    return max(first_seen.values())


def test_each_template_matches_its_own_license(spark):
    templates = rows(common_licenses(spark))
    docs_df = make_documents_df(
        spark,
        [
            f"{generate_prose(0, 10)}\n{text}\n{generate_prose(1, 10)}"
            for *_, text in templates
        ],
    )
    matches = rows(
        find_licenses(docs_df, common_licenses(spark)),
        "doc_id",
        "license",
        "dice",
        "first_line",
        "last_line",
    )
    last_lines = [1 + find_last_line_with_new_bigram(text) for *_, text in templates]
    assert matches == [
        (doc_id, name, 1.0, 2, last_lines[doc_id])
        for doc_id, (name, *_) in enumerate(templates)
    ]


def test_full_license_text_with_minor_edits_yields_single_match(spark):
    texts = full_license_texts()
    assert set(LICENSES) - set(texts) == {"LicenseRef-All-Rights-Reserved"}
    # Build synthetic variants: drop any appendix, replace every 50th word and rewrap the lines.
    variants = []
    for text in texts.values():
        words = text.partition(END_OF_TERMS)[0].split()
        edited_text = " ".join(
            "example" if i % 50 == 49 else word for i, word in enumerate(words)
        )
        variants.append(
            f"{generate_prose(0, 80)}\n{textwrap.fill(edited_text, 60)}\n{generate_prose(1, 80)}"
        )
    matches_df = find_licenses(
        make_documents_df(spark, variants), common_licenses(spark)
    )
    assert rows(matches_df, "doc_id", "license") == list(enumerate(texts))


def test_detects_wrapped_headers_and_inline_notices(spark):
    header = textwrap.fill(
        GRANTS["MIT"].replace("person", "party"),
        70,
        initial_indent="# ",
        subsequent_indent="# ",
    )
    texts = [
        f"# Copyright (c) 2020 Example Ltd\n{header}\n#\nimport this",
        f"{generate_prose(1, 10)} RELEASED UNDER THE MIT LICENCE! {generate_prose(2, 10)} Copyright 2019 Example Inc all rights reserved",
        "The cat was released under the bridge. Released under the Example License.",
    ]
    assert rows(
        find_licenses(make_documents_df(spark, texts), common_licenses(spark)),
        "doc_id",
        "license",
        "last_line",
    ) == [
        (0, "MIT", header.count("\n") + 2),
        (1, "LicenseRef-All-Rights-Reserved", 1),
        (1, "MIT", 1),
    ]


def test_detects_wrapped_license_between_prose_lines(spark):
    wrapped_grants = {name: textwrap.fill(text, 72) for name, text in GRANTS.items()}
    docs_df = make_documents_df(
        spark,
        [
            f"{generate_prose(0, 120)}\n{text}\n{generate_prose(1, 120)}"
            for text in wrapped_grants.values()
        ],
    )
    matches = rows(
        find_licenses(docs_df, common_licenses(spark)),
        "doc_id",
        "license",
        "dice",
        "first_line",
        "last_line",
    )
    assert matches == [
        (doc_id, name, 1.0, 4, 4 + text.count("\n"))
        for doc_id, (name, text) in enumerate(wrapped_grants.items())
    ]


def test_detects_all_adjacent_licenses(spark):
    adjacent_grants = "\n".join(
        textwrap.fill(GRANTS[name], 40) for name in ("MIT", "ISC", "GPL-3.0")
    )
    docs_df = make_documents_df(
        spark, [adjacent_grants, "Released under\nthe MIT License\n" * 5000]
    )
    match_counts_df = (
        find_licenses(docs_df, common_licenses(spark))
        .groupBy("doc_id", "license", "dice")
        .count()
    )
    assert rows(match_counts_df) == [
        (0, "GPL-3.0", 1.0, 1),
        (0, "ISC", 1.0, 1),
        (0, "MIT", 1.0, 1),
        (1, "MIT", 1.0, 5000),
    ]


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_matches_brute_force_over_all_line_ranges(spark, percent):
    rng = random.Random(percent)
    templates = [rng.choices("abcd", k=rng.randint(3, 14)) for _ in range(6)]
    texts = []
    for _ in range(200):
        line_pool = [
            rng.choices(rng.choice(["abcd", "abcdxyz", "xyz"]), k=rng.randint(1, 5))
            for _ in range(8)
        ]
        texts.append(
            rng.choices([*line_pool, rng.choice(templates)], k=rng.randint(1, 14))
        )
    expected = []
    for doc_id, lines in enumerate(texts):
        candidates, matched_lines = [], set()
        for start, end in combinations(range(len(lines) + 1), 2):
            bigrams = set(pairwise(word for line in lines[start:end] for word in line))
            counts = [
                (len(bigrams & template_bigrams), len(bigrams) + len(template_bigrams))
                for template_bigrams in map(set, map(pairwise, templates))
            ]
            dice, overlap, total = max(
                (2 * overlap / total, overlap, total) for overlap, total in counts
            )
            if 200 * overlap >= percent * total:
                candidates.append(
                    (
                        (percent * total - 200 * overlap, -dice, -overlap),
                        start,
                        end,
                        dice,
                    )
                )
        for _, start, end, dice in sorted(candidates):
            if matched_lines.isdisjoint(range(start, end)):
                matched_lines.update(range(start, end))
                expected.append((doc_id, start + 1, end, dice))
    templates_df = create_small_df(
        spark, [("made-up", None, " ".join(words)) for words in templates], TEMPLATE_DDL
    )
    docs_df = make_documents_df(
        spark, ["\n".join(map(" ".join, lines)) for lines in texts]
    )
    matches = rows(
        find_licenses(docs_df, templates_df, percent),
        "doc_id",
        "first_line",
        "last_line",
        "dice",
    )
    assert matches == sorted(expected) != []


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_size_filter_has_no_false_negatives(spark, settings):
    def compute_dice(left: list[str], right: list[str]) -> float:
        left_bigrams = set(pairwise(left))
        right_bigrams = set(pairwise(right))
        return (
            2
            * len(left_bigrams & right_bigrams)
            / (len(left_bigrams) + len(right_bigrams))
        )

    rng = random.Random(1)
    templates, texts = (
        [rng.choices("abcde", k=rng.randint(2, 30)) for _ in range(count)]
        for count in (12, 150)
    )
    best_scores = [
        max(compute_dice(text, template) for template in templates) for text in texts
    ]
    templates_df = create_small_df(
        spark, [("made-up", None, " ".join(words)) for words in templates], TEMPLATE_DDL
    )
    with session_settings(spark, settings):
        matches = rows(
            find_licenses(
                make_documents_df(spark, map(" ".join, texts)), templates_df, 60
            ),
            "doc_id",
            "dice",
        )
    assert (
        matches
        == [(doc_id, score) for doc_id, score in enumerate(best_scores) if score >= 0.6]
        != []
    )


def test_handles_edge_case_rows_tied_templates_and_empty_input(spark):
    last_line = EDGE_CASE_TEXTS[905].splitlines()[-1]
    template_rows = [
        ("b", None, EDGE_CASE_TEXTS[907]),
        ("a", None, EDGE_CASE_TEXTS[907]),
        ("end", None, last_line),
        (None, None, None),
    ]
    templates_df = create_small_df(spark, template_rows * 2, TEMPLATE_DDL)
    matches_df = find_licenses(make_edge_case_documents_df(spark), templates_df)
    assert rows(matches_df, "doc_id", "license") == [
        (905, "end"),
        (907, "a"),
        (908, "a"),
    ]
    assert find_licenses(
        make_edge_case_documents_df(spark), templates_df.limit(0)
    ).isEmpty()
    assert find_licenses(make_documents_df(spark, []), templates_df).isEmpty()
