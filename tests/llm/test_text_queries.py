"""Test the named text queries on the corpus tables against brute-force results or held-out labels."""

import hashlib
import re
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from cartcast.llm import queries
from cartcast.sources.tables import get_table_path
from tests.llm import brute_force
from tests.support import data_dir, roc_auc, rows


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(tables):
    return (
        pd.read_parquet(get_table_path(tables, "documents"))
        .set_index("doc_id")
        .text.to_dict()
    )


def test_personal_data_report_hashes_standard_pii_spans(spark, tables, texts):
    report = queries.personal_data_report(spark, tables).collect()
    assert sorted(row.doc_id for row in report) == sorted(texts)
    for row in report:
        expected_spans = ",".join(
            ":".join(map(str, span))
            for span in brute_force.find_standard_pii_spans(texts[row.doc_id])
        )
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert row[1:5] == tuple(
            expected_spans.count(pii_type) for pii_type in brute_force.PII_PATTERNS
        )
        assert row.spans == expected_spans or row.n_discovered


def test_packing_layout_has_correct_token_ids_and_minimal_padding(
    spark, tables, texts, byte_pairs
):
    layout = queries.packing_layout(spark, tables).toPandas()
    tokenizer = Tokenizer.from_buffer(byte_pairs.content)
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text in texts.items()
    }
    checksums = [
        zlib.crc32(token_ids[row.doc_id][row.start : row.start + row.length])
        for row in layout.itertuples()
    ]
    assert layout.ids_crc32.tolist() == checksums
    assert (
        layout.length.sum()
        == sum(map(len, token_ids.values()))
        > 0.995 * 2048 * layout.sequence_id.nunique()
    )


def test_near_duplicate_groups_match_brute_force(spark, tables, texts):
    assert rows(
        queries.near_duplicate_groups(spark, tables)
    ) == brute_force.find_near_duplicate_groups(texts)


def test_fertility_bands_reject_most_low_quality_documents_missed_by_base_rules(
    spark, tables
):
    report = (
        queries.fertility_report(spark, tables)
        .toPandas()
        .merge(pd.read_parquet(get_table_path(tables, "labels")))
    )
    keep_rate_by_quality = report[~report.base_failed].groupby("quality").kept.mean()
    assert keep_rate_by_quality[0] < 0.4 and keep_rate_by_quality[1] > 0.99


def test_contamination_report_flags_documents_containing_benchmark_items(
    spark, tables, texts
):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize(text)
        for text in pd.read_parquet(get_table_path(tables, "benchmark")).text
    ]
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in zip(texts, map(normalize, texts.values()))
    ]
    assert (
        rows(queries.contamination_report(spark, tables), "doc_id", "contaminated")
        == expected
    )


def test_license_report_maps_notices_to_spdx_ids(spark, tables, texts):
    notices = {
        "Apache License, Version 2.0": "Apache-2.0",
        "under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "General Public License, version 3": "GPL-3.0",
        r"all\W+rights\W+reserved": "LicenseRef-All-Rights-Reserved",
        "the MIT License": "MIT",
    }
    for doc_id, licenses in rows(
        queries.license_report(spark, tables), "doc_id", "licenses"
    ):
        assert licenses == ",".join(
            spdx_id
            for pattern, spdx_id in notices.items()
            if re.search(f"(?i){pattern}", texts[doc_id])
        )


@pytest.mark.parametrize(
    ("query", "label", "holdout"),
    [
        (queries.toxicity_scores, "toxic", queries.TOXICITY_HOLDOUT),
        (queries.quality_scores, "quality", queries.QUALITY_HOLDOUT),
    ],
    ids=["toxicity", "quality"],
)
def test_classifier_predicts_true_labels_when_holdout_labels_are_flipped(
    spark, tmp_path, query, label, holdout
):
    labels, (n_folds, holdout_fold) = (
        pd.read_parquet(get_table_path(data_dir("sf0.1"), "labels")),
        holdout,
    )
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds == holdout_fold
    )
    labels.assign(
        **{label: labels[label].mask(is_held_out, 1 - labels[label])}
    ).to_parquet(tmp_path / "labels.parquet")
    Path(tmp_path, "documents.parquet").symlink_to(
        get_table_path(data_dir("sf0.1"), "documents")
    )
    scored = query(spark, str(tmp_path)).toPandas().merge(labels[is_held_out])
    assert scored.held_out.all() and scored.score.between(0, 1).all()
    assert (
        roc_auc(scored[label], scored.score) > 0.95
        and (scored.predicted == scored[label]).mean() > 0.98
    )


def test_language_model_baselines_match_brute_force_unigram_scores(
    spark, tables, texts
):
    scores = queries.language_model_scores(spark, tables)
    expected = brute_force.compute_word_unigram_scores(
        texts, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 != 1
    )
    assert np.array(rows(scores.drop("held_out", "score"))) == pytest.approx(
        np.array(expected), rel=1e-9
    )
