import math
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from cartcast.llm.fertility import COUNTS, apply_fertility_rules
from cartcast.session import create_small_df
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_low_quality_text,
    make_edge_case_documents_df,
    generate_prose,
)
from tests.support import rows

SCHEMA = "doc_id bigint, text string, lang string"
TO_GREEK = str.maketrans("abcdefghilmnoprstuvw", "αβκδεφγηιλμνοπρστυβω")
TO_ACCENTS = str.maketrans("aeio", "ąęįő")


@pytest.fixture(scope="module")
def vocabularies(sentence_pieces, byte_pairs):
    return {"piece": sentence_pieces, "bpe": byte_pairs}


def make_multilingual_df(spark, text_lang_pairs: list[tuple[str, str | None]]):
    return create_small_df(
        spark, [(doc_id, *pair) for doc_id, pair in enumerate(text_lang_pairs)], SCHEMA
    )


def test_counts_match_brute_force_including_edge_cases(spark, vocabularies):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "A ", "é#\n", "<b>\t", "\n", " \r"], k=size))
        for size in range(150)
    ]
    docs_df = make_edge_case_documents_df(spark).unionByName(
        make_multilingual_df(spark, [(text, "en") for text in texts]), True
    )
    expected = [
        (doc_id, *brute_force.compute_word_statistics(text))
        for doc_id, text in [*enumerate(texts), *EDGE_CASE_TEXTS.items()]
    ]
    result_df = apply_fertility_rules(docs_df, vocabularies)
    assert rows(result_df, "doc_id", *COUNTS, "base_failed") == expected
    assert result_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()
    assert apply_fertility_rules(docs_df.limit(0), vocabularies).isEmpty()


def test_metrics_match_full_text_tokenization(spark, sentence_pieces, vocabularies):
    text = "the cat and the dog and the 🦜 ᚠᚢ"
    tokenizer = SentencePieceProcessor(model_proto=sentence_pieces.content)
    token_ids = tokenizer.encode(text)
    entropy = -sum(
        count / len(token_ids) * math.log(count / len(token_ids))
        for count in Counter(token_ids).values()
    )
    metrics = apply_fertility_rules(
        make_multilingual_df(spark, [(text, None)]), vocabularies
    ).first()
    assert metrics.piece_chars_per_token == len(text.replace(" ", "")) / len(token_ids)
    assert (
        metrics.piece_byte_share
        == sum(tokenizer.is_byte(token_ids)) / len(token_ids)
        > 0
        < metrics.bpe_byte_share
    )
    assert metrics.piece_token_entropy == pytest.approx(
        entropy / math.log(len(token_ids))
    )


def test_bands_are_per_language_with_script_fallback_for_rare_languages(
    spark, vocabularies
):
    clean_docs = [
        (generate_prose(seed, 20 + 3 * seed), "en") for seed in range(200)
    ] + [(generate_prose(0, 20), "en")] * 500
    clean_docs += [
        (generate_prose(seed, 200).translate(TO_ACCENTS), "pl") for seed in range(40)
    ]
    clean_docs += [
        (generate_prose(seed, 200).translate(TO_GREEK), f"rare {seed}")
        for seed in range(40)
    ]
    outlier_docs = [
        (generate_prose(1, 200).translate(TO_ACCENTS), lang) for lang in ("en", None)
    ] + [(generate_low_quality_text(0, 300), "en")]
    rejected_df = apply_fertility_rules(
        make_multilingual_df(spark, outlier_docs + clean_docs), vocabularies
    ).filter("NOT kept")
    reasons = dict(rows(rejected_df, "doc_id", "outside_bands"))
    assert list(reasons) == [0, 1, 2]
    assert (
        "piece_chars_per_token" in reasons[0]
        and "bpe_byte_share" in reasons[1]
        and "entropy" in reasons[2]
    )
