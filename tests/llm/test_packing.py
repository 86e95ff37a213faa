from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartcast.llm.packing import (
    ID_TYPE,
    assemble_sequences,
    pack_pieces,
    plan_slots,
    tokenize_pieces,
)
from cartcast.session import session_settings
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x1c",
    "a",
    "'s",
    "7",
    "é",
    "漢",
    "—",
    "!",
    "<|endoftext|>",
]
FRAGMENTS += [
    "\N{COMBINING ACUTE ACCENT}",
    "\U000e0fff",
    "\v",
    "\r",
    "½",
    "😀",
    "я",
    " the",
    "ing" * 50,
]


@pytest.fixture(scope="module")
def encode(byte_pairs):
    tokenizer = Tokenizer.from_buffer(byte_pairs.content)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=2,
        max_size=5,
    )
)
def test_deduplicated_segment_encoding_matches_full_text_encoding(
    byte_pairs, encode, texts
):
    assert byte_pairs.encode(pa.array(texts)[1:]).to_pylist() == [
        encode(text) for text in texts[1:]
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(lengths=st.lists(st.integers(1, 20), max_size=200))
def test_histogram_plan_matches_best_fit_decreasing(lengths):
    loads = Counter()
    for slots in plan_slots(Counter(lengths), 20):
        for i in range(slots.end_rank - slots.first_rank):
            loads[slots.first_sequence + i // slots.per_sequence] += slots.length
    assert sorted(loads.values()) == brute_force.compute_best_fit_loads(lengths, 20)


def test_plan_stays_small_at_scale_and_rejects_oversized_pieces():
    assert (
        len(plan_slots({length: 10**9 - length**2 for length in range(1, 2049)}, 2048))
        < 20_000
    )
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_slots({9: 1}, 8)


@pytest.mark.parametrize("capacity", [64, 2048])
def test_documents_round_trip_through_packed_sequences(
    spark, byte_pairs, encode, capacity
):
    texts = {doc_id: generate_prose(doc_id, doc_id) for doc_id in range(1, 60)}
    texts |= {60: " a" * (capacity - 1), 61: " a" * capacity}
    docs_df = make_edge_case_documents_df(spark).unionByName(
        make_documents_df(spark, texts), allowMissingColumns=True
    )
    packed_df = pack_pieces(tokenize_pieces(docs_df, byte_pairs, capacity), capacity)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE)
        for row in assemble_sequences(packed_df).collect()
    }
    unpacked_tokens = defaultdict(list)
    for piece in packed_df.drop("ids").orderBy("doc_id", "piece").collect():
        assert piece.start == len(unpacked_tokens[piece.doc_id]) and (
            piece.piece == 0 or piece.length == capacity
        )
        unpacked_tokens[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert unpacked_tokens == {
        doc_id: [*encode(text), 0] for doc_id, text in (texts | EDGE_CASE_TEXTS).items()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    lengths = [length for (length,) in rows(packed_df, "length")]
    assert sorted(map(len, sequences.values())) == brute_force.compute_best_fit_loads(
        lengths, capacity
    )


def test_dominant_length_avoids_partition_skew_and_ties_ignore_row_order(spark):
    pieces_df = with_conflicting_columns(
        spark.range(20_000).selectExpr("id AS doc_id", "0 AS piece", "5L AS length")
    )
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        packed_df = pack_pieces(pieces_df, 16)
        assert (
            max(
                size
                for _, size in packed_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            < 5_000
        )
        assert rows(packed_df) == rows(
            pack_pieces(pieces_df.orderBy(F.desc("doc_id")), 16)
        )
    assert packed_df.select("sequence_id", "offset").distinct().count() == 20_000


def test_empty_input_yields_no_pieces(spark, byte_pairs):
    assert pack_pieces(
        tokenize_pieces(make_documents_df(spark, []), byte_pairs)
    ).isEmpty()
