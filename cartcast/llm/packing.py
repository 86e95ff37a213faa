"""Pack documents into fixed-capacity training sequences using best-fit decreasing over a length histogram.

Best-fit decreasing depends only on piece lengths, so the packing plan is computed from the count of each length,
regardless of corpus size. Each piece is then assigned to a slot by its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.draws import uniform_draw
from cartcast.llm.corpus import document_texts
from cartcast.llm.vocabularies import BytePairs
from cartcast.llm.words import positions_within_groups
from cartcast.llm.workers import to_list_array, map_texts, to_struct_array
from cartcast.operators.ordering import number_rows
from cartcast.schema import build_ddl
from cartcast.session import materialize, get_shuffle_partitions, create_small_df

SEQUENCE_TOKENS = 2048
ID_TYPE = np.dtype("<u4")
PIECE_KEY = ["doc_id", "piece"]
SLICES_PER_TASK = 16


class SlotRange(NamedTuple):
    """Assignment of equal-length pieces with ranks in [`first_rank`, `end_rank`) to consecutive sequences."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_pieces(
    docs: DataFrame,
    vocabulary: BytePairs,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `end_id` and split into pieces: `doc_id`, `piece`, `start`, `length` and `ids`.

    Only documents longer than `capacity` are split, and only their first piece can be shorter than `capacity`. `ids`
    holds little-endian unsigned 32-bit integers. A null or empty text yields one piece containing only `end_id`.
    Input rows are selected by `document_texts`; empty input returns no rows.
    """
    tokenize = partial(
        _tokenize_and_split, vocabulary=vocabulary, capacity=capacity, end_id=end_id
    )
    pieces = map_texts(
        tokenize,
        F.col("text"),
        "array<struct<piece int, start bigint, length bigint, ids binary>>",
    )
    return (
        document_texts(docs)
        .select("doc_id", pieces.alias("pieces"))
        .select("doc_id", F.inline("pieces"))
    )


def _tokenize_and_split(
    texts: pa.Array, vocabulary: BytePairs, capacity: int, end_id: int
) -> pa.Array:
    encoded = vocabulary.encode(texts)
    offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy().astype(ID_TYPE), offsets[1:], end_id)
    token_counts = np.diff(offsets).astype(np.int64) + 1
    piece_counts = -(-token_counts // capacity)
    rows = np.repeat(np.arange(len(texts)), piece_counts)
    piece_index = positions_within_groups(piece_counts)
    end = token_counts[rows] - (piece_counts[rows] - 1 - piece_index) * capacity
    length = np.minimum(end, capacity)
    byte_offsets = (np.concatenate([[0], np.cumsum(length)]) * ID_TYPE.itemsize).astype(
        np.int32
    )
    binary_ids = pa.Array.from_buffers(
        pa.binary(), len(rows), [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    )
    fields = {
        "piece": piece_index.astype(np.int32),
        "start": end - length,
        "length": length,
        "ids": binary_ids,
    }
    return to_list_array(to_struct_array(fields), rows, len(texts))


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Compute a best-fit decreasing packing plan from a length histogram.

    Sequences with the same layout are tracked together as a run. Each length splits at most three runs, and a run
    holds fewer than sqrt(2 * capacity) distinct lengths, so the bound on plan size depends only on the capacity.
    """
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    plan = []
    runs = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        placed = 0
        while placed < count:
            free_space, first_id, num_sequences = runs.pop(bisect_left(runs, (length,)))
            per_sequence = min(free_space // length, count - placed)
            num_used = min(num_sequences, (count - placed) // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    placed,
                    placed + num_used * per_sequence,
                    first_id,
                    per_sequence,
                    capacity - free_space,
                )
            )
            placed += num_used * per_sequence
            insort(runs, (free_space - per_sequence * length, first_id, num_used))
            if num_used < num_sequences:
                insort(
                    runs, (free_space, first_id + num_used, num_sequences - num_used)
                )
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a `sequence_id` (contiguous from 0) and an `offset` within that sequence.

    `pieces` must have `doc_id`, `piece` and `length`. Other columns are carried through a single shuffle; existing
    `sequence_id` and `offset` columns are overwritten. Equal-length pieces are ranked by a hash of their key and
    split into slices, so a heavily skewed length is spread across all tasks and the result is independent of row
    order. Empty input returns no rows.
    """
    df = materialize(pieces).select(*PIECE_KEY, "length", F.struct("*").alias("row"))
    histogram = dict(df.groupBy("length").count().take(capacity + 1))
    slots = create_small_df(
        df.sparkSession,
        plan_slots(histogram, capacity),
        build_ddl(SlotRange._fields, "bigint"),
    )
    ranked = _number_within_length(df, histogram)
    slot_index = F.col("number") - 1 - F.col("first_rank")
    assigned = ranked.join(F.broadcast(slots), "length").filter(
        (slot_index >= 0) & (F.col("number") <= F.col("end_rank"))
    )
    row = (
        F.col("row")
        .withField(
            "sequence_id",
            F.col("first_sequence")
            + F.call_function("div", slot_index, F.col("per_sequence")),
        )
        .withField(
            "offset",
            F.col("first_offset")
            + slot_index % F.col("per_sequence") * F.col("length"),
        )
    )
    return assigned.select(row.alias("row")).select("row.*")


def _number_within_length(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add `number`, a 1-based row number within each length.

    Each length is split into slices in proportion to its share of pieces or tokens, whichever is larger.
    """
    total_pieces = sum(histogram.values())
    total_tokens = sum(length * count for length, count in histogram.items())
    shares = [
        (length, count * max(1 / total_pieces, length / total_tokens))
        for length, count in histogram.items()
    ]
    with_shares = df.join(
        F.broadcast(
            create_small_df(df.sparkSession, shares, "length bigint, share double")
        ),
        "length",
    )
    draw = uniform_draw("packing", 0, PIECE_KEY)
    num_slices = SLICES_PER_TASK * get_shuffle_partitions(df)
    sliced = with_shares.withColumn(
        "_slice", F.floor(draw * F.col("share") * num_slices)
    )
    return number_rows(sliced, ["length"], [draw, *PIECE_KEY], "number")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded `ids` and its pieces' `doc_ids` and `lengths` in offset order."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
