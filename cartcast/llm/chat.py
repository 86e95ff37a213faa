"""Split conversations into training windows that fit a token budget.

A window contains complete turns: the conversation's system turn, a short overlap of history, then as many new
turns as fit. The loss mask covers only new assistant messages, so each is a training target exactly once.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartcast.llm.corpus import text_or_empty
from cartcast.llm.vocabularies import BytePairs
from cartcast.llm.workers import make_arrow_udf, map_texts
from cartcast.operators.joins import lookup
from cartcast.operators.ordering import running_totals, slice_by_range
from cartcast.session import materialize

TURN_START = "<s>"
ROLE_END = "<sep>"
TURN_END = "</s>\n"

# Special tokens used by this chat template or by model tokenizers. They are always escaped in roles and texts.
CONTROL_STRINGS = ("<s>", "<sep>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

TURNS_PER_BLOCK = 512
TURN_ORDER = ["unnumbered", "turn", "role", "text"]
SPAN_FIELDS = ["n_system", "history", "first", "end"]


@dataclass(frozen=True)
class WindowBudget:
    """Per-window limits: `tokens` in total, with repeated history capped at `history_turns` and `history_tokens`."""

    tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 4


def escape(text: Column) -> Column:
    r"""Insert a backslash after each backslash and after the first character of each control string: `<\/s>`."""
    return F.regexp_replace(
        text, rf"(?=\\|{'|'.join(map(re.escape, CONTROL_STRINGS))})(.)", r"$1\\"
    )


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted window into the `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(
            F.substr(turn, F.lit(len(TURN_START) + 1)), re.escape(ROLE_END), 2
        )
        return F.struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the texts covered by a window's loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substring(formatted, span.start + 1, span.end - span.start)
        ),
    )


def format_conversations(
    turns_df: DataFrame, vocabulary: BytePairs, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Return one row per window: `conv_id`, `first_turn`, `n_repeated`, `n_tokens`, `over_budget`, `text`, `loss_spans`.

    The first `n_repeated` turns of `text` are repeated from earlier windows; the next has zero-based index
    `first_turn` in the conversation. `loss_spans` are zero-based, end-exclusive code point ranges in `text`.

    A system turn is retained across windows only if it is the first turn. Text is never truncated: a turn that
    exceeds the budget gets its own window, flagged `over_budget`. Null roles and texts are treated as empty. Turns are
    ordered by `turn`, nulls last, then by role and text, and are not deduplicated. Rows with a null `conv_id` are
    dropped, extra columns are ignored, and empty input returns no rows.
    """
    valid_df = turns_df.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    turn_text = F.concat(
        F.lit(TURN_START),
        escape(F.col("role")),
        F.lit(ROLE_END),
        escape(F.col("text")),
        F.lit(TURN_END),
    )
    token_count = map_texts(
        lambda texts: vocabulary.encode(texts).value_lengths(), turn_text, "int"
    )
    blocks_df = (
        _assign_blocks(valid_df, token_count, budget)
        .groupBy("conv_id", "block")
        .agg(
            F.sort_array(F.collect_list(F.struct(*TURN_ORDER, "tokens"))).alias(
                "turns"
            ),
            F.count_if("borrowed").cast("int").alias("n_borrowed"),
        )
    )

    def plan_batch(
        token_counts: pa.Array, has_system: pa.Array, n_context: pa.Array
    ) -> pa.Array:
        block_args = zip(
            token_counts.to_pylist(), has_system.to_pylist(), n_context.to_pylist()
        )
        span_type = pa.struct(dict.fromkeys(SPAN_FIELDS, pa.int32()))
        return pa.array(
            [plan_windows(*args, budget) for args in block_args], pa.list_(span_type)
        )

    plan_udf = make_arrow_udf(
        plan_batch, f"array<struct<{', '.join(f'{name} int' for name in SPAN_FIELDS)}>>"
    )
    spans_df = blocks_df.withColumn(
        "spans",
        plan_udf("turns.tokens", F.col("turns")[0].role == "system", "n_borrowed"),
    )
    windows_df = spans_df.select(
        "conv_id", F.inline(F.transform("spans", _format_window))
    )
    n_tokens = F.aggregate(
        "shown.tokens", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    formatted_turns = F.transform(
        "shown", lambda turn: F.concat(turn.head, turn.body, F.lit(TURN_END))
    )
    return windows_df.select(
        "conv_id",
        "first_turn",
        "n_repeated",
        n_tokens.alias("n_tokens"),
        (n_tokens > budget.tokens).alias("over_budget"),
        F.array_join(formatted_turns, "").alias("text"),
        _loss_spans(F.col("shown")).alias("loss_spans"),
    )


def plan_windows(
    token_counts: list[int], has_system: bool, n_context: int, budget: WindowBudget
) -> list[tuple[int, int, int, int]]:
    """Return each window's `SPAN_FIELDS` from per-turn token counts. The first `n_context` turns are context only.

    A window includes the turns in [0, `n_system`) and [`history`, `end`). Turns from `first` onwards are new.
    """
    prefix_sums = [0, *accumulate(token_counts)]
    n_system = int(has_system)
    capacity = budget.tokens - prefix_sums[n_system]
    spans = []
    first_new = n_context
    while first_new < len(token_counts):
        start = max(first_new, n_system)
        min_end = min(start + 1, len(token_counts))
        min_start = bisect_left(
            prefix_sums,
            max(
                prefix_sums[start] - budget.history_tokens,
                prefix_sums[min_end] - capacity,
            ),
        )
        history_start = min(
            max(min_start, start - budget.history_turns, n_system), start
        )
        end = max(
            bisect_right(prefix_sums, prefix_sums[history_start] + capacity) - 1,
            min_end,
        )
        spans.append((n_system, history_start, first_new, end))
        first_new = end
    return spans


def _assign_blocks(
    turns_df: DataFrame, token_count: Column, budget: WindowBudget
) -> DataFrame:
    """Add `tokens` and assign each turn to a bounded-size `block`, so no task holds all of a very long conversation.

    A block's ID is the index of its first new turn. This is always a window boundary, so blocks do not affect windows.
    Later blocks also get copies of the conversation's first turn and the immediately preceding turns as context.
    """
    long_convs_df = materialize(
        turns_df.groupBy("conv_id").count().where(F.col("count") > TURNS_PER_BLOCK)
    )
    single_block_df = lookup(
        turns_df, long_convs_df, ["conv_id"], "left_anti"
    ).withColumns({"tokens": token_count, "block": F.lit(0), "borrowed": F.lit(False)})
    if long_convs_df.isEmpty():
        return single_block_df

    def get_group_id(turn_idx: Column) -> Column:
        return F.floor(turn_idx / TURNS_PER_BLOCK)

    sliced_df = slice_by_range(
        lookup(turns_df, long_convs_df, ["conv_id"], "left_semi"),
        ["conv_id"],
        TURN_ORDER,
    )
    turn_idx = F.col("place")
    last_idx = F.col("block_end") - 1
    indexed_df = materialize(
        running_totals(sliced_df, ["conv_id"], TURN_ORDER, {"turns": F.lit(1)})
        .withColumns({"tokens": token_count, "place": F.col("running_turns") - 1})
        .withColumn("group", get_group_id(turn_idx))
    )
    blocks_df = materialize(_block_ranges(indexed_df, budget))
    first_idx = F.greatest(F.col("block") - budget.history_turns, F.lit(0))
    block_groups_df = blocks_df.withColumn(
        "group", F.explode(F.sequence(get_group_id(first_idx), get_group_id(last_idx)))
    )
    block_turns_df = indexed_df.join(block_groups_df, ["conv_id", "group"]).where(
        turn_idx.between(first_idx, last_idx)
    )
    first_turns_df = indexed_df.where(turn_idx == 0).join(
        blocks_df.where(first_idx > 0), "conv_id"
    )
    multi_block_df = block_turns_df.unionByName(first_turns_df).withColumn(
        "borrowed", turn_idx < F.col("block")
    )
    return single_block_df.unionByName(multi_block_df.select(single_block_df.columns))


def _block_ranges(indexed_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Return the turn index range [`block`, `block_end`) of each block.

    Each window starts where the previous one ends, so one task streams a conversation's token counts (not its texts).
    """

    def compute_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = (group for batch in batches for group in batch.to_pylist())
        ranges = (
            {"conv_id": conv_id, "block": start, "block_end": end}
            for conv_id, conv_groups in groupby(groups, itemgetter("conv_id"))
            for start, end in _split_at_window_boundaries(conv_groups, budget)
        )
        while batch_rows := list(islice(ranges, 10_000)):
            yield pa.RecordBatch.from_pylist(batch_rows, to_arrow_schema(schema))

    schema = (
        StructType([indexed_df.schema["conv_id"]])
        .add("block", "long")
        .add("block_end", "long")
    )
    counts_df = indexed_df.groupBy("conv_id", "group").agg(
        F.sort_array(F.collect_list(F.struct("place", "tokens"))).tokens.alias(
            "tokens"
        ),
        F.bool_or((F.col("place") == 0) & (F.col("role") == "system")).alias(
            "has_system"
        ),
    )
    return (
        counts_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "group")
        .mapInArrow(compute_ranges, schema)
    )


def _split_at_window_boundaries(
    groups: Iterable[dict], budget: WindowBudget
) -> Iterator[tuple[int, int]]:
    """Yield turn index ranges aligned to window boundaries, buffering the incomplete window after each group."""
    buffer = []
    has_system = False
    n_context = 0
    start = 0
    for group in groups:
        buffer += group["tokens"]
        has_system |= group["has_system"]
        *_, first_new, _ = plan_windows(buffer, has_system, n_context, budget)[-1]
        if first_new > n_context:
            end = start + first_new - n_context
            yield start, end
            context = (
                buffer[:1]
                + buffer[max(first_new - budget.history_turns, 1) : first_new]
            )
            buffer = context + buffer[first_new:]
            n_context = len(context)
            start = end
    yield start, start + len(buffer) - n_context


def _format_window(span: Column) -> Column:
    """Build a window from a span of the block's `turns`. `shown` holds each turn's header, body and target flag."""
    n_system, history_start, first_new, end = (span[name] for name in SPAN_FIELDS)
    n_repeated = n_system + first_new - history_start

    def format_turn(turn: Column, turn_idx: Column) -> Column:
        return F.struct(
            F.concat(F.lit(TURN_START), escape(turn.role), F.lit(ROLE_END)).alias(
                "head"
            ),
            escape(turn.text).alias("body"),
            ((turn.role == "assistant") & (turn_idx >= n_repeated)).alias("target"),
            turn.tokens.alias("tokens"),
        )

    window_turns = F.concat(
        F.slice("turns", 1, n_system),
        F.slice("turns", history_start + 1, end - history_start),
    )
    return F.struct(
        (F.col("block").cast("long") + first_new - F.col("n_borrowed")).alias(
            "first_turn"
        ),
        n_repeated.alias("n_repeated"),
        F.transform(window_turns, format_turn).alias("shown"),
    )


def _loss_spans(window_turns: Column) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc.chars + F.length(turn.head)
        end = start + F.length(turn.body)
        spans = F.when(
            turn.target,
            F.array_append(acc.spans, F.struct(start.alias("start"), end.alias("end"))),
        )
        return F.struct(
            (end + len(TURN_END)).alias("chars"),
            spans.otherwise(acc.spans).alias("spans"),
        )

    initial_acc = F.struct(F.lit(0), F.array()).cast(
        "struct<chars int, spans array<struct<start int, end int>>>"
    )
    return F.aggregate(window_turns, initial_acc, add_turn, lambda acc: acc.spans)
