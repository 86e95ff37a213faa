"""Detect benchmark contamination in a corpus using greedy string tiling, which also matches reordered passages.

A seed is a word n-gram of the minimum tile length. The corpus is scanned once, and only the positions of benchmark
seeds are passed downstream. Joining those seeds to the items gives the candidate pairs to tile. Each pair holds only
its shared seeds, so even a document that quotes the whole benchmark is spread over many small rows.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.llm.corpus import document_texts, deduplicate_by_key
from cartcast.llm.sieve import Sieve
from cartcast.llm.tiling import greedy_tiles
from cartcast.llm.words import Words, strip_punctuation
from cartcast.llm.workers import (
    make_arrow_udf,
    to_list_array,
    map_texts,
    to_struct_array,
)
from cartcast.operators.joins import lookup
from cartcast.schema import build_ddl
from cartcast.session import materialize

TILE_FIELDS = ["item_start", "doc_start", "length"]


@dataclass(frozen=True)
class TilingSettings:
    """Leak thresholds: tiles of at least `min_tile_words` words must cover at least `percent` of an item's words."""

    min_tile_words: int = 4
    percent: int = 50


def find_leaks(
    docs_df: DataFrame,
    benchmark: DataFrame,
    settings: TilingSettings = TilingSettings(),
) -> DataFrame:
    """Return one row per leak: `doc_id`, `item_id`, the item's `coverage`, and `tiles` with zero-based word offsets.

    Words are case-insensitive runs of letters and digits. Texts are searched in full. Documents and items that are
    null, empty or shorter than the minimum tile length never match. Both inputs are deduplicated as in
    `deduplicate_by_key`, and extra columns are ignored. If either input is empty, no rows are returned.
    """
    size = settings.min_tile_words
    hashes = map_texts(
        partial(_hash_words_and_seeds, size=size),
        F.col("text"),
        build_ddl(["words", "seeds"], "array<bigint>"),
    )
    item_texts_df = deduplicate_by_key(benchmark.select("item_id", "text"), "item_id")
    items_df = materialize(item_texts_df.select("item_id", hashes.alias("item")))
    item_seeds_df = items_df.select(
        "item_id",
        F.size("item.words").alias("n_words"),
        F.posexplode("item.seeds").alias("start", "seed"),
    )
    doc_seeds_df = materialize(
        _find_seeds(document_texts(docs_df), size, Sieve.of(item_seeds_df, "seed"))
    )
    matches_df = lookup(
        doc_seeds_df,
        materialize(_select_probe_seeds(item_seeds_df, doc_seeds_df, settings)),
        ["seed"],
    )
    candidates_df = materialize(
        matches_df.select("doc_id", F.explode("item_ids").alias("item_id")).distinct()
    )
    pairs_df = materialize(
        lookup(candidates_df, items_df, ["item_id"])
        .select(
            "doc_id", "item_id", F.explode(F.array_distinct("item.seeds")).alias("seed")
        )
        .join(doc_seeds_df, ["doc_id", "seed"])
        .groupBy("doc_id", "item_id")
        .agg(F.collect_list(F.struct("seed", "starts")).alias("shared"))
    )

    def tile_batch(item: pa.Array, shared_seeds: pa.Array) -> pa.Array:
        tiles = [
            _tile_pair(item_hashes.as_py(), seeds.as_py(), size)
            for item_hashes, seeds in zip(item, shared_seeds)
        ]
        return pa.array(
            tiles, pa.list_(pa.struct(dict.fromkeys(TILE_FIELDS, pa.int64())))
        )

    n_covered = F.aggregate(
        "tiles.length", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return (
        lookup(pairs_df, items_df, ["item_id"])
        .withColumn(
            "tiles",
            make_arrow_udf(
                tile_batch, f"array<struct<{build_ddl(TILE_FIELDS, 'bigint')}>>"
            )("item", "shared"),
        )
        .filter(100 * n_covered >= settings.percent * F.size("item.words").cast("long"))
        .select(
            "doc_id",
            "item_id",
            (n_covered / F.size("item.words")).alias("coverage"),
            "tiles",
        )
    )


def _hash_words_and_seeds(texts: pa.Array, size: int) -> pa.Array:
    words = Words(strip_punctuation(texts))
    is_full_ngram = words.remaining >= size
    seeds = to_list_array(
        words.grams(size)[is_full_ngram], words.rows[is_full_ngram], len(texts)
    )
    return to_struct_array(
        {"words": to_list_array(words.hashes, words.rows, len(texts)), "seeds": seeds}
    )


def _find_seeds(texts: DataFrame, size: int, sieve: Sieve) -> DataFrame:
    """Return the occurrence offsets (`starts`) for each document and `seed` that passes the `sieve` prefilter."""

    def extract_seeds(batch: pa.Array) -> pa.Array:
        words = Words(strip_punctuation(batch))
        seeds = words.grams(size)
        idx = np.flatnonzero((words.remaining >= size) & sieve.may_hold(seeds))
        return to_list_array(
            to_struct_array({"seed": seeds[idx], "start": words.positions[idx]}),
            words.rows[idx],
            len(batch),
        )

    seeds_df = texts.withColumn(
        "found",
        map_texts(
            extract_seeds, F.col("text"), "array<struct<seed bigint, start bigint>>"
        ),
    )
    occurrences_df = seeds_df.select("doc_id", F.inline("found"))
    return occurrences_df.groupBy("doc_id", "seed").agg(
        F.collect_list("start").alias("starts")
    )


def _select_probe_seeds(
    item_seeds_df: DataFrame, doc_seeds_df: DataFrame, settings: TilingSettings
) -> DataFrame:
    """Build an inverted index from `seed` to `item_ids` for candidate generation.

    An item's most frequent seeds are pruned as long as their combined coverage stays below the threshold. This adds
    no false negatives, and stops a phrase common to many items from pairing them all with every document containing it.
    """
    doc_freq_df = lookup(
        item_seeds_df,
        doc_seeds_df.groupBy("seed").agg(F.count("*").alias("documents")),
        ["seed"],
    )
    positions = F.explode(
        F.sequence("start", F.col("start") + settings.min_tile_words - 1)
    ).alias("place")
    n_covered = F.count("*").over(
        Window.partitionBy("item_id").orderBy(F.desc("documents"))
    )
    cutoffs_df = (
        doc_freq_df.select("item_id", "n_words", "documents", positions)
        .groupBy("item_id", "n_words", "place")
        .agg(F.max("documents").alias("documents"))
        .withColumn("covered", n_covered)
        .filter(
            100 * F.col("covered") >= settings.percent * F.col("n_words").cast("long")
        )
        .groupBy("item_id")
        .agg(F.max("documents").alias("cutoff"))
    )
    probe_seeds_df = doc_freq_df.join(cutoffs_df, "item_id").filter(
        F.col("documents") <= F.col("cutoff")
    )
    return probe_seeds_df.groupBy("seed").agg(
        F.collect_set("item_id").alias("item_ids")
    )


def _tile_pair(
    item: dict, shared_seeds: list[dict], size: int
) -> list[tuple[int, int, int]]:
    """Tile an item against the document words covered by shared seeds. No other word can be part of a tile."""
    words_by_seed = {
        seed: item["words"][start : start + size]
        for start, seed in enumerate(item["seeds"])
    }
    doc_words = {}
    for seed_match in shared_seeds:
        for start in seed_match["starts"]:
            doc_words.update(enumerate(words_by_seed[seed_match["seed"]], start))
            doc_words.setdefault(start + size, None)
    positions = sorted(doc_words)
    tiles = greedy_tiles(
        item["words"], [doc_words[position] for position in positions], size
    )
    return sorted((start, positions[idx], length) for start, idx, length in tiles)
