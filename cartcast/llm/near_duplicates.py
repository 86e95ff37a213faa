"""Near-duplicate document clustering using MinHash LSH with sequential Bayesian verification.

1. Deduplicate documents with identical shingle sets.
2. Bucket documents by signature band. Pair each document only with its bucket's most central member, rather than
   generating all pairs.
3. Compare each candidate pair's signatures in batches, and prune the pair as soon as its posterior probability of
   reaching the threshold is negligible (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing", 2012).
   Verify the remaining pairs against their full shingle sets.
4. Buckets that still span multiple components may contain undiscovered edges. Generate the remaining candidate
   pairs with an exact prefix filter on the rarest shingles, and verify them in the same way.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.llm.components import connected_components
from cartcast.llm.corpus import document_texts
from cartcast.llm.words import HASH_BASE, Words, duplicate_mask
from cartcast.llm.workers import to_list_array, map_texts, to_struct_array
from cartcast.operators.joins import Dimension, lookup
from cartcast.session import materialize

PAIR = ["doc_id", "other_id"]
ENTRIES_PER_BLOCK = 1000


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH parameters. Documents match if their shingle sets have a Jaccard similarity of at least `percent`.

    Banding misses a pair exactly at the threshold with probability at most `miss_probability`, and a pair is pruned
    when its posterior match probability falls below that value. No false positives are reported.
    """

    percent: int = 75
    shingle_words: int = 5
    miss_probability: float = 1e-6
    band_size: int = 4
    batch_size: int = 32

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** self.band_size
        return (
            math.ceil(math.log(self.miss_probability) / math.log(band_miss_prob))
            if band_miss_prob
            else 1
        )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_size

    def required_matches(self) -> dict[int, int]:
        """Map each batch's end offset to the minimum number of matching hashes needed to avoid pruning."""
        batch_ends = [
            *range(self.batch_size, self.hashes, self.batch_size),
            self.hashes,
        ]
        cutoff = self.miss_probability / len(batch_ends)
        return {
            n: next(
                (
                    m
                    for m in range(n)
                    if link_posterior(m, n, self.percent / 100) >= cutoff
                ),
                n,
            )
            for n in batch_ends
        }


def link_posterior(num_matches: int, num_compared: int, threshold: float) -> float:
    """Return P(similarity >= threshold) under a uniform prior, computing the beta tail as a binomial sum."""
    trials = num_compared + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(num_matches + 1)
    )


def group_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return each document's `n_shingles`, `component_id` (the smallest `doc_id` in its component) and `kept` flag.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size yields one shingle.
    Null texts and texts without words have no shingles and match nothing. Long texts are not truncated, and shingles
    are compared by 64-bit hash. Input rows are selected by `document_texts`; empty input returns no rows.
    """
    texts = document_texts(docs)
    sketch_schema = "n_shingles bigint, fingerprint struct<low bigint, high bigint>, signature array<smallint>"
    sketch = map_texts(
        partial(_compute_sketches, settings=settings), F.col("text"), sketch_schema
    )
    sketches = materialize(
        texts.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
    )
    non_empty = sketches.filter(F.col("n_shingles") > 0)
    unique_docs = materialize(
        non_empty.groupBy("fingerprint", "signature").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    components = _with_components(
        unique_docs.drop("signature"), _cluster_documents(unique_docs, texts, settings)
    ).drop("doc_id")
    component_id = F.coalesce("component", "doc_id")
    return lookup(
        sketches.drop("signature"), materialize(components), ["fingerprint"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (F.col("doc_id") == component_id).alias("kept"),
    )


def _shingle_sets(texts: pa.Array, size: int) -> pa.ListArray:
    words = Words(pc.ascii_lower(texts))
    is_start = (words.remaining >= size) | (words.positions == 0)
    rows = words.rows[is_start]
    shingles = _mix_hashes(words.grams(size)[is_start])
    is_distinct = ~duplicate_mask(rows, shingles)
    return to_list_array(shingles[is_distinct], rows[is_distinct], len(texts))


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a nonlinear bijection so that sums of polynomial hashes cannot cancel out."""
    mixed = hashes.view(np.uint64)
    for shift in (32, 29):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(HASH_BASE)
    return mixed.view(np.int64)


def _compute_sketches(texts: pa.Array, settings: MinHashSettings) -> pa.Array:
    """Compute each shingle set's size, 128-bit fingerprint and MinHash signature.

    Collisions between the 16-bit signature hashes only add candidate pairs.
    """
    shingle_sets = _shingle_sets(texts, settings.shingle_words)
    shingles = shingle_sets.values.to_numpy()
    sizes = np.diff(shingle_sets.offsets.to_numpy()).astype(np.int64)
    non_empty = sizes > 0
    starts = shingle_sets.offsets.to_numpy()[:-1][non_empty]

    def reduce_by_set(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(texts), values.dtype)
        result[non_empty] = ufunc.reduceat(values, starts)
        return result

    keys = (shingles >> 32).astype(np.int32)
    multipliers = (_mix_hashes(np.arange(1, settings.hashes + 1)) >> 32).astype(
        np.int32
    ) | 1
    min_hashes = np.stack(
        [reduce_by_set(np.minimum, keys * multiplier) for multiplier in multipliers],
        axis=1,
    )
    hashes_16bit = (min_hashes ^ min_hashes >> 16).astype(np.int16).ravel()
    signatures = pa.FixedSizeListArray.from_arrays(hashes_16bit, settings.hashes).cast(
        pa.list_(pa.int16())
    )
    fingerprints = to_struct_array(
        {
            "low": reduce_by_set(np.add, shingles),
            "high": reduce_by_set(np.add, _mix_hashes(shingles)),
        }
    )
    return to_struct_array(
        {"n_shingles": sizes, "fingerprint": fingerprints, "signature": signatures}
    )


def _cluster_documents(
    unique_docs: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the `connected_components` of documents with distinct shingle sets."""
    members = _shared_buckets(unique_docs, settings)
    candidate_docs = materialize(
        members.groupBy("doc_id").agg(F.sum("bucket_size").alias("centrality"))
    )
    filter_to_candidates = partial(
        lookup,
        dimension=candidate_docs,
        keys=["doc_id"],
        how="left_semi",
        few_match=True,
    )
    signatures = materialize(
        filter_to_candidates(unique_docs.select("doc_id", "signature"))
    )
    shingles = map_texts(
        partial(_shingle_sets, size=settings.shingle_words),
        F.col("text"),
        "array<bigint>",
    )
    shingle_sets = materialize(
        filter_to_candidates(texts).select("doc_id", shingles.alias("shingles"))
    )

    def merge_components(roots: DataFrame, pairs: DataFrame) -> DataFrame:
        edges = materialize(_verify_pairs(pairs, shingle_sets, settings))
        return roots if edges.isEmpty() else connected_components(roots.union(edges))

    # Verify each document's best candidate first: it nearly always determines the component, so the rest can be skipped.
    candidate_pairs = materialize(
        _prune(_pairs_with_centres(members, candidate_docs), signatures, settings)
    )
    best_pairs = candidate_pairs.groupBy("doc_id").agg(
        F.max(F.struct("matches", "other_id")).other_id.alias("other_id")
    )
    roots = connected_components(_verify_pairs(best_pairs, shingle_sets, settings))
    roots = merge_components(
        roots,
        _cross_component_pairs(
            candidate_pairs.select(PAIR).subtract(best_pairs), roots
        ),
    )

    unresolved = materialize(
        lookup(shingle_sets, _unresolved_documents(members, roots), ["doc_id"])
    )
    return merge_components(
        roots,
        _prune(
            _pairs_by_rare_shingles(unresolved, settings.percent), signatures, settings
        ),
    )


def _shared_buckets(unique_docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return `doc_id`, `bucket` and `bucket_size` for each member of an LSH bucket with multiple documents."""
    size = settings.band_size
    bands = [
        F.xxhash64(F.lit(band), F.slice("signature", band * size + 1, size))
        for band in range(settings.bands)
    ]
    members = unique_docs.select("doc_id", F.explode(F.array(*bands)).alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("bucket_size"))
        .filter(F.col("bucket_size") > 1)
    )
    return materialize(
        lookup(members, materialize(shared_buckets), ["bucket"], few_match=True)
    )


def _pairs_with_centres(members: DataFrame, candidate_docs: DataFrame) -> DataFrame:
    """Pair each document with its bucket's centre, the member with the most collisions across all bands."""
    centre = F.max(F.struct("centrality", "doc_id")).doc_id.alias("other_id")
    centres = materialize(
        lookup(members, candidate_docs, ["doc_id"]).groupBy("bucket").agg(centre)
    )
    return (
        lookup(members, centres, ["bucket"])
        .filter(F.col("doc_id") != F.col("other_id"))
        .select(PAIR)
        .distinct()
    )


def _join_pair_values(
    pairs: DataFrame, values: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the value column of `values` to both sides of each pair, as `own` and `other`."""
    joined = pairs = materialize(pairs)
    for key, value_col in (("other_id", "other"), ("doc_id", "own")):
        filtered_values = Dimension.of(pairs, [key]).prefilter(
            values.toDF(key, value_col)
        )
        joined = Dimension.of(filtered_values, [key]).join(
            joined, how, skewed_like=pairs
        )
    return joined


def _prune(
    pairs: DataFrame, signatures: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the pairs that pass every batch, with their `matches` count. Pruned pairs skip the remaining batches."""
    min_matches = settings.required_matches()
    batches = F.arrays_zip(
        F.lit([0, *min_matches][:-1]).alias("first"),
        F.lit(list(min_matches)).alias("end"),
        F.lit(list(min_matches.values())).alias("required"),
    )

    def add_match(matches: Column, index: Column) -> Column:
        return matches + (F.col("own")[index] == F.col("other")[index]).cast("int")

    def compare_batch(matches: Column, batch: Column) -> Column:
        indices = F.sequence(batch["first"], batch["end"] - 1)
        updated_matches = F.aggregate(
            indices,
            matches,
            add_match,
            lambda acc: F.when(acc >= batch["required"], acc),
        )
        return F.when(matches.isNotNull(), updated_matches)

    matches = F.aggregate(batches, F.lit(0), compare_batch)
    return (
        _join_pair_values(pairs, signatures)
        .select(*PAIR, F.explode(F.array(matches)).alias("matches"))
        .dropna()
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""
    overlap = F.size(F.array_intersect("own", "other"))
    total_size = F.size("own") + F.size("other")
    meets_threshold = (100 + settings.percent) * overlap.cast(
        "long"
    ) >= settings.percent * total_size.cast("long")
    return _join_pair_values(pairs, shingle_sets).filter(meets_threshold).select(PAIR)


def _with_components(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = lookup(rows, roots.toDF("doc_id", "component"), ["doc_id"], "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _cross_component_pairs(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    is_cross_component = F.coalesce("own", "doc_id") != F.coalesce("other", "other_id")
    return (
        _join_pair_values(pairs, roots, "left").filter(is_cross_component).select(PAIR)
    )


def _unresolved_documents(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return `doc_id` and `component` for documents in buckets that span components and have unchecked pairs."""
    large_buckets = materialize(
        _with_components(members.filter(F.col("bucket_size") > 2), roots)
    )
    mixed_buckets = (
        large_buckets.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    return materialize(
        lookup(large_buckets, mixed_buckets, ["bucket"], "left_semi")
        .select("doc_id", "component")
        .distinct()
    )


def _pairs_by_rare_shingles(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return all cross-component candidate pairs that could meet the threshold.

    Within a shingle's posting list, entries from the largest component are never paired with each other. Long
    posting lists are split into blocks to spread the join across tasks.
    """
    postings = materialize(_rare_shingles(shingle_sets, percent))
    shingle_stats = (
        postings.groupBy("shingle", "component")
        .agg(F.count("*").alias("entries"), F.min("size").alias("smallest"))
        .groupBy("shingle")
        .agg(
            F.max(F.struct("entries", "component")).component.alias(
                "largest_component"
            ),
            F.min("smallest").alias("smallest"),
            F.ceil(F.sum("entries") / ENTRIES_PER_BLOCK).alias("blocks"),
        )
    )
    candidates = lookup(postings, materialize(shingle_stats), ["shingle"]).filter(
        F.col("room") >= F.col("smallest")
    )
    minority_postings = candidates.filter(
        F.col("component") != F.col("largest_component")
    )
    left = minority_postings.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).alias("own")
    right = candidates.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), "blocks")
    ).alias("other")
    id_cols = ["own.doc_id", "other.doc_id"]
    return (
        left.join(right, ["shingle", "block"])
        .filter(
            "own.component != other.component AND own.size <= other.room AND other.size <= own.room"
        )
        .select(
            F.greatest(*id_cols).alias("doc_id"), F.least(*id_cols).alias("other_id")
        )
        .distinct()
    )


def _rare_shingles(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return the shingles that could be the rarest one a document shares with a match in another component.

    Such a pair overlaps in at most this shingle and the more frequent ones, which gives an upper bound (`room`) on
    the size of the other document's shingle set.
    """
    size = F.size("shingles").cast("long").alias("size")
    postings = shingle_sets.select("doc_id", "component", size, "shingles").withColumn(
        "shingle", F.explode("shingles")
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(
            F.count("*").alias("frequency"),
            (F.min("component") < F.max("component")).alias("mixed"),
        )
        .filter("mixed")
        .drop("mixed")
    )
    max_overlap = (
        F.row_number()
        .over(Window.partitionBy("doc_id").orderBy(F.desc("frequency"), "shingle"))
        .cast("long")
    )
    max_other_size = (100 + percent) * F.col("overlap") / percent - F.col("size")
    return (
        lookup(
            postings.drop("shingles"),
            materialize(shared_shingles),
            ["shingle"],
            few_match=True,
        )
        .withColumn("overlap", max_overlap)
        .filter(100 * F.col("overlap") >= percent * F.col("size"))
        .select("shingle", "doc_id", "component", "size", max_other_size.alias("room"))
    )
