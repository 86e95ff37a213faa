"""Detect licence texts and notices using the Dice coefficient of their word bigrams.

A text is split into segments at sentence and line boundaries, and every run of consecutive segments is a passage
that may match a template. Prefix sums narrow the search to candidate regions, outside of which no passage can match.
A join finds the templates that share enough bigrams with each region, and its passages are scored against those.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.corpus import document_texts
from cartcast.llm.sieve import Sieve
from cartcast.llm.words import (
    HASH_BASE,
    Words,
    positions_within_groups,
    duplicate_mask,
    strip_punctuation,
)
from cartcast.llm.workers import (
    make_arrow_udf,
    to_list_array,
    map_texts,
    to_struct_array,
)
from cartcast.operators.joins import lookup
from cartcast.session import materialize

# Regex replacements that strip the holder from copyright lines and standardise spellings and sentence endings.
NORMALISATION_RULES = (
    (
        r"(?i)(copyright *(\(c\)|©|[0-9]{4})|(\(c\)|©) *[0-9]{4})[^.\n]{0,100}?(all rights reserved|[.\n]|$)",
        r"\4",
    ),
    (r"(?i)licence", "license"),
    (r" & ", " and "),
    (r"[!?] ", ". "),
)
# Per region: its bigrams in order, the distinct bigrams that may occur in a template, and each segment's word count
# and line number.
CANDIDATE_REGIONS_DDL = "array<struct<bigrams array<bigint>, known array<bigint>, lengths array<bigint>, lines array<bigint>>>"
MATCH_FIELDS = ["candidate", "first", "last", "size", "shared"]
MATCHES_DDL = f"array<struct<{', '.join(f'{name} int' for name in MATCH_FIELDS)}>>"


def find_licenses(
    docs: DataFrame, templates: DataFrame, percent: int = 80
) -> DataFrame:
    """Return one row per match: `doc_id`, `license`, `family`, `dice`, `shared` bigrams, `first_line` and `last_line`.

    `templates` has the columns `license`, `family` and `text`. A passage is any run of sentences or lines, and it
    matches if its Dice coefficient is at least `percent` / 100. Its best template is chosen by coefficient, then
    shared bigram count, then licence name in alphabetical order. Passages are selected greedily by their margin of
    shared bigrams over the match threshold, so a slightly modified licence text outranks an exact paragraph within
    it. Ties are broken by coefficient, shared bigram count and position. A passage is dropped only if it overlaps
    one already selected. Line numbers are 1-based.

    Texts are searched in full. Documents and templates with null text or fewer than two words never match. Input
    rows are prepared by `document_texts`. If either table is empty, there are no matches.
    """
    bigrams = map_texts(_template_bigrams, F.col("text"), "array<bigint>")
    template = F.struct(
        "license",
        "family",
        F.xxhash64("bigrams").alias("id"),
        F.size("bigrams").alias("size"),
    )
    inverted_index_df = materialize(
        templates.select("license", "family", bigrams.alias("bigrams"))
        .select(template.alias("template"), "bigrams")
        .select("template", F.explode("bigrams").alias("bigram"))
        .groupBy("bigram")
        .agg(F.collect_set("template").alias("templates"))
    )
    find_regions = partial(
        _find_candidate_regions,
        sieve=Sieve.of(inverted_index_df, "bigram"),
        percent=percent,
    )
    doc_regions_df = document_texts(docs).select(
        "doc_id",
        map_texts(find_regions, F.col("text"), CANDIDATE_REGIONS_DDL).alias(
            "stretches"
        ),
    )
    region_key = ["doc_id", "number"]
    regions_df = materialize(
        doc_regions_df.select(
            "doc_id", F.posexplode("stretches").alias("number", "stretch")
        )
        .select(*region_key, "stretch.*")
        .withColumn("n_known", F.size("known"))
    )

    def can_match(n_shared: Column, candidate: Column) -> Column:
        return _match_margin(n_shared, n_shared, candidate["size"], percent) >= 0

    known_bigrams_df = regions_df.select(
        *region_key, "n_known", F.explode("known").alias("bigram")
    )
    eligible_templates = F.filter(
        "templates", lambda candidate: can_match(F.col("n_known"), candidate)
    )
    candidates_df = (
        lookup(known_bigrams_df, inverted_index_df, ["bigram"])
        .select(*region_key, "bigram", F.explode(eligible_templates).alias("template"))
        .groupBy(*region_key, "template")
        .agg(F.collect_list("bigram").alias("held"))
        .filter(can_match(F.size("held"), F.col("template")))
        .groupBy(*region_key)
        .agg(
            F.sort_array(F.collect_list(F.struct("template.*", "held"))).alias(
                "candidates"
            )
        )
    )
    match_udf = make_arrow_udf(
        lambda *columns: _match_templates(*columns, percent), MATCHES_DDL
    )
    scored_df = regions_df.join(candidates_df, region_key).withColumn(
        "matches", match_udf("bigrams", "lengths", "candidates.held", "candidates.size")
    )
    best_template = F.col("candidates")[F.col("candidate")]
    return scored_df.select(
        "doc_id", "lines", "candidates", F.inline("matches")
    ).select(
        "doc_id",
        best_template["license"].alias("license"),
        best_template["family"].alias("family"),
        (2 * F.col("shared") / (F.col("size") + best_template["size"])).alias("dice"),
        F.col("shared").cast("long").alias("shared"),
        F.col("lines")[F.col("first")].alias("first_line"),
        F.col("lines")[F.col("last")].alias("last_line"),
    )


def _match_margin(n_shared, size, template_size, percent):
    """Return the margin of shared bigrams over the match threshold, in units of 1/200 of a bigram."""
    return 200 * n_shared - percent * (size + template_size)


def _normalise(texts: pa.Array) -> pa.Array:
    for pattern, replacement in NORMALISATION_RULES:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return texts


def _template_bigrams(texts: pa.Array) -> pa.Array:
    words = Words(strip_punctuation(_normalise(texts)))
    bigrams = words.grams(2)
    is_distinct = (words.remaining > 1) & ~duplicate_mask(words.rows, bigrams)
    return to_list_array(bigrams[is_distinct], words.rows[is_distinct], len(texts))


def _find_candidate_regions(texts: pa.Array, sieve: Sieve, percent: int) -> pa.Array:
    """Return each text's candidate regions: unions of overlapping passages with enough known bigrams to match."""
    lines = pc.split_pattern(_normalise(texts), "\n")
    sentences = pc.split_pattern(lines.values, ". ")
    words = Words(strip_punctuation(sentences.values))
    lengths = words.counts[words.counts > 0]
    line_ids = pc.list_parent_indices(sentences).to_numpy()[words.counts > 0]
    text_ids = pc.list_parent_indices(lines).to_numpy()[line_ids]
    line_numbers = (positions_within_groups(lines.value_lengths().to_numpy()) + 1)[
        line_ids
    ]
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    left, right = segment_ids[:-1], segment_ids[1:]
    bigrams = words.hashes[:-1] * HASH_BASE + words.hashes[1:]
    is_known = sieve.may_hold(bigrams)

    # For an upper bound, assume a template made up of exactly the passage's known bigrams. A large penalty at text
    # boundaries prevents passages from spanning two texts.
    gains = np.where(
        is_known, 200 - 2 * percent, -percent * ~duplicate_mask(text_ids[left], bigrams)
    )
    gains[text_ids[left] != text_ids[right]] = -200 * len(segment_ids)
    start_sums, max_end_sums = _gain_bounds(gains, lengths)
    min_start_sums = np.minimum.accumulate(start_sums)
    is_region_start = np.ones(len(lengths), bool)
    is_region_start[1:] = max_end_sums[1:] < min_start_sums[:-1]
    region_ids = np.cumsum(is_region_start) - 1
    in_region = (region_ids[left] == region_ids[right]) & (
        max_end_sums >= min_start_sums
    )[left]
    known_indices = np.flatnonzero(in_region & is_known)
    known_indices = known_indices[
        ~duplicate_mask(region_ids[left[known_indices]], bigrams[known_indices])
    ]
    is_candidate = np.isin(region_ids, region_ids[left[known_indices]])
    output_ids = np.cumsum(is_region_start & is_candidate) - 1
    n_regions = np.count_nonzero(is_region_start & is_candidate)
    in_region &= is_candidate[left]
    fields = {
        "bigrams": to_list_array(
            bigrams[in_region], output_ids[left[in_region]], n_regions
        ),
        "known": to_list_array(
            bigrams[known_indices], output_ids[left[known_indices]], n_regions
        ),
        "lengths": to_list_array(
            lengths[is_candidate], output_ids[is_candidate], n_regions
        ),
        "lines": to_list_array(
            line_numbers[is_candidate], output_ids[is_candidate], n_regions
        ),
    }
    return to_list_array(
        to_struct_array(fields), text_ids[is_region_start & is_candidate], len(texts)
    )


def _gain_bounds(
    gains: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix sum of gains at each segment's start, and the maximum at the end of it or any later segment.

    A passage counts a repeated bigram once, so the sums bound its match margin only if repeats have non-negative gain.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(gains)])
    ends = np.cumsum(lengths)
    return (
        prefix_sums[ends - lengths],
        np.maximum.accumulate(prefix_sums[ends - 1][::-1])[::-1],
    )


def _match_templates(
    bigrams: pa.Array,
    lengths: pa.Array,
    shared_bigrams: pa.Array,
    sizes: pa.Array,
    percent: int,
) -> pa.Array:
    """Return each region's matches, given the sizes of its candidate templates and the bigrams shared with each."""
    matches = []
    for row in range(len(bigrams)):
        region_bigrams, segment_lengths, template_sizes = (
            column[row].values.to_numpy().astype(np.int64)
            for column in (bigrams, lengths, sizes)
        )
        template_masks = [
            np.isin(region_bigrams, shared.values.to_numpy())
            for shared in shared_bigrams[row].values
        ]
        passages = list(
            _matching_passages(
                region_bigrams, segment_lengths, template_masks, template_sizes, percent
            )
        )
        matches.append(
            list(
                _select_non_overlapping(
                    np.concatenate(passages), template_sizes, percent
                )
            )
            if passages
            else []
        )
    return pa.array(
        matches, pa.list_(pa.struct(dict.fromkeys(MATCH_FIELDS, pa.int32())))
    )


def _matching_passages(
    bigrams: np.ndarray,
    lengths: np.ndarray,
    template_masks: list[np.ndarray],
    template_sizes: np.ndarray,
    percent: int,
) -> Iterator[np.ndarray]:
    """Yield rows of `MATCH_FIELDS` for the matching passages that start at each segment.

    `template_masks` flags each template's bigrams. Among passages with the same start and the same bigrams, only
    the shortest can be selected, so the others are not scored. This bounds the work per segment by the template
    sizes, however repetitive the text is.
    """
    ends = np.cumsum(lengths)
    end_segments = np.repeat(np.arange(len(lengths)), lengths)[1:]
    order = np.argsort(bigrams, kind="stable")
    prev_occurrence = np.full(len(bigrams), -1)
    prev_occurrence[order[1:]] = np.where(
        bigrams[order[1:]] == bigrams[order[:-1]], order[:-1], -1
    )
    can_start = np.empty((len(lengths), len(template_masks)), bool)
    for candidate, mask in enumerate(template_masks):
        start_sums, max_end_sums = _gain_bounds(
            np.where(mask, 200 - percent, -percent * (prev_occurrence < 0)), lengths
        )
        can_start[:, candidate] = (
            max_end_sums - start_sums >= percent * template_sizes[candidate]
        )

    # Sets of sizes a and b have a Dice coefficient of at most 2 min(a, b) / (a + b).
    size_limit = (
        template_sizes.max() * (200 - percent) // percent + 1
        if percent > 0
        else len(bigrams)
    )
    unique_indices, prev_start = np.empty(0, np.int64), len(bigrams)
    for first in np.flatnonzero(can_start.any(axis=1))[::-1]:
        start = ends[first] - lengths[first]
        unique_indices, prev_start = (
            np.concatenate([np.arange(start, prev_start), unique_indices]),
            start,
        )
        unique_indices = unique_indices[prev_occurrence[unique_indices] < start][
            :size_limit
        ]
        size = np.flatnonzero(np.diff(end_segments[unique_indices], append=-1)) + 1
        candidates = np.flatnonzero(can_start[first])
        counts = np.array(
            [
                np.cumsum(template_masks[candidate][unique_indices])[size - 1]
                for candidate in candidates
            ]
        )
        dice = 2 * counts / (size + template_sizes[candidates, None])
        best_counts = np.where(dice == dice.max(axis=0), counts, 0)
        best = candidates[best_counts.argmax(axis=0)]
        n_shared = best_counts.max(axis=0)
        passages = np.stack(
            [
                best,
                np.full_like(size, first),
                end_segments[unique_indices[size - 1]],
                size,
                n_shared,
            ],
            axis=1,
        )
        yield passages[
            (n_shared > 0)
            & (_match_margin(n_shared, size, template_sizes[best], percent) >= 0)
        ].astype(np.int32)


def _select_non_overlapping(
    passages: np.ndarray, template_sizes: np.ndarray, percent: int
) -> Iterator[tuple[int, ...]]:
    """Yield passages in rank order, skipping any that overlap one already selected."""
    candidate, first, last, size, n_shared = passages.T
    dice = 2 * n_shared / (size + template_sizes[candidate])
    margin = _match_margin(n_shared, size, template_sizes[candidate], percent)
    is_covered = np.zeros(last.max(initial=0) + 1, bool)
    for i in np.lexsort([last, first, -n_shared, -dice, -margin]):
        if (
            not is_covered[first[i]]
            and not (span := is_covered[first[i] : last[i] + 1]).any()
        ):
            span[:] = True
            yield tuple(passages[i].tolist())
