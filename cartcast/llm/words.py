"""Flat, dictionary-encoded word arrays for a chunk of texts, so each distinct word is processed only once."""

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd multiplier for polynomial hashes modulo 2^64.
HASH_BASE = np.int64(0x2545F4914F6CDD1D)


class Words:
    """Texts tokenized on ASCII whitespace. Word `i` is `vocabulary[ids[i]]` and belongs to text `rows[i]`."""

    def __init__(self, texts: pa.Array) -> None:
        tokens = pc.ascii_split_whitespace(texts)
        is_non_empty = pc.not_equal(tokens.values, "")
        encoded = tokens.values.filter(is_non_empty).dictionary_encode()
        self.n_texts = len(texts)
        self.vocabulary: pa.Array = encoded.dictionary
        self.ids: np.ndarray = encoded.indices.to_numpy()
        self.rows: np.ndarray = (
            pc.list_parent_indices(tokens).filter(is_non_empty).to_numpy()
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.bincount(self.rows, minlength=self.n_texts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word in its text."""
        return positions_within_groups(self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return self.counts[self.rows] - self.positions

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across chunks."""
        vocabulary_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocabulary_hashes, np.uint64, len(self.vocabulary)).view(
            np.int64
        )[self.ids]

    def grams(self, size: int) -> np.ndarray:
        """Hash the n-gram of `size` words starting at each word, truncated at the end of its text."""
        ngram_hashes = self.hashes.copy()
        for offset in range(1, size):
            prefix_hashes = ngram_hashes[:-offset]
            np.copyto(
                prefix_hashes,
                prefix_hashes * HASH_BASE + self.hashes[offset:],
                where=self.remaining[:-offset] > offset,
            )
        return ngram_hashes

    def matching(self, pattern: str) -> np.ndarray:
        """Return a mask of the words that contain a match for the RE2 pattern."""
        return pc.match_substring_regex(self.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )[self.ids]

    def lengths(self) -> np.ndarray:
        """Return the length of each word in code points."""
        return pc.utf8_length(self.vocabulary).to_numpy()[self.ids]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.bincount(self.rows, values, self.n_texts).astype(np.int64)


def positions_within_groups(group_sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within consecutive groups of the given sizes."""
    return np.arange(group_sizes.sum()) - np.repeat(
        np.cumsum(group_sizes) - group_sizes, group_sizes
    )


def duplicate_mask(
    group_ids: np.ndarray, hashes: np.ndarray, first_too: bool = False
) -> np.ndarray:
    """Flag duplicate hashes within each group. With `first_too`, also flag their first occurrences."""
    return pd.Index(hashes + group_ids * HASH_BASE).duplicated(
        False if first_too else "first"
    )


def strip_punctuation(texts: pa.Array) -> pa.Array:
    """Lowercase texts, replace non-alphanumeric runs with a space, and space-pad each Chinese or Japanese character."""
    cleaned = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN\pM ]+", " ")
    return pc.replace_substring_regex(
        cleaned, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
