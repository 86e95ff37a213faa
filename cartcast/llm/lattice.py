"""Subword segmentation lattices and the forward-backward algorithm in log space."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd


class PieceTrie:
    """A byte-level trie of subword pieces. Node 0 is the root, and `steps[i]` is the transition to node i + 1."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        transitions, terminal_nodes = {}, []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self.steps = pd.Index(list(transitions))
        self.piece_at = np.full(len(transitions) + 1, -1)
        self.piece_at[terminal_nodes] = np.arange(len(pieces))

    def matches(self, data: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return the start, end and piece ID of every match in `data` that ends at or before `limits[start]`."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        results = [np.empty((3, 0), np.int64)]
        while len(starts):
            nodes = self.steps.get_indexer(nodes * 256 + data[starts + length]) + 1
            length += 1
            is_match = self.piece_at[nodes] >= 0
            results.append(
                np.stack(
                    [
                        starts[is_match],
                        starts[is_match] + length,
                        self.piece_at[nodes[is_match]],
                    ]
                )
            )
            can_extend = (nodes > 0) & (starts + length < limits[starts])
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        return np.concatenate(results, axis=1)


class Lattice:
    """A segmentation lattice with one edge per piece occurrence in each word. Every single byte must be a piece.

    The lattice is split into segments at positions that no edge crosses. Each pass is vectorised across segments,
    so the number of steps is the length of the longest segment rather than the total length of all words.
    """

    def __init__(
        self, words: Sequence[bytes], trie: PieceTrie, log_weights: np.ndarray
    ) -> None:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        self.n_words = len(words)
        self.n_pieces = len(log_weights)
        self.size = len(data)
        self.word_at = np.repeat(np.arange(len(words)), lengths)
        self.starts, self.ends, self.pieces = trie.matches(
            data, np.cumsum(lengths)[self.word_at]
        )
        self.weights = log_weights[self.pieces]
        max_ends = np.zeros(self.size + 1, np.int64)
        np.maximum.at(max_ends, self.starts + 1, self.ends)
        is_cut = np.maximum.accumulate(max_ends) <= np.arange(self.size + 1)
        self.cuts = np.flatnonzero(is_cut)
        segment_ids = np.cumsum(is_cut)[self.starts]
        self.segment_starts, self.segment_ends = (
            self.cuts[segment_ids - 1],
            self.cuts[segment_ids],
        )

    def log_probabilities(self) -> np.ndarray:
        """Return the log probability of each word, marginalised over all its segmentations."""
        log_sums, _ = self._sweep(
            self.starts, self.ends, self.starts - self.segment_starts
        )
        return np.bincount(
            self.word_at[self.cuts[:-1]], log_sums[self.cuts[1:]], self.n_words
        )

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given the word counts."""
        log_sums, forward = self._sweep(
            self.starts, self.ends, self.starts - self.segment_starts
        )
        _, backward = self._sweep(self.ends, self.starts, self.segment_ends - self.ends)
        posteriors = np.exp(
            forward + self.weights + backward - log_sums[self.segment_ends]
        )
        return np.bincount(
            self.pieces,
            posteriors * word_counts[self.word_at[self.starts]],
            self.n_pieces,
        )

    def _sweep(
        self, sources: np.ndarray, targets: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-sum-exp over all paths from a segment boundary to each position and to each edge's source."""
        boundary = self.size + 1
        log_sums = np.append(np.full(boundary, -np.inf), 0.0)
        sources = np.where(depths == 0, boundary, sources)
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        for start, end in pairwise([0, *np.cumsum(np.bincount(depths)).tolist()]):
            edges = order[start:end]
            next_nodes = targets[edges]
            log_sums[next_nodes] = np.logaddexp(
                log_sums[next_nodes], log_sums[sources[edges]] + self.weights[edges]
            )
        return log_sums, log_sums[sources]
