"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of token sequences."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

BASE = 1_000_003
MODULUS = 2**61 - 1
FIRST_SEARCH_LENGTH = 16

# None represents a token that is already marked or otherwise excluded from matching.
Tokens = Sequence[int | None]


class Tile(NamedTuple):
    test_start: int
    text_start: int
    length: int


def greedy_tiles(test: Tokens, text: Tokens, min_length: int) -> list[Tile]:
    """Find tiles by repeatedly marking the longest common substring of unmarked tokens, down to `min_length`.

    Ties are broken by earliest position in `test`, then in `text`.
    """
    test, text, tiles = list(test), list(text), []
    search_length = max(FIRST_SEARCH_LENGTH, min_length)
    while True:
        queue = [
            (-match.length, match)
            for match in _maximal_matches(test, text, search_length)
        ]
        heapq.heapify(queue)
        while queue:
            _, match = heapq.heappop(queue)
            parts = _unmarked_parts(match, test, text, search_length)
            if parts == [match]:
                tiles.append(match)
                test[match.test_start : match.test_start + match.length] = [
                    None
                ] * match.length
                text[match.text_start : match.text_start + match.length] = [
                    None
                ] * match.length
            else:
                for part in parts:
                    heapq.heappush(queue, (-part.length, part))
        if search_length == min_length:
            return tiles
        search_length = max(search_length // 2, min_length)


def _rolling_hashes(tokens: Tokens, length: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and rolling hash of each window of unmarked tokens."""
    base_power = pow(BASE, length, MODULUS)
    window_hash = 0
    run_length = 0
    for end, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        window_hash = (
            window_hash * BASE
            + token
            - (tokens[end - length] * base_power if run_length > length else 0)
        ) % MODULUS
        if run_length >= length:
            yield end - length + 1, window_hash


def _maximal_matches(test: Tokens, text: Tokens, min_length: int) -> Iterator[Tile]:
    def tokens_match(i: int, j: int) -> bool:
        return (
            0 <= i < len(test)
            and 0 <= j < len(text)
            and test[i] is not None
            and test[i] == text[j]
        )

    test_starts = defaultdict(list)
    for start, window_hash in _rolling_hashes(test, min_length):
        test_starts[window_hash].append(start)
    for j, window_hash in _rolling_hashes(text, min_length) if test_starts else ():
        for i in test_starts.get(window_hash, ()):
            if not tokens_match(i - 1, j - 1):
                length = 0
                while tokens_match(i + length, j + length):
                    length += 1
                if length >= min_length:
                    yield Tile(i, j, length)


def _unmarked_parts(
    match: Tile, test: Tokens, text: Tokens, min_length: int
) -> list[Tile]:
    i, j, length = match
    runs = groupby(
        range(length),
        lambda offset: test[i + offset] is not None and text[j + offset] is not None,
    )
    unmarked_runs = (list(offsets) for is_unmarked, offsets in runs if is_unmarked)
    return [
        Tile(i + offsets[0], j + offsets[0], len(offsets))
        for offsets in unmarked_runs
        if len(offsets) >= min_length
    ]
