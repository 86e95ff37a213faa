"""Brute-force reference implementations of the operators, in plain Python."""

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from itertools import combinations

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(ASCII_LOWERCASE_TABLE))


def _is_valid_pii(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in value if digit in string.digits]
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_standard_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if _is_valid_pii(kind, match[0])
    ]


def compute_best_fit_loads(lengths: Sequence[int], capacity: int) -> list[int]:
    loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        if candidate_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def build_shingles(text: str | None) -> set[tuple[str, ...]]:
    tokens = split_lowercase_words(text)
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def find_connected_components(
    nodes: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def find_near_duplicate_groups(
    texts: Mapping[int, str | None],
) -> list[tuple[int, int, int, bool]]:
    shingle_sets = {doc_id: build_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in find_connected_components(shingle_sets, edges).items()
    )


def compute_word_statistics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    base_failed = len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def find_greedy_tiles(
    test: Sequence, text: Sequence, min_length: int
) -> list[tuple[int, int, int]]:
    test, text, tiles = list(test), list(text), []

    def match_length(i: int, j: int) -> int:
        length = 0
        while (
            i + length < len(test)
            and j + length < len(text)
            and test[i + length] == text[j + length] is not None
        ):
            length += 1
        return length

    while True:
        matches = [
            (-match_length(i, j), i, j)
            for i in range(len(test))
            for j in range(len(text))
        ]
        neg_length, i, j = min(matches, default=(0, 0, 0))
        if -neg_length < min_length:
            return tiles
        tiles.append((i, j, -neg_length))
        test[i : i - neg_length] = text[j : j - neg_length] = [None] * -neg_length


def compute_word_unigram_scores(
    texts: Mapping[int, str | None], is_training_doc: Callable[[int], bool]
) -> list[tuple]:
    tokens_by_doc = {
        doc_id: [*split_lowercase_words(text), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if is_training_doc(doc_id)
        for token in tokens
    )
    total = counts.total()
    scores = {
        doc_id: sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        for doc_id, tokens in tokens_by_doc.items()
    }
    return sorted(
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            scores[doc_id],
        )
        for doc_id, tokens in tokens_by_doc.items()
    )


def enumerate_segmentations(word: bytes, pieces: Sequence[bytes]) -> list[list[int]]:
    if not word:
        return [[]]
    return [
        [index, *rest]
        for index, piece in enumerate(pieces)
        if word.startswith(piece)
        for rest in enumerate_segmentations(word[len(piece) :], pieces)
    ]
