"""Public tokenizer vocabularies, loaded on the driver and serialised with the tasks that use them."""

import json
import os
import re
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

BYTE_PAIR_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"

# The byte-level BPE pre-tokenization pattern, and the bytes that its byte-to-Unicode mapping leaves unchanged.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# A space followed by ordinary characters, which all regex engines classify the same way.
PLAIN_SEGMENT_PATTERN = r"^ [\pL\pM\pN\pP\pS][\pL\pM\pN\pP\pS\s]*$"
PLAIN_SEGMENT_BYTES = 256

# UTF-8 lead bytes of non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def _read_tokenizer_file(path: str | None, default_file: str) -> bytes:
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of {default_file}, or name its folder in TOKENIZER_DIR"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_file)).read_bytes()


class _SegmentEncoder:
    """Encodes plain segments with `tiktoken` (same ids, much faster) and falls back to `tokenizers` for the rest."""

    def __init__(self, content: bytes) -> None:
        self.content = content
        config = json.loads(content)
        non_printable_bytes = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        to_byte = {256 + index: byte for index, byte in enumerate(non_printable_bytes)}
        ranks = {
            token.translate(to_byte).encode("latin-1"): id_
            for token, id_ in config["model"]["vocab"].items()
        }
        self.merger = tiktoken.Encoding(
            "byte pairs",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self.token_bytes = np.bincount(
            list(ranks.values()), list(map(len, ranks))
        ).astype(np.int64)
        self.added_tokens = "|".join(
            ["^$", *(re.escape(token["content"]) for token in config["added_tokens"])]
        )

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_buffer(self.content)

    def encode(self, segments: pa.Array) -> pa.ListArray:
        byte_lengths = pc.binary_length(segments).to_numpy()
        is_plain, is_special = (
            pc.match_substring_regex(segments, pattern).to_numpy(zero_copy_only=False)
            for pattern in (PLAIN_SEGMENT_PATTERN, self.added_tokens)
        )
        is_plain &= ~is_special & (byte_lengths <= PLAIN_SEGMENT_BYTES)
        strings = segments.to_numpy(zero_copy_only=False)
        ids = self.merger.encode_to_numpy("".join(strings[is_plain])).astype(np.int32)
        end_offsets = np.searchsorted(
            np.cumsum(self.token_bytes[ids]), np.cumsum(byte_lengths[is_plain]), "right"
        )
        fast_path_ids = pa.ListArray.from_arrays(
            np.append(0, end_offsets).astype(np.int32), ids
        )
        fallback_ids = [
            self.tokenizer.encode(segment, add_special_tokens=False).ids
            for segment in strings[~is_plain]
        ]
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(fast_path_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(
            [fast_path_ids, pa.array(fallback_ids, fast_path_ids.type)]
        ).take(indices)


_get_encoder = lru_cache(maxsize=4)(_SegmentEncoder)


@lru_cache(maxsize=4)
def _get_processor(content: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=content)


@dataclass(frozen=True)
class BytePairs:
    """A byte-level BPE vocabulary in the JSON format of the `tokenizers` library, with token ids in merge order."""

    content: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> "BytePairs":
        content = _read_tokenizer_file(path, BYTE_PAIR_FILE)
        config = json.loads(content)
        pre_tokenizer = {"use_regex": True, **(config["pre_tokenizer"] or {})}
        required_options = {
            "type": "ByteLevel",
            "use_regex": True,
            "add_prefix_space": False,
        }
        if (
            config["normalizer"]
            or not required_options.items() <= pre_tokenizer.items()
        ):
            raise ValueError(
                "the vocabulary must be plain byte-level BPE, whose tokens never span two words"
            )
        return cls(content)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids without adding special tokens. Each distinct segment is encoded once."""
        segments, row_indices = _split_at_word_boundaries(texts)
        encoded = segments.dictionary_encode()
        ids = (
            _get_encoder(self.content).encode(encoded.dictionary).take(encoded.indices)
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(row_indices, np.arange(len(texts) + 1))),
            ids.values,
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word when preceded by a space."""
        return _get_encoder(self.content).encode(
            pc.utf8_replace_slice(words, 0, 0, " ")
        )

    def is_byte(self, ids: list[int]) -> list[bool]:
        """Return whether each token is raw bytes rather than complete characters."""
        decode = _get_encoder(self.content).merger.decode
        return ["\N{REPLACEMENT CHARACTER}" in decode([token_id]) for token_id in ids]


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into segments and return them with the row index of each segment.

    Splits occur before each space known to precede non-whitespace, where byte-level BPE always starts a token.
    """
    _, offset_buffer, data_buffer = pa.concat_arrays(
        [texts.cast(pa.large_string())]
    ).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1)
    data = np.frombuffer(data_buffer, np.uint8, offsets[-1])
    starts_word = (np.arange(256) > ord(" ")) & ~np.isin(
        np.arange(256), UNICODE_SPACE_LEAD_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    space_offsets = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[space_offsets[starts_word[data[space_offsets + 1]]]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    )
    return segments, np.searchsorted(offsets, boundaries[:-1], "right") - 1


@dataclass(frozen=True)
class SentencePieces:
    """A SentencePiece model with byte fallback."""

    content: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> "SentencePieces":
        return cls(_read_tokenizer_file(path, SENTENCE_PIECE_FILE))

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word when preceded by a space."""
        ids = _get_processor(self.content).encode(
            words.to_numpy(zero_copy_only=False).tolist(), num_threads=1
        )
        return pa.array(ids, pa.list_(pa.int32()))

    def is_byte(self, ids: list[int]) -> list[bool]:
        """Return whether each token is a raw byte rather than complete characters."""
        return _get_processor(self.content).is_byte(ids)

    def scores(self) -> dict[str, float]:
        """Return the score of each normal piece, with the word-start marker replaced by a space."""
        processor = _get_processor(self.content)
        return {
            processor.id_to_piece(piece_id).replace(
                "\N{LOWER ONE EIGHTH BLOCK}", " "
            ): processor.get_score(piece_id)
            for piece_id in range(processor.get_piece_size())
            if not (
                processor.is_byte(piece_id)
                or processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
            )
        }


Vocabulary = BytePairs | SentencePieces
