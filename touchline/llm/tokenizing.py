"""Tokenize text with a byte-level BPE tokenizer, encoding each distinct piece only once.

A byte-level BPE tokenizer splits text into pre-tokens and never merges across them. Some of these
boundaries can be detected from the two adjacent characters. Splitting there yields *pieces*, mostly
single pre-tokens, whose concatenated token ids are exactly the token ids of the full text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from touchline.llm import texts
from touchline.llm.piece_cache import PieceCache

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CACHE_SIZE_BITS = 21

_PIECE_BATCH_SIZE = 256

# An optional space followed by Latin, Greek or Cyrillic letters is always a single pre-token.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-Ρα-ωЀ-ҁ]+$"

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and up.
_PRINTABLE_MASK = np.array(
    [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _PRINTABLE_MASK, np.arange(256), 0xFF + np.cumsum(~_PRINTABLE_MASK)
).astype("<u2")

_WHITESPACE_MASK = texts.make_byte_mask(texts.ASCII_WHITESPACE)
_PUNCTUATION_MASK = texts.make_byte_mask(b".,;:!?")


def _build_suffix_mask(predicate: Callable[[str], object]) -> np.ndarray:
    """Build a mask of the byte pairs that can end a character matching ``predicate``.

    The scan stops at U+3000, since no relevant letter or whitespace character is above it.
    """
    mask = np.zeros((256, 256), bool)
    for char in filter(predicate, map(chr, range(0x3001))):
        mask[(..., *char.encode()[-2:])] = True
    return mask.ravel()


_SPACE_SUFFIX_MASK = _build_suffix_mask(str.isspace)
_LETTER_SUFFIX_MASK = _build_suffix_mask(re.compile(_PLAIN_WORD_PATTERN).match)


@dataclass(frozen=True)
class EncodedPieces:
    """A batch of texts, split into pieces and encoded."""

    data: np.ndarray
    cuts: np.ndarray
    text_offsets: np.ndarray
    token_counts: np.ndarray
    pool_starts: np.ndarray
    pool: np.ndarray

    def tokens_per_text(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return texts.segment_sums(self.token_counts, self.text_offsets)

    def char_counts(self) -> np.ndarray:
        """Return the number of code points in each piece."""
        return texts.segment_sums(self.data & 0xC0 != 0x80, self.cuts)

    def ids(self) -> np.ndarray:
        """Return the concatenated token ids of all texts."""
        return self.pool[texts.concat_ranges(self.pool_starts, self.token_counts)]


class PieceEncoder:
    """Caching encoder for a ``tokenizers`` JSON file, loaded from ``TOKENIZER_DIR`` by default.

    No special tokens are added. The piece cache uses at most 170 MB.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        self._definition = Path(path).read_text(encoding="utf-8")
        if not _supports_piecewise_encoding(json.loads(self._definition)):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    def encode(self, batch: pa.Array) -> EncodedPieces:
        """Split the texts into pieces and encode each one, reusing cached token ids."""
        data, offsets = texts.to_bytes_and_offsets(batch)
        boundaries = _find_piece_boundaries(data, offsets)
        pieces = texts.to_binary_array(data, boundaries).dictionary_encode()
        counts, cached_ids = self._cache.find(pieces.dictionary)
        starts = texts.lengths_to_offsets(counts)[:-1]

        misses = np.flatnonzero(counts == 0)
        uncached = pieces.dictionary.take(misses)
        is_word = pc.match_substring_regex(
            uncached.view(pa.large_string()), _PLAIN_WORD_PATTERN
        )
        is_word = is_word.to_numpy(zero_copy_only=False)
        misses = np.concatenate([misses[is_word], misses[~is_word]])
        ids, ends = [], []
        for piece_ids in self._encode_each(
            uncached.filter(is_word), uncached.filter(~is_word)
        ):
            ids += piece_ids
            ends.append(len(ids))
        new_ids = np.array(ids, np.uint32)
        new_offsets = np.array([0, *ends])
        counts[misses], starts[misses] = (
            np.diff(new_offsets),
            len(cached_ids) + new_offsets[:-1],
        )
        self._cache.add(pieces.dictionary.take(misses), counts[misses], new_ids)

        dict_indices = pieces.indices.to_numpy().astype(np.intp)
        return EncodedPieces(
            data=data,
            cuts=boundaries,
            text_offsets=np.searchsorted(boundaries, offsets),
            token_counts=counts.take(dict_indices),
            pool_starts=starts.take(dict_indices),
            pool=np.concatenate([cached_ids, new_ids]),
        )

    def _encode_each(
        self, words: pa.Array, other_pieces: pa.Array
    ) -> Iterator[list[int]]:
        """Yield the token ids of each plain word, then of each remaining piece.

        Plain words skip pre-tokenization and go straight to the BPE model, at a third of the cost.
        """
        data, offsets = texts.to_bytes_and_offsets(words)
        byte_chars = _BYTE_TO_UNICODE.take(data).tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        for start, end in pairwise(offsets.tolist()):
            yield [token.id for token in tokenize(byte_chars[start:end])]
        for piece_batch in batched(
            other_pieces.to_numpy(zero_copy_only=False), _PIECE_BATCH_SIZE
        ):
            decoded = [piece.decode(errors="replace") for piece in piece_batch]
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            ):
                yield encoding.ids

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(CACHE_SIZE_BITS)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A Spark task has one core, but the library defaults to one thread per visible core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)


def broadcast_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], PieceEncoder]:
    """Load a tokenizer file on the driver and broadcast it, so executors need no local copy."""
    return texts.share(spark, PieceEncoder(path))


def token_count(
    spark: SparkSession, text: Column | str = "text", tokenizer: str | None = None
) -> Column:
    """Return the number of tokens in the full text, or 0 if it is null or empty."""
    get_encoder = broadcast_encoder(spark, tokenizer)
    return texts.apply_text_kernel(
        lambda batch: pa.array(get_encoder().encode(batch).tokens_per_text()),
        "long",
        text,
    )


def _find_piece_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: text boundaries, whitespace run starts and punctuation after a word."""
    is_boundary = np.zeros(len(data) + 1, bool)
    positions = np.flatnonzero((_WHITESPACE_MASK | _PUNCTUATION_MASK).take(data))
    prev_bytes = (
        data[np.maximum(positions - 2, 0)].astype(np.intp) << 8 | data[positions - 1]
    )
    after_letter = _LETTER_SUFFIX_MASK.take(prev_bytes)
    after_space = _SPACE_SUFFIX_MASK.take(prev_bytes)
    is_boundary[positions] = np.where(
        _PUNCTUATION_MASK.take(data[positions]), after_letter, ~after_space
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _supports_piecewise_encoding(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    data, offsets = texts.to_bytes_and_offsets(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            config.get(step) for step in ("normalizer", "truncation", "padding")
        )
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and not any(
            re.match(_PLAIN_WORD_PATTERN, token["content"] + "a")
            for token in added_tokens
        )
        and len(_find_piece_boundaries(data, offsets)) == len(offsets)
    )
