"""Arrow and NumPy helpers for processing batches of text inside Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise, repeat
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

Value = TypeVar("Value")

SLICE_BYTES = 2 << 20
ASCII_WHITESPACE = b" \t\n\v\f\r"


def make_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


NON_WHITESPACE_MASK = ~make_byte_mask(ASCII_WHITESPACE)


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(text, F.lit(""))


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str = "text",
) -> Column:
    """Run ``kernel`` as an Arrow UDF with one result per text, a few megabytes at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[row_slice]) for row_slice in slices(texts)]
        )

    return F.arrow_udf(apply, result_type)(text_or_empty(text))


def share(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast an object of bounded size, and return a function that retrieves it in a task.

    Each worker deserializes the object once, so anything it caches persists across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get_value() -> Value:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]

    return get_value


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``max_bytes`` of text each, never splitting a text."""
    _, offsets = to_bytes_and_offsets(texts)
    slice_starts = np.flatnonzero(np.diff(offsets[:-1] // max_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *slice_starts.tolist(), len(texts)])
    )


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array; the inverse of ``to_bytes_and_offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(
    texts: pa.Array, word_byte_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return all runs of bytes matching ``word_byte_mask`` in order, and per-text word offsets."""
    data, offsets = to_bytes_and_offsets(texts)
    is_word_byte = word_byte_mask.take(data)
    after_boundary = np.concatenate([[True], ~is_word_byte])
    after_boundary[offsets] = True
    before_boundary = np.concatenate([~is_word_byte, [True]])
    before_boundary[offsets] = True
    starts = np.flatnonzero(is_word_byte & after_boundary[:-1])
    ends = np.flatnonzero(is_word_byte & before_boundary[1:]) + 1
    words = to_binary_array(
        data.compress(is_word_byte), lengths_to_offsets(ends - starts)
    )
    return words, np.searchsorted(starts, offsets)


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Like ``split_words``, but lowercase ASCII letters and split on ASCII whitespace."""
    return split_words(pc.ascii_lower(texts), NON_WHITESPACE_MASK)


def xxh64(values: pa.Array, seed: int = 42) -> np.ndarray:
    """Compute the unsigned XXH64 of each byte string. Seed 42 matches Spark's ``xxhash64``."""
    strings = values.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, strings, repeat(seed)), np.uint64, len(values)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment; an empty segment sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])
