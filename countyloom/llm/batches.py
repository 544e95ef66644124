"""NumPy and Arrow helpers for processing batches of text in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

MEGABYTE = 1 << 20

# Both the JVM and Python hold each batch off-heap, so stay below Spark's 64 MB default.
BATCH_BYTES = 16 * MEGABYTE
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to tasks, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def balanced_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into ranges of similar total size, each at most `limit` plus its last item."""
    total_size = int(sizes.sum())
    target_size = total_size // (total_size // limit + 1) + 1
    range_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    return pairwise([0, *(np.flatnonzero(np.diff(range_ids)) + 1).tolist(), len(sizes)])


def iter_slices(values: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `limit` bytes. Nulls become empty; no value is split."""
    values = values.fill_null("") if values.null_count else values
    for start, end in balanced_ranges(pc.binary_length(values).to_numpy(), limit):
        yield values[start:end]


def release_memory() -> None:
    """Release unused Arrow pool memory, which a Python worker would retain after its task."""
    pa.default_memory_pool().release_unused()


def sliced_udf(
    function: Callable[[pa.Array], pa.Array],
    return_type: str | DataType,
    slice_bytes: int,
) -> Callable[[Column | str], Column]:
    """Create a string or binary Arrow UDF whose memory use follows `slice_bytes`, not batch size."""
    limit_arrow_batch_size(SparkSession.active())

    def apply(values: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [function(chunk) for chunk in iter_slices(values, slice_bytes)]
        )
        release_memory()
        return result

    return arrow_udf(apply, return_type)


def records(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`, returning 0 for empty segments."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_runs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return each segment of `values` as one binary value, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets * np.int64(values.itemsize)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def mix(keys: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit keys."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


def extend_hashes(hashes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Extend each sequence's polynomial hash by one symbol."""
    return hashes * np.uint64(0x9E3779B97F4A7C15) + symbols


def hash_all(values: list[bytes]) -> np.ndarray:
    """Return the unsigned XXH64 hash of each value."""
    return np.fromiter(map(xxhash.xxh64_intdigest, values), np.uint64, len(values))


def dictionary_encode(chunks: list[pa.Array]) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode binary arrays, returning the distinct values and each value's index."""
    encoded = pa.chunked_array(chunks, pa.binary()).dictionary_encode().chunks
    if not encoded:
        return pa.array([], pa.binary()), np.zeros(0, np.int32)
    return encoded[-1].dictionary, np.concatenate(
        [chunk.indices.to_numpy() for chunk in encoded]
    )


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: text i has `distinct[c] for c in codes[offsets[i]:offsets[i + 1]]`.

    Most words repeat, so expensive results are computed once per distinct word and then looked up.
    """

    distinct: list[bytes]
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    word_chunks, word_counts = [], []
    for chunk in map(pc.ascii_trim_whitespace, iter_slices(texts, MEGABYTE)):
        # Convert empty strings to null, since Arrow would split them into one empty word.
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(chunk, ""), None, chunk)
        )
        word_chunks.append(word_lists.flatten().cast(pa.binary()))
        word_counts.append(pc.list_value_length(word_lists).fill_null(0).to_numpy())
    dictionary, codes = dictionary_encode(word_chunks)
    distinct_words = dictionary.to_numpy(zero_copy_only=False).tolist()
    return EncodedWords(
        distinct_words, codes, lengths_to_offsets(np.concatenate(word_counts))
    )
