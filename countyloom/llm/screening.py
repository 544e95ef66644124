"""Single-pass prefilter for texts that may contain a word window from a large set of benchmark items.

Benchmark windows are matched against the texts' word n-grams by hash, which uses far less memory
than an automaton. There are no false negatives, and an automaton then verifies the few candidates.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from countyloom.llm.batches import (
    MEGABYTE,
    EncodedWords,
    limit_arrow_batch_size,
    extend_hashes,
    hash_all,
    segment_sums,
    sliced_udf,
    iter_slices,
    split_words,
)
from countyloom.workspace import stage

# A word is a sequence of ASCII letters, digits or non-ASCII characters.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

_NORMAL_BYTES = bytes(
    byte if WORD.match(chr(byte)) else 0x20 for byte in range(256)
).lower()


def normalised(text: bytes) -> bytes:
    """Lower-case ASCII letters and replace non-word characters with spaces."""
    return text.translate(_NORMAL_BYTES)


def _split_normalised_words(texts: pa.Array) -> EncodedWords:
    normalised_texts = pa.array(
        map(normalised, texts.cast(pa.binary()).to_pylist()), pa.binary()
    )
    return split_words(normalised_texts.view(pa.string()))


def _iter_ngram_hashes(words: EncodedWords) -> Iterator[np.ndarray]:
    """Yield the signed hashes of the n-grams starting at each word, for n = 1, 2, and so on."""
    ngram_hashes = word_hashes = hash_all(words.distinct).take(words.codes)
    for length in count(1):
        yield ngram_hashes.view(np.int64)
        ngram_hashes = extend_hashes(ngram_hashes[:-1], word_hashes[length:])


def _hash_windows(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in map(_split_normalised_words, iter_slices(batch["text"], MEGABYTE)):
            word_counts = np.diff(words.offsets)
            window_lengths = np.repeat(word_counts.clip(max=window), word_counts)
            remaining_words = np.repeat(words.offsets[1:], word_counts) - np.arange(
                len(words.codes)
            )
            for length, ngram_hashes in zip(
                range(1, window + 1), _iter_ngram_hashes(words)
            ):
                window_hashes = ngram_hashes[
                    np.flatnonzero(
                        (window_lengths == length) & (remaining_words >= length)
                    )
                ]
                lengths = np.full(len(window_hashes), length, np.int32)
                yield pa.record_batch({"length": lengths, "hash": window_hashes})


def _window_hashes(items: DataFrame, window: int) -> list[np.ndarray]:
    """Return the items' distinct window hashes as one sorted array per length, from 1 to `window`."""
    limit_arrow_batch_size(items.sparkSession)
    hashes = items.mapInArrow(
        partial(_hash_windows, window=window), "length int, hash long"
    )
    sorted_hashes = hashes.distinct().orderBy("length", "hash").toArrow()
    starts = np.searchsorted(
        sorted_hashes["length"].to_numpy(), np.arange(2, window + 1, dtype=np.int32)
    )
    return np.split(sorted_hashes["hash"].to_numpy(), starts)


def _contains_window(texts: pa.Array, windows: Broadcast) -> pa.Array:
    words = _split_normalised_words(texts)
    is_match_start = np.zeros(len(words.codes), bool)
    for window_hashes, hashes in zip(windows.value, _iter_ngram_hashes(words)):
        if len(window_hashes):
            is_match_start[: len(hashes)] |= (
                window_hashes.take(np.searchsorted(window_hashes, hashes), mode="clip")
                == hashes
            )
    return pa.array(segment_sums(is_match_start, words.offsets) > 0)


def find_candidate_texts(
    docs: DataFrame, item_chunks: Iterable[DataFrame], window: int
) -> DataFrame:
    """Stage every `text` containing a window of an item in `item_chunks`, with few false positives.

    Windows are hashed and sorted on the executors. Up to eight bytes are broadcast per word in
    `item_chunks`, so the caller must bound their total size. Null and blank texts never match.
    """
    items = reduce(DataFrame.union, (chunk.select("text") for chunk in item_chunks))
    windows = docs.sparkSession.sparkContext.broadcast(_window_hashes(items, window))
    is_candidate = sliced_udf(
        partial(_contains_window, windows=windows), "boolean", MEGABYTE
    )
    candidates = stage(docs.select("text").filter(is_candidate("text")))
    windows.destroy()
    return candidates
