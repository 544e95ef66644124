"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable

import numpy as np
import xxhash

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def connected_components(adjacency: np.ndarray) -> list[set[int]]:
    """Return each node's component, including itself, from a symmetric adjacency matrix."""
    components = [{node} for node in range(len(adjacency))]
    for a, b in np.argwhere(adjacency):
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def least_id(ids: Iterable[int | None]) -> int | None:
    return min((x for x in ids if x is not None), default=None)


def simhash(text: str | None, shingle_words: int = 3) -> int:
    tokens = words(lower(text))
    starts = range(max(len(tokens) - shingle_words + 1, bool(tokens)))
    shingles = (" ".join(tokens[start : start + shingle_words]) for start in starts)
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_groups(fingerprints: list[int], max_distance: int = 3) -> list[set[int]]:
    bits = np.array(fingerprints, np.uint64)
    return connected_components(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)


def find_benchmark_hits(
    texts: Iterable[str | None],
    items: Iterable[tuple[object, str | None]],
    window: int = 13,
) -> list[tuple[int, set[int], list[str]]]:
    """Return each text's word count, matched word positions and matched benchmark item IDs."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    ngram_index = {}
    for item_id, text in items:
        item_tokens = tokenize(text)
        for start in range(max(len(item_tokens) - window + 1, bool(item_tokens))):
            ngram_index.setdefault(item_tokens[start : start + window], set()).add(
                item_id
            )
    lengths = set(map(len, ngram_index))

    def find_hits(text: str | None) -> tuple[int, set[int], list[str]]:
        tokens = tokenize(text)
        positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if item_ids := ngram_index.get(tokens[start : start + length]):
                    positions.update(range(start, start + length))
                    matched_ids |= item_ids
        return len(tokens), positions, sorted(map(str, matched_ids - {None}))

    return list(map(find_hits, texts))
