"""A log-frequency Bloom filter: approximate counts of 64-bit keys in a few bytes each.

Each count is quantised to a level, 1 + floor(log2(count)), and the key is inserted once per level
up to that one. Lookups probe successive levels until a miss, so a level is never underestimated
and each extra level requires a false positive (Talbot and Osborne, "Smoothed Bloom filter language
models", EMNLP 2007). All bits of an insertion fall in one 64-bit word, so a probe is one memory
access. Keys are partitioned into shards, which are built independently and concatenated.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from countyloom.llm.batches import mix

# Gives a false positive rate of about 1% per probe.
BITS_PER_INSERTION = 12

_LEVELS = 64
_LEVEL_SALTS = mix(np.arange(1, _LEVELS + 1, dtype=np.uint64))

# The mean of the counts represented by each level.
LEVEL_COUNTS = np.concatenate([[0], (3 * 2.0 ** np.arange(_LEVELS) - 1) / 2])

# Masks with three pseudo-random bits set; each insertion combines two masks.
_RANDOM_BITS = mix(np.arange(1, 4097, dtype=np.uint64))
_BIT_MASKS = np.bitwise_or.reduce(
    [np.uint64(1) << (_RANDOM_BITS >> shift & 63) for shift in (0, 6, 12)]
)


def quantise(counts: np.ndarray) -> np.ndarray:
    """Return the log-frequency level of each count."""
    return np.frexp(counts)[1]


def assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return each key's shard id. Shards are range-partitioned, so sorted keys group by shard."""
    return ((keys >> 32) * np.uint64(shards) >> 32).view(np.int64)


def _bit_positions(
    keys: np.ndarray, level: int, num_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index (below `num_words`) and bit mask at the given level."""
    hashes = mix(keys + _LEVEL_SALTS[level - 1])
    signed_hashes = hashes.view(np.int64)
    masks = _BIT_MASKS.take(signed_hashes & 4095) | _BIT_MASKS.take(
        signed_hashes >> 12 & 4095
    )
    return ((hashes >> 32) * num_words >> 32).view(np.int64), masks


def build_shard(
    keys: np.ndarray, counts: np.ndarray, bits_per_insertion: int
) -> np.ndarray:
    """Build a shard's array of 64-bit words, sized for the given distinct keys and counts."""
    levels = quantise(counts)
    words = np.zeros(int(levels.sum()) * bits_per_insertion // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        np.bitwise_or.at(words, *_bit_positions(keys, level, np.uint64(len(words))))
        keys = keys[levels > level]
        levels = levels[levels > level]
    return words


class BloomFilter(NamedTuple):
    """A sharded Bloom filter, stored as concatenated words and shard boundary offsets."""

    words: np.ndarray
    offsets: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the estimated level of each key, or 0 if it is not found."""
        shard_ids = assign_shards(keys, len(self.offsets) - 1)
        starts = self.offsets.take(shard_ids)
        sizes = (self.offsets.take(shard_ids + 1) - starts).view(np.uint64)
        levels, active_indices = np.zeros(len(keys), np.uint8), np.arange(len(keys))
        for level in range(1, _LEVELS + 1):
            word_indices, masks = _bit_positions(keys, level, sizes)
            hits = np.flatnonzero(
                self.words.take(starts + word_indices) & masks == masks
            )
            if not len(hits):
                break
            active_indices, keys, starts, sizes = (
                x.take(hits) for x in (active_indices, keys, starts, sizes)
            )
            levels[active_indices] = level
        return levels
