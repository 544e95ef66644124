"""Tokenization with the `tokenizers` library, encoding each distinct text segment only once.

A byte-level tokenizer never merges across the boundary before a whitespace character followed by a
visible one, or between a letter and punctuation. Texts are split at these boundaries, the distinct
segments are encoded, and their ids are reassembled. This gives the same ids as encoding the whole
text, several times faster. For any other kind of tokenizer, each text is a single segment.
"""

from __future__ import annotations

import json
import string
from collections.abc import Collection, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from countyloom.llm.batches import (
    MEGABYTE,
    binary_runs,
    balanced_ranges,
    dictionary_encode,
    lengths_to_offsets,
    raw_bytes,
    iter_slices,
)

# Leading bytes of UTF-8 characters that are, or might be, whitespace.
_MAYBE_SPACE = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

# Byte class flags for finding split points; in each pair, the second byte's flag is one bit higher.
_SPACE, _VISIBLE, _LETTER, _MARK = 1, 2, 4, 8

# The library is fastest and uses the least memory on strings and batches of about these sizes.
_STRING_BYTES = 4_096
_BATCH_BYTES = 262_144

# BPE model options under which tokens do not map directly to the input text.
_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "end_of_word_suffix",
)


def count_ids(definition: str) -> int:
    """Return the maximum token id in a JSON definition plus one, without loading the tokenizer."""
    settings = json.loads(definition)
    vocabulary = settings["model"]["vocab"]
    ids = (
        vocabulary.values() if isinstance(vocabulary, dict) else range(len(vocabulary))
    )
    return max(chain(ids, (token["id"] for token in settings["added_tokens"]))) + 1


def _splits_at_spaces(settings: dict) -> bool:
    pre_tokenizer = settings["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(settings[step] for step in ("normalizer", "truncation", "padding"))
        and settings["model"]["type"] == "BPE"
        and not any(settings["model"].get(option) for option in _MODEL_OPTIONS)
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in settings["added_tokens"]
        )
    )


def _byte_roles(added_tokens: Collection[bytes]) -> bytes:
    """Build a translation table from bytes to class flags that never splits an added token."""
    classes = {
        _SPACE: set(b" \n"),
        _VISIBLE: set(range(256))
        - set(_MAYBE_SPACE)
        - {token[0] for token in added_tokens},
        _LETTER: set(string.ascii_letters.encode()),
        _MARK: set(string.punctuation.encode()) - set(b"_").union(*added_tokens),
    }
    return bytes(
        sum(flag for flag in classes if byte in classes[flag]) for byte in range(256)
    )


class Encoder:
    """A tokenizer loaded from a JSON definition. It does not add special tokens."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        settings = json.loads(definition)
        added_tokens = {
            token["id"]: token["content"].encode() for token in settings["added_tokens"]
        }
        self._cuts_texts = _splits_at_spaces(settings)
        self._roles = (
            _byte_roles(added_tokens.values()) if self._cuts_texts else bytes(256)
        )
        # Cache of the previous batch's segments and their token ids.
        self._recent = pa.array([], pa.binary()), pa.array([], pa.list_(pa.uint32()))

        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        sizes |= {token_id: len(content) for token_id, content in added_tokens.items()}
        self._token_bytes = np.zeros(max(sizes) + 1, np.int32)
        self._token_bytes[list(sizes)] = list(sizes.values())

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask over byte positions, including the end, set where no merge can cross."""
        flags = np.frombuffer(data.tobytes().translate(self._roles), np.uint8)
        pair_flags = flags[:-1] & (flags[1:] >> 1)
        is_safe = np.zeros(len(data) + 1, bool)
        is_safe[:-2] = pair_flags & _SPACE
        is_safe[offsets - 1] = False
        is_safe[1:-1] |= (pair_flags & _LETTER) > 0
        return is_safe

    def _encode_strings(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, list]:
        strings = binary_runs(data, offsets).to_pylist()
        ids, lengths = [], []
        for start, end in balanced_ranges(np.diff(offsets), _BATCH_BYTES):
            batch = [text.decode(errors="replace") for text in strings[start:end]]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(enc.ids for enc in encodings), np.uint32
                )
            )
            lengths += map(len, encodings)
        return np.concatenate(ids), lengths

    def _encode_stretches(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = raw_bytes(segments)
        if self._cuts_texts:
            # Concatenate segments at safe boundaries, then split the ids by token byte lengths.
            can_concat = self._safe_cuts(data, offsets)[offsets]
            can_concat &= np.diff(offsets // _STRING_BYTES, prepend=-1) == 0
            ids, _ = self._encode_strings(data, offsets[~can_concat])
            byte_offsets = np.cumulative_sum(
                self._token_bytes[ids], dtype=np.int32, include_initial=True
            )
            if byte_offsets[-1] == len(data):
                return ids, np.searchsorted(byte_offsets, offsets.astype(np.int32))
        ids, lengths = self._encode_strings(data, offsets)
        return ids, lengths_to_offsets(lengths)

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into segments and return them with each text's offset into the segments."""
        data, offsets = raw_bytes(texts)
        is_boundary = self._safe_cuts(data, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return binary_runs(data, boundaries), np.searchsorted(boundaries, offsets)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield concatenated token ids and per-text offsets, about a megabyte of text at a time."""
        segment_chunks, chunk_offsets = zip(
            *map(self._cut, iter_slices(texts, MEGABYTE))
        )
        cached_segments, token_lists = self._recent
        distinct, codes = dictionary_encode([cached_segments, *segment_chunks])
        ids, offsets = self._encode_stretches(distinct[len(cached_segments) :])
        token_lists = pa.concat_arrays(
            [token_lists, pa.ListArray.from_arrays(offsets, ids)]
        )
        codes = codes[len(cached_segments) :]
        is_used = np.zeros(len(distinct), bool)
        is_used[codes] = True
        self._recent = distinct.filter(is_used), token_lists.filter(is_used)
        for text_offsets in chunk_offsets:
            encoded = token_lists.take(codes[: text_offsets[-1]])
            codes = codes[text_offsets[-1] :]
            yield encoded.values.to_numpy(), encoded.offsets.to_numpy()[text_offsets]
