"""Greedy WordPiece token counting in linear time, without materialising the pieces.

The vocabulary is stored as a trie. On a mismatch, a failure link points to the node for the suffix
left after popping the longest matching pieces, and the number of popped pieces is stored with the
link (Song et al., "Fast WordPiece tokenization", EMNLP 2021). No byte of a word is read twice.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from countyloom.llm.batches import (
    BATCH_BYTES,
    records,
    segment_sums,
    sliced_udf,
    split_words,
)

# Prefix for word-initial pieces; all other pieces are continuations.
WORD_START = b" "

_NO_LINK = -1


def word_pieces(tokens: Iterable[str], continuation_prefix: str = "##") -> list[bytes]:
    """Convert a WordPiece vocabulary, which prefixes its continuation tokens, to pieces."""

    def to_piece(token: str) -> bytes:
        stripped = token.removeprefix(continuation_prefix)
        return (
            WORD_START + token.encode()
            if stripped in (token, "")
            else stripped.encode()
        )

    return list(map(to_piece, tokens))


def byte_level_pieces(tokenizer_file: str) -> list[bytes]:
    """Load the pieces of a byte-level vocabulary from a `tokenizers` JSON file."""
    # The format maps printable Latin-1 bytes to themselves and the rest sequentially from U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    to_latin1 = dict(enumerate(sorted(set(range(0x100)) - set(printable)), 0x100))
    tokens = json.loads(Path(tokenizer_file).read_bytes())["model"]["vocab"]
    return [token.translate(to_latin1).encode("latin-1") for token in tokens]


class LongestMatchTrie(NamedTuple):
    """A trie storing each node's children by byte, failure link and number of popped pieces."""

    children: list[dict[int, int]]
    links: list[int]
    popped: list[int]

    @classmethod
    def of(cls, pieces: Iterable[bytes]) -> LongestMatchTrie:
        """Build the trie, then compute its failure links breadth-first."""
        children, terminal_nodes = [{}], set()
        for piece in pieces:
            node = 0
            for byte in piece:
                node = children[node].setdefault(byte, len(children))
                if node == len(children):
                    children.append({})
            terminal_nodes.add(node)

        links = [_NO_LINK] * len(children)
        popped = [0] * len(children)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    links[node], popped[node] = 0, 1
                    continue
                fallback = links[parent]
                num_popped = popped[parent]
                while fallback != _NO_LINK and byte not in children[fallback]:
                    fallback, num_popped = (
                        links[fallback],
                        num_popped + popped[fallback],
                    )
                if fallback != _NO_LINK:
                    links[node], popped[node] = children[fallback][byte], num_popped
        return cls(children, links, popped)

    def pieces_of(self, word: bytes) -> int:
        """Count a word's pieces using greedy longest match; return 0 if tokenization fails."""
        children, links, popped = self
        node = num_pieces = 0
        for byte in WORD_START + word:
            while byte not in children[node]:
                node, num_pieces = links[node], num_pieces + popped[node]
                if node == _NO_LINK:
                    return 0
            node = children[node][byte]
        while node > 0:
            node, num_pieces = links[node], num_pieces + popped[node]
        return 0 if node == _NO_LINK else num_pieces


def _count(texts: pa.Array, trie: Broadcast) -> pa.Array:
    words = split_words(texts)
    automaton = LongestMatchTrie(*trie.value)
    piece_counts = np.fromiter(map(automaton.pieces_of, words.distinct), np.int32)[
        words.codes
    ]
    unknown_counts = segment_sums(piece_counts == 0, words.offsets)
    return records(
        n_words=np.diff(words.offsets),
        n_tokens=segment_sums(piece_counts, words.offsets) + unknown_counts,
        n_unknown=unknown_counts,
    )


def count_tokens(docs: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """Return each document's `doc_id`, `n_words`, `n_tokens` and `n_unknown`, without a shuffle.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized
    counts as one unknown token. Null and blank texts count as 0. There is one output row per input
    row, regardless of id, and other columns are ignored. The trie is broadcast; it has at most one
    node per byte of the vocabulary.
    """
    trie = docs.sparkSession.sparkContext.broadcast(tuple(LongestMatchTrie.of(pieces)))
    schema = "struct<n_words: bigint, n_tokens: bigint, n_unknown: bigint>"
    count_udf = sliced_udf(partial(_count, trie=trie), schema, 2 * BATCH_BYTES)
    return docs.select("doc_id", count_udf("text").alias("counts")).select(
        "doc_id", "counts.*"
    )
