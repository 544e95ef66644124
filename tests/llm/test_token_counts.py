"""Tests for the longest-match trie against brute-force greedy matching."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from countyloom.llm.jobs import word_piece_counts
from countyloom.llm.token_counts import (
    LongestMatchTrie,
    byte_level_pieces,
    count_tokens,
    word_pieces,
)
from tests.llm.brute_force import words
from tests.support import assert_same_rows, read_input_rows, get_physical_plan


def reference_token_counts(rows, pieces):
    pieces = set(pieces)
    lengths = range(max(map(len, pieces)), 0, -1)

    def count_greedy_pieces(word):
        encoded, start, n_pieces = b" " + word.encode(), 0, 0
        while start < len(encoded):
            length = next(
                (n for n in lengths if encoded[start : start + n] in pieces), None
            )
            if length is None:
                return 0
            start, n_pieces = start + length, n_pieces + 1
        return n_pieces

    for row in rows:
        counts = list(map(count_greedy_pieces, words(row["text"])))
        yield row["doc_id"], len(counts), sum(counts) + counts.count(0), counts.count(0)


@settings(deadline=None, max_examples=500)
@given(
    st.sets(st.text("abé", min_size=1, max_size=5), max_size=12),
    st.sets(st.text("abé", min_size=1, max_size=5), max_size=25),
    st.lists(st.text("abé", min_size=1, max_size=14), min_size=10, max_size=10),
)
def test_counts_match_word_piece_tokenizer(
    initial_pieces, continuation_pieces, samples
):
    tokens = [
        *initial_pieces,
        *(f"##{piece}" for piece in continuation_pieces),
        "[UNK]",
    ]
    tokenizer = WordPiece(
        {token: token_id for token_id, token in enumerate(tokens)}, unk_token="[UNK]"
    )
    trie = LongestMatchTrie.of(word_pieces(tokens))
    for word in samples:
        pieces = [token for token in tokenizer.tokenize(word) if token.value != "[UNK]"]
        assert trie.pieces_of(word.encode()) == len(pieces)


def test_handles_edge_cases_and_unknown_words(odd_rows, odd_docs, no_docs):
    pieces = word_pieces(
        "ka lo kalomi x ##x ##xxy ##ka ##lo ##mi ##é ##miren one".split()
    )
    expected = list(reference_token_counts(odd_rows, pieces))
    assert any(0 < n_unknown < n_words for _, n_words, _, n_unknown in expected)
    assert_same_rows(count_tokens(odd_docs, pieces), expected)
    assert count_tokens(no_docs, pieces).isEmpty()
    assert (
        count_tokens(odd_docs, [])
        .filter("n_tokens != n_words OR n_unknown != n_words")
        .isEmpty()
    )


def test_count_tokens_does_not_shuffle(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    assert "Exchange" not in get_physical_plan(count_tokens(docs, [b" a"]))


def test_job_encodes_every_word_with_byte_level_vocabulary(
    spark, tiny_dir, tokenizer_file
):
    pieces = byte_level_pieces(tokenizer_file)
    assert {b" the", *(bytes([byte]) for byte in range(256))} <= set(pieces)
    expected = reference_token_counts(read_input_rows(tiny_dir, "documents"), pieces)
    assert_same_rows(word_piece_counts(spark, tiny_dir), expected)
