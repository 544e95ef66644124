"""Test the Bloom filter and language model scores against exact counts."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from countyloom.llm.batches import lengths_to_offsets
from countyloom.llm.bloom import (
    LEVEL_COUNTS,
    BloomFilter,
    build_shard,
    quantise,
    assign_shards,
)
from countyloom.llm.jobs import language_model_scores
from countyloom.llm.language_model import (
    history_weight,
    score_documents,
    train_language_model,
)
from tests.llm.brute_force import lower, words
from tests.llm.made_up import make_documents_df, make_document, generate_text
from tests.support import assert_same_rows, read_input_rows, collect_rows

END = None


def tokens(row):
    return [*words(lower(row["text"])), END]


def reference_baseline_score(row, counts):
    smoothed_total = counts.total() + len(counts) + 1
    token_counts = [counts[token] for token in tokens(row)]
    return (
        len(token_counts),
        sum(map(bool, token_counts)),
        sum(math.log10((c + 1) / smoothed_total) for c in token_counts),
    )


def reference_interpolated_scores(rows, train_rows, order):
    """Compute expected scores from a dictionary of quantised counts, with no false positives."""

    def iter_ngrams(row):
        padded = (END, *tokens(row))
        for end in range(2, len(padded) + 1):
            yield [
                padded[end - length : end] for length in range(1, min(order, end) + 1)
            ]

    exact_counts = Counter(
        ngram for row in train_rows for ngrams in iter_ngrams(row) for ngram in ngrams
    )
    counts = Counter(
        {
            ngram: LEVEL_COUNTS[count.bit_length()]
            for ngram, count in exact_counts.items()
        }
    )
    smoothed_total = (
        sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    )

    def estimate_probability(unigram, *higher_order_ngrams):
        estimate = (counts[unigram] + 1) / smoothed_total
        for ngram in higher_order_ngrams:
            if history_count := counts[ngram[:-1]]:
                estimate += history_weight(history_count) * (
                    counts[ngram] / history_count - estimate
                )
        return estimate

    return [
        sum(math.log10(estimate_probability(*ngrams)) for ngrams in iter_ngrams(row))
        for row in rows
    ]


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = rng.zipf(2, len(keys))
    shard_ids = assign_shards(keys, 3)
    shards = [
        build_shard(keys[shard_ids == n], counts[shard_ids == n], 12) for n in range(3)
    ]
    bloom = BloomFilter(
        np.concatenate(shards), lengths_to_offsets(list(map(len, shards)))
    )
    level_errors = bloom.levels(keys) - quantise(counts)
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.02
    assert (bloom.levels(absent_keys) > 0).mean() < 0.02
    assert quantise(np.array([1, 2, 3, 4, 7, 8])).tolist() == [1, 2, 2, 3, 3, 4]


@pytest.mark.parametrize("broadcast_bytes", [2**30, 0], ids=["broadcast", "routed"])
def test_edge_case_scores_match_reference(spark, odd_rows, odd_docs, broadcast_bytes):
    rows = [*odd_rows, make_document(500, f"unheard {generate_text(500, 40)} ONE")]
    model = train_language_model(
        odd_docs, order=3, bits_per_insertion=1_000, shard_count=5
    )
    scored = score_documents(
        make_documents_df(spark, rows), model, broadcast_bytes, common_tokens=200
    )
    counts = Counter(token for row in odd_rows for token in tokens(row))
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))

    actual = collect_rows(scored.drop("perplexity"))
    expected = [(row["doc_id"], *reference_baseline_score(row, counts)) for row in rows]
    assert_same_rows([row[:-1] for row in actual], expected)
    expected_scores = sorted(reference_interpolated_scores(rows, odd_rows, 3))
    assert sorted(row[-1] for row in actual) == pytest.approx(expected_scores, rel=1e-4)


def test_sharded_and_broadcast_lookups_have_same_false_positives(
    spark, odd_rows, odd_docs
):
    train_docs = make_documents_df(spark, odd_rows[11:14])
    model = train_language_model(train_docs, bits_per_insertion=2, shard_count=200)
    assert_same_rows(
        score_documents(odd_docs, model, 0),
        collect_rows(score_documents(odd_docs, model)),
    )


def test_empty_inputs(odd_docs, no_docs):
    model = train_language_model(no_docs)
    scored = score_documents(odd_docs, model).select("n_known", "base_score", "score")
    assert set(collect_rows(scored)) == {(0, 0.0, 0.0)}
    assert score_documents(no_docs, model).isEmpty()


def test_job_computes_exact_baseline_and_outperforms_it_on_held_out_texts(
    spark, tiny_dir
):
    rows = read_input_rows(tiny_dir, "documents")
    held_out = {
        row["doc_id"] for row in rows if zlib.crc32(b"%d" % row["doc_id"]) % 7 == 2
    }
    counts = Counter(
        t for row in rows if row["doc_id"] not in held_out for t in tokens(row)
    )
    scored = language_model_scores(spark, tiny_dir)
    assert_same_rows(
        scored.select(
            "doc_id", "held_out", "train_tokens", "n_tokens", "n_known", "base_score"
        ),
        [
            (
                row["doc_id"],
                row["doc_id"] in held_out,
                counts.total(),
                *reference_baseline_score(row, counts),
            )
            for row in rows
        ],
    )
    baseline, score = (
        scored.filter("held_out").groupBy().sum("base_score", "score").first()
    )
    assert baseline < score < 0
