"""Tests for the quality classifier: holdout accuracy, determinism and label leakage."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from countyloom.llm.jobs import train_quality_with_holdout, quality_scores
from countyloom.llm.quality import (
    QualityModelConfig,
    bag_of_features,
    filter_by_quality_score,
    quality_score,
    softmax,
    train_quality_model,
)
from tests.llm.made_up import (
    make_documents_df,
    make_document,
    make_documents_from_texts,
    generate_text,
)
from tests.support import assert_same_rows, read_input_rows, collect_rows

SMALL_SETTINGS = QualityModelConfig(buckets=1 << 14, least_updates=2_000)


def generate_spam(seed):
    # Synthetic text, deliberately corrupted for the test.
    return generate_text(seed, 40).replace(" ", "$$$ ")


def make_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id bigint, quality int")


def weights_equal(left_model, right_model):
    return all(map(np.array_equal, left_model[1:], right_model[1:]))


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        generate_text(seed, 40) if seed % 3 else generate_spam(seed)
        for seed in range(90)
    ]
    return make_documents_from_texts(spark, texts), make_labels_df(
        spark, ((n, min(n % 3, 1)) for n in range(90))
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_quality_model(*examples, SMALL_SETTINGS, task_bytes=10_000)


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    scores_by_id = {
        row[0]: row[1:] for row in collect_rows(quality_scores(spark, sample_dir))
    }
    assert len(scores_by_id) == len(read_input_rows(sample_dir, "documents"))
    for doc_id, (held_out, score, predicted) in scores_by_id.items():
        assert held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    holdout_labels = [
        row
        for row in read_input_rows(sample_dir, "labels")
        if scores_by_id[row["doc_id"]][0]
    ]
    for quality, min_recall in [(0, 0.85), (1, 0.98)]:
        predictions = [
            scores_by_id[row["doc_id"]][2]
            for row in holdout_labels
            if row["quality"] == quality
        ]
        assert predictions.count(quality) >= min_recall * len(predictions)


def test_scores_match_softmax_of_mean_embeddings(model, odd_rows, odd_docs):
    def reference_score(text):
        buckets, frequencies = bag_of_features(pa.array([text or ""]), SMALL_SETTINGS)
        return softmax(
            frequencies @ model.embeddings[buckets] @ model.output + model.bias
        )[1]

    scored = collect_rows(odd_docs.select("text", quality_score(odd_docs, model)))
    assert len(scored) == len(odd_rows)
    assert [score for _, score in scored] == pytest.approx(
        [reference_score(t) for t, _ in scored], abs=1e-4
    )


def test_features_do_not_cross_word_boundaries():
    config = QualityModelConfig(buckets=1 << 30, ngram_lengths=(3,))
    _, frequencies = bag_of_features(pa.array(["éb\nc éb"]), config)
    # `éb` yields itself, ` éb` and `éb `, twice each; `c` yields itself and ` c `.
    assert sorted(frequencies[frequencies > 0] * 8) == [1, 1, 2, 2, 2]


def test_filter_scores_full_text_and_preserves_columns(spark, model, no_docs):
    good_rows = [make_document(1, generate_text(200, 50))] * 2 + [
        make_document(None, generate_text(201, 50), None)
    ]
    spam_rows = [
        make_document(2, generate_spam(202)),
        make_document(3, f"{generate_text(203, 2_000)} {generate_spam(203) * 1_000}"),
    ]
    filtered_df = filter_by_quality_score(
        make_documents_df(spark, good_rows + spam_rows), model
    )
    assert_same_rows(filtered_df, collect_rows(make_documents_df(spark, good_rows)))
    assert filter_by_quality_score(no_docs, model).isEmpty()


def test_training_ignores_partitioning_duplicates_and_invalid_labels(
    spark, examples, model
):
    docs, labels = examples
    noisy_labels = make_labels_df(
        spark, [(None, 0), (1, None), (1, 0), (2, 7), (1_000, 0)]
    )
    retrained_model = train_quality_model(
        docs.union(docs).repartition(5),
        labels.union(noisy_labels),
        SMALL_SETTINGS,
        task_bytes=10_000,
    )
    assert weights_equal(retrained_model, model)


def test_training_respects_max_examples(examples):
    single_example_model = train_quality_model(
        *examples, SMALL_SETTINGS, max_examples=1
    )
    assert 0 < single_example_model.embeddings.any(axis=1).sum() < 600


def test_holdout_labels_are_excluded_from_training(spark, odd_docs, tmp_path):
    holdout_labels = [(n, 0) for n in range(40) if zlib.crc32(b"%d" % n) % 5 == 0]
    make_labels_df(spark, holdout_labels).write.parquet(f"{tmp_path}/labels.parquet")
    scores = odd_docs.select(
        quality_score(odd_docs, train_quality_with_holdout(odd_docs, str(tmp_path)))
    )
    assert set(collect_rows(scores)) == {(0.5,)}


def test_training_on_edge_cases_produces_finite_weights(spark, odd_docs):
    labels = make_labels_df(spark, ((doc_id, doc_id % 2) for doc_id in range(40)))
    trained_model = train_quality_model(odd_docs, labels, SMALL_SETTINGS)
    assert all(np.isfinite(weights).all() for weights in trained_model[1:])
