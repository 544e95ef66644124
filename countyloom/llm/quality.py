"""A document quality classifier based on learned subword embeddings.

Each word and its character n-grams are hashed to embedding buckets. A document is represented by
the mean of its embeddings, which feeds a two-class softmax layer (Joulin et al., "Bag of tricks for
efficient text classification", EACL 2017). Each task runs stochastic gradient descent on its
partition of the examples from the same initial weights, and the trained weights are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    xxhash64,
)

from countyloom.llm.batches import (
    MEGABYTE,
    EncodedWords,
    binary_runs,
    extend_hashes,
    hash_all,
    mix,
    segment_sums,
    sliced_udf,
    split_words,
)
from countyloom.workspace import checkpoint, save_with_metric, stage

THRESHOLD = 0.3
MAX_EXAMPLES = 20_000

# Target bytes of training text per task.
TASK_BYTES = 12 * MEGABYTE

# Weights are shuffled to the averaging tasks in chunks to keep messages small.
_WEIGHTS_PER_CHUNK = 1 << 15
_AVERAGING_TASKS = 16

# Replaces a word that repeats the previous word, which a bag of words could not otherwise detect.
_REPEAT_TOKEN = "\N{DITTO MARK}".encode() * 3


@dataclass(frozen=True)
class QualityModelConfig:
    """Model architecture and training hyperparameters.

    Each task runs `epochs` passes over its examples, or more if needed to reach `least_updates`
    gradient updates.
    """

    buckets: int = 1 << 18
    dimensions: int = 8
    ngram_lengths: tuple[int, ...] = (2, 3, 4)
    epochs: int = 5
    least_updates: int = 10_000
    embedding_rate: float = 30.0
    output_rate: float = 0.01
    seed: int = 0


def _split_and_mark_repeats(texts: pa.Array) -> EncodedWords:
    words = split_words(texts)
    is_repeat = np.r_[False, words.codes[1:] == words.codes[:-1], False]
    is_repeat[words.offsets] = False
    codes = np.where(is_repeat[: len(words.codes)], len(words.distinct), words.codes)
    return EncodedWords([*words.distinct, _REPEAT_TOKEN], codes, words.offsets)


def _hash_features(
    words: list[bytes], settings: QualityModelConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, hash buckets) for whole words, then for each character n-gram length."""

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * np.uint64(settings.buckets) >> 32).view(np.int64)

    yield np.arange(len(words)), to_buckets(hash_all(words))
    padded_text = b" ".join([b"", *words, b""]).decode(errors="replace")
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4")
    word_indices = np.cumsum(code_points == ord(" "), dtype=np.int32) - 1
    hashes = code_points.astype(np.uint64)
    for length in range(2, max(settings.ngram_lengths) + 1):
        hashes = extend_hashes(hashes[:-1], code_points[length - 1 :])
        if length in settings.ngram_lengths:
            # Spaces mark word boundaries, so they may only appear at either end of an n-gram.
            valid_starts = np.flatnonzero(
                word_indices[: len(hashes)] == word_indices[length - 2 : -1]
            )
            yield word_indices.take(valid_starts), to_buckets(
                mix(hashes.take(valid_starts))
            )


def bag_of_features(
    text: pa.Array, settings: QualityModelConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature buckets of one text and their relative frequencies."""
    words = _split_and_mark_repeats(text)
    word_indices, buckets = map(
        np.concatenate, zip(*_hash_features(words.distinct, settings))
    )
    feature_counts = np.bincount(words.codes, minlength=len(words.distinct))[
        word_indices
    ]
    buckets, bucket_indices = np.unique_inverse(buckets)
    frequencies = np.bincount(bucket_indices, feature_counts) / max(
        feature_counts.sum(), 1
    )
    return buckets.astype(np.int32), frequencies.astype(np.float32)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to class probabilities along the first axis."""
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


class QualityModel(NamedTuple):
    """One embedding per hash bucket, plus the weights and biases of the two-class output layer."""

    settings: QualityModelConfig
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, settings: QualityModelConfig) -> QualityModel:
        """Create the initial model for training, which scores every text 0.5."""
        output = np.random.default_rng(settings.seed).standard_normal(
            (settings.dimensions, 2)
        )
        output /= np.linalg.norm(output[:, 1] - output[:, 0])
        embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
        return cls(
            settings, embeddings, output.astype(np.float32), np.zeros(2, np.float32)
        )


def _train_sgd(examples: pa.Table, settings: QualityModelConfig) -> QualityModel:
    """Run SGD on one example at a time, decaying the learning rate linearly to zero."""
    texts = examples["text"].combine_chunks()
    labels = examples["quality"].to_pylist()
    features = [
        bag_of_features(texts[row : row + 1], settings) for row in range(len(texts))
    ]
    _, embeddings, output, bias = model = QualityModel.untrained(settings)
    # Viewing each embedding as a single void scalar makes writing it back several times faster.
    embedding_view = embeddings.view(f"V{embeddings[0].nbytes}").ravel()

    rng = np.random.default_rng(settings.seed)
    epochs = max(settings.epochs, math.ceil(settings.least_updates / len(features)))
    example_order = np.concatenate(
        [rng.permutation(len(features)) for _ in range(epochs)]
    )
    for step, row in enumerate(example_order.tolist()):
        buckets, frequencies = features[row]
        vectors = embeddings.take(buckets, axis=0)
        doc_embedding = frequencies @ vectors
        error = softmax(doc_embedding @ output + bias)
        error[labels[row]] -= 1
        error *= 1 - step / len(example_order)
        vectors -= np.dot(
            frequencies[:, None], (settings.embedding_rate * output @ error)[None]
        )
        embedding_view.put(buckets, vectors.view(embedding_view.dtype))
        output -= settings.output_rate * np.outer(doc_embedding, error)
        bias -= settings.output_rate * error
    return model


def _train_partition(
    batches: Iterator[pa.RecordBatch], settings: QualityModelConfig
) -> Iterator[pa.RecordBatch]:
    if examples := list(batches):
        model = _train_sgd(pa.Table.from_batches(examples).sort_by("doc_id"), settings)
        weights = np.concatenate(model[1:], axis=None)
        starts = np.arange(0, len(weights), _WEIGHTS_PER_CHUNK)
        chunks = binary_runs(weights, np.append(starts, len(weights)))
        yield pa.record_batch({"start": starts, "weights": chunks})


def _average_weights(pieces: pa.Table) -> pa.Table:
    """Average one chunk of weights across all tasks, independently of row order."""
    task_weights = [
        np.frombuffer(chunk, np.float32)
        for chunk in sorted(pieces["weights"].to_pylist())
    ]
    return pa.table(
        {
            "start": pieces["start"][:1],
            "weights": [np.mean(task_weights, axis=0).tobytes()],
        }
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Sample training examples by ID so that only the sampled texts are shuffled."""
    labelled_ids = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("int(avg(quality) >= 0.5) AS quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", xxhash64(lit(seed), "doc_id") / 2.0**64 + 0.5)
    )
    labelled_ids, count = save_with_metric(labelled_ids, checkpoint, F.count("*"))
    # Prefilter so that tasks do not each send a full local top-k to a single partition. The smallest
    # `draw` values fall well below this cutoff.
    candidates = labelled_ids.filter(col("draw") * count <= 2 * max_examples + 100)
    sampled_ids = candidates.orderBy("draw", "doc_id").limit(max_examples)
    texts = docs.select("doc_id", "text").join(broadcast(sampled_ids), "doc_id")
    return texts.groupBy("doc_id", "quality").agg(
        expr("coalesce(max(text), '') AS text")
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualityModelConfig = QualityModelConfig(),
    max_examples: int = MAX_EXAMPLES,
    task_bytes: int = TASK_BYTES,
) -> QualityModel:
    """Train a classifier to predict `labels.quality` (0 or 1) from `text`, joining on `doc_id`.

    Up to `max_examples` labelled documents are sampled by a hash of their ID, so the model is
    independent of row order and partitioning. Null IDs, labels other than 0 or 1, and labels with
    no matching document are ignored. Multiple labels for an ID are resolved by majority vote, with
    ties going to 1. Multiple texts are resolved by taking the lexicographic maximum. Null text is
    treated as empty. With no training examples, the model scores every text 0.5.
    """
    total_bytes = coalesce(F.sum(octet_length("text") + 1), lit(0))
    examples, total_bytes = save_with_metric(
        _sample_examples(docs, labels, max_examples, settings.seed), stage, total_bytes
    )
    partitioned_examples = examples.repartitionById(
        total_bytes // task_bytes + 1, F.hash("doc_id")
    )
    schema = "start bigint, weights binary"
    weight_chunks = partitioned_examples.mapInArrow(
        partial(_train_partition, settings=settings), schema
    )
    grouped_chunks = weight_chunks.repartition(_AVERAGING_TASKS, "start").groupBy(
        "start"
    )

    model = QualityModel.untrained(settings)
    weights = np.concatenate(model[1:], axis=None)
    for start, chunk in grouped_chunks.applyInArrow(_average_weights, schema).collect():
        weights[start : start + _WEIGHTS_PER_CHUNK] = np.frombuffer(chunk, np.float32)
    for layer in model[1:]:
        layer.flat, weights = weights[: layer.size], weights[layer.size :]
    return model


def _score_texts(
    texts: pa.Array, settings: QualityModelConfig, weights: Broadcast
) -> pa.Array:
    bucket_logits, bias = weights.value
    words = _split_and_mark_repeats(texts)
    word_totals = np.zeros((3, len(words.distinct)))
    for word_indices, buckets in _hash_features(words.distinct, settings):
        for sums, values in zip(
            word_totals, [*bucket_logits.take(buckets, axis=1), None]
        ):
            sums += np.bincount(word_indices, values, len(sums))
    *logits, feature_counts = (
        segment_sums(sums.take(words.codes), words.offsets) for sums in word_totals
    )
    return pa.array(softmax(logits / feature_counts.clip(1) + bias[:, None])[1])


def quality_score(docs: DataFrame, model: QualityModel) -> Column:
    """Return the probability of label 1 for each document's full `text`, treating null as empty.

    Mean pooling and the output layer are both linear, so logits are precomputed and only two values
    per bucket are broadcast. Text with no words is scored using only the biases.
    """
    bucket_logits = np.ascontiguousarray((model.embeddings @ model.output).T)
    weights = docs.sparkSession.sparkContext.broadcast((bucket_logits, model.bias))
    score_fn = partial(_score_texts, settings=model.settings, weights=weights)
    return sliced_udf(score_fn, "double", 4 * MEGABYTE)(docs["text"])


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `threshold`, preserving all columns and duplicate rows."""
    return docs.filter(quality_score(docs, model) >= threshold)
