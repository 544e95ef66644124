"""Score texts with an n-gram language model backed by a log-frequency Bloom filter.

Each task counts the hashed n-grams in its texts and shuffles the counts by shard as packed arrays.
Each filter shard is then built from its merged counts. N-grams are never pruned, so the filter
grows with the corpus. If it is small enough, it is broadcast to avoid shuffling the texts.
Otherwise, each block of texts looks up the quantised count levels of its distinct keys in the
shards. Both strategies produce identical scores.

Texts are tokenised by lower-casing A to Z, splitting on ASCII whitespace and appending an end
token. Tokens are identified by their 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from countyloom.llm.batches import (
    MEGABYTE,
    binary_runs,
    limit_arrow_batch_size,
    extend_hashes,
    hash_all,
    mix,
    lengths_to_offsets,
    raw_bytes,
    records,
    release_memory,
    segment_sums,
    sliced_udf,
    iter_slices,
    split_words,
)
from countyloom.llm.bloom import (
    BITS_PER_INSERTION,
    LEVEL_COUNTS,
    BloomFilter,
    build_shard,
    quantise,
    assign_shards,
)
from countyloom.workspace import save_with_metric, stage

ORDER = 2
BROADCAST_BYTES = 256 * MEGABYTE

# Tokens with a relative frequency above 1 / COMMON_TOKENS are broadcast with their exact counts, so
# this is also an upper bound on the number of broadcast tokens.
COMMON_TOKENS = 1 << 22

# Bytes of text counted at a time. Also the amount of text per shard or block.
_BLOCK_BYTES = 8 * MEGABYTE
_SCORE_BYTES = MEGABYTE

_END_TOKEN = b" "
_SCORES_TYPE = """struct<n_tokens: bigint, score: double, n_known: bigint, log_counts: double,
    rare: array<bigint>>"""


class _Ngrams(NamedTuple):
    """The concatenated tokens of a batch of texts, with a leading end token as initial history.

    `keys[n - 1]` holds the hash of the n-gram ending at each token. `reach` is each token's history
    length, including the end token before its text. `offsets` exclude the leading end token.
    """

    tokens: np.ndarray
    codes: np.ndarray
    keys: list[np.ndarray]
    reach: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> _Ngrams:
        words = split_words(pc.ascii_lower(texts))
        tokens = hash_all([*words.distinct, _END_TOKEN])
        codes = np.insert(words.codes, words.offsets, len(words.distinct))
        offsets = words.offsets + np.arange(len(words.offsets))
        history_lengths = np.arange(len(codes), dtype=np.int32)
        history_lengths[1:] -= np.repeat(
            offsets[:-1].astype(np.int32), np.diff(offsets)
        )
        keys = [tokens.take(codes)]
        for _ in range(1, order):
            keys.append(mix(extend_hashes(np.roll(keys[-1], 1), keys[0])))
        return cls(tokens, codes, keys, history_lengths, offsets)

    def occurring(self, length: int) -> np.ndarray:
        """Return the keys of all n-grams of this length that do not cross a text boundary."""
        return self.keys[length - 1][self.reach >= max(length - 1, 1)]


def _pack_by_shard(
    keys: np.ndarray, shards: int, **values: np.ndarray
) -> pa.RecordBatch:
    """Pack sorted keys and their associated values into one row per non-empty shard."""
    shard_ids, sizes = np.unique_counts(assign_shards(keys, shards))
    arrays = {"keys": keys, **values}
    offsets = lengths_to_offsets(sizes)
    packed = {name: binary_runs(array, offsets) for name, array in arrays.items()}
    return pa.record_batch({"shard": shard_ids.astype(np.int32), **packed})


def _unpack_column(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    return raw_bytes(table[column].combine_chunks())[0].view(dtype)


def _count(
    batches: Iterator[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_slices(batch["text"], _BLOCK_BYTES):
            ngrams = _Ngrams.of(texts, order)
            for length in range(1, order + 1):
                keys, counts = np.unique_counts(ngrams.occurring(length))
                packed = _pack_by_shard(keys, shards, counts=counts.astype(np.uint32))
                yield packed.append_column(
                    "single", pa.repeat(length == 1, len(packed))
                )
        release_memory()


def _sum_counts_by_key(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, key_indices = np.unique_inverse(_unpack_column(table, "keys", np.uint64))
    return keys, np.bincount(
        key_indices, _unpack_column(table, "counts", np.uint32)
    ).astype(np.int64)


def _build_model_shard(table: pa.Table, bits_per_insertion: int) -> pa.Table:
    tokens, counts = _sum_counts_by_key(table.filter(table["single"]))
    return pa.table(
        {
            "shard": table["shard"][:1],
            "words": [
                build_shard(*_sum_counts_by_key(table), bits_per_insertion).tobytes()
            ],
            "tokens": pa.ListArray.from_arrays([0, len(tokens)], tokens.view(np.int64)),
            "counts": pa.ListArray.from_arrays([0, len(tokens)], counts),
            "total": [int(counts.sum())],
            "quantised_total": [float(LEVEL_COUNTS[quantise(counts)].sum())],
        }
    )


@dataclass(frozen=True)
class LanguageModel:
    """A model materialised as one row per shard: filter `words`, `tokens` and exact `counts`."""

    shards: DataFrame
    shard_count: int
    order: int
    filter_bytes: int
    train_tokens: int
    distinct_tokens: int
    quantised_tokens: float

    def token_counts(self) -> DataFrame:
        """Return the exact `count` of each hashed `token`."""
        return self.shards.selectExpr(
            "inline(arrays_zip(tokens, counts)) AS (token, count)"
        )


def _estimate_block_count(docs: DataFrame) -> int:
    total_bytes = docs.selectExpr(
        "coalesce(sum(octet_length(text)), 0) + count(*)"
    ).first()[0]
    return total_bytes // _BLOCK_BYTES + 1


def train_language_model(
    docs: DataFrame,
    order: int = ORDER,
    bits_per_insertion: int = BITS_PER_INSERTION,
    shard_count: int | None = None,
) -> LanguageModel:
    """Count the n-grams up to length `order` in `text` and store the counts in a Bloom filter.

    Null or blank text is treated as a single end token. Duplicate rows are counted separately. By
    default, the shard count scales with the corpus size to bound memory use per task.
    """
    limit_arrow_batch_size(docs.sparkSession)
    shard_count = shard_count or _estimate_block_count(docs)
    partial_counts = docs.select("text").mapInArrow(
        partial(_count, order=order, shards=shard_count),
        "shard int, keys binary, counts binary, single boolean",
    )
    partitioned_counts = partial_counts.repartitionById(shard_count, "shard")
    model_shards = partitioned_counts.groupBy("shard").applyInArrow(
        lambda table: _build_model_shard(table, bits_per_insertion),
        """shard int, words binary, tokens array<bigint>, counts array<bigint>, total bigint,
        quantised_total double""",
    )
    totals = expr(
        "struct(sum(length(words)), sum(total), sum(size(tokens)), sum(quantised_total))"
    )
    shards, totals = save_with_metric(model_shards, stage, totals)
    return LanguageModel(shards, shard_count, order, *(value or 0 for value in totals))


def history_weight(count: np.ndarray) -> np.ndarray:
    """Return the interpolation weight of a history's estimate against the next lower order.

    As in Witten-Bell smoothing, the weight is count / (count + mass reserved for unseen
    continuations). The reserved mass is based on a power of the count, so the filter does not need
    to store a second statistic.
    """
    return count / (count + 12 * count**0.7 + 1)


@dataclass(frozen=True)
class _Scorer:
    """Scores texts from quantised n-gram counts and looks up exact counts for common tokens."""

    order: int
    unigram_mass: float
    common: Broadcast

    def _log_chances(self, ngrams: _Ngrams, lookup_levels: Callable) -> np.ndarray:
        levels = lookup_levels(ngrams.tokens).take(ngrams.codes)
        probs = (LEVEL_COUNTS.take(levels) + 1) / self.unigram_mass
        for length, keys in enumerate(ngrams.keys[1:], 2):
            history_levels = np.where(ngrams.reach >= length - 1, np.roll(levels, 1), 0)
            # An n-gram cannot outnumber its prefix or suffix, which rules out many false positives.
            levels = np.minimum(levels, history_levels)
            candidates = np.flatnonzero(levels)
            levels[candidates] = np.minimum(
                levels[candidates], lookup_levels(keys[candidates])
            )
            ngram_probs = LEVEL_COUNTS.take(levels) / LEVEL_COUNTS.clip(1).take(
                history_levels
            )
            probs += history_weight(LEVEL_COUNTS).take(history_levels) * (
                ngram_probs - probs
            )
        return np.log10(probs[1:])

    def __call__(
        self, texts: pa.Array, lookup_levels: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Array:
        ngrams = _Ngrams.of(texts, self.order)
        tokens = ngrams.tokens.view(np.int64)
        token_counts = np.zeros(len(ngrams.tokens), np.int64)
        common_hashes, common_counts = self.common.value
        if len(common_hashes):
            indices = np.searchsorted(common_hashes, tokens).clip(
                max=len(common_hashes) - 1
            )
            token_counts = np.where(
                common_hashes[indices] == tokens, common_counts[indices], 0
            )
        codes, offsets = ngrams.codes[1:], ngrams.offsets
        is_rare = (token_counts == 0).take(codes)
        n_rare = segment_sums(is_rare, offsets)
        return records(
            n_tokens=np.diff(offsets),
            score=segment_sums(self._log_chances(ngrams, lookup_levels), offsets),
            n_known=np.diff(offsets) - n_rare,
            log_counts=segment_sums(np.log10(token_counts + 1).take(codes), offsets),
            rare=pa.ListArray.from_arrays(
                lengths_to_offsets(n_rare), tokens.take(codes[is_rare])
            ),
        )


def _score_with_broadcast_filter(
    docs: DataFrame, model: LanguageModel, scorer: _Scorer
) -> DataFrame:
    shard_sizes = np.ones(model.shard_count, np.int64)
    for shard, size in model.shards.selectExpr(
        "shard", "length(words) DIV 8"
    ).collect():
        shard_sizes[shard] = size
    words = np.zeros(shard_sizes.sum(), np.uint64)
    offsets = lengths_to_offsets(shard_sizes)
    for shard, shard_bytes in model.shards.select("shard", "words").toLocalIterator():
        words[offsets[shard] : offsets[shard + 1]] = np.frombuffer(
            shard_bytes, np.uint64
        )
    filter_broadcast = docs.sparkSession.sparkContext.broadcast((words, offsets))

    def score_texts(texts: pa.Array) -> pa.Array:
        return scorer(texts, BloomFilter(*filter_broadcast.value).levels)

    scores = sliced_udf(score_texts, _SCORES_TYPE, _SCORE_BYTES)("text").alias("scores")
    scored_docs = stage(
        docs.select(monotonically_increasing_id().alias("row"), "doc_id", scores)
    )
    filter_broadcast.destroy()
    return scored_docs


def _score_with_sharded_filter(
    docs: DataFrame, model: LanguageModel, scorer: _Scorer
) -> DataFrame:
    shard_count = model.shard_count

    def build_requests(block: pa.Table) -> pa.Table:
        ngrams = _Ngrams.of(block["text"].combine_chunks().fill_null(""), scorer.order)
        packed = _pack_by_shard(
            np.unique_counts(np.concatenate(ngrams.keys)).values, shard_count
        )
        return pa.table(
            packed.append_column("block", pa.repeat(block["block"][0], len(packed)))
        )

    def query_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        words = (
            _unpack_column(shard, "words", np.uint64)
            if len(shard)
            else np.zeros(1, np.uint64)
        )
        keys, offsets = raw_bytes(requests["keys"].combine_chunks())
        levels = BloomFilter(words, lengths_to_offsets([len(words)])).levels(
            keys.view(np.uint64)
        )
        return requests.append_column("levels", binary_runs(levels, offsets // 8))

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        responses = responses.sort_by("shard")
        keys = _unpack_column(responses, "keys", np.uint64)
        levels = _unpack_column(responses, "levels", np.uint8)
        scores = [
            scorer(texts, lambda query_keys: levels[np.searchsorted(keys, query_keys)])
            for texts in iter_slices(block["text"].combine_chunks(), _SCORE_BYTES)
        ]
        return block.select(["row", "doc_id"]).append_column(
            "scores", pa.concat_arrays(scores)
        )

    indexed_docs = stage(
        docs.select(monotonically_increasing_id().alias("row"), "doc_id", "text")
    )
    blocks = indexed_docs.withColumn(
        "block", pmod(xxhash64("row"), lit(_estimate_block_count(indexed_docs)))
    )
    request_schema = "shard int, keys binary, block bigint"
    responses = (
        blocks.groupBy("block")
        .applyInArrow(build_requests, request_schema)
        .groupBy("shard")
        .cogroup(model.shards.select("shard", "words").groupBy("shard"))
        .applyInArrow(query_shard, f"{request_schema}, levels binary")
    )
    output_schema = indexed_docs.select(
        "row", "doc_id", lit(None).cast(_SCORES_TYPE).alias("scores")
    ).schema
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return stage(cogrouped.applyInArrow(score_block, output_schema))


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    broadcast_bytes: int = BROADCAST_BYTES,
    common_tokens: int = COMMON_TOKENS,
) -> DataFrame:
    """Compute each document's log10 probability under the model and an exact unigram baseline.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` (from exact
    unigram counts with add-one smoothing), `score` (interpolated over all n-gram orders in the
    filter) and its `perplexity`. The baseline uses a broadcast lookup for common tokens and a join
    for rare ones.

    Null or blank text is treated as a single end token. Each input row produces one output row
    regardless of its ID, and other columns are ignored. A model trained on an empty corpus assigns
    probability 1 to every token.
    """
    counts = model.token_counts()
    is_common = col("count") > model.train_tokens // common_tokens
    common_counts = counts.filter(is_common).toArrow().sort_by("token")
    common_counts = docs.sparkSession.sparkContext.broadcast(
        [c.to_numpy() for c in common_counts.columns]
    )
    scorer = _Scorer(
        model.order, model.quantised_tokens + model.distinct_tokens + 1, common_counts
    )
    can_broadcast = model.filter_bytes <= broadcast_bytes
    scored_docs = (
        _score_with_broadcast_filter if can_broadcast else _score_with_sharded_filter
    )(docs, model, scorer)

    # Sum the logarithms as decimals so that the result does not depend on row order.
    log_count = expr("CAST(log10(count + 1) AS decimal(16, 14)) AS log_count")
    rare_token_stats = (
        scored_docs.selectExpr("row", "explode(scores.rare) AS token")
        .join(counts.filter(~is_common).select("token", log_count), "token")
        .groupBy("row")
        .agg(
            expr("count(*) AS rare_known"), expr("double(sum(log_count)) AS rare_logs")
        )
    )
    log_mass = math.log10(model.train_tokens + model.distinct_tokens + 1)
    return scored_docs.join(rare_token_stats, "row", "left").selectExpr(
        "doc_id",
        "scores.n_tokens",
        "scores.n_known + coalesce(rare_known, 0) AS n_known",
        f"scores.log_counts + coalesce(rare_logs, 0) - scores.n_tokens * {log_mass}D AS base_score",
        "scores.score",
        "pow(10, -scores.score / scores.n_tokens) AS perplexity",
    )
