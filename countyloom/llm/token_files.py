"""Read and write tokenized documents as compact binary files.

Token ids are replaced by their corpus frequency rank, most frequent first, so most take one byte in
Stream VByte encoding. A store (see `countyloom.sinks.store`) holds three outputs, committed together:

- `ranks`: the `token_id` and `count` of each `rank`.
- `manifest`: each file's `name`, `documents`, `tokens`, and `start`, its global token offset.
- `files`: little-endian files that hold the documents in ascending id order, laid out as

      header    8 bytes `TOKVBYTE`, then the number of documents in 8 bytes
      index     for each document: id (8 bytes), tokens (8), data bytes (8), id is not null (1)
      control   for each document: one byte per four tokens
      data      for each document: the significant bytes of its ranks
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from countyloom.llm.batches import (
    BATCH_BYTES,
    MEGABYTE,
    binary_runs,
    balanced_ranges,
    lengths_to_offsets,
    raw_bytes,
    records,
    sliced_udf,
    iter_slices,
)
from countyloom.llm.tokenization import Encoder, count_ids
from countyloom.llm.vbyte import EncodedStreams, decode, encode
from countyloom.operators.ordered import with_running_values, with_range_blocks
from countyloom.sinks.files import read_file, whole_file
from countyloom.sinks.store import Store
from countyloom.workspace import checkpoint, new_temp_path, get_shuffle_partitions

FILE_TOKENS = 1 << 24

_MAGIC = b"TOKVBYTE"
_HEADER = "<8sQ"
_INDEX_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("tokens", "<i8"), ("data_bytes", "<i8"), ("has_id", "?")]
)
_ENCODED_TYPE = "struct<tokens: bigint, control: binary, data: binary>"
_WRITTEN_FILES_SCHEMA = (
    "block bigint, number bigint, name string, documents bigint, tokens bigint"
)
_DECODE_TOKENS = 1 << 18


@dataclass
class _BatchTokenizer:
    """Encodes texts as packed token ids followed by `end_id`. Each task loads the tokenizer once."""

    definition: Broadcast
    end_id: int
    dtype: str

    @cached_property
    def _encoder(self) -> Encoder:
        # A task has one core, but by default the library starts one thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Encoder(self.definition.value)

    def _ended(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        terminated_ids = np.insert(ids.astype(self.dtype), offsets[1:], self.end_id)
        return binary_runs(terminated_ids, offsets + np.arange(len(offsets)))

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [self._ended(*chunk) for chunk in self._encoder.encode(texts)]
        )


def _rank_ids_by_frequency(
    tokenized: DataFrame, dtype: str, vocab_size: int
) -> pa.Table:
    """Rank the observed token ids by descending frequency, returning at most `vocab_size` rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for chunk in iter_slices(batch["ids"], 2 * MEGABYTE):
                counts += np.bincount(
                    raw_bytes(chunk)[0].view(dtype), minlength=vocab_size
                )
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    counts = tokenized.select("ids").mapInArrow(
        count_partition, "token_id bigint, count bigint"
    )
    counts = counts.groupBy("token_id").agg(F.sum("count").alias("count")).toArrow()
    ranked = counts.sort_by([("count", "descending"), ("token_id", "ascending")])
    return ranked.append_column("rank", pa.array(np.arange(len(ranked))))


def _encode_ids(ids: pa.Array, dtype: str, rank_of: Broadcast) -> pa.Array:
    data, offsets = raw_bytes(ids)
    lengths = np.diff(offsets) // np.dtype(dtype).itemsize
    streams = encode(rank_of.value.take(data.view(dtype)), lengths)
    control, data = map(binary_runs, streams, streams.offsets(lengths))
    return records(tokens=lengths, control=control, data=data)


def _rebatch_by_file(
    batches: Iterator[pa.RecordBatch], file_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into one batch per file, flushing each once it reaches `file_tokens` tokens."""
    buffer, remaining_tokens = [], file_tokens
    for batch in batches:
        while len(batch):
            cumulative_tokens = np.cumsum(batch["tokens"].to_numpy())
            num_rows = min(
                np.searchsorted(cumulative_tokens, remaining_tokens) + 1, len(batch)
            )
            buffer.append(batch.slice(0, num_rows))
            batch = batch.slice(num_rows)
            remaining_tokens = remaining_tokens - cumulative_tokens[num_rows - 1]
            if remaining_tokens <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_tokens = [], file_tokens
    if buffer:
        yield pa.concat_batches(buffer)


def _write_block(
    batches: Iterator[pa.RecordBatch], folder: str, file_tokens: int
) -> Iterator[pa.RecordBatch]:
    for file_number, batch in enumerate(_rebatch_by_file(batches, file_tokens)):
        (control, _), (data, offsets) = raw_bytes(batch["control"]), raw_bytes(
            batch["data"]
        )
        index = np.empty(len(batch), _INDEX_DTYPE)
        index["doc_id"], index["has_id"] = (
            batch["doc_id"].fill_null(0),
            batch["doc_id"].is_valid(),
        )
        index["tokens"], index["data_bytes"] = batch["tokens"], np.diff(offsets)
        block = batch["_block"][0].as_py()
        name = f"tokens-{block:06d}-{file_number:06d}.svb"
        with whole_file(f"{folder}/{name}") as stream:
            for section in (
                struct.pack(_HEADER, _MAGIC, len(batch)),
                index.tobytes(),
                control,
                data,
            ):
                stream.write(section)
        metadata = {
            "block": block,
            "number": file_number,
            "name": name,
            "documents": len(batch),
        }
        yield pa.RecordBatch.from_pylist(
            [metadata | {"tokens": int(index["tokens"].sum())}]
        )


def write_token_files(
    docs: DataFrame,
    store: Store,
    tokenizer_file: str,
    end_id: int,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenize each `text`, append `end_id`, and commit the files in ascending `doc_id` order.

    Texts are tokenized once and only their encoded ids are shuffled. A file is closed once it
    reaches `file_tokens`, and documents never span files. Frequency ties are broken by token id.

    A null or empty text produces only `end_id`. Duplicate rows are all written; null ids sort
    first, and documents that share an id are ordered by text hash. Other columns are ignored. Empty
    input produces no files.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    vocab_size = max(count_ids(definition), end_id + 1)
    dtype = "<u2" if vocab_size <= 1 << 16 else "<u4"
    tokenizer = _BatchTokenizer(spark.sparkContext.broadcast(definition), end_id, dtype)
    tokenized = docs.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("content"),
        sliced_udf(tokenizer, "binary", 2 * BATCH_BYTES)("text").alias("ids"),
    )
    staging_path = new_temp_path(spark, "token-ids")
    tokenized.write.parquet(staging_path, compression="zstd")
    tokenized = spark.read.schema(tokenized.schema).parquet(staging_path)

    ranks = _rank_ids_by_frequency(tokenized, dtype, vocab_size)
    id_to_rank = np.zeros(vocab_size, np.uint32)
    id_to_rank[ranks["token_id"].to_numpy()] = ranks["rank"].to_numpy()
    encode_batch = partial(
        _encode_ids, dtype=dtype, rank_of=spark.sparkContext.broadcast(id_to_rank)
    )
    encoded = sliced_udf(encode_batch, _ENCODED_TYPE, MEGABYTE // 2)("ids").alias(
        "coded"
    )
    blocked, num_blocks = with_range_blocks(
        tokenized, [], ["doc_id", "content"], get_shuffle_partitions(docs)
    )
    ordered = (
        blocked.select("_block", "doc_id", "content", encoded)
        .repartitionById(num_blocks, "_block")
        .sortWithinPartitions("doc_id", "content")
        .select("_block", "doc_id", "coded.*")
    )
    with store.commit() as commit:
        write_partition = partial(
            _write_block, folder=commit.new_folder("files"), file_tokens=file_tokens
        )
        files = checkpoint(ordered.mapInArrow(write_partition, _WRITTEN_FILES_SCHEMA))
        files = with_running_values(
            files, [], ["block", "number"], totals={"through": "tokens"}
        )
        manifest = files.selectExpr(
            "name", "documents", "tokens", "through - tokens AS start"
        )
        commit.replace("manifest", manifest)
        commit.replace("ranks", spark.createDataFrame(ranks))


def _decode_file(
    content: bytes, token_offset: int, rank_to_id: np.ndarray, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    magic, num_docs = struct.unpack_from(_HEADER, content)
    if magic != _MAGIC:
        raise ValueError("not a token file")
    index = np.frombuffer(content, _INDEX_DTYPE, num_docs, struct.calcsize(_HEADER))
    body = np.frombuffer(
        content, np.uint8, offset=struct.calcsize(_HEADER) + index.nbytes
    )
    control_offsets = lengths_to_offsets((index["tokens"] + 3) // 4)
    data_offsets = control_offsets[-1] + lengths_to_offsets(index["data_bytes"])
    if data_offsets[-1] != len(body):
        raise ValueError("the token file is not as long as its index says")
    doc_starts = token_offset + lengths_to_offsets(index["tokens"])

    for start, end in balanced_ranges(index["tokens"], _DECODE_TOKENS):
        entries = index[start:end]
        streams = (
            body[offsets[start] : offsets[end]]
            for offsets in (control_offsets, data_offsets)
        )
        ids = rank_to_id.take(decode(EncodedStreams(*streams), entries["tokens"]))
        offsets = lengths_to_offsets(entries["tokens"])
        columns = {
            "doc_id": pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
            "start": doc_starts[start:end],
            "n_tokens": entries["tokens"].copy(),
            "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in pairwise(offsets.tolist())],
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(offsets, ids.view("<i4"))
        yield pa.record_batch(columns)


def read_token_files(store: Store, with_ids: bool = True) -> DataFrame:
    """Read and decode a store's token files in parallel, returning one row per document.

    The columns are `doc_id`, `start` (the global token offset), `n_tokens`, `ids_crc32` (the
    CRC-32 of the token ids as little-endian 32-bit integers) and, if `with_ids` is set, `ids`.
    """
    (folder,) = store.folders("files").values()
    ranked_ids = (
        store.read("ranks")
        .toArrow()
        .sort_by("rank")["token_id"]
        .to_numpy()
        .astype("<u4")
    )
    rank_to_id = store.spark.sparkContext.broadcast(ranked_ids)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                content = read_file(f"{folder}/{file['name']}")
                yield from _decode_file(
                    content, file["start"], rank_to_id.value, with_ids
                )

    manifest = store.read("manifest").select("name", "start")
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    repartitioned = manifest.repartition(get_shuffle_partitions(manifest), "name")
    return repartitioned.mapInArrow(
        read_partition, f"{schema}, ids array<int>" if with_ids else schema
    )
