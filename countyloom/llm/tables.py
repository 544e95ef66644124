"""Readers for the corpus tables at `<data_dir>/<name>.parquet`, and hash-based document folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from countyloom.sources.tables import table_path
from countyloom.workspace import repartition_to_cores


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `documents`, `labels`, `benchmark`, `pages` or `embeddings`."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, partitioned across all cores even if the input is one small file."""
    return repartition_to_cores(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check if the CRC-32 of `doc_id` as a string, modulo `num_folds`, is `fold`; false if null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
