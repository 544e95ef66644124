"""From raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output and the corpus table directory. All
stages except the last preserve their input columns, regardless of name. Every stage supports texts
of any length and empty DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countyloom.llm.decontamination import decontaminate
from countyloom.llm.jobs import MIX_CONFIG, export_tokens, train_quality_with_holdout
from countyloom.llm.mixing import mix_documents
from countyloom.llm.quality import filter_by_quality_score
from countyloom.llm.simhash import drop_near_duplicates
from countyloom.llm.tables import read_corpus_table, read_documents
from countyloom.workspace import stage


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on `labels`.

    Null text is scored as an empty string. If no document is labeled, all are kept.
    """
    return filter_by_quality_score(docs, train_quality_with_holdout(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of exact or near duplicates.

    Null and blank texts form one group.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by `benchmark`, and remove matching passages from longer ones.

    Null and blank texts count as uncontaminated. Duplicate rows are treated identically.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source reaches its target share of words.

    Null is treated as a separate source. Documents with no words are dropped.
    """
    return mix_documents(docs, **MIX_CONFIG)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every document copy to token files in the shared directory and read back a listing.

    Null text produces only the end-of-text token id. Null ids sort first.
    """
    return export_tokens(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    for _, stage_func in STAGES:
        docs = stage(stage_func(spark, docs, sf_dir))
    return docs
