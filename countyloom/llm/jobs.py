"""Jobs that run the operators with production settings on a directory of corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, expr, lit, sha2, transform

from countyloom.llm.boilerplate import drop_boilerplate, visible_text
from countyloom.llm.decontamination import find_contamination
from countyloom.llm.embedding_dedup import group_similar_embeddings
from countyloom.llm.identifiers import IDENTIFIER_KINDS
from countyloom.llm.language_model import score_documents, train_language_model
from countyloom.llm.mixing import plan_mix
from countyloom.llm.quality import (
    THRESHOLD,
    QualityModel,
    quality_score,
    train_quality_model,
)
from countyloom.llm.sanitisation import sanitise
from countyloom.llm.simhash import near_duplicate_groups
from countyloom.llm.tables import in_fold, read_corpus_table, read_documents
from countyloom.llm.token_counts import byte_level_pieces, count_tokens
from countyloom.llm.token_files import read_token_files, write_token_files
from countyloom.sinks.store import Store

TOKENIZER_NAME = "byte_bpe_50k.json"
END_ID = 2

# Source weights cycle through 5, 2 and 1. The total budget is 150% of the corpus word count,
# and each source is capped at twice its own size.
MIX_CONFIG = {"weights": (5, 2, 1), "share": 1.5, "max_copies": 2}

# (held-out fold, number of folds) for each model.
LANGUAGE_MODEL_FOLD = (2, 7)
QUALITY_FOLD = (0, 5)


def _tokenizer(tokenizer_file: str | None) -> str:
    return tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with an n-gram model trained on six of the corpus's seven folds.

    `held_out` marks the remaining fold, whose scores show how well the model generalises.
    """
    docs = read_documents(spark, data_dir)
    held_out = in_fold(*LANGUAGE_MODEL_FOLD)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's direct identifiers and the terms that could reveal them.

    `spans` formats them as `kind:start:end`; `base_sha256` hashes only the direct identifier spans.
    """

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return expr(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
        )

    direct_spans = expr("filter(spans, span -> span.kind != 'term')")
    return sanitise(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind.name) for kind in IDENTIFIER_KINDS),
        sha2(format_spans(direct_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans("term"),
    )


def train_quality_with_holdout(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on these documents, with a fifth of the labels held out."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return train_quality_model(docs, labels.filter(~in_fold(*QUALITY_FOLD)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's text quality with a classifier trained on the labels."""
    docs = read_documents(spark, data_dir)
    score = quality_score(docs, train_quality_with_holdout(docs, data_dir)).alias(
        "score"
    )
    scored = docs.select("doc_id", in_fold(*QUALITY_FOLD).alias("held_out"), score)
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count every document's tokens using greedy longest matching on a byte-level vocabulary."""
    pieces = byte_level_pieces(_tokenizer(tokenizer_file))
    return count_tokens(read_documents(spark, data_dir), pieces)


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write documents to token files and return the document listing read back from them."""
    store = Store.open(docs.sparkSession, output_dir, "token-files")
    write_token_files(docs, store, _tokenizer(tokenizer_file), END_ID)
    return read_token_files(store, with_ids=False)


def token_file_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write every document's token ids to binary files and return its location and checksum."""
    return export_tokens(read_documents(spark, data_dir), output_dir, tokenizer_file)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document's overlap with the benchmark items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "longest_match",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by a Hamming distance of at most 3."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def site_boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's visible text and drop boilerplate lines repeated across its site."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return drop_boilerplate(
        pages.select("page_id", "url", visible_text("html").alias("text"))
    )


def source_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return plan_mix(read_documents(spark, data_dir), **MIX_CONFIG).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings that are linked by a cosine similarity of at least 0.98."""
    return group_similar_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


JOBS = (
    language_model_scores,
    personal_data_spans,
    quality_scores,
    word_piece_counts,
    token_file_export,
    benchmark_overlap,
    simhash_groups,
    site_boilerplate_removal,
    source_mix_plan,
    embedding_duplicates,
)
