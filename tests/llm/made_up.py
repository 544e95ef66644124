"""Synthetic test corpora, including edge-case rows."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Extra columns whose names collide with the operators' output or intermediate columns.
COLLIDING_COLUMNS = """row id score size count copies origin target fingerprint member bucket spans overlap
    digest quality host lines kept ids content n_hit n_tokens _key _block _salt a.b""".split()

_SYLLABLES = "ka lo mi ren tu sha vi dor é ñu ßa".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from synthetic words, a few of them frequent and many rare."""
    rng = random.Random(seed)
    lengths = rng.choices([1, 2, 3, 4], k=num_words)
    return " ".join("".join(rng.choices(_SYLLABLES, k=length)) for length in lengths)


def make_document(
    doc_id: int | None, text: str | None, source: str | None = "web"
) -> dict:
    """Build one row of the `documents` table."""
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": None,
        "source": source,
        "n_chars": n_chars,
    }


def make_edge_case_documents() -> list[dict]:
    """Build edge-case document rows.

    Covers nulls in every column, blank and very long texts, ties, and duplicate rows and IDs.
    """
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "One",
        "one",
        "two Words",
        "É é İ \u00a0no\u2003break\x1c \x00 😀😀 \ufeffmark\n\n\n  end  ",
        "It's <|endoftext|>\n\n<|endoftext|> 12 345 they'll",
        "x" * 50_000,
        generate_text(1, 60_000),
        "again " * 3_000,
        *(generate_text(seed, 30) for seed in range(2, 30)),
    ]
    sources = ["web", "web", "books", None, "Zeta", "é"]
    rows = [
        make_document(doc_id, text, sources[doc_id % 6])
        for doc_id, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[12],
        rows[12],
        make_document(13, generate_text(99, 30)),
        make_document(None, texts[14]),
        make_document(None, generate_text(98, 30)),
        make_document(None, None, None),
        make_document(-(2**62), texts[15]),
    ]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add each column in `COLLIDING_COLUMNS`, with its own name as the value."""
    return df.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS))


def make_documents_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a multi-partition documents DataFrame that includes the colliding columns."""
    df = spark.createDataFrame(pa.Table.from_pylist(list(rows), DOCUMENT_SCHEMA))
    return with_colliding_columns(df.repartition(3))


def make_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Build a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return make_documents_df(
        spark, (make_document(doc_id, text) for doc_id, text in enumerate(texts))
    )
