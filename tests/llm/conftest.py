"""Shared document and tokenizer fixtures for the corpus tests."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.conftest import get_folder_from_env
from tests.llm.made_up import make_documents_df, make_edge_case_documents


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return get_folder_from_env("TOKENIZER_DIR")


@pytest.fixture(scope="session")
def tokenizer_file(tokenizer_dir: Path) -> str:
    return str(tokenizer_dir / "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_rows() -> list[dict]:
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession, odd_rows: list[dict]) -> DataFrame:
    return make_documents_df(spark, odd_rows)


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return make_documents_df(spark, [])
