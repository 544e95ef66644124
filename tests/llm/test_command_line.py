"""Test the command-line interface for corpus jobs."""

from __future__ import annotations

import pytest

from countyloom.llm.__main__ import main
from countyloom.llm.jobs import JOBS
from countyloom.llm.token_files import read_token_files
from countyloom.sinks.store import Store
from tests.support import assert_same_rows, collect_rows


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {job.__name__ for job in JOBS} <= set(capsys.readouterr().out.split())


def test_result_is_stored_alongside_exported_files(
    spark, tiny_dir, tokenizer_dir, tmp_path
):
    tokenizer_arg = f"--tokenizer-file={tokenizer_dir}/word_bpe_49k.json"
    main(
        [
            "token_file_export",
            "--data",
            tiny_dir,
            "--output",
            str(tmp_path),
            tokenizer_arg,
        ]
    )
    store = Store(spark, tmp_path)
    assert_same_rows(
        store.read("token_file_export"), collect_rows(read_token_files(store, False))
    )
