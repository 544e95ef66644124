"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run
from countyloom.workspace import stage
from tests.llm.brute_force import find_benchmark_hits, hamming_groups, simhash
from tests.llm.made_up import generate_text
from tests.support import assert_same_rows, read_input_rows, collect_rows


@pytest.fixture(scope="module")
def side_tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = pa.table({"doc_id": [0, 8, 11, 12, None], "quality": [None, 0, 1, 1, 1]})
    benchmark = pa.table({"item_id": [1, None], "text": [generate_text(20, 30), None]})
    pq.write_table(labels, data_dir / "labels.parquet")
    pq.write_table(benchmark, data_dir / "benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tiny_dir):
    results = [spark.read.parquet(f"{tiny_dir}/documents.parquet")]
    for _, step in STAGES:
        results.append(stage(step(spark, results[-1], tiny_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    _, filtered, deduped, decontaminated, mixed = (
        sorted(collect_rows(df["doc_id", "text"])) for df in results[:-1]
    )

    labels = read_input_rows(tiny_dir, "labels")
    misclassified = [
        row for row in labels if (row["doc_id"] in dict(filtered)) != row["quality"]
    ]
    assert len(misclassified) <= 0.02 * len(labels)

    groups = hamming_groups([simhash(text) for _, text in filtered])
    assert (
        deduped
        == [filtered[index] for index in sorted(set(map(min, groups)))]
        != filtered
    )

    items = [
        (item["item_id"], item["text"])
        for item in read_input_rows(tiny_dir, "benchmark")
    ]
    hits = find_benchmark_hits(dict(deduped).values(), items)
    expected_ids = [
        row[0] for row, (n, hit, _) in zip(deduped, hits) if not 0 < n <= 20 * len(hit)
    ]
    assert list(dict(decontaminated)) == expected_ids != list(dict(deduped))
    assert {row for row, (_, hit, _) in zip(deduped, hits) if not hit} <= set(
        decontaminated
    )
    assert not any(
        hit for _, hit, _ in find_benchmark_hits(dict(decontaminated).values(), items)
    )

    assert set(mixed) <= set(decontaminated) and max(Counter(mixed).values()) == 2
    assert collect_rows(results[-1].sort("start").select("doc_id")) == [
        row[:1] for row in mixed
    ]
    assert_same_rows(run(spark, tiny_dir), collect_rows(results[-1]))


@pytest.mark.parametrize(("name", "step"), STAGES, ids=dict(STAGES))
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, odd_docs, no_docs, side_tables, name, step
):
    result = stage(step(spark, odd_docs, side_tables))
    if name == "token_files":
        assert_same_rows(
            result.select("doc_id"), collect_rows(odd_docs.select("doc_id"))
        )
    else:
        assert result.dtypes == odd_docs.dtypes
        assert set() < set(collect_rows(result)) < set(collect_rows(odd_docs))
    empty_result = stage(step(spark, no_docs, side_tables))
    assert empty_result.isEmpty() and empty_result.dtypes == result.dtypes
