"""Test source mixing targets against iterative redistribution, and check sampling accuracy."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from countyloom.llm.jobs import MIX_CONFIG, source_mix_plan
from countyloom.llm.mixing import mix_documents, plan_mix
from tests.llm.brute_force import words
from tests.llm.made_up import make_documents_df, make_document
from tests.support import assert_same_rows, read_input_rows, collect_rows


def compute_expected_targets(sizes, weights, share, max_copies):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    source_weights = (
        weights if isinstance(weights, dict) else dict(zip(sources, cycle(weights)))
    )
    targets, budget = dict.fromkeys(sources, 0.0), share * sum(sizes.values())
    uncapped = {source for source in sources if source_weights.get(source)}
    while uncapped:
        total_weight = sum(source_weights[source] for source in uncapped)
        targets |= {
            source: budget * source_weights[source] / total_weight
            for source in uncapped
        }
        caps = {source: float(max_copies * sizes[source]) for source in uncapped}
        capped = {source: cap for source, cap in caps.items() if targets[source] > cap}
        if not capped:
            break
        targets, budget, uncapped = (
            targets | capped,
            budget - sum(capped.values()),
            uncapped - set(capped),
        )
    return targets


def assert_valid_plan(plan, rows, **mix_config):
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(words(row["text"]))
    targets = compute_expected_targets(sizes, **mix_config)
    actual = plan.collect()
    assert_same_rows(
        [(row.doc_id, row.size, row.source_size, row.target) for row in actual],
        [
            (
                row["doc_id"],
                len(words(row["text"])),
                sizes[row["source"]],
                targets[row["source"]],
            )
            for row in rows
        ],
    )
    by_source = defaultdict(list)
    for row in actual:
        sampling_rate = row.target / row.source_size if row.size else 0
        assert math.floor(sampling_rate) <= row.copies <= math.ceil(sampling_rate)
        by_source[row.source].append(row)
    for source, source_rows in by_source.items():
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_size - targets[source]) <= max(
            row.size for row in source_rows
        )


@pytest.fixture(scope="module")
def skewed_rows():
    sources = ["hot"] * 6 + ["a", "B", "é", "😀", "￮", None]
    return [
        make_document(n, "word " * (n * n % 37), sources[n % 12]) for n in range(1_500)
    ]


@pytest.mark.parametrize(
    "mix",
    [
        MIX_CONFIG,
        {"weights": (1, 3), "share": 9, "max_copies": 2.5},
        {
            "weights": {"hot": 0.1, None: 0.7, "a": 0, "absent": 5},
            "share": 0.3,
            "max_copies": 1,
        },
    ],
    ids=["some capped", "all capped", "named"],
)
def test_skewed_sources_are_sampled_close_to_target(spark, skewed_rows, mix):
    assert_valid_plan(
        plan_mix(make_documents_df(spark, skewed_rows), **mix), skewed_rows, **mix
    )


def test_sample_depends_on_seed_not_row_order_or_partitioning(
    spark, skewed_rows, configure
):
    def get_copy_counts(docs, seed):
        return sorted(
            collect_rows(
                plan_mix(docs, **MIX_CONFIG, seed=seed).select("doc_id", "copies")
            )
        )

    baseline = get_copy_counts(make_documents_df(spark, skewed_rows), 0)
    configure("spark.sql.shuffle.partitions", 3)
    reversed_docs = make_documents_df(spark, skewed_rows[::-1])
    assert (
        get_copy_counts(reversed_docs, 0)
        == baseline
        != get_copy_counts(reversed_docs, 1)
    )


def test_edge_case_rows_are_emitted_as_planned(odd_rows, odd_docs):
    plan = plan_mix(odd_docs, **MIX_CONFIG)
    mixed = mix_documents(odd_docs, **MIX_CONFIG)
    assert_valid_plan(plan, odd_rows, **MIX_CONFIG)
    assert mixed.columns == odd_docs.columns and set(collect_rows(mixed)) <= set(
        collect_rows(odd_docs)
    )
    expected_ids = [(row.doc_id,) for row in plan.collect() for _ in range(row.copies)]
    assert_same_rows(mixed.select("doc_id"), expected_ids)


def test_empty_input_and_blank_documents(spark, no_docs):
    assert mix_documents(no_docs, **MIX_CONFIG).isEmpty()
    blank_rows = [make_document(1, None), make_document(2, " ", None)]
    assert_valid_plan(
        plan_mix(make_documents_df(spark, blank_rows), **MIX_CONFIG),
        blank_rows,
        **MIX_CONFIG,
    )


def test_job_produces_valid_plan(spark, sample_dir):
    plan = source_mix_plan(spark, sample_dir)
    assert_valid_plan(plan, read_input_rows(sample_dir, "documents"), **MIX_CONFIG)
    assert plan.filter("taken != size * copies").isEmpty()
