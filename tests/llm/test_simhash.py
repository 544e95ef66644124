"""Tests for SimHash grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import pytest

from countyloom.llm.jobs import simhash_groups
from countyloom.llm.simhash import (
    drop_near_duplicates,
    find_group_representatives,
    near_duplicate_groups,
)
from countyloom.operators.joins import BROADCAST_BYTES, HOT_KEY_ROWS
from tests.llm.brute_force import hamming_groups, least_id, simhash
from tests.llm.made_up import make_documents_df, make_document, generate_text
from tests.support import assert_same_rows, read_input_rows, collect_rows


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash_groups(rows):
    fingerprints = [simhash(row["text"]) for row in rows]
    for row, bits, group in zip(rows, fingerprints, hamming_groups(fingerprints)):
        yield row["doc_id"], bits, least_id(rows[member]["doc_id"] for member in group)


@pytest.mark.parametrize(
    ("max_distance", "block_rows"), [(3, 512), (3, 5), (1, 5), (4, 512)]
)
def test_bucket_splitting_preserves_groups(spark, configure, max_distance, block_rows):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    rng = random.Random(max_distance)
    fingerprints = [0, 2**64 - 1]
    for i in range(400):
        base_fingerprint = rng.choice(
            [rng.getrandbits(64), fingerprints[-1], fingerprints[i % 2]]
        )
        flipped_bits = rng.sample(range(64), rng.randint(0, max_distance + 2))
        fingerprints.append(base_fingerprint ^ sum(1 << bit for bit in flipped_bits))
    df = spark.createDataFrame(
        enumerate(map(signed, fingerprints)), "id bigint, fingerprint bigint"
    )
    groups = hamming_groups(fingerprints, max_distance)
    expected = {
        (signed(bits), min(group))
        for bits, group in zip(fingerprints, groups)
        if len(group) > 1
    }
    assert_same_rows(find_group_representatives(df, max_distance, block_rows), expected)


def test_groups_edge_cases_with_broadcast_disabled(odd_rows, odd_docs, configure):
    configure(BROADCAST_BYTES[0], 0)
    configure(HOT_KEY_ROWS[0], 2)
    expected = [
        (doc_id, signed(bits), min_id)
        for doc_id, bits, min_id in reference_simhash_groups(odd_rows)
    ]
    assert_same_rows(near_duplicate_groups(odd_docs), expected)


def test_deduplication_keeps_one_row_per_group(spark, odd_rows):
    long_text = generate_text(7, 3_000)
    rows = [
        *odd_rows,
        make_document(901, long_text),
        make_document(900, f"{long_text.title()[:1]}{long_text[1:]} more"),
    ]
    docs = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    groups = set(map(frozenset, hamming_groups([simhash(row["text"]) for row in rows])))
    assert {len(rows) - 2, len(rows) - 1} in groups

    actual = collect_rows(deduped_df)
    assert deduped_df.columns == docs.columns and set(actual) <= set(collect_rows(docs))
    representative_ids = [
        (least_id(rows[member]["doc_id"] for member in group),) for group in groups
    ]
    assert_same_rows([row[:1] for row in actual], representative_ids)
    assert all(
        len(group) == 1 for group in hamming_groups([simhash(row[1]) for row in actual])
    )


def test_empty_table(no_docs):
    assert (
        near_duplicate_groups(no_docs).isEmpty()
        and drop_near_duplicates(no_docs).isEmpty()
    )


def test_job_matches_reference(spark, tiny_dir):
    rows = read_input_rows(tiny_dir, "documents")
    expected = [
        (doc_id, f"{bits:016x}", min_id)
        for doc_id, bits, min_id in reference_simhash_groups(rows)
    ]
    assert any(doc_id != min_id for doc_id, _, min_id in expected)
    assert_same_rows(simhash_groups(spark, tiny_dir), expected)
