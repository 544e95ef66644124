"""Test the suffix automaton and benchmark decontamination against brute-force n-gram matching."""

from __future__ import annotations

import cProfile
import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from countyloom.llm.decontamination import decontaminate, find_contamination
from countyloom.llm.jobs import benchmark_overlap
from countyloom.llm.screening import normalised, find_candidate_texts
from countyloom.llm.suffix_automaton import SuffixAutomaton
from tests.llm.brute_force import find_benchmark_hits
from tests.llm.made_up import (
    make_documents_df,
    make_document,
    make_documents_from_texts,
    generate_text,
    with_colliding_columns,
)
from tests.support import (
    assert_same_rows,
    read_input_rows,
    get_physical_plan,
    collect_rows,
)


def make_benchmark_df(spark, items):
    return with_colliding_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )


@settings(deadline=None, max_examples=1_000)
@given(
    st.lists(st.text("abc", max_size=9).map(str.encode), max_size=6),
    st.text("abcd", max_size=30).map(str.encode),
    st.integers(1, 5),
)
def test_automaton_finds_all_ngrams_and_longest_matches(items, text, window):
    item_ngrams = [
        {
            item[start : start + window]
            for start in range(max(len(item) - window + 1, bool(item)))
        }
        for item in items
    ]
    expected = []
    for end in range(1, len(text) + 1):
        if ngram_lengths := [
            len(ngram)
            for ngrams in item_ngrams
            for ngram in ngrams
            if text[:end].endswith(ngram)
        ]:
            match_lengths = (
                end - start
                for start in range(end)
                for item in items
                if text[start:end] in item
            )
            expected.append((end, max(ngram_lengths), max(match_lengths)))

    automaton = SuffixAutomaton.of(items, window)
    matched_states = set()
    assert list(automaton.stream(text, matched_states)) == expected
    expected_items = {
        i
        for i, ngrams in enumerate(item_ngrams)
        if any(ngram in text for ngram in ngrams)
    }
    assert automaton.items_of(matched_states) == expected_items


@pytest.mark.parametrize(
    "automaton_bytes", [1_000_000, 150, 60], ids=["one", "two", "many"]
)
def test_edge_case_documents_and_items_match_reference(
    spark, odd_rows, monkeypatch, automaton_bytes
):
    monkeypatch.setattr("countyloom.llm.decontamination._SCREENED_PARTS", 2)
    rng = random.Random(0)

    def make_random_text(length):
        return "".join(rng.choices(["A ", "a, ", "b_", "é\n", "😀 "], k=length))

    rows = [
        *odd_rows,
        *(make_document(100 + i, make_random_text(40)) for i in range(60)),
    ]
    items = [(i, make_random_text(i + 2)) for i in range(1, 11)]
    items += [
        (10, "ONE!"),
        (None, "two words"),
        (11, None),
        (12, "?!"),
        (13, "again " * 5),
    ]
    items.append(items[0])
    actual = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        4,
        automaton_bytes=automaton_bytes,
    ).collect()

    def expand_spans(spans):
        assert all(a.end_word < b.first_word for a, b in zip(spans, spans[1:]))
        return [
            position
            for span in spans
            for position in range(span.first_word, span.end_word)
        ]

    hits = find_benchmark_hits([row["text"] for row in rows], items, 4)
    assert_same_rows(
        [
            (row.doc_id, row.n_words, row.n_hit, expand_spans(row.spans), row.item_ids)
            for row in actual
        ],
        [
            (row["doc_id"], n, len(positions), sorted(positions), ids)
            for row, (n, positions, ids) in zip(rows, hits)
        ],
    )


def test_drops_documents_by_coverage_and_removes_spans_by_length(spark):
    item = " ".join(f"Q{i}" for i in range(13))
    benchmark = make_benchmark_df(spark, [(1, item.lower()), (2, "brief item")])
    prefix = f"😀 {generate_text(1, 199)} ("
    suffix = f"). {generate_text(2, 48)}"
    at_threshold = f"{generate_text(3, 247)} {item}"
    below_threshold = prefix + item + suffix
    unchanged = [
        None,
        "",
        item.removesuffix(" Q12"),
        f"{generate_text(4, 100)} brief item",
    ]
    cleaned = decontaminate(
        make_documents_from_texts(
            spark, [*unchanged, below_threshold, at_threshold, item]
        ),
        benchmark,
    )
    assert_same_rows(
        cleaned,
        collect_rows(make_documents_from_texts(spark, [*unchanged, prefix + suffix])),
    )
    assert (
        get_physical_plan(cleaned).partition("Initial Plan")[0].count("ArrowEvalPython")
        == 1
    )


def test_prefilter_selects_only_texts_with_matching_ngrams(
    spark, odd_rows, odd_docs, no_docs
):
    last_ngram = " ".join(generate_text(1, 60_000).split()[-13:])
    partial_ngram = " ".join(generate_text(6, 30).split()[:12])
    shards = [
        [(1, f"before {last_ngram} after"), (2, "TWO, words!")],
        [],
        [(3, generate_text(5, 30)), (4, f"{partial_ngram} otherwise"), (5, "?!")],
    ]
    benchmarks = [make_benchmark_df(spark, items) for items in shards]
    texts = [row["text"] for row in odd_rows]
    hits = find_benchmark_hits(texts, [item for items in shards for item in items])
    expected = [(text,) for text, (_, positions, _) in zip(texts, hits) if positions]
    assert len(set(expected)) == 3
    assert_same_rows(find_candidate_texts(odd_docs, benchmarks, 13), expected)
    assert find_candidate_texts(no_docs, benchmarks, 13).isEmpty()


def test_items_are_not_compiled_or_hashed_on_driver(spark):
    # The long item exceeds the size of several shards, which leaves those shards empty.
    items = [
        (1, generate_text(1, 5)),
        (2, generate_text(2, 60)),
        (3, generate_text(3, 20)),
        (4, generate_text(4, 20)),
    ]
    texts = [*(text for _, text in items), generate_text(5, 30)]
    docs = make_documents_from_texts(spark, texts)
    benchmark = make_benchmark_df(spark, items)
    with cProfile.Profile() as profile:
        actual = find_contamination(docs, benchmark, automaton_bytes=100).collect()
    driver_calls = {entry.code for entry in profile.getstats()}
    assert find_contamination.__code__ in driver_calls
    assert not driver_calls & {SuffixAutomaton.of.__code__, normalised.__code__}
    expected = [
        (len(positions), ids) for _, positions, ids in find_benchmark_hits(texts, items)
    ]
    assert [(row.n_hit, row.item_ids) for row in sorted(actual)] == expected


def test_empty_inputs(spark, odd_docs, no_docs):
    assert_same_rows(
        decontaminate(odd_docs, make_benchmark_df(spark, [])), collect_rows(odd_docs)
    )
    assert find_contamination(
        no_docs, make_benchmark_df(spark, [(1, "item")])
    ).isEmpty()


def test_job_matches_reference(spark, sample_dir):
    rows = read_input_rows(sample_dir, "documents")
    items = [
        (item["item_id"], item["text"])
        for item in read_input_rows(sample_dir, "benchmark")
    ]
    expected = []
    for row, (n, positions, ids) in zip(
        rows, find_benchmark_hits([row["text"] for row in rows], items)
    ):
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        expected.append(
            (
                row["doc_id"],
                n,
                len(positions),
                len(ids),
                digest,
                0 < n <= 20 * len(positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(
        benchmark_overlap(spark, sample_dir).drop("longest_match"), expected
    )
