"""Detect and remove benchmark contamination in training documents.

A task normalises the benchmark items and compiles a suffix automaton, which is broadcast. Documents
are scanned map-side, so the corpus is not shuffled. A benchmark too large for one automaton is
partitioned across several, with the same result. Only the last automaton scans the whole corpus;
the others scan just the few candidate texts that pass a prefilter on their window hashes.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    lit,
    md5,
    sort_array,
    struct,
    unhex,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from countyloom.llm.arrays import prefix_scan, let, replace_spans
from countyloom.llm.batches import MEGABYTE, sliced_udf
from countyloom.llm.screening import WORD, normalised, find_candidate_texts
from countyloom.llm.suffix_automaton import SuffixAutomaton
from countyloom.operators.joins import lookup_join
from countyloom.operators.ordered import with_running_values
from countyloom.workspace import new_temp_path, stage

WINDOW_WORDS = 13
COVERAGE_PERCENT = 5

# Bytes of item text per automaton. The compiled arrays are about ten times as large.
AUTOMATON_BYTES = 4 * MEGABYTE

# Automata covered by one prefilter pass. Their hashes are at most four times the size of the text.
_SCREENED_PARTS = 16

_SPAN_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("first_word", "end_word", "start", "end")]
)
_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "longest_match": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def _split_normalised_words(text: bytes) -> list[bytes]:
    return normalised(text).split()


def _compile_automaton(
    item_ids: list[str | None], texts: list[bytes], window: int
) -> tuple:
    vocab = {}
    encoded_texts = [
        [
            vocab.setdefault(word, len(vocab) + 1)
            for word in _split_normalised_words(text)
        ]
        for text in texts
    ]
    # Pickle stores classes by reference, so avoid any that executors would have to import.
    return vocab, item_ids, tuple(SuffixAutomaton.of(encoded_texts, window))


def _build_automata(items: DataFrame, window: int) -> DataFrame:
    """Compile one `automaton` per `part` on the executors and write each to its own file."""

    def compile_part(part: pa.Table) -> pa.Table:
        compiled = _compile_automaton(
            part["item_id"].to_pylist(), part["text"].to_pylist(), window
        )
        return pa.table(
            {"automaton": [pickle.dumps(compiled)], "part": part["part"][:1]}
        )

    spark = items.sparkSession
    path = new_temp_path(spark, "automata")
    automata = items.groupBy("part").applyInArrow(
        compile_part, "automaton binary, part long"
    )
    automata.write.partitionBy("part").parquet(path)
    return spark.read.schema(automata.schema).parquet(path)


def _broadcast_automaton(automata: DataFrame, part: int, window: int) -> Broadcast:
    """Broadcast the saved automaton for `part`, or an empty one if the part has no items."""
    row = automata.where(f"part = {part}").first()
    compiled = (
        pickle.loads(row.automaton) if row else _compile_automaton([], [], window)
    )
    return automata.sparkSession.sparkContext.broadcast(compiled)


def _partition_benchmark(benchmark: DataFrame, max_bytes: int) -> DataFrame:
    """Assign each non-empty item to a `part` that exceeds `max_bytes` by at most one item."""
    items = benchmark.selectExpr("string(item_id) AS item_id", "binary(text) AS text")
    items = items.where("length(text) > 0")
    size_expr = "length(text) + coalesce(length(item_id), 0)"
    total_bytes = items.selectExpr(f"coalesce(sum({size_expr}), 0)").first()[0]
    if total_bytes <= max_bytes:
        return items.withColumn("part", lit(0).cast("long"))
    with_totals = with_running_values(
        items, [], ["xxhash64(item_id, text)"], totals={"through": size_expr}
    )
    return stage(with_totals.withColumn("part", expr(f"(through - 1) DIV {max_bytes}")))


def _in_vocabulary_runs(
    symbols: list[int], min_length: int
) -> Iterator[tuple[int, int]]:
    """Return ranges of at least `min_length` in-vocabulary words. Others reset the automaton."""
    boundaries = np.flatnonzero(np.array([0, *symbols, 0], np.int32) == 0)
    long_runs = np.flatnonzero(np.diff(boundaries) > min_length)
    return zip(boundaries[long_runs].tolist(), (boundaries[long_runs + 1] - 1).tolist())


def _scan_texts(texts: pa.Array, compiled: Broadcast) -> pa.Array:
    vocab, item_ids, arrays = compiled.value
    automaton = SuffixAutomaton(*arrays)

    def scan_text(text: bytes) -> tuple:
        symbols = list(map(vocab.get, _split_normalised_words(text), repeat(0)))
        spans, marks, longest_match = [], set(), 0
        for run_start, run_end in _in_vocabulary_runs(
            symbols, automaton.shortest_window
        ):
            for match in automaton.stream(symbols[run_start:run_end], marks):
                longest_match = max(longest_match, match.run_words)
                start = run_start + match.end - match.window_words
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, run_start + match.end))
        if not spans:
            return len(symbols), 0, [], []
        char_offsets = [
            word.span() for word in WORD.finditer(text.decode(errors="replace"))
        ]
        matched_ids = {item_ids[item] for item in automaton.items_of(marks)} - {None}
        span_records = [
            (start, end, char_offsets[start][0], char_offsets[end - 1][1])
            for start, end in spans
        ]
        return len(symbols), longest_match, sorted(matched_ids), span_records

    return pa.array(
        [scan_text(text) for text in texts.cast(pa.binary()).to_pylist()], _OVERLAP_TYPE
    )


def _find_overlap(text_col: str, compiled: Broadcast) -> Column:
    return sliced_udf(
        partial(_scan_texts, compiled=compiled),
        from_arrow_type(_OVERLAP_TYPE),
        MEGABYTE,
    )(text_col)


def _merge_spans(spans: Column) -> Column:
    """Merge sorted spans that overlap or are adjacent."""

    def merge(max_ends: Column) -> Column:
        def starts_group(i: Column) -> Column:
            has_gap = get(spans, i)["first_word"] > get(max_ends, i - 1)["end_word"]
            return coalesce(has_gap, lit(True))

        def extend_span(span: Column, group_end: Column) -> Column:
            return span.withField("end_word", group_end["end_word"]).withField(
                "end", group_end["end"]
            )

        first_spans = F.filter(spans, lambda _, i: starts_group(i))
        return zip_with(
            first_spans,
            F.filter(max_ends, lambda _, i: starts_group(i + 1)),
            extend_span,
        )

    ends = (
        prefix_scan(spans[name], greatest).alias(name) for name in ("end_word", "end")
    )
    return let(arrays_zip(*ends), merge)


def _merge_overlaps(overlaps: Column) -> Column:
    """Merge one text's results from several automata into what a single one would return."""
    return struct(
        overlaps[0]["n_words"].alias("n_words"),
        array_max(overlaps["longest_match"]).alias("longest_match"),
        sort_array(array_distinct(flatten(overlaps["item_ids"]))).alias("item_ids"),
        let(sort_array(flatten(overlaps["spans"])), _merge_spans).alias("spans"),
    )


def _scan_documents(docs: DataFrame, compiled: Broadcast) -> DataFrame:
    """Return each document as a `row` struct, with its text `digest` and its `overlap`."""
    rows = docs.select(struct("*").alias("row"), unhex(md5("text")).alias("digest"))
    # The explode stops Spark from inlining the UDF into later filters, so the scan runs once.
    return rows.withColumn(
        "overlap", explode_outer(array(_find_overlap("row.text", compiled)))
    )


def _find_overlapping_texts(
    docs: DataFrame,
    items: DataFrame,
    automata: DataFrame,
    parts: list[int],
    window: int,
) -> Iterator[DataFrame]:
    """Yield, for each part, the `digest` and `overlap` of the distinct texts that match it."""
    for part_batch in batched(parts, _SCREENED_PARTS):
        candidates = find_candidate_texts(
            docs, [items.where(col("part").isin(*part_batch))], window
        )
        for part in part_batch:
            compiled = _broadcast_automaton(automata, part, window)
            matches = _scan_documents(candidates, compiled).where(
                "size(overlap.spans) > 0"
            )
            yield stage(matches.select("digest", "overlap").dropDuplicates(["digest"]))
            compiled.destroy()


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int, max_bytes: int
) -> DataFrame:
    """Return each document as a `row` struct, with its `overlap` and matched word count `n_hit`."""
    items = _partition_benchmark(benchmark, max_bytes)
    automata = _build_automata(items, window)
    *other_parts, last_part = sorted(
        row.part for row in automata.select("part").collect()
    ) or [0]
    scanned = _scan_documents(docs, _broadcast_automaton(automata, last_part, window))
    if other_parts:
        matches = reduce(
            DataFrame.union,
            _find_overlapping_texts(docs, items, automata, other_parts, window),
        )
        other_overlaps = matches.groupBy("digest").agg(
            collect_list("overlap").alias("others")
        )
        overlap = let(
            expr("array_prepend(coalesce(others, array()), overlap)"), _merge_overlaps
        )
        scanned = lookup_join(scanned, other_overlaps, ["digest"]).withColumn(
            "overlap", overlap
        )
    n_hit = "aggregate(overlap.spans, 0L, (sum, span) -> sum + span.end_word - span.first_word)"
    return scanned.selectExpr("row", "overlap", f"{n_hit} AS n_hit")


def _is_contaminated(coverage_percent: float) -> Column:
    return expr(f"n_hit > 0 AND 100 * n_hit >= {coverage_percent} * overlap.n_words")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    coverage_percent: float = COVERAGE_PERCENT,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Report each document's overlap with the benchmark items (`item_id`, `text`).

    Matching ignores ASCII case and ASCII punctuation. A window is `window_words` consecutive words
    of an item, or the whole item if it is shorter. A word is matched if any occurrence of a window
    covers it. The output has `doc_id`, `n_words`, `n_hit` (matched words), `item_ids` (sorted
    strings), `spans` (matched ranges as word and code point offsets), `longest_match` (the longest
    match with one item) and `contaminated`, which is true if there are matched words and they make
    up at least `coverage_percent` of the text.

    Null and blank texts have no words, so such items match nothing and such documents are clean.
    Items with the same id count once; an item with a null id matches words but is not listed. Each
    input row produces one output row regardless of its id, and other columns are ignored.
    """
    scanned = _with_overlap(
        docs.select("doc_id", "text"), benchmark, window_words, automaton_bytes
    )
    is_contaminated = _is_contaminated(coverage_percent).alias("contaminated")
    return scanned.select("row.doc_id", "overlap.*", "n_hit", is_contaminated)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    coverage_percent: float = COVERAGE_PERCENT,
    min_span_words: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Drop contaminated documents and remove matches of at least `min_span_words` from the rest.

    See `find_contamination` for matching rules and edge cases. All columns are preserved. Texts
    without such a span, including nulls, are unchanged. If there is an `n_chars` column, it is
    recomputed for modified texts.
    """
    scanned = _with_overlap(docs, benchmark, window_words, automaton_bytes)
    long_spans = expr(
        f"filter(overlap.spans, s -> s.end_word - s.first_word >= {min_span_words})"
    )
    cleaned = scanned.where(~_is_contaminated(coverage_percent)).select(
        "row",
        replace_spans(col("row.text"), long_spans, lambda _: lit("")).alias("text"),
    )
    row = col("row")
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        is_unchanged = col("text").eqNullSafe(row["text"])
        row = row.withField(
            "n_chars", when(is_unchanged, row["n_chars"]).otherwise(length)
        )
    return cleaned.select(row.withField("text", col("text")).alias("row")).select(
        "row.*"
    )
