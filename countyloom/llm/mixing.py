"""Mix sources according to target weights using systematic sampling.

Within each source, documents are sorted by size and a single random offset is added to the
cumulative sum of their expected copy counts. A document is emitted once for each integer boundary
that its interval crosses, so its copy count is its expected count rounded down or up. Because
adjacent documents have similar sizes, a source deviates from its target by less than the size of
its largest document. Cumulative sums are computed in blocks to distribute skewed sources across
the cluster. The source table also stays distributed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from countyloom.functions.columns import ColumnOrName, typed_literal
from countyloom.operators.joins import lookup_join
from countyloom.operators.ordered import with_row_number, with_running_values
from countyloom.workspace import checkpoint, save_with_metric, stage

# Weights keyed by source name, or a sequence assigned cyclically to sources in code point order.
Weights = Mapping[str | None, float] | Sequence[float]

# Fixed-point scale for expected copy counts, which keeps their sums exact.
_COPY_SCALE = 1 << 24


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("weights must be given and may not be negative")
    if isinstance(weights, Mapping):
        weights_by_name = {
            name: weight for name, weight in weights.items() if name is not None
        }
        mapped_weight = try_element_at(
            typed_literal(weights_by_name, "map<string, double>"), "origin.source"
        )
        weight = when(isnull("origin.source"), float(weights.get(None, 0))).otherwise(
            mapped_weight
        )
        return sources.withColumn("weight", coalesce(weight, lit(0.0)))
    weight_index = ((col("place") - 1) % len(values)).cast("int")
    ranked_sources = with_row_number(sources, "place", ["origin"])
    return ranked_sources.withColumn(
        "weight", typed_literal(values, "array<double>")[weight_index]
    ).drop("place")


def _compute_target_sizes(
    sized_docs: DataFrame, weights: Weights, share: float, max_copies: float
) -> DataFrame:
    """Compute `source_size` and `target` per `origin`, allocating `share` of the total by weight.

    Each target is capped at `max_copies` times the source size, and the excess is redistributed to
    the other sources by weight. Sources reach their caps in order of cap / weight. For each source,
    assuming all earlier sources are capped gives a candidate size per unit weight for the rest. The
    largest candidate is the correct value.
    """
    sources = checkpoint(
        sized_docs.groupBy("origin").agg(F.sum("size").alias("source_size"))
    )
    cap = col("source_size") * float(max_copies)
    totals = array(
        *(coalesce(F.sum(name), lit(0.0)) for name in ("source_size", "weight"))
    )
    sources = _with_weights(sources, weights).withColumn("cap", cap)
    sources, (total_size, total_weight) = save_with_metric(sources, checkpoint, totals)

    running_totals = with_running_values(
        sources.filter("weight > 0"),
        by=[],
        order=["cap / weight", "origin"],
        totals={"caps": "cap", "weights": "weight"},
    )
    remaining_size = share * total_size - (col("caps") - col("cap"))
    remaining_weight = greatest(
        total_weight - (col("weights") - col("weight")), "weight"
    )
    size_per_weight = (
        running_totals.agg(F.max(remaining_size / remaining_weight)).first()[0] or 0.0
    )
    target = least("cap", col("weight") * size_per_weight).alias("target")
    return sources.select("origin", "source_size", target)


def _stage_with_sizes(docs: DataFrame, payload: Column, seed: int) -> DataFrame:
    """Stage `payload` as `row`, with `origin`, `size`, a seeded hash `draw` and a unique `number`."""
    return stage(
        docs.select(
            payload.alias("row"),
            # Wrap the source in a struct so that nulls sort last and the join key is null-safe.
            expr(
                "struct(source IS NULL AS unnamed, string(source) AS source) AS origin"
            ),
            word_count("text").alias("size"),
            xxhash64(lit(seed), "doc_id", "text").alias("draw"),
            monotonically_increasing_id().alias("number"),
        )
    )


def _with_copies(
    sized_docs: DataFrame, weights: Weights, share: float, max_copies: float, seed: int
) -> DataFrame:
    """Add each document's `source_size`, `target` and number of `copies`."""
    rate_sql = f"bigint(round(target / source_size * {_COPY_SCALE}))"
    docs_with_targets = lookup_join(
        sized_docs,
        _compute_target_sizes(sized_docs, weights, share, max_copies),
        ["origin"],
    )
    docs_with_targets = docs_with_targets.selectExpr(
        "*", f"IF(size > 0, {rate_sql}, 0) AS expected"
    )
    running_totals = with_running_values(
        docs_with_targets,
        ["origin"],
        ["size", "draw", "number"],
        {"through": "expected"},
    )
    end_sql = f"through + pmod(xxhash64({seed}, origin), {_COPY_SCALE})"
    copies_sql = (
        f"({end_sql}) DIV {_COPY_SCALE} - ({end_sql} - expected) DIV {_COPY_SCALE}"
    )
    return running_totals.selectExpr(
        *sized_docs.columns, "source_size", "target", f"{copies_sql} AS copies"
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to sample, given `doc_id`, `source` and `text`.

    A fraction `share` of the total word count is allocated to sources by weight, with each capped
    at `max_copies` times its own word count. If the caps sum to less than that, every source is
    sampled up to its cap. Returns `doc_id`, `source`, `size` in words, `source_size`, the source's
    `target` and `copies`. The result depends only on the rows and the seed; ties in size are broken
    by a hash.

    A null source is treated as a regular source and sorts last. Sources missing from a weight
    mapping get weight 0. Null and blank texts have size 0 and are never sampled. Each input row is
    a separate document regardless of its ID, and other columns are ignored.
    """
    sized_docs = _stage_with_sizes(docs, struct("doc_id", "source"), seed)
    plan = _with_copies(sized_docs, weights, share, max_copies, seed)
    return plan.select("row.*", "size", "source_size", "target", "copies")


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Sample documents according to `plan_mix`, returning one row per copy with all input columns."""
    sized_docs = _stage_with_sizes(docs, struct("*"), seed)
    # Drop the payload before sorting by size, or the longest texts would all land in one task and file.
    plan = _with_copies(sized_docs.drop("row"), weights, share, max_copies, seed)
    copy_counts = (
        plan.filter("copies > 0").select("number", "copies").hint("shuffle_hash")
    )
    return sized_docs.join(copy_counts, "number").selectExpr(
        "inline(array_repeat(row, int(copies)))"
    )
