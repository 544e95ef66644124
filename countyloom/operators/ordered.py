"""Row numbers, running totals and previous values over groups of any size.

A window function sends an entire group, or an entire table, to one task. These operators
range-partition the rows into blocks of similar size, apply the window within each block, and
combine the result with a one-row aggregate of the preceding blocks.

The input is scanned for the range boundaries, the block aggregates and the result, so checkpoint
it first if it is expensive to compute. Sort keys are ascending SQL expressions that should uniquely
identify each row in a group; negate a numeric key to sort descending.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    lit,
    size,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType

from countyloom.workspace import choose_task_count

# Sampling this many keys per block keeps block sizes within about a sixth of the mean.
_KEYS_PER_BLOCK = 40

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _cuts(keys: DataFrame, num_blocks: int | None) -> tuple[Column, int]:
    """Return the range boundaries between blocks as a sorted literal array, and their count.

    As in Spark's range partitioning, boundaries are chosen from a small sample of keys per block.
    They only affect how work is distributed, not the result.
    """
    row_count = keys.count()
    num_blocks = num_blocks or choose_task_count(keys, row_count)
    sample_size = _KEYS_PER_BLOCK * num_blocks
    sample = (
        keys.sample(min(1.0, sample_size / max(row_count, 1)), seed=0)
        .orderBy("_key")
        .limit(2 * sample_size)
    )
    is_boundary = f"at > 0 AND bigint(at) * {num_blocks} % size(drawn) < {num_blocks}"
    sorted_sample = sample.selectExpr("sort_array(collect_list(_key)) AS drawn")
    bounds = F.expr(f"filter(drawn, (key, at) -> {is_boundary})")
    bounds_json, num_bounds = sorted_sample.select(
        to_json(bounds, _MICROSECOND_TIMESTAMP_OPTIONS), size(bounds)
    ).first()
    schema = ArrayType(keys.schema["_key"].dataType)
    return (
        sort_array(from_json(lit(bounds_json), schema, _MICROSECOND_TIMESTAMP_OPTIONS)),
        num_bounds,
    )


def with_range_blocks(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    num_blocks: int | None = None,
) -> tuple[DataFrame, int]:
    """Add `_block`, a range partition ID over `by` and `order`, and also return the block count.

    `_shared` holds the row's group key if the group may span an adjacent block, otherwise null.
    Both columns depend only on the row and literals, so they are deterministic across task retries.
    `num_blocks` defaults to a value based on the row count, which suits narrow rows.
    """
    group_key = f"struct({', '.join(by) or '0'})"
    keyed = df.withColumn(
        "_key", F.expr(f"struct({group_key} AS _group, {', '.join(order)})")
    )
    bounds, num_bounds = _cuts(keyed.select("_key"), num_blocks)
    # Binary search for the number of boundaries below the key, unrolled to allow code generation.
    num_steps = max(num_bounds, 1).bit_length()
    search_exprs = ["0 AS _passed0"]
    for step in range(num_steps):
        midpoint = f"_passed{step} + {2 ** (num_steps - step - 1)}"
        search_exprs.append(
            f"IF(get(_cuts, {midpoint} - 1) < _key, {midpoint}, _passed{step}) AS _passed{step + 1}"
        )
    is_boundary_group = (
        "_key._group IN (get(_cuts, _block - 1)._group, get(_cuts, _block)._group)"
    )
    # The boundaries have nullable fields. Cast the key to match once, not in every comparison.
    nullable_key = col("_key").cast(keyed.schema["_key"].dataType.simpleString())
    blocked = (
        keyed.withColumns({"_cuts": bounds, "_key": nullable_key})
        .selectExpr("*", *search_exprs)
        # The generator stops Spark from inlining the search into later filters, so it runs once.
        .selectExpr("*", f"explode(array(_passed{num_steps})) AS _block")
        .selectExpr("*", f"IF({is_boundary_group}, _key._group, NULL) AS _shared")
        .drop("_key", "_cuts", *(f"_passed{step}" for step in range(num_steps + 1)))
    )
    return blocked, num_bounds + 1


def with_running_values(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running totals and previous values within each `by` group, sorted by `order`.

    `totals` and `previous` map output column names to SQL expressions. A total is the cumulative
    sum including the current row. A previous value is the last non-null value in any preceding row.
    """
    totals, previous = totals or {}, previous or {}
    order_by = ", ".join(order)
    block_window = f"PARTITION BY {', '.join(['_block', *by])} ORDER BY {order_by}"
    carry_window = "PARTITION BY _shared ORDER BY _block"
    cumulative_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

    local_exprs = {}
    agg_exprs = {}
    carry_exprs = {}
    final_exprs = {}
    for name, expr in totals.items():
        local_exprs[name] = f"sum({expr}) OVER ({block_window} {cumulative_frame})"
        agg_exprs[name] = f"sum({expr})"
        carry_exprs[name] = f"sum({name}) OVER ({carry_window} {preceding_frame})"
        final_exprs[name] = f"coalesce({name}, 0) + coalesce(_carried.{name}, 0)"
    for name, expr in previous.items():
        local_exprs[name] = (
            f"last({expr}) IGNORE NULLS OVER ({block_window} {preceding_frame})"
        )
        agg_exprs[name] = (
            f"max_by({expr}, struct({order_by})) FILTER (WHERE ({expr}) IS NOT NULL)"
        )
        carry_exprs[name] = (
            f"last({name}) IGNORE NULLS OVER ({carry_window} {preceding_frame})"
        )
        final_exprs[name] = f"coalesce({name}, _carried.{name})"

    def to_columns(exprs: Mapping[str, str]) -> list[Column]:
        return [F.expr(f"{expr} AS {name}") for name, expr in exprs.items()]

    blocked, num_blocks = with_range_blocks(df, by, order)
    # Only a block's first and last groups can span blocks, so there are at most two rows per block.
    carry_values = (
        blocked.filter("_shared IS NOT NULL")
        .groupBy("_block", "_shared")
        .agg(*to_columns(agg_exprs))
        .select("_block", "_shared", struct(*to_columns(carry_exprs)).alias("_carried"))
    )
    return (
        blocked.repartitionById(num_blocks, "_block")
        .select("*", *to_columns(local_exprs))
        .join(broadcast(carry_values), ["_block", "_shared"], "left")
        .withColumns({name: F.expr(expr) for name, expr in final_exprs.items()})
        .drop("_block", "_shared", "_carried")
    )


def with_row_number(
    df: DataFrame, output_col: str, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive row numbers starting at 1, globally or within each `by` group."""
    return with_running_values(df, by, order, totals={output_col: "1"})
