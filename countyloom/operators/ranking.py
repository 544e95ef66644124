"""Top-ranked rows per key, with map-side reduction to limit shuffle skew from hot keys.

Sort keys are non-null SQL expressions, compared left to right.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from countyloom.operators.layout import quoted


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    # Per-column aggregates allow column pruning. They share a sort key, so all pick the same row.
    sort_key = f"struct({', '.join(order)})" if len(order) > 1 else order[0]
    columns = (quoted(name) for name in df.columns if name not in keys)
    return df.groupBy(*keys).agg(
        *(expr(f"{agg_func}({c}, {sort_key}) AS {c}") for c in columns)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the full row with the smallest `order` for each key, preserving nulls."""
    return _select_row_per_key(df, keys, order, "min_by")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the full row with the largest `order` for each key, preserving nulls."""
    return _select_row_per_key(df, keys, order, "max_by")


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], limit: int
) -> DataFrame:
    """Return the first `limit` rows for each key with their `rank`; `order` may use `DESC`.

    Spark pushes the row number limit down to every map task (`WindowGroupLimit`), so a key
    contributes at most `limit` rows per task to the shuffle.
    """
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
    return df.withColumn("rank", expr(rank)).filter(f"rank <= {limit}")


def mode_per_key(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the most frequent `value_col` for each key, breaking ties by the smallest value."""
    counts = df.groupBy(*keys, value_col).count()
    return first_per_key(counts, keys, ["-count", value_col]).drop("count")
