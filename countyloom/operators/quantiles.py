"""Per-group quantiles, computed without collecting a group's values into one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from countyloom.operators.joins import lookup_join
from countyloom.operators.ordered import with_running_values
from countyloom.workspace import checkpoint

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000


def approximate_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    count: str,
) -> DataFrame:
    """Return each group's exact row `count` and one column per quantile, from a single sketch."""
    probabilities = ", ".join(map(str, quantiles.values()))
    percentiles_sql = (
        f"percentile_approx({value_col}, array({probabilities}), {RANK_ACCURACY})"
    )
    return (
        df.groupBy(*by)
        .agg(expr(f"count(*) AS {count}"), expr(f"{percentiles_sql} AS found"))
        .selectExpr(
            *by, count, *(f"found[{i}] AS {name}" for i, name in enumerate(quantiles))
        )
    )


def exact_median(
    histogram: DataFrame, by: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute each group's exact `median` from one row per distinct value with its frequency."""
    histogram = checkpoint(
        histogram.filter(f"{value_col} IS NOT NULL").select(*by, value_col, weight_col)
    )
    group_sizes = histogram.groupBy(*by).agg(expr(f"sum({weight_col}) AS _size"))
    cumulative = with_running_values(
        histogram, by, [value_col], totals={"_passed": weight_col}
    )
    return (
        lookup_join(cumulative, group_sizes, by)
        .filter(f"_size BETWEEN 2 * (_passed - {weight_col}) AND 2 * _passed")
        .groupBy(*by)
        .agg(expr(f"avg({value_col}) AS median"))
    )
