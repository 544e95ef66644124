"""Test that the sketch-based reports stay within their error bounds."""

from __future__ import annotations

from countyloom.plans.county.programs import approx_budget_quantiles
from countyloom.plans.county.sql import CURRENT_PROGRAMS
from countyloom.plans.places.demand import approx_distinct_places
from countyloom.plans.places.health import approx_latency_quantiles
from tests.support import collect_rows, run_sql


def assert_quantiles(estimates_df, grouped_values, probabilities):
    values_by_key = {row[:-1]: row[-1] for row in collect_rows(grouped_values)}
    for *key, count, low, middle, high in collect_rows(estimates_df):
        values = values_by_key.pop(tuple(key))
        assert count == len(values) and low <= middle <= high
        for estimate, probability in zip((low, middle, high), probabilities):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) / count <= probability + 0.01
            )
            assert (
                sum(value <= estimate for value in values) / count >= probability - 0.01
            )
    assert not values_by_key


def test_budget_quantiles(spark, data_dir):
    budgets_sql = (
        f"SELECT state_key, list(budget) {CURRENT_PROGRAMS} AND budget > 0 GROUP BY ALL"
    )
    estimates_df = approx_budget_quantiles(spark, data_dir)
    assert_quantiles(estimates_df, run_sql(data_dir, budgets_sql), (0.25, 0.5, 0.9))
