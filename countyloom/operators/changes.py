"""Field-level change detection between two versions of a row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def changed_fields(old: str, new: str, fields: Sequence[str]) -> Column:
    """List the fields that differ between two structs, comma-separated; empty if either is null."""
    diff_exprs = ", ".join(
        f"IF({old}.{field} <=> {new}.{field}, NULL, '{field}')" for field in fields
    )
    return expr(f"IF({old} IS NULL OR {new} IS NULL, '', concat_ws(',', {diff_exprs}))")
