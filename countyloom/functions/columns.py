"""Small helpers for building column expressions."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def typed_literal(value: object, data_type: str) -> Column:
    """Build a single literal from a Python list or dict, avoiding one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)
