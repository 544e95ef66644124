"""Case-sensitive helpers for selecting, renaming and reordering columns.

Spark's `drop` and `withColumnsRenamed` ignore case, so dropping `code` would also drop `Code`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(
    df: DataFrame, columns: Sequence[str], table_name: str
) -> DataFrame:
    """Select `columns`, raising a `ValueError` that names the table if any are missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"{table_name} lacks the columns {', '.join(missing)}")
    return df.select(*map(quoted, columns))


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename the given columns, ignoring any that do not exist."""
    return df.toDF(*(new_names.get(name, name) for name in df.columns))


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the given columns, ignoring any that do not exist."""
    to_drop = set(columns)
    return df.select(*(quoted(name) for name in df.columns if name not in to_drop))


def conform_columns(
    df: DataFrame, columns: Sequence[str], default: object
) -> DataFrame:
    """Select `columns` in the given order, filling missing columns with `default`."""
    existing = set(df.columns)
    return df.select(
        *(
            quoted(name) if name in existing else lit(default).alias(name)
            for name in columns
        )
    )
