"""Broadcast and salted joins between a large, skewed table and a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, expr, struct
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from countyloom.operators.layout import quoted
from countyloom.workspace import checkpoint, save_with_metric, get_shuffle_partitions

# Session config keys and defaults: the broadcast threshold for a lookup table, in measured bytes,
# and the row count above which a join key is salted across several tasks.
BROADCAST_BYTES = ("spark.countyloom.broadcastBytes", 32 * 1024 * 1024)
HOT_KEY_ROWS = ("spark.countyloom.hotKeyRows", 100_000)

# Salt only this many of the most frequent keys. Any other key has under 0.01% of the rows.
_MAX_SALTED_KEYS = 10_000


def _get_int_conf(rows: DataFrame, setting: tuple[str, int]) -> int:
    name, default = setting
    return int(rows.sparkSession.conf.get(name, str(default)))


def _total_bytes(rows: DataFrame) -> Column:
    def field_size_sql(field: StructField) -> str:
        dtype, name = field.dataType, quoted(field.name)
        if isinstance(dtype, AtomicType) and not isinstance(
            dtype, (StringType, BinaryType)
        ):
            return "8L"
        return f"8L + coalesce(octet_length(CAST({name} AS string)), 0)"

    return expr(f"coalesce(sum({' + '.join(map(field_size_sql, rows.schema))}), 0)")


def _salted_join(
    rows: DataFrame, lookup: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Join with the hot keys of `rows` salted, replicating their lookup rows for each salt."""
    num_salts = f"least(ceil(count(*) / {_get_int_conf(rows, HOT_KEY_ROWS)}), {get_shuffle_partitions(rows)})"
    # Struct comparison is null-safe, so skew from unmatched null keys is salted too.
    join_key = struct(*on).alias("_key")
    hot_keys = (
        rows.groupBy(*on)
        .agg(expr(f"{num_salts} AS _ways"))
        .filter("_ways > 1")
        .select(join_key, "_ways")
        .orderBy(desc("_ways"))
        .limit(_MAX_SALTED_KEYS)
    )
    hot_keys = broadcast(checkpoint(hot_keys))

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined = (
            df.select("*", join_key).join(hot_keys, "_key", "left").fillna({"_ways": 1})
        )
        return joined.withColumn("_salt", expr(salt_sql)).drop("_key", "_ways")

    hash_cols = ", ".join(
        quoted(name) for name, dtype in rows.dtypes if "map<" not in dtype
    )
    salted_rows = add_salt(rows, f"pmod(xxhash64({hash_cols}), _ways)")
    replicated_lookup = add_salt(lookup, "explode(sequence(0, _ways - 1))")
    return salted_rows.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def fits_broadcast(lookup: DataFrame, size_bytes: int) -> bool:
    """Return whether `size_bytes` is within the session's broadcast threshold for lookup tables."""
    return size_bytes <= _get_int_conf(lookup, BROADCAST_BYTES)


def stage_lookup(lookup: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint a lookup table and return it along with whether it is small enough to broadcast."""
    lookup, size_bytes = save_with_metric(lookup, checkpoint, _total_bytes(lookup))
    return lookup, fits_broadcast(lookup, size_bytes)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    costly: bool = False,
) -> DataFrame:
    """Join potentially skewed `rows` to a `lookup` that has few rows per join key.

    The lookup is checkpointed and measured first. A small lookup is broadcast, so `rows` is not
    shuffled. Otherwise both sides are shuffled with the hot keys salted. Detecting hot keys scans
    `rows` a second time; set `costly` to checkpoint it and avoid recomputation. `how` can be any
    join type that does not keep unmatched lookup rows.
    """
    lookup, can_broadcast = stage_lookup(lookup)
    if can_broadcast:
        return rows.join(broadcast(lookup), list(on), how)
    return _salted_join(checkpoint(rows) if costly else rows, lookup, list(on), how)


def size_aware_lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, expected_bytes: int
) -> DataFrame:
    """Like `lookup_join`, but skip checkpointing a lookup expected to be too large to broadcast."""
    if fits_broadcast(lookup, expected_bytes):
        return lookup_join(rows, lookup, on, how)
    return _salted_join(rows, lookup, list(on), how)
