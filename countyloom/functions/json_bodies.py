"""Strict parsing of JSON response bodies against a declared schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    isnull,
    lit,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from countyloom.functions.columns import ColumnOrName

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}


def parse_json_object(body: ColumnOrName, fields: str) -> Column:
    """Return a struct of `fields` if the body is exactly one well-formed JSON object, else null.

    Spark's parsers ignore trailing content, so the body is wrapped in an array with a sentinel and
    accepted only if the sentinel is the second element. The few bodies that `from_json` rejects
    are reparsed as a variant, where a type mismatch in one field does not affect the others.

    The result is a single-row generator, so use it in its own `withColumn`. This prevents filters
    on its fields from being pushed down, which would duplicate the parse for each predicate.
    """
    items_ddl = f"items array<struct<{fields}, end_of_body: boolean>>"
    wrapped_json = concat(lit('{"items":['), body, lit(',{"end_of_body":true}]}'))

    def read_items(parsed: Column) -> Column:
        fallback = try_variant_get(
            try_parse_json(wrapped_json), "$", f"struct<{items_ddl}>"
        )
        return when(isnull(parsed["rejected"]), parsed["items"]).otherwise(
            fallback["items"]
        )

    def unwrap_body(items: Column) -> Column:
        return when(get(items, 1)["end_of_body"], get(items, 0))

    parse_result = array(
        from_json(wrapped_json, f"{items_ddl}, rejected string", _STRICT_JSON_OPTIONS)
    )
    return explode(transform(transform(parse_result, read_items), unwrap_body))
