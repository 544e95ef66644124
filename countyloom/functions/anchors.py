"""Extract links from HTML in a single linear-time regex pass."""

from __future__ import annotations

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    conv,
    decode,
    format_string,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
)

from countyloom.functions.columns import ColumnOrName, typed_literal

_VALUE = r"""(?:\s*+=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+))?+"""
_ATTRIBUTE = rf"[\s/]*+[^\s/>][^\s/>=]*+{_VALUE}"
_ATTRIBUTES = rf"(?:{_ATTRIBUTE})*+[\s/]*+"
_HREF = r"href(?=[\s/>=])"

# Also match comments, scripts, styles and other tags, with an empty capture group, so that their
# contents are never mistaken for an anchor.
_MARKUP = "(?is)" + "|".join(
    (
        rf"<a(?=[\s/])(?:(?![\s/]*+{_HREF}){_ATTRIBUTE})*+[\s/]*+({_HREF}{_VALUE}){_ATTRIBUTES}>",
        r"<!--(?:-?>|.*?(?:--!?>|\z))",
        rf"<script(?=[\s/>]){_ATTRIBUTES}.*?(?:</script(?=[\s/>])|\z)",
        rf"<style(?=[\s/>]){_ATTRIBUTES}.*?(?:</style(?=[\s/>])|\z)",
        rf"<[a-z][^\s/>]*+{_ATTRIBUTES}",
    )
)
_HREF_VALUE = r"""(?is)^href\s*+=?+\s*+(?:"(.*)"|'(.*)'|(.*))\z"""

# Include a trailing `=` in the token so the query string `&copy=1` is not decoded as an entity.
_ENTITY_OR_TEXT = r"&#[0-9]++;?|&#[xX][0-9a-fA-F]++;?|&[A-Za-z0-9]*+[;=]?|[^&]++"

# Browsers interpret codes 128 to 159 as Windows-1252.
_CONTROL_CODES = bytes(range(128, 160))
_CP1252_CHARS = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in _CONTROL_CODES
)


def _decode_numeric_entity(entity: Column) -> Column:
    digits = regexp_substr(
        regexp_replace(entity, "^&#[xX]?0*|;", ""), lit(r"^.{1,7}\z")
    )
    code = (
        when(entity.rlike("^&#[xX]"), conv(digits, 16, 10))
        .otherwise(digits)
        .try_cast("int")
    )
    valid_code = when(
        (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF), code
    ).otherwise(0xFFFD)
    character = decode(unhex(format_string("0000FEFF%08X", valid_code)), "UTF-32")
    return translate(character, _CONTROL_CODES.decode("latin-1"), _CP1252_CHARS)


def decode_entities(value: Column) -> Column:
    """Decode named and numeric HTML entities in an attribute value, without double-decoding."""
    entity_map = typed_literal(
        {f"&{name}": text for name, text in html5.items()}, "map<string,string>"
    )

    def decode_token(token: Column) -> Column:
        return (
            when(token.startswith("&#"), _decode_numeric_entity(token))
            .when(
                token.startswith("&"),
                coalesce(try_element_at(entity_map, token), token),
            )
            .otherwise(token)
        )

    tokens = regexp_extract_all(value, lit(_ENTITY_OR_TEXT), 0)
    decoded = array_join(transform(tokens, decode_token), "")
    ampersands_decoded = replace(value, lit("&amp;"), lit("&"))
    return when(value.rlike("&(?!amp;)"), decoded).otherwise(ampersands_decoded)


def anchor_hrefs(html: ColumnOrName) -> Column:
    """Return the decoded `href` of every `a` element that has one, in document order."""
    attributes = array_remove(regexp_extract_all(html, lit(_MARKUP), 1), "")
    values = transform(
        attributes, lambda href: regexp_replace(href, _HREF_VALUE, "$1$2$3")
    )
    return transform(values, decode_entities)
