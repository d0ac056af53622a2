"""Column expressions for untrusted JSON text.

Captured bodies and topic values may be NULL, HTML, truncated or JSON of
the wrong shape.  These helpers tell those cases apart without raising,
so every row gets a defined result under ANSI mode.  All of them compile
to built-in expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


#: Only double quotes enclose JSON strings, and NaN is no JSON number.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_json(col: Column | str) -> Column:
    """True when the whole text is one well-formed JSON value; NULL text is false.

    Spark's parsers stop after the first value, so the text is read inside a
    list and inside an object: text after the value breaks or splits one of
    them.
    """
    c = _c(col)
    listed = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<string>", STRICT)
    named = F.from_json(F.concat(F.lit('{"v":'), c, F.lit("}")), "map<string,string>", STRICT)
    return F.coalesce((F.size(listed) == 1) & (F.size(named) == 1), F.lit(False))


def is_json_null(col: Column | str) -> Column:
    """True when the text is exactly the JSON ``null`` (white space allowed)."""
    return F.coalesce(_c(col).rlike(r"^[ \t\r\n]*null[ \t\r\n]*\z"), F.lit(False))


def is_json_object(col: Column | str) -> Column:
    """True when the whole text is one well-formed JSON object; false for NULL."""
    return F.coalesce(_c(col).rlike(r"^[ \t\r\n]*\{"), F.lit(False)) & is_json(col)


def string_field(col: Column | str, name: str) -> Column:
    """The field ``name`` of a JSON object text if it is a JSON string, else NULL."""
    value = F.from_json(_c(col), f"`{name}` variant")[name]
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def object_keys(col: Column | str) -> Column:
    """Top-level keys of a JSON object text, NULL when it is not an object."""
    return F.json_object_keys(_c(col))


def has_key(keys: Column, key: str) -> Column:
    """True when the key array holds ``key``; false when the array is NULL."""
    return F.coalesce(F.array_contains(keys, F.lit(key)), F.lit(False))


def path(col: Column | str, json_path: str) -> Column:
    """The JSON text at ``json_path`` (``$.a.b[0]``), NULL when absent or JSON null."""
    return F.get_json_object(_c(col), json_path)


def utf8_text(col: Column | str) -> Column:
    """Bytes decoded as UTF-8, NULL when they are not valid UTF-8."""
    c = _c(col)
    return F.when(F.is_valid_utf8(c.cast("string")), c.cast("string"))
