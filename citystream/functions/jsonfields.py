"""Typed access to fields of a JSON payload, kept in the JVM.

Payloads are parsed once into a VARIANT.  Unlike ``from_json`` with a fixed
schema, a variant keeps the three cases validation has to tell apart: a key
that is absent (SQL NULL from ``variant_get``), a key holding JSON ``null``
(``is_variant_null``) and a key holding a value of the wrong JSON type
(``schema_of_variant``).  A string ``"12"`` or a boolean is never read as a
number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_END_MARK = "end of payload"
# JSON whitespace, then an opening brace: the text of a JSON object.
_OBJECT_START = r"^[ \t\n\r]*\{"


def parse(payload: Column) -> Column:
    """Parse JSON text into a VARIANT; text that is not one valid JSON value gives NULL.

    Spark's parser stops after the first value and ignores what follows.  The
    text is therefore read as the first of two array elements: anything after
    the value then breaks the array or moves the end mark.
    """
    marked = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(f',"{_END_MARK}"]')))
    whole = F.transform(F.array(marked), lambda pair: F.when(
        (F.try_variant_get(pair, "$[1]", "string") == _END_MARK) & F.variant_get(pair, "$[2]", "variant").isNull(),
        F.variant_get(pair, "$[0]", "variant")))
    return whole[0]


def is_object(payload: Column, parsed: Column) -> Column:
    """True when the payload is a valid JSON object (not an array, string or number)."""
    return parsed.isNotNull() & payload.rlike(_OBJECT_START)


def field(parsed: Column, name: str) -> Column:
    """The value under a top-level key as a VARIANT; SQL NULL when the key is absent."""
    return F.variant_get(parsed, f'$["{name}"]', "variant")


def has_key(parsed: Column, name: str) -> Column:
    """True when the object has the key, even if its value is JSON null."""
    return field(parsed, name).isNotNull()


def json_type(value: Column) -> Column:
    """JSON type of a VARIANT value: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID, ..."""
    return F.schema_of_variant(value)


def is_json_null(value: Column) -> Column:
    return F.is_variant_null(value)


def is_number(value: Column) -> Column:
    """True when the value is a JSON number (integer, decimal or exponent form)."""
    kind = json_type(value)
    return (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")


def number(parsed: Column, name: str) -> Column:
    """A JSON number as DOUBLE; null, strings, booleans and absent keys give NULL."""
    value = field(parsed, name)
    return F.when(is_number(value), F.variant_get(value, "$", "double"))


def integer(parsed: Column, name: str) -> Column:
    """A JSON integer as BIGINT; any other value gives NULL."""
    value = field(parsed, name)
    return F.when(json_type(value) == "BIGINT", F.variant_get(value, "$", "bigint"))


def text(parsed: Column, name: str) -> Column:
    """A field as text, exactly as sent.

    A JSON string gives its value untouched (no trimming or case folding);
    JSON null and absent keys give NULL; any other value gives its compact
    JSON text.
    """
    value = field(parsed, name)
    return (F.when(value.isNull() | is_json_null(value), F.lit(None).cast("string"))
            .when(json_type(value) == "STRING", F.variant_get(value, "$", "string"))
            .otherwise(F.to_json(value)))


def string_only(parsed: Column, name: str) -> Column:
    """A field's value when it is a JSON string, else NULL."""
    value = field(parsed, name)
    return F.when(json_type(value) == "STRING", F.variant_get(value, "$", "string"))
