"""Lenient coercion of JSON values held as VARIANT.

SDKs send the same property as a number, a string or a boolean depending on
platform and version.  The event table has fixed types, so each value is
coerced by its JSON type: these helpers read that type with
``schema_of_variant`` and stay inside the JVM (no Python per row).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_string(v: Column) -> Column:
    """True when the value is a JSON string."""
    return F.coalesce(_kind(v) == F.lit("STRING"), F.lit(False))


def is_object(v: Column) -> Column:
    return F.coalesce(_kind(v).startswith("OBJECT"), F.lit(False))


# The coercions below are written as SQL text over an operand (a column
# name or field path such as "`_props`.`$os`"): one expression per column
# instead of a tree built call by call, which keeps plan building cheap for
# the thirty-odd columns of an event.

_KIND = "schema_of_variant({v})"
_NULL = "({v} IS NULL OR " + _KIND + " = 'VOID')"
_INTEGER = _KIND + " IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT')"

_TEXT = (
    "CASE WHEN " + _NULL + " THEN CAST(NULL AS STRING)"
    " WHEN " + _KIND + " LIKE 'OBJECT%' OR " + _KIND + " LIKE 'ARRAY%' THEN ''"
    " ELSE try_variant_get({v}, '$', 'string') END"
)

_LONG = (
    "CASE WHEN " + _NULL + " THEN CAST(NULL AS BIGINT)"
    " WHEN " + _INTEGER + " THEN try_variant_get({v}, '$', 'bigint')"
    " WHEN " + _KIND + " LIKE 'DECIMAL%'"
    " THEN coalesce(try_cast(try_variant_get({v}, '$', 'decimal(38,9)') AS BIGINT), 0L)"
    " WHEN " + _KIND + " IN ('DOUBLE', 'FLOAT')"
    " THEN coalesce(try_cast(try_variant_get({v}, '$', 'double') AS BIGINT), 0L)"
    " WHEN " + _KIND + " = 'BOOLEAN' THEN IF(try_variant_get({v}, '$', 'boolean'), 1L, 0L)"
    " WHEN " + _KIND + " = 'STRING' THEN coalesce("
    "CASE WHEN trim(try_variant_get({v}, '$', 'string')) RLIKE '^[+-]?[0-9]+$'"
    " THEN try_cast(trim(try_variant_get({v}, '$', 'string')) AS BIGINT) END,"
    "CASE WHEN trim(try_variant_get({v}, '$', 'string')) RLIKE '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"
    " THEN try_cast(try_cast(trim(try_variant_get({v}, '$', 'string')) AS DOUBLE) AS BIGINT) END, 0L)"
    " ELSE 0L END"
)

_BOOL = (
    "CASE WHEN " + _NULL + " THEN CAST(NULL AS BOOLEAN)"
    " WHEN " + _KIND + " = 'BOOLEAN' THEN try_variant_get({v}, '$', 'boolean')"
    " WHEN " + _KIND + " = 'STRING' THEN try_variant_get({v}, '$', 'string') = 'true'"
    " WHEN " + _INTEGER + " OR " + _KIND + " RLIKE '^DECIMAL[(][0-9]+,0[)]$'"
    " THEN coalesce(try_variant_get({v}, '$', 'decimal(38,0)') != 0, false)"
    " ELSE false END"
)


def text_sql(v: str) -> str:
    """SQL of the text rule for operand ``v``."""
    return _TEXT.format(v=v)


def as_text(v: str) -> Column:
    """Strings as they are, scalars as their JSON text, objects and arrays ''.

    JSON null or an absent key gives null.
    """
    return F.expr(text_sql(v))


def as_long(v: str) -> Column:
    """Numbers and numeric strings truncate toward zero, true 1, false 0, else 0."""
    return F.expr(_LONG.format(v=v))


def as_int(v: str) -> Column:
    """as_long narrowed to a 32-bit integer; out-of-range values give 0."""
    x = "(" + _LONG.format(v=v) + ")"
    return F.expr(f"CASE WHEN {x} IS NULL THEN CAST(NULL AS INT) ELSE coalesce(try_cast({x} AS INT), 0) END")


def as_bool(v: str) -> Column:
    """True only for true, the string 'true' or a non-zero integer."""
    return F.expr(_BOOL.format(v=v))


def as_text_array(v: str) -> Column:
    """Element texts when the value is an array, else null.

    Elements follow the text rule, except that a JSON null element reads as
    the text 'null', as a JSON tree's text of it does.
    """
    element = text_sql("_e")
    return F.expr(
        f"CASE WHEN coalesce({_KIND.format(v=v)} LIKE 'ARRAY%', false)"
        f" THEN transform(try_variant_get({v}, '$', 'array<variant>'), _e -> coalesce({element}, 'null')) END"
    )


def blank(c: Column) -> Column:
    """Null, empty, or only (Unicode) white space."""
    return c.isNull() | c.rlike(r"(?U)^\s*$")


def object_fields(json: Column, value_type: str) -> Column:
    """The fields of a JSON object as an array of (key, value), or null if the text is no object.

    A field that is repeated counts with its last value.
    """
    fields = F.map_entries(F.from_json(json, f"map<string,{value_type}>", {"allowSingleQuotes": "false"}))
    names = F.transform(fields, lambda f: f["key"])
    last = F.filter(fields, lambda f, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), f["key"]))
    return F.when(F.size(F.array_distinct(names)) < F.size(names), last).otherwise(fields)


def string_field(json: Column, name: str) -> Column:
    """A field of a JSON object if it is a string, else null."""
    value = F.from_json(json, f"`{name}` variant", {"allowSingleQuotes": "false"})[name]
    return F.when(is_string(value), F.try_variant_get(value, "$", "string"))
