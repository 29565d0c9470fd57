"""Strict JSON as Spark column expressions.

Spark's ``try_parse_json`` already rejects unquoted or single-quoted keys,
repeated keys and truncated text, but it stops after the first value and so
accepts trailing content.  Wrapping the text closes that gap: as an array's only
element and as an object's only field.  Text that closes one of them early leaves
the other one open, so both are valid only when the text is one complete value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_strict(text: Column) -> Column:
    """The JSON value of ``text`` as a variant, or null when it is not one complete JSON text.

    Parsing takes most of the time. So the array is parsed once for all that is asked of it, and the
    object only for texts with a bracket that could close the array.
    """
    inside = ~text.contains("]") | F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    wrapped = F.array(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    value = F.transform(wrapped, lambda w: F.when(F.try_variant_get(w, "$[1]", "variant").isNull(), F.try_variant_get(w, "$[0]", "variant")))
    return F.when(inside, value[0])


def is_valid_json(text: Column) -> Column:
    """True when ``text`` is valid strict JSON; null when ``text`` is null."""
    return F.when(text.isNotNull(), parse_strict(text).isNotNull())


def parse_object(text: Column) -> Column:
    """The variant of a text that is a strict JSON object, else null."""
    return F.when(text.rlike(r"^\s*\{"), parse_strict(text))


def field(obj: Column, name: str) -> Column:
    return F.try_variant_get(obj, f"$.{name}", "variant")


def field_type(obj: Column, name: str) -> Column:
    """Spark's type name of a field (BIGINT, STRING, BOOLEAN, DECIMAL(p,s), OBJECT<...>, VOID...)."""
    return F.schema_of_variant(field(obj, name))


def has_field(obj: Column, name: str) -> Column:
    """True when the field is present and not JSON null."""
    v = field(obj, name)
    return v.isNotNull() & ~F.is_variant_null(v)


def json_int(obj: Column, name: str) -> Column:
    """The field as a bigint when it is a JSON integer literal, else null."""
    return F.when(field_type(obj, name) == "BIGINT", F.try_variant_get(obj, f"$.{name}", "bigint"))


def json_string(obj: Column, name: str) -> Column:
    """The field when it is a JSON string, else null."""
    return F.when(field_type(obj, name) == "STRING", F.try_variant_get(obj, f"$.{name}", "string"))


def json_bool(obj: Column, name: str) -> Column:
    """The field when it is a JSON boolean, else null."""
    return F.when(field_type(obj, name) == "BOOLEAN", F.try_variant_get(obj, f"$.{name}", "boolean"))


def json_number(obj: Column, name: str, dtype: str = "decimal(38,10)") -> Column:
    """The field when it is a JSON number (integer, decimal or exponent form), else null."""
    t = field_type(obj, name)
    is_num = (t == "BIGINT") | t.startswith("DECIMAL") | (t == "DOUBLE")
    return F.when(is_num, F.try_variant_get(obj, f"$.{name}", dtype))


def json_array(obj: Column, name: str, element_schema: str) -> Column:
    """The field as a typed array when it is a JSON array, else null.

    Elements are kept as variants so callers can type-check each member.
    """
    return F.when(field_type(obj, name).startswith("ARRAY"),
                  F.try_variant_get(obj, f"$.{name}", element_schema))
