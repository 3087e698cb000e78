"""JSON access through Spark's VARIANT type.

A JSON document is parsed once into a variant; fields are read by path without a
schema, which suits records whose fields change type (an employer may be a string
or an object, an id a number or a string).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_json_document(text: Column | str) -> Column:
    """The JSON value of ``text`` as a variant; NULL unless the text is exactly one value.

    ``try_parse_json`` stops after the first value, so trailing garbage would pass.
    The text is therefore parsed inside an array and inside an object: one value
    with only white space around it is valid in both, while anything after the
    value breaks at least one of them (a trailing ']' closes the array early but
    breaks the object, any other trailing text breaks the array or adds an element).
    """
    t = F.col(text) if isinstance(text, str) else text
    in_array = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    in_object_ok = F.try_parse_json(F.concat(F.lit('{"_":'), t, F.lit("}"))).isNotNull()
    first = F.try_variant_get(in_array, "$[0]", "variant")
    single = first.isNotNull() & F.try_variant_get(in_array, "$[1]", "variant").isNull()
    return F.when(single & in_object_ok, first)


def field(v: Column, path: str) -> Column:
    """Value at ``path``; a JSON null is kept (as a variant null), absence is NULL."""
    return F.try_variant_get(v, path, "variant")


def present(v: Column, key: str) -> Column:
    """True when the object has ``key``, even with a null value."""
    return field(v, f"$['{key}']").isNotNull()


def non_null(v: Column) -> Column:
    """The variant, or NULL when it is absent or a JSON null."""
    return F.when(~F.is_variant_null(v), v)


def is_object(v: Column) -> Column:
    """True for a JSON object (cast to an empty struct succeeds only for objects)."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def fields(v: Column, names) -> Column:
    """All ``names`` of an object at once, each as a variant: NULL when the key is absent,
    a variant null for a JSON null; the whole struct is NULL when ``v`` is no object.
    Key names compare exactly."""
    return F.try_variant_get(v, "$", "struct<" + ",".join(f"`{n}`:variant" for n in names) + ">")


def array_of(v: Column, path: str = "$") -> Column:
    """Elements of the array at ``path``; NULL when that value is not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def as_text(v: Column) -> Column:
    """A scalar as text (strings unquoted, numbers and booleans as JSON text);
    objects and arrays give their JSON text; JSON null gives NULL."""
    return F.try_variant_get(v, "$", "string")


def display_text(v: Column) -> Column:
    """Text of a field that is either a string or an object with a ``display_name``."""
    return F.when(is_object(v), F.try_variant_get(v, "$.display_name", "string")).otherwise(as_text(v))


def as_boolean(v: Column) -> Column:
    """A JSON boolean as BOOLEAN; any other value (a "true" string included) is NULL."""
    return F.when(F.schema_of_variant(v) == F.lit("BOOLEAN"), F.try_variant_get(v, "$", "boolean"))


def first_non_null(*values: Column) -> Column:
    return F.coalesce(*[non_null(x) for x in values])
