"""Python truthiness and type tests for variant (parsed JSON) values.

Configuration documents are tested the way a Python consumer tests them:
``null``, ``false``, ``0``, ``0.0``, ``""`` and empty arrays or objects are
false; everything else, including the string ``"no"``, is true.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_type(v: Column) -> Column:
    """Coarse JSON type of a variant: object, array, string, number, boolean, null.

    A SQL NULL (member absent) gives SQL NULL.
    """
    t = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None))
            .when(F.is_variant_null(v), F.lit("null"))
            .when(t.startswith("OBJECT"), F.lit("object"))
            .when(t.startswith("ARRAY"), F.lit("array"))
            .when(t == "STRING", F.lit("string"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .otherwise(F.lit("number")))


def py_truthy(v: Column) -> Column:
    """Python truthiness of a variant value; an absent member is false."""
    kind = json_type(v)
    return (F.when(kind.isNull() | (kind == "null"), F.lit(False))
            .when(kind == "boolean", F.try_variant_get(v, "$", "boolean"))
            .when(kind == "number", F.try_variant_get(v, "$", "double") != F.lit(0.0))
            .when(kind == "string", F.length(F.try_variant_get(v, "$", "string")) > 0)
            .when(kind == "array", F.to_json(v) != F.lit("[]"))
            .when(kind == "object", F.to_json(v) != F.lit("{}"))
            .otherwise(F.lit(True)))


def member(v: Column, name: str) -> Column:
    """A top-level member of a variant object (SQL NULL when absent)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def present_null(v: Column) -> Column:
    """True when the member exists and holds JSON null."""
    return F.coalesce(F.is_variant_null(v), F.lit(False))
