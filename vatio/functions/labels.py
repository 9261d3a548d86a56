"""Shade labels: a member's text where there is one, else the item's own text as Python prints it.

Spark picks the member.  Only numbers, booleans, nulls and whole objects need
Python's text form, which no Spark built-in gives; that step is an
Arrow-batched pandas UDF over the few shade items.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatio.functions.truthy import json_type, member, py_truthy


def printed(raw: str | None) -> str | None:
    """JSON text as Python prints it: an object with ``', '`` and ``': '`` between members, any other value by ``str``."""
    try:
        value = json.loads(raw) if raw is not None else None
    except ValueError:
        return raw
    return json.dumps(value, ensure_ascii=False) if isinstance(value, dict) else None if raw is None else str(value)


@F.pandas_udf(T.StringType())
def printed_udf(raw: pd.Series) -> pd.Series:
    return raw.map(printed)


def shade_label(item: Column, text: Column) -> Column:
    """Label of a shade item; ``text`` is the item's text in the document, which keeps ``3.0`` and the order of members."""
    text_of = lambda v: F.try_variant_get(v, "$", "string")
    by = F.when(py_truthy(member(item, "id")), "id").when(py_truthy(member(item, "tipo")), "tipo")
    named = F.when(by == "id", member(item, "id")).when(by == "tipo", member(item, "tipo"))
    named_text = F.when(by == "id", F.get_json_object(text, "$.id")).when(by == "tipo", F.get_json_object(text, "$.tipo"))
    value = F.when((json_type(item) == "object") & named.isNotNull(), named).otherwise(item)
    raw = F.when(json_type(item).isin("number", "object") & named.isNull(), F.coalesce(text, F.to_json(value))).otherwise(
        F.coalesce(named_text, F.to_json(value)))
    return F.when(json_type(value) == "string", text_of(value)).otherwise(printed_udf(raw))
