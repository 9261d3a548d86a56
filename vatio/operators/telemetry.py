"""Telemetry readings: decode, parse, filter and enrich.

All operators are row-wise (no shuffle), so they run unchanged inside a
Structured Streaming micro-batch and in the batch backfill.  The JSON payload
is parsed once with ``from_json``; members are matched by exact name and a
mistyped member nulls only itself.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatio.functions.truthy import json_type, member
from vatio.schemas import READING_SCHEMA

META = ["partition", "offset", "timestamp"]
LOW_VOLTAGE = 210.0
HIGH_POWER = 3000.0

ENRICHED_COLUMNS = ["partition", "offset", "hogar", "tipo_disp", "id_disp", "E", "Pmax", "V", "I",
                    "tm", "E_safe", "V_safe", "I_safe", "Pmax_safe", "power", "energy_kwh",
                    "abs_power", "energy_abs_kwh", "has_measurements", "low_voltage_flag",
                    "high_power_flag"]


def decode_payload(log: DataFrame) -> DataFrame:
    """Message bytes to UTF-8 text (``text``), keeping the log position columns."""
    return log.withColumn("text", F.col("value").cast("string"))


def config_candidate(text: Column) -> Column:
    """A message that looks like a configuration document (mentions "info" or "hogares")."""
    return text.contains('"info"') | text.contains('"hogares"')


JSON_WHITE = " \t\r\n"
#: Members that are text; a number keeps its spelling, other types don't count.
TEXT_MEMBERS = ["hogar", "tipo_disp", "id_disp"]
_NOT_TEXT = r'"(?:hogar|tipo_disp|id_disp)"\s*+:\s*+[^"\s]'
#: How a number, boolean, list or object begins when it is read as text.
_LIKE_OTHER_TYPE = r"^(?:[\x00-\x20+\-.0-9\[{]|true|false|(?i:nan|inf))"


def opens_object(text: Column) -> Column:
    return F.ltrim(text, F.lit(JSON_WHITE)).startswith("{")


def one_object(value: Column, text: Column) -> Column:
    """Whether a text that opens an object is valid UTF-8 and ends with that object.

    The JSON reader stops at the end of the first object.  A flat reading has
    only one closing brace; texts with more are read again as a list's content.
    """
    flat = text.rlike(r"^[^}]*\}[ \t\r\n]*\z")
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.is_valid_utf8(value) & F.when(flat, F.lit(True)).otherwise(
        F.rtrim(text, F.lit(JSON_WHITE)).endswith("}") & F.coalesce(alone, F.lit(False)))


def _member_type(name: str) -> Column:
    return json_type(member(F.try_parse_json(F.col("text")), name))


def is_json_string(name: str) -> Column:
    """Whether a parsed text member is a JSON string rather than a number."""
    return F.col(name).isNotNull() & F.when(F.col("text").rlike(_NOT_TEXT), F.coalesce(_member_type(name) == "string", F.lit(False))).otherwise(True)


def _text_member(name: str, read: Column) -> Column:
    """The text member ``name``, of which the JSON reader made ``read``."""
    spelled = F.regexp_extract("text", rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    kind = _member_type(name)
    return (F.when(kind == "string", read).when(kind.isin("boolean", "object", "array", "null"), None)
            .otherwise(F.when(spelled.try_cast("double") == read.try_cast("double"), spelled).otherwise(read)))


def _with_text_members(reading: Column) -> Column:
    """The reading with its text members as they were sent.

    Few messages have a text member of another type, so the exact type is looked up only where what was read could be one.
    """
    members = {f.name: _text_member(f.name, reading[f.name]) if f.name in TEXT_MEMBERS else reading[f.name] for f in READING_SCHEMA}
    doubtful = reduce(or_, [F.coalesce(reading[name].rlike(_LIKE_OTHER_TYPE), F.lit(False)) for name in TEXT_MEMBERS])
    return F.when(doubtful & F.col("text").rlike(_NOT_TEXT), F.struct(*[c.alias(name) for name, c in members.items()])).otherwise(reading)


def parse_readings(decoded: DataFrame) -> DataFrame:
    """Parse ``text`` into the reading members, flattened next to the log columns.

    All members are null where the message isn't exactly one JSON object in UTF-8.
    """
    text = F.when(~opens_object(F.col("text")) | one_object(F.col("value"), F.col("text")), F.col("text"))
    parsed = F.from_json(text, READING_SCHEMA, {"columnNameOfCorruptRecord": "_bad"})
    # The parse is a one-row generator: predicates on parsed members stay
    # above it, so each payload is parsed and its types are looked up exactly
    # once (a projection would let every pushed-down predicate repeat both).
    return decoded.select("*", F.inline(F.transform(F.array(parsed), _with_text_members)))


def keep_identified(df: DataFrame) -> DataFrame:
    """Keep readings with a home, a device and a time; empty strings pass."""
    return df.where(F.col("hogar").isNotNull() & F.col("tm").isNotNull() & F.col("id_disp").isNotNull())


def enrich(df: DataFrame, low_voltage: float = LOW_VOLTAGE, high_power: float = HIGH_POWER) -> DataFrame:
    """Null-safe measurements, signed power and energy, magnitudes and quality flags.

    ``power`` is ``V * I`` and keeps its sign (generators feed back); NaN power
    compares above every number, so it raises the high-power flag.  A missing
    voltage reads as 0.0 but never raises the low-voltage flag.
    """
    e_safe = F.coalesce(F.col("E"), F.lit(0.0))
    v_safe = F.coalesce(F.col("V"), F.lit(0.0))
    i_safe = F.coalesce(F.col("I"), F.lit(0.0))
    power = v_safe * i_safe
    abs_power = F.abs(power)
    return df.select(
        "*",
        e_safe.alias("E_safe"),
        v_safe.alias("V_safe"),
        i_safe.alias("I_safe"),
        F.coalesce(F.col("Pmax"), F.lit(0.0)).alias("Pmax_safe"),
        power.alias("power"),
        (e_safe / F.lit(1000.0)).alias("energy_kwh"),
        abs_power.alias("abs_power"),
        F.abs(e_safe / F.lit(1000.0)).alias("energy_abs_kwh"),
        (F.col("V").isNotNull() & F.col("I").isNotNull()).cast("int").alias("has_measurements"),
        F.when(F.col("V").isNotNull() & (F.col("V") < F.lit(low_voltage)), 1).otherwise(0).alias("low_voltage_flag"),
        F.when(abs_power > F.lit(high_power), 1).otherwise(0).alias("high_power_flag"),
    )


def readings_with_log(log: DataFrame, low_voltage: float = LOW_VOLTAGE,
                      high_power: float = HIGH_POWER) -> DataFrame:
    """Enriched readings that still carry ``timestamp``, ``topic`` and the raw ``value``."""
    return enrich(keep_identified(parse_readings(decode_payload(log))), low_voltage, high_power)


def enriched_readings(log: DataFrame, low_voltage: float = LOW_VOLTAGE,
                      high_power: float = HIGH_POWER) -> DataFrame:
    """Every telemetry message of the log as one flat enriched reading (re-landed rows included)."""
    return readings_with_log(log, low_voltage, high_power).select(*ENRICHED_COLUMNS)
