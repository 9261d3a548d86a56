"""Configuration documents: envelope check, load rules and the tables they fill.

A configuration message is ``{"info": true, "hogares": [...]}``.  Documents are
parsed once into a variant (keeping the exact JSON types, so ``"presente": 1``
is truthy and an explicit ``null`` differs from an absent member), then
exploded into one row per home element and one row per load.  All "first claim
wins" rules are windows over (message order, element position, item
position); nothing is looked up through driver-side dictionaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vatio.functions.labels import shade_label
from vatio.functions.truthy import json_type, member, present_null, py_truthy
from vatio.operators.ids import assign_ids
from vatio.operators.lazy import LazyTables
from vatio.operators.telemetry import config_candidate, decode_payload
from vatio.session import checkpoint_root

MSG_KEY = ["topic", "partition", "offset"]
MSG_ORDER = ["timestamp", "partition", "offset"]

# Tariffs a fresh store is seeded with: (id, name, price per kWh, description).
SEED_TARIFFS = [
    (1, "flat_rate", 0.18, "Same price at every hour"),
    (2, "off_peak", 0.12, "Night and weekend hours"),
    (3, "peak", 0.25, "Weekday evening hours"),
]
# Homes take these tariffs in turn by their 0-based position in the document.
TARIFF_CYCLE = ["flat_rate", "off_peak", "peak"]

_SOMBRAS_TEXT_SCHEMA = "struct<hogares: array<struct<sombras: array<string>>>>"


def config_candidates(log: DataFrame) -> DataFrame:
    """Log rows whose text mentions "info" or "hogares", parsed as a variant ``doc``."""
    decoded = decode_payload(log)
    return (decoded.where(F.coalesce(config_candidate(F.col("text")), F.lit(False)))
            .select(*MSG_KEY, "timestamp", "text", F.try_parse_json(F.col("text")).alias("doc")))


def _valid(doc: Column) -> Column:
    # A parsed document whose text opens with "{" is an object; this avoids
    # computing the schema of a large document.
    is_object = doc.isNotNull() & F.col("text").rlike(r"^[ \t\r\n]*\{")
    info = member(doc, "info")
    info_true = F.coalesce((json_type(info) == "boolean") & F.try_variant_get(info, "$", "boolean"), F.lit(False))
    has_hogares = member(doc, "hogares").isNotNull()
    return is_object & info_true & has_hogares


def home_elements(candidates: DataFrame) -> DataFrame:
    """One row per ``hogares`` element of valid candidates, with its 0-based ``pos``.

    Flags follow a Python loader: an absent collection is empty, a present
    ``null`` breaks the load, and battery and shades are read only under a
    truthy generator.
    """
    valid = candidates.where(_valid(F.col("doc")))
    arr = F.try_variant_get(F.col("doc"), "$.hogares", "array<variant>")
    sombras_text = F.from_json(F.col("text"), _SOMBRAS_TEXT_SCHEMA)
    el = valid.select(*MSG_KEY, "timestamp", F.posexplode(arr).alias("pos", "e"),
                      sombras_text.alias("st"))
    gen = member(F.col("e"), "generador")
    bat = member(F.col("e"), "bateria")
    gen_truthy = py_truthy(member(gen, "presente"))
    bat_truthy = gen_truthy & py_truthy(member(bat, "presente"))
    return el.select(
        *MSG_KEY, "timestamp", "pos", "e",
        F.try_variant_get(F.col("e"), "$.hogar", "string").alias("hogar"),
        present_null(member(F.col("e"), "cargas")).alias("cargas_null"),
        present_null(gen).alias("generador_null"),
        (gen_truthy & present_null(bat)).alias("bateria_null"),
        (gen_truthy & present_null(member(F.col("e"), "sombras"))).alias("sombras_null"),
        gen_truthy.alias("gen_present"),
        bat_truthy.alias("bat_present"),
        F.try_variant_get(gen, "$.id", "string").alias("generator_id"),
        F.try_variant_get(gen, "$.pot_max", "double").alias("gen_max_power"),
        F.try_variant_get(bat, "$.id", "string").alias("battery_id"),
        F.try_variant_get(bat, "$.capacidad", "double").alias("capacity"),
        F.element_at(F.col("st.hogares"), F.col("pos") + 1).getField("sombras").alias("sombras_text"),
    )


def _carry(df: DataFrame) -> list[str]:
    """Optional order columns (``msg_rank``) carried through the explodes."""
    return [c for c in ("msg_rank",) if c in df.columns]


def load_items(elements: DataFrame) -> DataFrame:
    """One row per load (``cargas`` item) with its element ``pos`` and item ``lpos``."""
    arr = F.try_variant_get(F.col("e"), "$.cargas", "array<variant>")
    extra = _carry(elements)
    loads = elements.select(*MSG_KEY, "timestamp", *extra, "pos", "hogar",
                            F.posexplode(arr).alias("lpos", "l"))
    return loads.select(
        *MSG_KEY, "timestamp", *extra, "pos", "lpos", "hogar",
        F.try_variant_get(F.col("l"), "$.id", "string").alias("device_id"),
        F.try_variant_get(F.col("l"), "$.tipo", "string").alias("device_type"),
        F.try_variant_get(F.col("l"), "$.pot_max", "double").alias("max_power"),
    )


def shade_items(elements: DataFrame) -> DataFrame:
    """Shade candidates (generator_id, 1-based index, label) of elements with a truthy generator."""
    arr = F.try_variant_get(F.col("e"), "$.sombras", "array<variant>")
    extra = _carry(elements)
    items = (elements.where("gen_present")
             .select(*MSG_KEY, "timestamp", *extra, "pos", "hogar", "generator_id", "sombras_text",
                     F.posexplode(arr).alias("spos", "s")))
    text = F.element_at(F.col("sombras_text"), F.col("spos") + 1)
    return items.select(*MSG_KEY, "timestamp", *extra, "pos", "spos", "hogar", "generator_id",
                        (F.col("spos") + 1).cast("int").alias("shade_index"),
                        shade_label(F.col("s"), text).alias("shade_label"))


def _first_per(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def generator_claims(elements: DataFrame) -> DataFrame:
    return elements.where(F.col("gen_present") & F.col("generator_id").isNotNull())


def battery_claims(elements: DataFrame) -> DataFrame:
    return elements.where(F.col("bat_present") & F.col("battery_id").isNotNull())


def _second_claims(claims: DataFrame, id_col: str, code: str) -> DataFrame:
    """Messages where one home wins two different ids of one kind (first claim per id wins)."""
    winners = _first_per(claims.where(F.col("hogar").isNotNull()), MSG_KEY + [id_col], ["pos"])
    per_home = winners.groupBy(*MSG_KEY, "hogar").agg(F.count("*").alias("n"))
    return per_home.where("n > 1").select(*MSG_KEY).distinct().withColumn("code", F.lit(code))


def message_problems(elements: DataFrame) -> DataFrame:
    """(message key, sorted problem codes) for valid candidates with at least one problem."""
    loads = load_items(elements)
    flags = elements.select(
        *MSG_KEY,
        F.array_compact(F.array(
            F.when(F.col("hogar").isNull(), F.lit("home_no_id")),
            F.when(F.col("cargas_null"), F.lit("cargas_null")),
            F.when(F.col("generador_null"), F.lit("generador_null")),
            F.when(F.col("bateria_null"), F.lit("bateria_null")),
            F.when(F.col("sombras_null"), F.lit("sombras_null")),
            F.when(F.col("gen_present") & (F.col("generator_id").isNull() | F.col("gen_max_power").isNull()),
                   F.lit("generator_incomplete")),
            F.when(F.col("bat_present") & (F.col("battery_id").isNull() | F.col("capacity").isNull()),
                   F.lit("battery_incomplete")),
        )).alias("codes"))
    element_codes = flags.select(*MSG_KEY, F.explode("codes").alias("code"))
    load_codes = (loads.where(F.col("device_id").isNull() | F.col("device_type").isNull()
                              | F.col("max_power").isNull())
                  .select(*MSG_KEY, F.lit("load_incomplete").alias("code")))
    codes = (element_codes.unionByName(load_codes)
             .unionByName(_second_claims(generator_claims(elements), "generator_id", "second_generator"))
             .unionByName(_second_claims(battery_claims(elements), "battery_id", "second_battery")))
    return codes.groupBy(*MSG_KEY).agg(F.array_sort(F.collect_set("code")).alias("problems"))


def _hogares_array(doc: Column) -> Column:
    return F.try_variant_get(doc, "$.hogares", "array<variant>")


def classify_messages(distinct: DataFrame, elements: DataFrame) -> DataFrame:
    """Per distinct candidate: valid, loadable, problems, n_homes and first_valid."""
    problems = message_problems(elements)
    doc = F.col("doc")
    per_msg = (distinct.join(problems, MSG_KEY, "left")
               .select(*MSG_KEY, "timestamp",
                       _valid(doc).alias("valid"),
                       F.array_size(_hogares_array(doc)).cast("int").alias("n_homes"),
                       F.when(_valid(doc) & _hogares_array(doc).isNull(), F.array(F.lit("hogares_null")))
                       .when(_valid(doc), F.coalesce(F.col("problems"), F.array().cast("array<string>")))
                       .otherwise(F.array().cast("array<string>")).alias("problems")))
    per_msg = per_msg.withColumn("loadable", F.col("valid") & (F.size("problems") == 0))
    first = (per_msg.where("valid")
             .agg(F.min(F.struct(*[F.col(c) for c in MSG_ORDER])).alias("m"))
             .select(*[F.col(f"m.{c}").alias(f"_first_{c}") for c in MSG_ORDER]))
    cond = [per_msg[c] == first[f"_first_{c}"] for c in MSG_ORDER]
    return (per_msg.join(F.broadcast(first), cond, "left")
            .withColumn("first_valid", F.col("valid") & F.col("_first_partition").isNotNull())
            .drop(*[f"_first_{c}" for c in MSG_ORDER]))


class ConfigMessages:
    """The configuration candidates of a log, parsed once and checkpointed.

    Configuration documents are a small share of the log but large and
    nested; parsing, exploding and classifying them once, and cutting the
    lineage there, keeps every job over them (audit, bootstrap, incremental
    load, history, drift) from re-parsing the documents.  Re-landed copies
    are identical, so each log position is classified once.
    """

    def __init__(self, log: DataFrame):
        checkpoint_root(log.sparkSession)
        cands = config_candidates(log)
        self.positions = cands.select(*MSG_KEY)
        self.distinct = cands.dropDuplicates(MSG_KEY).checkpoint()
        self.elements = home_elements(self.distinct).checkpoint()
        self.per_msg = classify_messages(self.distinct, self.elements).checkpoint()

    def audit(self) -> DataFrame:
        """One row per candidate log row (copies included)."""
        return (self.positions.join(self.per_msg, MSG_KEY)
                .select("topic", "partition", "offset", "timestamp", "valid", "loadable", "first_valid",
                        "n_homes", "problems"))

    def keys(self, condition: str) -> DataFrame:
        return self.per_msg.where(condition).select(*MSG_KEY)

    def messages(self, condition: str) -> DataFrame:
        return self.distinct.join(self.keys(condition), MSG_KEY, "left_semi")

    def elements_of(self, condition: str) -> DataFrame:
        return self.elements.join(self.keys(condition), MSG_KEY, "left_semi")


def audit_messages(log: DataFrame) -> DataFrame:
    """Classify every configuration candidate of the log (re-landed copies each give a row)."""
    return ConfigMessages(log).audit()


def loadable_messages(log: DataFrame, msgs: "ConfigMessages | None" = None) -> DataFrame:
    """Distinct loadable candidates with their parsed document."""
    return (msgs or ConfigMessages(log)).messages("loadable")


# --- tables of one load (the bootstrap) -------------------------------------------------

def seed_tariffs(spark) -> DataFrame:
    return spark.createDataFrame(SEED_TARIFFS, "tariff_id int, tariff_name string, price_per_kwh double, "
                                               "description string")


def tariff_for_position(pos: Column) -> Column:
    cycle = F.array(*[F.lit(n) for n in TARIFF_CYCLE])
    return F.element_at(cycle, (F.pmod(pos, F.lit(len(TARIFF_CYCLE))) + 1).cast("int"))


def homes_of(elements: DataFrame, order: list[str]) -> DataFrame:
    """First listing of each hogar, with the tariff name its position picks."""
    first = _first_per(elements.where(F.col("hogar").isNotNull()), ["hogar"], order)
    return first.select(F.col("hogar").alias("home_id"), tariff_for_position(F.col("pos")).alias("tariff_name"),
                        *MSG_KEY, "pos")


def devices_of(loads: DataFrame, order: list[str]) -> DataFrame:
    first = _first_per(loads.where(F.col("device_id").isNotNull()), ["device_id"], order)
    return first.select("device_id", F.col("hogar").alias("home_id"), "device_type", "max_power", *MSG_KEY)


def generators_of(elements: DataFrame, order: list[str]) -> DataFrame:
    first = _first_per(generator_claims(elements), ["generator_id"], order)
    return first.select("generator_id", F.col("hogar").alias("home_id"),
                        F.col("gen_max_power").alias("max_power"), *MSG_KEY)


def batteries_of(elements: DataFrame, order: list[str]) -> DataFrame:
    first = _first_per(battery_claims(elements), ["battery_id"], order)
    return first.select("battery_id", F.col("hogar").alias("home_id"), "capacity", *MSG_KEY)


def shades_of(elements: DataFrame, order: list[str]) -> DataFrame:
    items = shade_items(elements).where(F.col("generator_id").isNotNull())
    return _first_per(items, ["generator_id", "shade_index"], order + ["spos"])


def bootstrap_tables(spark, log: DataFrame, msgs: ConfigMessages | None = None) -> LazyTables:
    """The six tables the context job loads from the first valid message into a fresh store."""
    msgs = msgs or ConfigMessages(log)
    elements = msgs.elements_of("first_valid AND loadable")
    order = ["pos"]

    def tariffs() -> DataFrame:
        # Tariffs are written only by a successful load.
        loaded = msgs.keys("first_valid AND loadable").select(F.lit(1).alias("_one")).limit(1)
        return seed_tariffs(spark).withColumn("_one", F.lit(1)).join(loaded, "_one", "left_semi").drop("_one")

    def home() -> DataFrame:
        names = seed_tariffs(spark).select("tariff_id", "tariff_name")  # a fixed list
        return homes_of(elements, order).join(F.broadcast(names), "tariff_name").select("home_id", "tariff_id")

    return LazyTables({
        "tariffs": tariffs,
        "home": home,
        "device": lambda: devices_of(load_items(elements), ["pos", "lpos"]).select("device_id", "home_id", "device_type", "max_power"),
        "generator": lambda: generators_of(elements, order).select("generator_id", "home_id", "max_power"),
        "battery": lambda: batteries_of(elements, order).select("battery_id", "home_id", "capacity"),
        "generator_shade": lambda: assign_ids(shades_of(elements, order), "shade_id", ["pos", "spos"], 0).select(
            "shade_id", "generator_id", "shade_index", "shade_label"),
    })
