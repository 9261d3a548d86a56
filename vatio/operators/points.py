"""Time-series points: rejects, point rows, latest-point rule and line protocol.

A reading becomes a point in measurement ``electricidad`` with tags
``hogar, tipo_disp, id_disp`` and its ``tm`` as a millisecond instant.  The
point store keeps one point per (tags, time): the reading latest in the log
(by log timestamp, then partition, then offset) wins, so replays and
re-landed rows are harmless and the result does not depend on batch
boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatio.operators.telemetry import enrich
from vatio.schemas import POINT_COLUMNS, POINT_FIELDS, POINT_TAGS

MEASUREMENT = "electricidad"
# Representable instants: 0001-01-01T00:00:00.000Z .. 9999-12-31T23:59:59.999Z in epoch ms.
MIN_TM = -62135596800000
MAX_TM = 253402300799999
POINT_KEY = ["hogar", "tipo_disp", "id_disp", "time"]
LOG_ORDER = ["timestamp", "partition", "offset"]

MEASURED = ["E", "V", "I", "Pmax"]

_FINITE_CHECKED = ["E_safe", "V_safe", "I_safe", "Pmax_safe", "power", "energy_kwh"]


def point_time(tm: Column) -> Column:
    """``tm`` as a millisecond instant, null outside the representable range.

    The guard sits inside the expression, so the conversion is safe wherever
    the optimizer moves a predicate on the point time.
    """
    return F.timestamp_millis(F.when((tm >= F.lit(MIN_TM)) & (tm <= F.lit(MAX_TM)), tm))


def _non_finite(c: Column) -> Column:
    return F.isnan(c) | (F.abs(c) == F.lit(float("inf")))


def reject_reason(df: DataFrame) -> Column:
    """Why a reading cannot become a point, or null when it can."""
    out_of_range = (F.col("tm") < F.lit(MIN_TM)) | (F.col("tm") > F.lit(MAX_TM))
    bad_value = F.lit(False)
    for c in _FINITE_CHECKED:
        bad_value = bad_value | _non_finite(F.col(c))
    return (F.when(out_of_range, F.lit("time_out_of_range"))
            .when(bad_value, F.lit("non_finite_value")))


def split_rejected(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(storable readings, rejected readings with ``reason``) from enriched readings."""
    tagged = readings.withColumn("reason", reject_reason(readings))
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def rejected_points(readings: DataFrame) -> DataFrame:
    _, rejected = split_rejected(readings)
    return rejected.select("partition", "offset", "hogar", "tipo_disp", "id_disp", "tm", "reason")


def to_points(readings: DataFrame, measurement: str = MEASUREMENT, keep: list[str] | None = None) -> DataFrame:
    """Rename and cast storable readings to point rows; a null type tag becomes ``unknown``."""
    extra = [F.col(c) for c in (keep or [])]
    return readings.select(
        F.lit(measurement).alias("measurement"),
        F.col("hogar"),
        F.coalesce(F.col("tipo_disp"), F.lit("unknown")).alias("tipo_disp"),
        F.col("id_disp"),
        point_time(F.col("tm")).alias("time"),
        F.col("E_safe").alias("energy_wh"),
        F.col("energy_kwh"),
        F.col("power").alias("power_calc"),
        F.col("Pmax_safe").alias("Pmax"),
        F.col("V_safe").alias("voltage"),
        F.col("I_safe").alias("current"),
        F.col("abs_power"),
        F.col("energy_abs_kwh"),
        F.col("has_measurements"),
        F.col("low_voltage_flag"),
        F.col("high_power_flag"),
        *extra,
    )


def sift_readings(readings: DataFrame) -> DataFrame:
    """Enriched readings cut down to what was sent, with ``reason`` for those that cannot become a point.

    A rejected reading gets a ``copy`` number of its own, so that ``latest_readings`` keeps each of them.
    """
    reason = reject_reason(readings)
    return readings.select(
        "tm", "hogar", F.when(reason.isNull(), F.coalesce(F.col("tipo_disp"), F.lit("unknown"))).otherwise(F.col("tipo_disp")).alias("tipo_disp"),
        "id_disp", reason.alias("reason"), F.when(reason.isNotNull(), F.monotonically_increasing_id()).alias("copy"), *LOG_ORDER, *MEASURED)


def latest_readings(sifted: DataFrame, within: list[str]) -> DataFrame:
    """The reading latest in the log for each point key, and all rejected readings.

    ``within`` names columns that follow from the key and by which the rows are already dealt out, so none move again.
    """
    latest = F.max(F.struct(*LOG_ORDER, *MEASURED)).alias("r")
    return (sifted.groupBy("tm", "hogar", "tipo_disp", "id_disp", "reason", "copy", *within).agg(latest)
            .select("tm", "hogar", "tipo_disp", "id_disp", "reason", *within, "r.*"))


def reading_points(latest: DataFrame, within: list[str]) -> DataFrame:
    """The storable ones of ``latest_readings`` as points, with ``log_*`` order columns."""
    points = to_points(enrich(latest.where(F.col("reason").isNull())), keep=[*LOG_ORDER, *within])
    return points.withColumnsRenamed({c: f"log_{c}" for c in LOG_ORDER})


def latest_point_per_key(points: DataFrame, order: list[str] = LOG_ORDER, within: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """One point per (tags, time): the fields of the row greatest by ``order``.

    ``order`` names raw log columns (kept as ``log_<name>``) or, when merging
    stored points, the ``log_*`` columns themselves.
    ``max_by`` aggregates partially before the shuffle, so re-sent readings
    collapse map-side; the shuffle key is the fine-grained point key, which
    spreads even a hot home over many tasks.  ``within`` names columns that
    follow from the key and by which the rows are already dealt out.
    """
    payload = F.struct(*[F.col(c) for c in POINT_FIELDS],
                       *[F.col(c).alias(c if c.startswith("log_") else f"log_{c}") for c in order])
    rank = F.struct(*[F.col(c) for c in order])
    agg = (points.groupBy("measurement", *POINT_TAGS, "time", *within)
           .agg(F.max_by(payload, rank).alias("p")))
    return agg.select("measurement", *POINT_TAGS, "time", *within, "p.*")


def point_rows(log_readings: DataFrame) -> DataFrame:
    """Storable readings (with log columns) -> latest points, with ``log_*`` order columns."""
    ok, _ = split_rejected(log_readings)
    return latest_point_per_key(to_points(ok, keep=LOG_ORDER))


def _escape_tag(c: Column) -> Column:
    return F.regexp_replace(c, r"([,= ])", r"\\$1")


def _tag(name: str) -> Column:
    return F.when(F.length(F.col(name)) > 0, F.concat(F.lit(f",{name}="), _escape_tag(F.col(name))))


def line_protocol(points: DataFrame) -> Column:
    """Line-protocol text of a point: measurement, sorted tags, fields, epoch-ms time."""
    fields = []
    for name in POINT_FIELDS:
        if name in ("has_measurements", "low_voltage_flag", "high_power_flag"):
            fields.append(F.concat(F.lit(f"{name}="), F.col(name).cast("string"), F.lit("i")))
        else:
            fields.append(F.concat(F.lit(f"{name}="), F.col(name).cast("string")))
    tags = F.concat(*[F.coalesce(_tag(t), F.lit("")) for t in sorted(POINT_TAGS)])
    return F.concat(F.col("measurement"), tags, F.lit(" "), F.concat_ws(",", *fields),
                    F.lit(" "), F.unix_millis(F.col("time")).cast("string"))


def to_line_protocol(points: DataFrame) -> DataFrame:
    return points.select("hogar", "tipo_disp", "id_disp", "time", line_protocol(points).alias("line"))


def select_points(df: DataFrame) -> DataFrame:
    return df.select(*POINT_COLUMNS)


def point_corrections(storable_readings: DataFrame) -> DataFrame:
    """Point keys whose final reading differs from the first one received.

    ``storable_readings`` are enriched readings (with log columns) that the
    point store can hold.  First and final are the least and greatest by log
    timestamp, partition and offset; both are found in one partially
    aggregated pass over the fine-grained point key.
    """
    order = F.struct(*[F.col(c) for c in LOG_ORDER])
    vals = F.struct("E_safe", "V_safe", "I_safe", "Pmax_safe", F.col("timestamp").alias("ts"))
    keyed = storable_readings.withColumn("tipo_disp", F.coalesce(F.col("tipo_disp"), F.lit("unknown")))
    agg = (keyed.groupBy("hogar", "tipo_disp", "id_disp", "tm")
           .agg(F.count("*").alias("n_readings"), F.min_by(vals, order).alias("a"), F.max_by(vals, order).alias("b")))
    differs = F.lit(False)
    for c in ("E_safe", "V_safe", "I_safe", "Pmax_safe"):
        differs = differs | ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    return (agg.where(differs)
            .select("hogar", "tipo_disp", "id_disp", point_time(F.col("tm")).alias("time"), "n_readings",
                    F.col("a.E_safe").alias("first_energy_wh"), F.col("b.E_safe").alias("final_energy_wh"),
                    F.col("a.I_safe").alias("first_current"), F.col("b.I_safe").alias("final_current"),
                    F.col("b.ts").alias("replaced_at")))
