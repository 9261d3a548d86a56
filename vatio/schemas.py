"""Schemas of the message log, the telemetry reading and the context store."""

from pyspark.sql import types as T

# Message log as a log source delivers it (Kafka's columns).
LOG_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# A telemetry reading, matched by exact member name; `_bad` receives the raw
# text when any member fails to convert.
READING_FIELDS = ["hogar", "tipo_disp", "id_disp", "E", "Pmax", "V", "I", "tm"]
READING_SCHEMA = T.StructType([
    T.StructField("hogar", T.StringType()),
    T.StructField("tipo_disp", T.StringType()),
    T.StructField("id_disp", T.StringType()),
    T.StructField("E", T.DoubleType()),
    T.StructField("Pmax", T.DoubleType()),
    T.StructField("V", T.DoubleType()),
    T.StructField("I", T.DoubleType()),
    T.StructField("tm", T.LongType()),
    T.StructField("_bad", T.StringType()),
])

POINT_TAGS = ["hogar", "tipo_disp", "id_disp"]
POINT_FIELDS = ["energy_wh", "energy_kwh", "power_calc", "Pmax", "voltage", "current",
                "abs_power", "energy_abs_kwh", "has_measurements", "low_voltage_flag",
                "high_power_flag"]
POINT_COLUMNS = ["measurement", *POINT_TAGS, "time", *POINT_FIELDS]

TARIFFS_SCHEMA = "tariff_id int, tariff_name string, price_per_kwh double, description string"
HOME_SCHEMA = "home_id string, tariff_id int"
DEVICE_SCHEMA = "device_id string, home_id string, device_type string, max_power double"
GENERATOR_SCHEMA = "generator_id string, home_id string, max_power double"
BATTERY_SCHEMA = "battery_id string, home_id string, capacity double"
SHADE_SCHEMA = "shade_id bigint, generator_id string, shade_index int, shade_label string"
ANOMALY_SCHEMA = ("anomaly_id bigint, home_id string, device_id string, timestamp timestamp, "
                  "anomaly_type string, description string, severity int, resolved boolean")
BILL_SCHEMA = ("bill_id bigint, home_id string, tariff_id int, billing_period_start date, "
               "billing_period_end date, total_consumption_kwh double, total_cost double, "
               "generation_kwh double, grid_import_kwh double, grid_export_kwh double")

STORE_SCHEMAS = {
    "tariffs": TARIFFS_SCHEMA,
    "home": HOME_SCHEMA,
    "device": DEVICE_SCHEMA,
    "generator": GENERATOR_SCHEMA,
    "battery": BATTERY_SCHEMA,
    "generator_shade": SHADE_SCHEMA,
    "anomalies": ANOMALY_SCHEMA,
    "energy_bills": BILL_SCHEMA,
}
