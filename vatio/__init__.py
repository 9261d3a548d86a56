"""vatio: household-energy telemetry, context and billing jobs on Spark.

The package turns a log of JSON meter readings and configuration documents into
time-series points, a validated context store (tariffs, homes, devices,
generators, batteries, shades), bills and anomaly records.  Every job is a
DataFrame-to-DataFrame function, so one transform serves both the batch
backfill and the Structured Streaming job.

Layout:
  sources/    readers for the message log (file, parquet, Kafka) and the store
  functions/  column-level helpers (cent rounding, Python truthiness, labels)
  operators/  DataFrame -> DataFrame building blocks
  plans/      named jobs taking (spark, data_dir) and returning a DataFrame
  streaming/  Structured Streaming jobs with checkpointed, idempotent sinks
"""

__all__ = ["session", "schemas"]
