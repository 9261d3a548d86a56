"""Folds of labelled documents, and a bounded sample of the training fold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold by the checksum of its id as text; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def training_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held: int, limit: int) -> DataFrame:
    """(text, label) of at most ``limit`` labelled documents outside the held-out fold, chosen by a hash of their id."""
    chosen = (labels.where(F.col(label).isNotNull() & (fold(F.col("doc_id"), folds) != held))
              .select("doc_id", F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")  # two numbers for each of limit rows
