"""Dense surrogate ids (serial columns) without a single-partition window.

Rows are range-partitioned and sorted on the order columns; each partition
numbers its rows locally, and a tiny per-partition count table (one row per
partition, a bounded size) gives each partition its starting offset.  Ids are
``start + 1, start + 2, ...`` in the given order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vatio.session import staged


def assign_ids(df: DataFrame, id_col: str, order: list[str], start: Column | int | DataFrame = 0,
               num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering rows from ``start + 1`` in ``order``.

    ``start`` may be an int, a literal column, or a one-row DataFrame with a
    ``start`` column (for example the largest stored id).
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) for c in order]
    ranged = (df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    # Range bounds come from a sample and differ when computed again, so the numbered rows are stored once.
    ranged = staged(ranged, "numbered")
    ranged = ranged.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    counts = ranged.groupBy("_pid").agg(F.count("*").alias("_cnt"))
    before = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"))
    out = ranged.join(F.broadcast(before), "_pid")
    if isinstance(start, DataFrame):
        out = (out.withColumn("_one", F.lit(1))
               .join(F.broadcast(start.select(F.col("start").cast("bigint").alias("_start"))
                                 .withColumn("_one", F.lit(1))), "_one")
               .drop("_one"))
        base = F.coalesce(F.col("_start"), F.lit(0))
    else:
        base = start if isinstance(start, Column) else F.lit(start)
    out = out.withColumn(id_col, (base + F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local") + 1)
                         .cast("bigint"))
    return out.drop("_pid", "_mid", "_local", "_before", "_start")


def group_medians(df: DataFrame, group: str, value: str) -> DataFrame:
    """(group, median): the exact median of ``value``, the mean of the two middle ones for an even number.

    All rows are numbered in order over many tasks, so no task holds a group.
    """
    numbered = assign_ids(df.where(F.col(value).isNotNull()).select(group, value), "n", [group, value])
    ends = numbered.groupBy(group).agg(F.min("n").alias("first"), F.max("n").alias("last"))
    middle = F.col("n").between(F.expr("(first + last) div 2"), F.expr("(first + last + 1) div 2"))
    return numbered.join(ends, group).where(middle).groupBy(group).agg(F.avg(value).alias("median"))
