"""Mix sources to target weights: hash-random order, distributed prefix sums, exact budgets, repeated epochs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vatio.llm.ranks import running_totals
from vatio.llm.text import WORD_PATTERN
from vatio.session import staged


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """(source, source_size, target) from ``sizes(source, size)``: shares of all words by weight, capped.

    Sources take the weights in turn, ordered by name with null last.  No
    target exceeds ``max_repeats`` times its source; what is over goes to the
    others by weight until none is above.  That end state is the level at
    which every open source gets level * weight, so sources are sorted by the
    level that fills them.  Works on one row for each source.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    per = (per.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                 ((F.row_number().over(named) - 1) % len(weights) + 1).cast("int")))
           .withColumn("cap", F.lit(max_repeats) * F.col("source_size"))
           .withColumn("full_at", F.col("cap") / F.col("weight")))
    filled = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    per = (per.withColumn("budget_left", F.sum("source_size").over(everyone)
                          - F.coalesce(F.sum("cap").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
           .withColumn("open_weight", F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing)))
           .withColumn("level", F.col("budget_left") / F.col("open_weight")))
    # The first source in this order that the level doesn't fill sets the level for itself and all after it.
    # From there on levels only fall, so it is the greatest.
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everyone)
    return per.select("source", "source_size",
                      F.least(F.col("cap").cast("double"), F.coalesce(level, F.lit(0.0)) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3,
                seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    Documents of a source are put in random order by a seeded hash of their
    id; the source is taken over and over in that order until its target is
    met, and the last document is cut at the exact word.  Returns doc_id,
    source, size, source_size, target, epochs (times the document is taken
    whole) and taken (words, repeats counted).  Null texts have size 0 and
    null sources are one source.  Repeated rows count on their own.  An empty
    table gives no rows.
    """
    sized = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               F.xxhash64(F.lit(seed), "doc_id").alias("key")), "mix-sizes")
    targets = source_targets(sized.select("source", "size"), weights, max_repeats)
    placed = running_totals(sized, ["source"], "key", "size", ["doc_id", "size"], "start")
    mixed = placed.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    part = F.greatest(F.lit(0), F.least("size", budget - whole * F.col("source_size") - F.col("start")))
    return mixed.select("doc_id", "source", "size", "source_size", "target", whole.alias("epochs"),
                        (whole * F.col("size") + part).cast("long").alias("taken"))


def documents_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes from every document, its source's size and its source's target."""
    mixed = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "epochs")
