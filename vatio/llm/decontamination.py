"""Find benchmark passages in documents by winnowing.

Both sides keep the least hash of the word grams in every window of grams.  A
run of words that a document shares with an item thus has a kept gram in
common, whatever surrounds it.  Kept grams are joined, and each hit is then
extended word by word to both sides, which also settles equal hashes of
different words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.session import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: All ASCII characters but digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GRAM = 5
SPREAD = 1024
MARKS = "array<struct<size:int,at:int,hash:bigint,lead:int,near:array<string>>>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text as they stand there; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def folded(words: Column) -> Column:
    """Words with small letters for A to Z."""
    return F.transform(words, lambda w: F.translate(w, UPPER, LOWER))


def kept_grams(words: Column, hashes: Column, size: int) -> Column:
    """The grams that winnowing keeps, so that every run of ``size`` words has one inside it.

    Each comes with its place ``at`` and ``near``: its words, ``lead`` words
    before them and those after, as far as a run that holds it can reach.
    """
    gram = min(GRAM, size)
    reach = size - gram

    def mark(least: Column, grams: Column) -> Column:
        def kept(hash_: Column, i: Column) -> Column:
            # No window's least hash is above that of a gram inside it, so the greatest one tells whether it is the least of any.
            is_least = hash_ == F.greatest(*[F.get(least, i - j) for j in range(reach + 1)], least[i])
            lead = F.least(i, F.lit(reach))
            return F.when(is_least, F.struct(F.lit(size).alias("size"), i.alias("at"), hash_.alias("hash"), lead.alias("lead"),
                                             F.slice(words, i - lead + 1, lead + gram + reach).alias("near")))
        return F.array_compact(F.transform(grams, kept))

    def winnow(grams: Column) -> Column:
        least = F.transform(grams, lambda hash_, i: F.least(hash_, *[F.get(grams, i + j) for j in range(reach + 1)]))
        return bound(least, lambda found: mark(found, grams))

    grams = F.transform(F.sequence(F.lit(0), F.size(hashes) - gram), lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(gram)]))
    return F.when(F.size(hashes) >= gram, bound(grams, winnow)).otherwise(F.array().cast(MARKS))


def marks_of(words: Column, sizes: list[int]) -> Column:
    """The kept grams for runs of each size.  Letters of all alphabets count as small ones here, which can only add hits."""
    return bound(F.transform(words, lambda w: F.xxhash64(F.lower(w))), lambda hashes: F.concat(
        F.array().cast(MARKS), *[kept_grams(words, hashes, n) for n in sizes]))


def agreeing(a: Callable[[int], Column], b: Callable[[int], Column]) -> Column:
    """How many of the first GRAM words are equal on both sides; a missing word ends the run."""
    differ = lambda i: ~F.coalesce(a(i) == b(i), F.lit(False))
    out = F.when(differ(0), 0)
    for i in range(1, GRAM):
        out = out.when(differ(i), i)
    return out.otherwise(GRAM)


def benchmark_hits(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """The documents with what they share with benchmark ``items`` (item_id, text).

    A document (doc_id, text) shares a passage if it has ``size`` consecutive
    words of an item, or all words of an item that has fewer; ``size`` is 10 at
    most.  All columns stay; added are ``n_words``, ``spans`` (first word and
    the one after the last of each shared run; they may overlap), ``n_hit``
    (words inside any span) and ``items`` (the ids of the items found, least
    first).

    A null or empty text has no words and shares nothing, as does an item
    without words.  An item without an id marks words but isn't listed; equal
    ids are listed once.  Rows equal in doc_id and text get equal results.  An
    empty table gives no rows; without items nothing is found.
    """
    if not 1 <= size <= 2 * GRAM:
        raise ValueError(f"size must be between 1 and {2 * GRAM}")
    docs = docs.drop("n_words", "spans", "n_hit", "items")
    row = "_row"
    while row in docs.columns:
        row += "_"
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))

    worded = items.select("item_id", words_of(F.col("text")).alias("words")).withColumn("size", F.least(F.size("words"), F.lit(size)))
    sizes = sorted(r["size"] for r in worded.where("size > 0").select("size").distinct().collect())  # 1 to size at most
    own = F.coalesce(*[F.when(F.col("size") == n, marks_of(F.col("words"), [n])) for n in sizes], F.array().cast(MARKS))
    known = staged(worded.select("item_id", F.inline(own)).withColumn("near", folded(F.col("near")))
                   .groupBy("size", "hash", "lead", "near").agg(F.collect_set("item_id").alias("items"))
                   .withColumn("passage", F.monotonically_increasing_id()), "benchmark-passages")

    # A mark of size 0 carries the number of words, so that texts are read and split once.  Its hash only spreads these marks.
    def marks(words: Column) -> Column:
        count = F.struct(F.lit(0).alias("size"), F.size(words).alias("at"), (F.size(words) % SPREAD).cast("long").alias("hash"), F.lit(0).alias("lead"),
                         F.array().cast("array<string>").alias("near"))
        return F.concat(F.array(count), marks_of(words, sizes))

    # Stored on their own, so that their true size decides whether they are broadcast.
    wanted = staged(known.select("size", "hash").distinct().union(docs.sparkSession.range(SPREAD).selectExpr("0", "id")), "benchmark-grams")
    found = staged(keyed.select(F.col(row).alias("row"), F.inline(bound(words_of(F.col("text")), marks)))
                   .join(wanted, ["size", "hash"], "left_semi"), "shared-grams")

    passages = known.select("passage", "size", "hash", F.col("lead").alias("item_lead"), F.col("near").alias("item_near"))
    gram = F.least("size", F.lit(GRAM))
    before = lambda side: lambda i: F.get(f"{side}near", F.col(f"{side}lead") - 1 - i)
    after = lambda side: lambda i: F.get(f"{side}near", F.col(f"{side}lead") + gram + i)
    same = F.slice("near", F.col("lead") + 1, gram) == F.slice("item_near", F.col("item_lead") + 1, gram)
    shared = staged(found.where("size > 0").withColumn("near", folded(F.col("near"))).join(passages, ["size", "hash"]).where(same)
                    .withColumn("left", agreeing(before(""), before("item_"))).withColumn("right", agreeing(after(""), after("item_")))
                    .where(F.col("left") + F.col("right") + gram >= F.col("size"))
                    .select("row", "passage", (F.col("at") - F.col("left")).alias("start"), (F.col("at") + gram + F.col("right")).alias("end")),
                    "shared-passages")

    spans = shared.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    ids = (shared.select("row", "passage").distinct().join(known.select("passage", "items"), "passage")
           .select("row", F.explode("items").alias("item_id")).distinct()
           .groupBy("row").agg(F.array_sort(F.collect_list("item_id")).alias("items")))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda done, span: F.struct(
        (done["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["end"]))).alias("n"),
        F.greatest(done["end"], span["end"]).alias("end")))["n"]
    counts = found.where("size = 0").groupBy("row").agg(F.max("at").cast("long").alias("n_words"))
    result = counts.join(spans, "row", "left").join(ids, "row", "left").withColumnRenamed("row", row)
    no_ids = F.array().cast(f"array<{items.schema['item_id'].dataType.simpleString()}>")
    return (keyed.join(result, row).drop(row)
            .withColumn("spans", F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")))
            .withColumn("n_hit", covered.cast("long")).withColumn("items", F.coalesce("items", no_ids)))


def documents_benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the number of its words that stand in benchmark passages, and a checksum of the items found."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet").select("item_id", "text")
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return benchmark_hits(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
