"""Remove multi-line text that repeats across the corpus.

Texts are cut into chunks of lines where a rolling hash over the hashes of
neighbouring lines says so.  A cut depends only on the lines beside it, so a
passage is cut alike wherever it stands.  Chunks don't overlap: each is kept or
removed whole, and the first copy always stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.session import staged

WHITE = " \t\n\x0b\f\r"
#: Shorter chunks, such as the closing brackets that end many files, are never removed.
MIN_CHARS = 40


def _bound(value: Column, use) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def lines_of(text: Column) -> Column:
    """Array of (lines, text) that together are the whole text: each line with the blank lines after it."""
    return F.transform(F.split(text, r"\n(?=[^\S\n]*\S)", -1), lambda line: F.struct(
        (F.regexp_count(line, F.lit("\n")) + 1).alias("lines"), line.alias("text")))


def chunks_of(text: Column) -> Column:
    """Array of (lines, text, bare) chunks that together are the whole text, each of two lines or more if the text has them.

    ``bare`` is the text without blank lines and without white space at the lines' ends.
    """
    def cut(lines: Column, bare: Column, hashes: Column) -> Column:
        n = F.size(lines)

        def is_end(i: Column) -> Column:
            # The hash is least among its neighbours, so two cuts are never side by side.
            inside = (i >= 2) & (i <= n - 2) & (F.get(hashes, i - 1) < F.get(hashes, i - 2)) & (F.get(hashes, i - 1) <= F.get(hashes, i))
            return (i == n) | F.coalesce(inside, F.lit(False))

        def chunk(ends: Column, end: Column, k: Column) -> Column:
            start = F.coalesce(F.get(ends, k - 1), F.lit(0))
            own = F.slice(lines, start + 1, end - start)
            return F.struct(F.aggregate(own, F.lit(0), lambda total, line: total + line["lines"]).alias("lines"),
                            F.array_join(F.transform(own, lambda line: line["text"]), "\n").alias("text"),
                            F.array_join(F.slice(bare, start + 1, end - start), "\n").alias("bare"), (end - start).alias("size"))

        ends = F.filter(F.sequence(F.lit(1), n), is_end)
        return _bound(ends, lambda found: F.transform(found, lambda end, k: chunk(found, end, k)))

    def hashed(lines: Column) -> Column:
        bare = F.transform(lines, lambda line: F.rtrim(line["text"], F.lit(WHITE)))
        return _bound(bare, lambda b: _bound(F.transform(b, lambda line: F.xxhash64(line)), lambda hashes: cut(lines, b, hashes)))

    return _bound(lines_of(text), hashed)


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """The documents without chunks of lines that stand earlier in the corpus.

    "Earlier" is a smaller doc_id, or further up in the same document.  Blank
    lines and white space at a line's end don't count in the comparison;
    blank lines go with the line before them.  Every text that is removed
    still stands whole where its first copy is.  Chunks of one line or of
    fewer than 40 characters stay.

    All columns stay; ``text`` loses the repeated chunks and ``removed_lines``
    counts their lines.  A document that only has such chunks keeps an empty
    text.  Null and empty texts stay as they are.  Rows equal in doc_id and
    text count as one document and get equal results.  An empty table gives
    no rows.
    """
    docs = docs.drop("removed_lines")
    # Longer than all names of the table, so that none can clash.
    row, gone, rest = (name.ljust(max(map(len, docs.columns)) + 1, "_") for name in ("_row", "_gone", "_rest"))
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    texts = keyed.where(F.col("text").contains("\n")).select("doc_id", F.col(row).alias("row"), "text")
    place = F.struct("doc_id", "row", "at")
    hashes = staged(texts.select("doc_id", "row", F.posexplode(F.transform(chunks_of(F.col("text")), lambda chunk: F.when(
        (chunk["size"] > 1) & (F.length(chunk["bare"]) >= MIN_CHARS), F.xxhash64(chunk["bare"])))).alias("at", "hash")).where("hash is not null"),
        "chunk-hashes")
    again = hashes.groupBy("hash").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low <> high").select("hash")
    found = hashes.join(again, "hash", "left_semi").groupBy("row").agg(F.collect_set("at").alias("found"))

    # Equal hashes are only a hint: the chunks themselves are compared.
    def at_found(chunks: Column) -> Column:
        return F.transform("found", lambda at: F.struct(at.alias("at"), chunks[at]["bare"].alias("bare")))

    copies = texts.join(found, "row").select("doc_id", "row", F.inline(_bound(chunks_of(F.col("text")), at_found)))
    first = copies.groupBy("bare").agg(F.min(place).alias("first"))
    removed = (copies.join(first, "bare").where(place != F.col("first"))
               .groupBy(F.col("row").alias(row)).agg(F.collect_set("at").alias(gone)))

    def left(chunks: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(chunks) - 1), F.col(gone))
        return F.struct(F.array_join(F.transform(kept, lambda i: chunks[i]["text"]), "\n").alias("text"),
                        F.aggregate(gone, F.lit(0), lambda n, i: n + chunks[i]["lines"]).alias("removed"))

    joined = keyed.join(removed, row, "left").withColumn(rest, F.when(F.col(gone).isNotNull(), _bound(chunks_of(F.col("text")), left)))
    return joined.select(*[F.coalesce(F.col(rest)["text"], "text").alias("text") if c == "text" else F.col(c) for c in docs.columns],
                         F.coalesce(F.col(rest)["removed"], F.lit(0)).alias("removed_lines"))


def documents_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without repeated multi-line text, and how many lines went."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_chunks(docs)
