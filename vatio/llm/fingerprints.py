"""I-Match fingerprints over randomised lexicons.

A lexicon keeps terms within a band of inverse document frequency.  Each
fingerprint part hashes a text's sorted distinct terms that fall in one random
subset of the lexicon.  Subsets are nested, and a text uses the smallest one
that holds any of its terms, so short and long texts both compare on few terms.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.llm import text as T

PARTS = 64
#: Terms share this many frequency counters, so the lexicon has a fixed size at any scale.
COUNTERS = 1 << 18
IDF_BAND = (2.0, 14.0)
_TERM_BITS = 44


def text_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, term) for the sorted distinct terms of each text; terms are 44-bit word hashes."""
    starts, ends, first = T.word_spans(data, offsets)
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(first))
    words = T.span_hashes(T.prefix_hashes(data, T.FOLDED_VALUES), starts, ends) >> np.uint64(64 - _TERM_BITS)
    both = np.unique(owner << np.uint64(_TERM_BITS) | words)
    return (both >> np.uint64(_TERM_BITS)).astype(np.int64), both & np.uint64(2**_TERM_BITS - 1)


def _counter(terms: np.ndarray) -> np.ndarray:
    return (terms % np.uint64(COUNTERS)).astype(np.int64)


def lexicon(docs: DataFrame, band: tuple[float, float] = IDF_BAND) -> np.ndarray:
    """Which counters hold terms within the band, over all documents."""
    def count(batches):
        total = np.zeros(COUNTERS + 1, np.int64)
        for b in batches:
            total[-1] += b.num_rows
            for _, data, offsets in T.text_slices(b.column("text")):
                total[:-1] += np.bincount(_counter(text_terms(data, offsets)[1]), minlength=COUNTERS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], ["counter", "n"])

    counts = docs.select("text").mapInArrow(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    df = np.zeros(COUNTERS + 1)
    df[counts["counter"]] = counts["n"]
    idf = np.log(max(df[-1], 1) / np.maximum(df[:-1], 1))
    return (df[:-1] > 0) & (idf >= band[0]) & (idf <= band[1])


def fingerprints(texts: pa.Array, kept: np.ndarray, parts: int = PARTS) -> np.ndarray:
    """A row of ``parts`` 16-bit hashes for each text; all 0 for a text without words.

    A text without any term of the lexicon uses all of its terms.
    """
    seeds = T.mix(np.arange(1, parts + 1, dtype=np.uint64))
    out = np.zeros((len(texts), parts), np.uint16)
    for row, data, offsets in T.text_slices(texts, 500_000):
        owner, terms = text_terms(data, offsets)
        inside = kept[_counter(terms)]
        some = np.bincount(owner[inside], minlength=len(offsets) - 1) > 0
        use = inside | ~some[owner]
        owner, terms = owner[use], terms[use]
        if not len(terms):
            continue
        begin = np.flatnonzero(np.diff(owner, prepend=-1))
        drawn = (terms[:, None] + seeds) * np.uint64(0xD6E8FEB86659FD93)
        drawn = (drawn ^ drawn >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        least = np.minimum.reduceat(drawn, begin, axis=0)
        # The smallest subset with a term: all draws below the next power of two above the least draw.
        edge = np.ldexp(1.0, np.frexp(least.astype(np.float64))[1])
        size = np.diff(np.append(begin, len(owner)))
        member = drawn < np.repeat(edge, size, axis=0)
        hashed = T.mix(np.add.reduceat(np.where(member, drawn >> np.uint64(3), np.uint64(0)), begin, axis=0))
        out[row + owner[begin]] = (hashed >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal parts, 0 to 1."""
    return (a == b).mean(1)


def with_next_document(docs: DataFrame, partitions: int) -> DataFrame:
    """(part, copy, doc_id, text): ranges of doc_id, each followed by a copy of the document that comes after it.

    Documents run by descending doc_id, null last, and the first follows the
    last.  Rows of a part are in that order, the copy at its end.
    """
    docs = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("double"), F.lit(-math.inf)).alias("place"))
    finite = docs.where(F.col("doc_id").isNotNull())
    cuts = sorted(set(finite.approxQuantile("place", [i / partitions for i in range(1, partitions)], 0.2 / partitions)))
    cuts = cuts or [0.0]  # no document has an id
    parted = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="place", outputCol="part").transform(docs)
    parted = parted.withColumn("part", (len(cuts) - F.col("part")).cast("int"))
    heads = {r.part: r.head for r in parted.groupBy("part").agg(F.max("place").alias("head")).collect()}  # one row a part
    order = sorted(heads)
    follows = [(heads[after], part) for part, after in zip(order, order[1:] + order[:1])]
    heads = docs.sparkSession.createDataFrame(follows, "place double, before int")
    whose = F.struct("part", F.lit(False).alias("copy"))
    again = F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("part"), F.lit(True).alias("copy")))
    rows = (parted.join(F.broadcast(heads), "place", "left")  # one row a part
            .withColumn("to", F.explode(F.array_compact(F.array(whose, again)))).select("to.*", "doc_id", "text"))
    return (rows.repartitionById(len(cuts) + 1, F.col("part"))
            .sortWithinPartitions("part", "copy", F.col("doc_id").desc_nulls_last(), "text"))


def edited_fingerprints(docs: DataFrame, band: tuple[float, float] = IDF_BAND) -> DataFrame:
    """Each document's fingerprint beside those of its edited text and of the next document.

    The edited text has its last third of characters replaced by the first as
    many of the next document, by descending doc_id.  Null texts are empty,
    and two texts without words are alike.  A lone document is its own next.
    An empty table gives no rows.
    """
    kept = docs.sparkSession.sparkContext.broadcast(np.packbits(lexicon(docs, band)))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.unpackbits(kept.value).view(bool)
        held: list[tuple[int, int | None, str]] = []
        size, closed = 0, False
        for batch in batches:
            for part, copy, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("part", "copy", "doc_id", "text"))):
                if closed and copy:
                    continue  # further rows with the id of a part's first document
                held.append((part, doc_id, text or ""))
                size, closed = size + len(held[-1][2]), copy
                if copy or size > T.SLICE_BYTES:
                    if len(held) > 1:
                        yield compared(held, words)
                    held = [] if copy else held[-1:]
                    size = 0

    def compared(held: list, words: np.ndarray) -> pa.RecordBatch:
        texts = [t for _, _, t in held]
        edited = [t[:len(t) - len(t) // 3] + after[:len(t) // 3] for t, after in zip(texts, texts[1:])]
        own, new = fingerprints(pa.array(texts, pa.string()), words), fingerprints(pa.array(edited, pa.string()), words)
        text_of = lambda f: pa.array([r.tobytes().hex() for r in f.astype(">u2")])
        return pa.RecordBatch.from_arrays(
            [pa.array([i for _, i, _ in held[:-1]], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
             pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]), text_of(own[:-1]), text_of(new),
             pa.array(likeness(own[:-1], new)), pa.array(likeness(own[:-1], own[1:]))],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return with_next_document(docs, parts).mapInArrow(
        rows, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")


def documents_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document, of its edited text, and how alike they and the next document's are."""
    return edited_fingerprints(spark.read.parquet(f"{sf_dir}/documents.parquet"))
