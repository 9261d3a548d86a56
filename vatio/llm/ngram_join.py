"""Exact Jaccard join of documents on word n-grams, with PartEnum signatures.

Sets are grouped in bands of like size.  Two sets of a band that are similar
enough differ in at most k n-grams, so when the hash domain is parted into
more than k ranges, some range holds the same n-grams in both.  The hash of a
range's n-grams is a signature, and similar sets share at least one.  Equal
sets count once, and within a signature's members only pairs that aren't
connected yet are compared.  Texts are smaller than their n-grams' hashes, so
a pair is judged by its two texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vatio.llm import text as T
from vatio.operators.graph import connected_components
from vatio.session import staged

MAX_SET = 2**40
#: Longs of a set's parity bits; see ``parities``.
PARITY_LONGS = 8


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct n-gram hashes) of each text; A to Z count as a to z.

    A text with fewer than ``words`` words has its whole sequence as one n-gram, one without words an empty set.
    """
    for row, data, offsets in T.text_slices(column):
        starts, ends, first = T.word_spans(data, offsets)
        hashes = T.span_hashes(T.prefix_hashes(data, T.FOLDED_VALUES), starts, ends)
        runs = T.windows(hashes, words)
        for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
            if b - a >= words:
                yield row + i, np.unique(runs[a:b - words + 1])
            else:
                yield row + i, T.windows(hashes[a:b], b - a) if b > a else hashes[:0]


class Bands:
    """Set sizes in bands, and the signatures of a set for each band its partners may be in."""

    def __init__(self, percent: int):
        self.percent, self.top = percent, [0]
        while self.top[-1] < MAX_SET:
            self.top.append(max(self.top[-1] + 1, self.top[-1] * 135 // 100))

    def most_differing(self, top: int) -> int:
        """Most n-grams in which two sets of at most ``top`` n-grams can differ and still be similar enough."""
        return 2 * top * (100 - self.percent) // (100 + self.percent)

    def signatures(self, grams: np.ndarray) -> np.ndarray:
        """``grams`` are sorted, so a range of the hash domain is a run of them.

        A set needs only its least signatures, one more than can differ from
        any partner's: the least that both have is among them in either.
        """
        n, found = len(grams), []
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(T.mix(grams + np.uint64(1)), dtype=np.uint64)])
        band = int(np.searchsorted(self.top, n))
        while self.top[band - 1] * self.percent < 100 * n:
            k = self.most_differing(self.top[band])
            if k:  # else only equal sets are similar enough
                ranges = k + 1 + -(-(k + 1) // 10)
                edges = np.searchsorted(grams, np.arange(1, ranges, dtype=np.uint64) * np.uint64(2**64 // ranges))
                edges = np.concatenate([[0], edges, [n]])
                names = T.mix(np.arange(ranges, dtype=np.uint64) + np.uint64(band << 40))
                keys = T.mix(sums[edges[1:]] - sums[edges[:-1]] + names)
                filled = edges[1:] > edges[:-1]
                # Ranges without n-grams matter only if so few are filled that all of those may differ.
                partner = min(self.top[band], 100 * n // self.percent)
                most = (n + partner) * (100 - self.percent) // (100 + self.percent)
                found.append(np.sort(keys[filled])[:most + 1] if filled.sum() > k else keys)
            band += 1
        return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _set_key(grams: np.ndarray) -> int:
    return int(T.mix(T.mix(grams).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])


def parities(grams: np.ndarray) -> np.ndarray:
    """For each of 512 ranges of the hash domain, whether it holds an odd number of the set's n-grams.

    Where the bits of two sets differ, so does at least one n-gram: the sets
    differ in no fewer n-grams than bits.
    """
    odd = np.bincount((grams >> np.uint64(55)).astype(np.int64), minlength=64 * PARITY_LONGS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_key) of each document; the key is null for an empty set."""
    def sets(batches):
        for b in batches:
            found = [(len(g), _set_key(g) if len(g) else None) for _, g in shingle_sets(b.column("text"), words)]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array([n for n, _ in found], pa.int64()),
                                              pa.array([k for _, k in found], pa.int64())], ["doc_id", "n_shingles", "set_key"])

    return docs.select("doc_id", "text").mapInArrow(sets, "doc_id long, n_shingles long, set_key long")


def _signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(signature, set_key), one row for each signature of each set; a set that many tasks meet comes from each."""
    bands = Bands(percent)

    def rows(batches):
        seen = set()
        for b in batches:
            keys, found, size = [], [], 0
            for _, grams in shingle_sets(b.column("text"), words):
                if len(grams) and (key := _set_key(grams)) not in seen:
                    seen.add(key)
                    found.append(bands.signatures(grams))
                    keys.append(np.full(len(found[-1]), key))
                    size += len(keys[-1])
                if size > 200_000:
                    yield _pairs(found, keys)
                    keys, found, size = [], [], 0
            if size:
                yield _pairs(found, keys)

    def _pairs(found, keys):
        return pa.RecordBatch.from_arrays([pa.array(T.signed(np.concatenate(found))), pa.array(np.concatenate(keys), pa.int64())],
                                          ["signature", "set_key"])

    return docs.select("text").mapInArrow(rows, "signature long, set_key long")


def _texts(docs: DataFrame, words: int) -> DataFrame:
    """(set_key, size, parity, text) of each document that has words."""
    def rows(batches):
        for b in batches:
            found = [(i, _set_key(g), len(g), parities(g)) for i, g in shingle_sets(b.column("text"), words) if len(g)]
            if found:
                at, keys, sizes, parity = zip(*found)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * PARITY_LONGS, pa.int32()), pa.array(np.concatenate(parity)))
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), lists,
                                                  b.column("text").take(pa.array(at))], ["set_key", "size", "parity", "text"])

    return docs.select("text").mapInArrow(rows, "set_key long, size long, parity array<long>, text string")


def _similar(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, by their texts' n-grams."""
    def rows(batches):
        for b in batches:
            alike = []
            for (_, x), (_, y) in zip(shingle_sets(b.column("a_text"), words), shingle_sets(b.column("b_text"), words)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                alike.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([b.column("a"), b.column("b")], ["a", "b"]).filter(pa.array(alike, pa.bool_()))

    of = lambda side: texts.select(F.col("set_key").alias(side), F.col("text").alias(f"{side}_text"))
    return pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "a_text", "b_text").mapInArrow(rows, "a long, b long")


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents that Jaccard similarity of word n-grams links, directly or through others.

    Two documents are linked when their sets share at least ``percent`` of
    the n-grams that either has.  Returns doc_id, n_shingles and component_id,
    the least doc_id of the group.  Documents without words, or without text,
    have 0 n-grams and are linked with nothing.  Rows that repeat a doc_id are
    one document each in the result, and share the least id.  An empty table
    gives no rows.
    """
    sets = staged(_sets(docs, words), "ngram-sets")
    members = _signatures(docs, words, percent)
    bucket = Window.partitionBy("signature")
    members = (members.withColumn("low", F.min("set_key").over(bucket)).withColumn("high", F.max("set_key").over(bucket))
               .where("low <> high").select("signature", "set_key").distinct())
    members = staged(members, "ngram-members")

    # Only sets that share a signature are needed again, once for each distinct set.
    shared = members.groupBy("set_key").agg(F.count("*").alias("shared"))
    chosen = sets.join(shared, "set_key", "left_semi").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    texts = staged(_texts(docs.join(chosen, "doc_id", "left_semi").select("doc_id", "text").distinct(), words), "ngram-texts")
    # Sets that share most of their signatures come first: they are in the middle of their group.
    met = staged(texts.select("set_key", "size", "parity").dropDuplicates(["set_key"]).join(shared, "set_key")
                 .select("set_key", "size", "parity", (-F.col("shared") / F.col("size")).alias("own")), "ngram-met")

    sizes = F.col("size") + F.col("a_size")
    differing = sum(F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("a_parity")[i])) for i in range(PARITY_LONGS))
    possible = ((100 * F.least("size", "a_size") >= percent * F.greatest("size", "a_size"))
                & (differing * (100 + percent) <= (100 - percent) * sizes))
    of_first = lambda rows: rows.select(*[F.col(c).alias(f"a_{c}") for c in rows.columns])
    similar = lambda pairs: staged(_similar(staged(pairs.select(F.col("a_set_key").alias("a"), F.col("set_key").alias("b")).distinct(),
                                                   "ngram-pairs"), texts, words, percent), "ngram-links")

    # First each set is compared with one other: the most central one of all its signatures.  Most groups are whole after that.
    central = Window.partitionBy("signature").orderBy("own", "set_key")
    members = members.join(met.select("set_key", "own"), "set_key")
    pairs = (members.withColumn("hub", F.first(F.struct("own", "set_key")).over(central)).groupBy("set_key").agg(F.min("hub").alias("hub"))
             .select(F.col("hub.set_key").alias("a_set_key"), "set_key").where("a_set_key <> set_key")
             .join(met, "set_key").join(of_first(met), "a_set_key").where(possible))
    groups = connected_components(similar(pairs)).withColumnRenamed("id", "set_key")
    component = staged(met.join(groups, "set_key", "left").select("set_key", F.coalesce("component", "set_key").alias("component")), "ngram-groups")

    # Then a growing block of each signature's members is compared with the rest, but never two in one group.
    ranked, done, block = members.withColumn("place", F.row_number().over(central)).drop("own"), 0, 16
    while True:
        known = ranked.join(component, "set_key")
        spread = known.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max("place").alias("last"))
        still = spread.where((F.col("low") != F.col("high")) & (F.col("last") > done + 1)).select("signature")
        known = staged(known.join(still, "signature", "left_semi"), "ngram-open")
        if known.isEmpty():
            break
        open_ = known.join(met.select("set_key", "size", "parity"), "set_key")
        hubs = of_first(open_.where((F.col("place") > done) & (F.col("place") <= done + block)))
        found = similar(open_.join(hubs, (F.col("signature") == F.col("a_signature")) & (F.col("component") != F.col("a_component"))
                                   & (F.col("place") > F.col("a_place")) & possible))
        if not found.isEmpty():
            # Groups that a link ties together become one.
            of = lambda side: component.select(F.col("set_key").alias(side), F.col("component").alias(f"{side}_group"))
            tied = connected_components(found.join(of("a"), "a").join(of("b"), "b").select(F.col("a_group").alias("a"), F.col("b_group").alias("b")))
            component = staged(component.join(tied.select(F.col("id").alias("component"), F.col("component").alias("whole")), "component", "left")
                               .select("set_key", F.coalesce("whole", "component").alias("component")), "ngram-groups")
        ranked, done, block = known.drop("component"), done + block, block * 64
    rep = sets.join(component, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set_key").isNotNull(), F.coalesce("component", "set_key")).alias("component"))
    least = rep.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rep.join(least, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def documents_ngram_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their distinct four-word runs."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=4, percent=85)
