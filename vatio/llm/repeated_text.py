"""Remove every byte that a long repeated string covers, wherever the string starts.

Only strings of one fixed length matter, so suffixes are ordered through that
depth at most, by passes over ever longer digits; a pass drops every suffix
whose digits no other has.  The first pass is cheap because it looks at few
suffixes: among the short grams inside a string the one with the least hash is
its anchor, equal strings have equal anchors, and neighbouring strings share
theirs.  Digit one is the anchor's gram, digit two all the text that the
anchor's strings cover.  What is still open is parted: digit three is the text
that neighbouring strings share, and the last digit is each single string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vatio.llm import text as T
from vatio.session import staged

LENGTH = 200
GRAM = 32
_PLACE_BITS = np.uint64(31)


def anchors(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """(first start, last start, place, gram hash, hash of all covered text) of the strings of each anchor."""
    n = len(data)
    if n < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    sums = T.prefix_hashes(data)
    places = np.arange(n - gram + 1)
    grams = T.span_hashes(sums, places, places + gram)
    low = (grams >> _PLACE_BITS << _PLACE_BITS) | places.astype(np.uint64)
    size, width = 1, length - gram + 1
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    if width > size:
        low = np.minimum(low[:size - width], low[width - size:])
    anchor = (low & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
    inside = np.arange(n - length + 1) + length <= np.repeat(offsets[1:], np.diff(offsets))[:n - length + 1]
    new = np.append(True, anchor[1:] != anchor[:-1])
    first = np.flatnonzero(inside & (new | np.append(True, ~inside[:-1])))
    last = np.flatnonzero(inside & (np.append(new[1:], True) | np.append(~inside[1:], True)))
    return first, last, anchor[first], grams[anchor[first]], T.span_hashes(sums, first, last + length)


def _anchor_rows(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """(row, start, more, before, gram, covered): an anchor's strings start at ``start`` and the ``more`` places after it.

    The anchor lies ``before`` bytes after ``start``.
    """
    def rows(batches):
        for b in batches:
            for row, data, offsets in T.text_slices(b.column("text")):
                first, last, place, grams, covered = anchors(data, offsets, length, gram)
                owner = np.searchsorted(offsets, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [b.column("row").take(pa.array(row + owner)), pa.array(first - offsets[owner], pa.int32()),
                     pa.array(last - first, pa.int32()), pa.array(place - first, pa.int32()),
                     pa.array(T.signed(grams)), pa.array(T.signed(covered))],
                    ["row", "start", "more", "before", "gram", "covered"])

    return docs.mapInArrow(rows, "row long, start int, more int, before int, gram long, covered long")


def _parts(docs: DataFrame, length: int, width: int) -> DataFrame:
    """(core, covered, row, span, alone): the strings of ``docs``' listed spans, in parts of ``width`` neighbours at most.

    Parts are counted from the anchor, so equal strings lie in parts of one
    number.  All strings that a part of this number can have share its core;
    ``covered`` is all the text of those it has.  A span is its strings'
    first start, the number of further ones, and the way to the anchor.
    """
    def rows(batches):
        for b in batches:
            lists, listed = b.column("spans"), b.column("spans").flatten()
            spans = listed.field("span").flatten().to_numpy().reshape(-1, 3).astype(np.int64)
            alone = listed.field("alone").to_numpy(zero_copy_only=False)
            at = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
            for row, data, offsets in T.text_slices(b.column("text")):
                here = slice(at[row], at[row + len(offsets) - 1])
                owner = np.repeat(np.arange(len(offsets) - 1), np.diff(at[row:row + len(offsets)]))
                start, more, before = spans[here].T
                count = before // width - (before - more) // width + 1
                which = np.repeat(np.arange(len(count)), count)
                number = (before // width)[which] - (np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count))
                far = np.minimum(before[which], number * width + width - 1)
                near = np.maximum((before - more)[which], number * width)
                place, base = (start + before)[which], offsets[owner[which]]
                sums, core = T.prefix_hashes(data), base + place - number * width
                cores = T.mix(T.span_hashes(sums, core, core - width + 1 + length) + number.astype(np.uint64))
                covered = T.span_hashes(sums, base + place - far, base + place - near + length)
                found = np.stack([place - far, far - near, far], axis=1).astype(np.int32)
                for i in range(0, len(which), 200_000):
                    part = slice(i, i + 200_000)
                    n = len(which[part])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(T.signed(cores[part])), pa.array(T.signed(covered[part])), b.column("row").take(pa.array(row + owner[which[part]])),
                         pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * 3, pa.int32()), pa.array(found[part].ravel())),
                         pa.array(alone[here][which[part]])], ["core", "covered", "row", "span", "alone"])

    return docs.mapInArrow(rows, "core long, covered long, row long, span array<int>, alone boolean")


def remove_repeated_text(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): each text without the bytes that repeated strings cover.

    A string is ``length`` consecutive UTF-8 bytes of one document; it is
    repeated if it also starts anywhere else in the corpus, the same document
    included.  Strings are judged on the input, and matches may overlap.
    ``kept`` has the other bytes, which may part a character.  Null texts are
    empty.  Two equal rows repeat each other.  An empty table gives no rows.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    # The anchors are found twice: that is cheaper than to store them all, as most grams occur once.
    found = _anchor_rows(keyed.select("row", "text"), length, gram)
    common = found.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    found = staged(found.join(common, "gram", "left_semi"), "text-common")

    covered = (found.groupBy("gram", "covered").agg(F.count("*").alias("n"), F.min(F.struct("row", "start", "more", "before")).alias("at")))
    covered = staged(covered, "text-covered")
    removed_by = lambda rows: rows.select("row", F.col("span")[0].alias("start"), (F.col("span")[0] + F.col("span")[1] + length).alias("end"))
    whole = (found.join(covered.where("n > 1").select("gram", "covered"), ["gram", "covered"], "left_semi")
             .select("row", "start", (F.col("start") + F.col("more") + length).alias("end")))
    # Strings of a text that occurs once may still repeat strings of another text around the same gram.
    open_ = covered.groupBy("gram").agg(F.count("*").alias("texts"), F.min("n").alias("least")).where("texts > 1 and least = 1")
    spans = (covered.join(open_.select("gram"), "gram", "left_semi")
             .select("at.row", F.array("at.start", "at.more", "at.before").alias("span"), (F.col("n") == 1).alias("alone")))

    def parts(spans: DataFrame, width: int) -> DataFrame:
        listed = spans.groupBy("row").agg(F.collect_list(F.struct("span", "alone")).alias("spans"))  # no more than the text has
        # Equal rows have no span alone, so they may both be read.  With doc_id, all joins share one shuffle of the texts.
        return _parts(keyed.join(listed, "row").select("doc_id", "row", "text", "spans"), length, width)

    # Most strings are settled in parts: no other text has the part's core, or another has all of the part.
    same = Window.partitionBy("core", "covered")
    judged = parts(spans, max(1, length // 6)).withColumn("n", F.count("*").over(same))
    still = F.col("alone") & (F.col("n") == 1)
    around = Window.partitionBy("core")
    left = (judged.withColumn("place", F.row_number().over(same.orderBy("row", "span"))).withColumn("still", still)
            .withColumn("texts", F.count(F.when(F.col("place") == 1, 1)).over(around)).withColumn("open", F.max("still").over(around))
            .where("place = 1 and texts > 1 and open").select("row", "span", F.col("still").alias("alone")))
    again = removed_by(judged.where("n > 1 and alone")).unionByName(removed_by(
        parts(left, 1).withColumn("n", F.count("*").over(same)).where("n > 1 and alone")))
    removed = (whole.unionByName(again).groupBy("row")
               .agg(F.collect_list(F.struct("start", "end")).alias("removed")))  # no more than the text has places

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lists, listed = b.column("removed"), b.column("removed").flatten()
            start, end = (listed.field(i).to_numpy(zero_copy_only=False) for i in range(2))
            at = np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy()))
            for row, data, offsets in T.text_slices(b.column("text")):
                n = len(offsets) - 1
                base = np.repeat(offsets[:-1], np.diff(at[row:row + n + 1]))
                edge = np.zeros(len(data) + 1, np.int64)
                np.add.at(edge, start[at[row]:at[row + n]] + base, 1)
                np.add.at(edge, end[at[row]:at[row + n]] + base, -1)
                gone = np.cumsum(edge)[:-1] > 0
                begins = gone & ~np.append(False, gone[:-1])
                begins[offsets[:-1][offsets[:-1] < len(data)]] = gone[offsets[:-1][offsets[:-1] < len(data)]]
                per = lambda where: np.diff(np.append(0, np.cumsum(where))[offsets])
                kept = np.append(0, np.cumsum(~gone))[offsets]
                yield pa.RecordBatch.from_arrays(
                    [b.column("doc_id").slice(row, n), pa.array(np.diff(offsets)), pa.array(per(gone)), pa.array(per(begins)),
                     pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(kept.astype(np.int64)),
                                                                             pa.py_buffer(data[~gone].tobytes())]).cast(pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return keyed.join(removed, "row", "left").select("doc_id", "text", "removed").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_repeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats 200-byte strings, and the checksum of what is left."""
    left = remove_repeated_text(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
