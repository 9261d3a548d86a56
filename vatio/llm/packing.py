"""Pack documents into fixed windows: a least-squares plan of length combinations, then a greedy fill.

Documents are cut into full windows and one rest.  Few combinations of rests
that fill a window exactly are tried for every length; non-negative least
squares gives how often to use each, against the histogram of rests.  What is
left over is laid end to end and cut at the window's edge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.llm import text as T
from vatio.llm.ranks import running_totals
from vatio.llm.tokens import SLICE_BYTES, encoder, shared_tokenizer, tokenizer_path, with_end
from vatio.session import staged

WINDOW = 1024
PIECE = "doc_id long, start long, length int, doc_tokens long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """Each document's ids, with ``end_id`` last, cut into full windows and one shorter rest.

    ``ids`` has them as little-endian 32-bit integers.
    """
    vocabulary = shared_tokenizer(docs.sparkSession.sparkContext, tokenizer)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in T.text_slices(batch.column("text"), SLICE_BYTES):
                ids, at = with_end(*encoder(vocabulary).encode(data, offsets), end_id)
                size = np.diff(at)
                count = -(-size // window)
                doc = np.repeat(np.arange(len(size)), count)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * window
                ends = 4 * np.append(at[doc] + start, at[-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(size)).take(pa.array(doc)), pa.array(start),
                     pa.array(np.diff(ends) // 4, pa.int32()), pa.array(size[doc]),
                     pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc), [
                         None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))]).cast(pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECE)


def window_plan(counts: np.ndarray, sweeps: int = 60) -> list[tuple[tuple[int, ...], int]]:
    """[(lengths that fill a window, times)] for ``counts[length]`` rests; uses no more than there are.

    Tries, for each length, its complement, and its double or a power of two
    with the third length that completes them.  The repeats solve the
    non-negative least squares problem by coordinate descent, then are
    rounded down and kept within what is left.
    """
    window = len(counts)
    have = [int(x) for x in np.flatnonzero(counts)]
    steps = [1 << k for k in range(4, window.bit_length() - 1)]
    combos = {tuple(sorted((a, window - a))) for a in have}
    combos |= {tuple(sorted((a, b, window - a - b))) for a in have for b in [a, *steps] if a + b < window}
    combos |= {(window // k,) * k for k in (4, 8) if window % k == 0}
    combos = [c for c in sorted(combos, key=lambda c: (len(c), c)) if all(counts[x] for x in c)]
    left, times = counts.astype(float), np.zeros(len(combos))
    uses = [[(x, c.count(x)) for x in set(c)] for c in combos]
    for _ in range(sweeps):
        moved = 0.0
        for i, use in enumerate(uses):
            step = max(-times[i], sum(left[x] * m for x, m in use) / sum(m * m for _, m in use))
            times[i] += step
            moved = max(moved, abs(step))
            for x, m in use:
                left[x] -= m * step
        if moved < 0.25:
            break
    spare, plan = counts.astype(np.int64), []
    for i in np.argsort(-times, kind="stable"):
        n = min([int(times[i]), *(int(spare[x]) // m for x, m in uses[i])])
        if n > 0:
            plan.append((combos[i], n))
            for x, m in uses[i]:
                spare[x] -= m * n
    return plan


def _slots(plan: list[tuple[tuple[int, ...], int]], counts: np.ndarray) -> list[tuple]:
    """(length, first rank, last rank, first sequence, offset, step) for each run of equal rests.

    Rests of one length are used by rank: first by the plan's windows, each at
    a fixed offset, then by the fill, which goes on ``step`` tokens at a time.
    """
    used, first, rows = np.zeros(len(counts), np.int64), 0, []
    for combo, n in plan:
        offset = 0
        for x in combo:
            rows.append((x, int(used[x]), int(used[x]) + n, first, offset, 0))
            used[x] += n
            offset += x
        first += n
    position = first * len(counts)
    for x in np.flatnonzero(counts > used):
        n = int(counts[x] - used[x])
        rows.append((int(x), int(used[x]), int(counts[x]), 0, position, int(x)))
        position += n * int(x)
    return rows


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Give every piece a sequence and an offset in it; a rest at a window's edge is cut in two.

    Sequences have no gaps between pieces, and all but the last are full.
    Sequences 0, 1, ... hold the rests; full windows follow, numbered without
    gaps in each partition of the stored pieces.  ``pieces`` is as made by
    ``token_pieces`` and should be a stored table; it may be empty.
    """
    spark = pieces.sparkSession
    narrow = pieces.where(F.col("length") < window).select("doc_id", "start", "length")
    counts = np.zeros(window, np.int64)
    for r in narrow.groupBy("length").count().collect():  # at most one row for each length below the window
        counts[r["length"]] = r["count"]
    rows = _slots(window_plan(counts), counts)
    position = max([0, *((first + last - used) * window for _, used, last, first, _, step in rows if not step),
                    *(offset + (last - used) * step for _, used, last, _, offset, step in rows if step)])
    slots = spark.createDataFrame(rows, "slot_length int, low long, high long, first long, at long, step long")
    rests = pieces.where(F.col("length") < window).withColumn("key", F.xxhash64("doc_id", "start"))
    ranked = running_totals(rests, ["length"], "key", F.lit(1), ["doc_id"], "rank")
    placed = ranked.join(F.broadcast(slots), (F.col("length") == F.col("slot_length"))  # a few rows for each length
                         & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
    ahead = F.col("rank") - F.col("low")
    begin = F.when(F.col("step") > 0, F.col("at") + ahead * F.col("step")).otherwise(
        (F.col("first") + ahead) * window + F.col("at"))
    room = F.least(F.col("length").cast("long"), window - F.col("begin") % window)
    part = lambda skip, size: F.struct(skip.cast("long").alias("skip"), size.cast("long").alias("size"))
    cut = placed.withColumn("begin", begin).withColumn("room", room).withColumn(
        "part", F.explode(F.filter(F.array(part(F.lit(0), F.col("room")), part(F.col("room"), F.col("length") - F.col("room"))),
                                   lambda p: p["size"] > 0)))
    at = F.col("begin") + F.col("part.skip")
    rest = cut.select("doc_id", (F.col("start") + F.col("part.skip")).alias("start"), F.col("part.size").alias("length"),
                      "doc_tokens", F.floor(at / window).cast("long").alias("sequence_id"), (at % window).alias("offset"),
                      F.expr("substring(ids, int(4 * part.skip + 1), int(4 * part.size))").alias("ids"))
    full = pieces.where(F.col("length") == window).select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), "doc_tokens",
        (F.lit(-(-position // window)) + F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"), "ids")
    return rest.unionByName(full)


def documents_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    packed = pack(staged(token_pieces(docs, tokenizer_path("byte_bpe_50k.json"), end_id=0), "pieces"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
