"""Mine hard negatives: for an anchor and each of its positives, rows of other labels that score almost as high.

The search is a join of anchors and rows above a threshold.  An inverted index
over each slice of rows leaves out the leading components of a row whose norm
cannot lift any product to the threshold.  Scores add up from the last
components to the first; a row goes once its remaining norm is too small.
Thresholds start high and are lowered only for anchors that have found too few
rows.  Scores are exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vatio.operators.ids import assign_ids
from vatio.session import scratch_dir, staged

#: So many anchors are sent to all tasks at a time: with 64 components, 4 MB.
ANCHORS = 8192
QUERIES, SLICE, STEP = 256, 4096, 16
#: Components are held within this size, so that products of up to 64 components fit a long.
LIMIT = 2**28
LOWEST, HIGHEST = -2**63, 2**63 - 1


@dataclass
class Search:
    """Anchors, and for each the score ranges it looks for; a range without scores is closed."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    wanted: int


def norms_before(vectors: np.ndarray) -> np.ndarray:
    """Column i has the norm of the first i components of each vector."""
    out = np.zeros((len(vectors), vectors.shape[1] + 1))
    np.sqrt(np.cumsum(vectors.astype(float) ** 2, axis=1), out=out[:, 1:])
    return out


def scores_above(anchors: np.ndarray, least: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, row, score) of all pairs that score at least ``least``, which has a number for each anchor."""
    slack = 1 + 1e-9  # rounding of the norms must not rule out a pair
    dims = rows.shape[1]
    anchor_norms, row_norms = norms_before(anchors), norms_before(rows)
    with np.errstate(divide="ignore", invalid="ignore"):
        needed = np.where(anchor_norms[:, -1] > 0, least / anchor_norms[:, -1], np.where(least > 0, np.inf, -np.inf)).min()
    # A row's leading components below the needed norm stay out of the index.
    left_out = (row_norms[:, 1:] * slack < needed).sum(1)
    at = np.argsort(left_out, kind="stable")
    at = at[left_out[at] < dims]
    # Whole numbers below 2^53 are exact as doubles, which multiply faster.
    kind = float if anchor_norms[:, -1].max() * row_norms[:, -1].max() < 2**52 else np.int64
    anchors, rows = anchors.astype(kind), rows.astype(kind)
    score, rest = np.zeros((len(anchors), len(at)), kind), np.full(len(at), dims)
    for end in range(dims, 0, -STEP):
        start = max(0, end - STEP)
        n = np.searchsorted(left_out[at], end)  # the rows that have any of these components in the index come first
        score[:, :n] += anchors[:, start:end] @ rows[at[:n], start:end].T
        rest[:n] = start
        reach = (score + anchor_norms[:, rest] * row_norms[at, rest] * slack >= least[:, None]).any(0)
        at, rest, score = at[reach], rest[reach], score[:, reach]
    for start in np.unique(rest[rest > 0]):
        these = np.flatnonzero(rest == start)
        score[:, these] += anchors[:, :start] @ rows[at[these], :start].T
    a, r = np.nonzero(score >= least[:, None])
    return a, at[r], score[a, r].astype(np.int64)


def best_of_ranges(search: Search, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first rows of each open range among the given rows (id, label, vector)."""
    ranges = search.low.shape[1]
    low = search.low.copy()
    found = np.zeros((0, 3), np.int64)  # range number over all anchors, score, id
    for batch in batches:
        for first in range(0, batch.num_rows, SLICE):
            ids, labels, vectors = batch.slice(first, SLICE).columns
            ids, labels = ids.to_numpy(zero_copy_only=False), labels.to_numpy(zero_copy_only=False)
            vectors = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(ids), -1)
            least = np.where(low <= search.high, low, HIGHEST).min(1)
            open_ = np.flatnonzero((low <= search.high).any(1))
            new = [found]
            for at in range(0, len(open_), QUERIES):
                some = open_[at:at + QUERIES]
                a, r, score = scores_above(search.vectors[some], least[some].astype(float), vectors)
                a = some[a]
                fits = ((labels[r] == search.labels[a]) == search.same_label) & (ids[r] != search.ids[a])
                a, r, score = a[fits], r[fits], score[fits]
                for i in range(ranges):
                    inside = (low[a, i] <= score) & (score <= search.high[a, i])
                    new.append(np.column_stack([a[inside] * ranges + i, score[inside], ids[r[inside]]]))
            found = np.concatenate(new)
            found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
            start = np.searchsorted(found[:, 0], found[:, 0])
            found = found[np.arange(len(found)) - start < search.wanted]
            # From here on only rows that score as much as the last one kept can still enter a full range.
            place, begin, n = np.unique(found[:, 0], return_index=True, return_counts=True)
            full = n == search.wanted
            low[place[full] // ranges, place[full] % ranges] = found[begin[full] + search.wanted - 1, 1]
    yield pa.record_batch([pa.array(found[:, i]) for i in range(3)], ["range", "score", "id"])


def first_in_ranges(rows: DataFrame, search: Search, thresholds: list[np.ndarray]) -> DataFrame:
    """(range, rank, score, id): the first ``wanted`` rows of every range; a range's number is anchor * ranges + its place.

    ``thresholds`` are tried in turn, from high to low; a range that has found enough rows is closed.
    """
    spark = rows.sparkSession
    floor, high = search.low, search.high.copy()
    out = scratch_dir(spark, "ranges")
    order = Window.partitionBy("range").orderBy(F.desc("score"), "id")
    schema = "range bigint, score bigint, id bigint"
    for threshold in [*thresholds, floor]:
        if not (floor <= high).any():
            break
        low = np.where(floor <= high, np.maximum(floor, threshold), HIGHEST)
        sent = spark.sparkContext.broadcast(Search(search.ids, search.labels, search.vectors, low, high, search.same_label, search.wanted))
        best = rows.mapInArrow(lambda batches, sent=sent: best_of_ranges(sent.value, batches), schema)
        best = staged(best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search.wanted), "best-of-ranges")
        last = low == floor
        full = np.zeros(high.size, bool)
        counts = best.groupBy("range").count().where(F.col("count") == search.wanted).select("range").toArrow()
        full[counts["range"].to_numpy()] = True  # no more than the ranges that were sent
        done = (floor <= high) & (full.reshape(high.shape) | last)
        closed = spark.createDataFrame(pa.table({"range": np.flatnonzero(done)})) if done.any() else spark.createDataFrame([], "range bigint")
        best.join(F.broadcast(closed), "range", "left_semi").write.mode("append").parquet(out)  # no more than the ranges that were sent
        high = np.where(done, LOWEST, high)
        floor = np.where(done, HIGHEST, floor)
    return spark.read.schema("range bigint, score bigint, id bigint, rank int").parquet(out)


def mine_hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
                        scale: int = 256) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label and embedding; ``anchor`` tells which rows
    are anchors.  Components count as floor(scale * x), a score is the inner
    product, and higher scores come first, then smaller ids.  An anchor's
    positives are its first ``positives`` other rows of its label.  For each,
    the first ``negatives`` rows of other labels are returned that score
    between ``least`` and ``most`` percent of the positive.

    Rows without id, label or vector, or with a component that is null or not
    finite, take no part.  A shorter vector counts as ended by zeros;
    components beyond 2^28 in size count as 2^28.  Of anchors that share an id
    the least row counts; other repeated rows each count.  No row is its own
    positive or negative.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    x = F.col("embedding")
    finite = F.forall(x, lambda v: F.abs(v.cast("double")) < float("inf"))
    held = lambda v: F.greatest(F.lit(float(-LIMIT)), F.least(F.lit(float(LIMIT)), v.cast("double") * scale))
    kept = staged(vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
                  .select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                          F.transform(x, lambda v: F.floor(held(v)).cast("int")).alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor")),
                  "scored-vectors")
    dims = max(1, kept.agg(F.max(F.size("vector"))).first()[0] or 0)
    rows = kept.select("id", "label", F.concat("vector", F.array_repeat(F.lit(0), dims - F.size("vector"))).alias("vector"))
    anchors = (kept.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
               .select("id", "row.label", F.concat("row.vector", F.array_repeat(F.lit(0), dims - F.size("row.vector"))).alias("vector")))
    anchors = staged(assign_ids(anchors, "number", ["id"]), "anchors")

    found = []
    for first in range(0, anchors.count(), ANCHORS):
        block = anchors.where(f"number > {first} and number <= {first + ANCHORS}").orderBy("number").toArrow()  # ANCHORS rows at most
        ids, labels = (block[c].to_numpy() for c in ("id", "label"))
        numbers = block["vector"].combine_chunks().flatten().to_numpy().astype(np.int64).reshape(len(ids), dims)
        own = (numbers.astype(float) ** 2).sum(1)[:, None]
        everything = np.full((len(ids), 1), LOWEST), np.full((len(ids), 1), HIGHEST)
        near = first_in_ranges(rows, Search(ids, labels, numbers, *everything, True, positives),
                               [(own * part).astype(np.int64) for part in (0.5, 0.3, 0.15)])

        near = near.toArrow()  # positives * ANCHORS rows at most
        a, rank, score, other = (near[c].to_numpy() for c in ("range", "rank", "score", "id"))
        low, high = np.full((len(ids), positives), HIGHEST), np.full((len(ids), positives), LOWEST)
        # Whole scores between both shares: the lower bound is rounded up, the upper one down.
        low[a, rank - 1] = -(-(least * score.astype(object)) // 100)
        high[a, rank - 1] = most * score.astype(object) // 100
        part = lambda share: np.where(low <= high, high - ((high.astype(float) - low) * share).astype(np.int64), HIGHEST)
        hard = first_in_ranges(rows, Search(ids, labels, numbers, low, high, False, negatives), [part(0.15), part(0.4)])
        pairs = spark.createDataFrame(pa.table({"range": a * positives + rank - 1, "anchor_id": ids[a], "positive_id": other, "positive_score": score}))
        found.append(staged(hard.join(F.broadcast(pairs), "range")  # positives * ANCHORS rows at most
                            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                                    F.col("score").alias("negative_score")), "hard-negatives"))
    if not found:
        return spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def embeddings_hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector, with the labels of every seventh moved on by one to make some of them wrong."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)
