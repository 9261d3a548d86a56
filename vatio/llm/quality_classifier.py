"""Quality classifier: random-indexing word vectors, pooled per document, and a two-layer network.

Every word has a few terms: its shape, its own hash and whether it repeats a
recent word.  A term's vector is its random index vector plus the index
vectors of what stood beside it in the training texts.  A document is the mean
of its terms' vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.llm import text as T
from vatio.llm.labelled import fold, training_sample

SIZE = 64
#: Shapes and words share this many vectors.
TERMS = 4096
REPEAT_WITHIN = 6
#: Bound of the labelled sample that vectors and network are fitted on.
MAX_LABELLED = 10_000

# Letters of one case look alike, as do digits; marks and symbols keep their own value.
_SHAPE = T.BYTE_VALUES.copy()
_SHAPE[[*range(97, 123), *range(128, 256)]] = T.BYTE_VALUES[97]
_SHAPE[65:91] = T.BYTE_VALUES[65]
_SHAPE[48:58] = T.BYTE_VALUES[48]


def _index_vectors() -> np.ndarray:
    """Sparse random vectors of -1, 0 and 1."""
    rng = np.random.default_rng(7)
    return rng.choice([-1.0, 0.0, 1.0], (TERMS, SIZE), p=[0.1, 0.8, 0.1]).astype(np.float32)


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, terms) for every word: shape, word, and repeat, as numbers below TERMS."""
    starts, ends, first = T.word_spans(data, offsets)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    # A shape is a word's bytes by class with runs counted once.
    classes = _SHAPE[data]
    once = np.append(True, (classes[1:] != classes[:-1]) | T.WHITE[data[:-1]]) if len(data) else np.zeros(0, bool)
    at = np.concatenate([[0], np.cumsum(once)])
    shape = T.span_hashes(T.prefix_hashes(data[once], _SHAPE), at[starts], at[ends]) if len(starts) else starts
    words = T.span_hashes(T.prefix_hashes(data, T.FOLDED_VALUES), starts, ends)
    repeat = np.zeros(len(words), np.int64)
    for back in range(1, REPEAT_WITHIN + 1):
        repeat[back:] |= (words[back:] == words[:-back]) & (owner[back:] == owner[:-back])
    half = np.uint64(TERMS // 2 - 2)
    return owner, np.stack([(shape.astype(np.uint64) % half).astype(np.int64),
                            TERMS // 2 + (words % half).astype(np.int64), TERMS - 2 + repeat], 1)


def word_vectors(sample: DataFrame) -> np.ndarray:
    """Term vectors from the contexts in the sample's texts; summed over tasks."""
    def contexts(batches):
        index, total = _index_vectors(), np.zeros((TERMS, SIZE))
        for b in batches:
            for _, data, offsets in T.text_slices(b.column("text")):
                owner, terms = _terms(data, offsets)
                same = np.flatnonzero(owner[1:] == owner[:-1])
                beside = index[terms].sum(1)
                for side, other in ((same, same + 1), (same + 1, same)):
                    order = np.argsort(terms[side, 0], kind="stable")
                    at = np.flatnonzero(np.diff(terms[side, 0][order], prepend=-1))
                    if len(at):
                        total[terms[side, 0][order][at]] += np.add.reduceat(beside[other][order], at, axis=0)
        seen = np.flatnonzero(np.abs(total).sum(1))
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(list(total[seen]), pa.list_(pa.float64()))],
                                         ["term", "context"])

    vectors = _index_vectors().astype(np.float64)
    parts = sample.select("text").mapInArrow(contexts, "term int, context array<double>")
    total = np.zeros_like(vectors)
    sums = parts.groupBy("term").agg(F.array(*[F.sum(F.col("context")[i]) for i in range(SIZE)]).alias("context"))
    for row in sums.collect():  # at most TERMS rows
        total[row.term] = row.context
    return (vectors + total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean term vector of each text, then its shares of repeats and of words at all; zeros for a text without words."""
    out = np.zeros((len(texts), SIZE + 2), np.float32)
    for row, data, offsets in T.text_slices(texts, 500_000):
        owner, terms = _terms(data, offsets)
        if len(owner):
            begin = np.flatnonzero(np.diff(owner, prepend=-1))
            n = np.diff(np.append(begin, len(owner)))[:, None]
            out[row + owner[begin], :SIZE] = np.add.reduceat(vectors[terms].sum(1), begin, axis=0) / n
            out[row + owner[begin], SIZE] = np.add.reduceat(terms[:, 2] == TERMS - 1, begin, dtype=np.float32) / n[:, 0]
            out[row + owner[begin], SIZE + 1] = np.log1p(n[:, 0]) / 10
    return out


class Network:
    """Two layers with tanh between, and a temperature that calibrates the probabilities."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 600, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.mean, self.scale, self.temperature = x.mean(0), x.std(0) + 1e-3, 1.0
        fit = rng.random(len(x)) < 0.8
        fit = fit if 10 < fit.sum() < len(x) else np.ones(len(x), bool)
        z = (x - self.mean) / self.scale
        self.weights = [rng.normal(0, z.shape[1] ** -0.5, (z.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in self.weights]
        for step in range(1, steps + 1):
            rows = rng.choice(np.flatnonzero(fit), min(512, int(fit.sum())), replace=False)
            a = np.tanh(z[rows] @ self.weights[0] + self.weights[1])
            error = (self._sigmoid(a @ self.weights[2] + self.weights[3]) - y[rows]) / len(rows)
            back = np.outer(error, self.weights[2]) * (1 - a * a)
            slopes = [z[rows].T @ back + 1e-4 * self.weights[0], back.sum(0), a.T @ error, error.sum(keepdims=True)]
            for w, m, slope in zip(self.weights, moments, slopes):
                m[0] = 0.9 * m[0] + 0.1 * slope
                m[1] = 0.999 * m[1] + 0.001 * slope * slope
                w -= 0.01 * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8)
        if not fit.all():
            logits, truth = self._logits(x[~fit]), y[~fit]
            loss = lambda t: np.logaddexp(0, np.where(truth > 0, -logits, logits) / t).mean()
            self.temperature = min(np.geomspace(1, 10, 40), key=loss)

    @staticmethod
    def _sigmoid(v: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(v, -40, 40)))

    def _logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.weights[0] + self.weights[1]) @ self.weights[2] + self.weights[3]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        return self._sigmoid(self._logits(x) / self.temperature)


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 5, held: int = 0, limit: int = MAX_LABELLED,
                   threshold: float = 0.3) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document.

    Vectors and network learn from at most ``limit`` labelled documents
    outside fold ``held``.  Texts without words, null ones too, have the score of an
    all-zero vector.  Without labels every score is 0.5.  Repeated rows get
    equal scores, and an empty table gives no rows.
    """
    sample = training_sample(docs, labels, "quality", folds, held, limit)
    vectors = word_vectors(sample)

    def pool(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column("label"), pa.array(list(pooled(b.column("text"), vectors)))], ["label", "vector"])

    rows = sample.mapInArrow(pool, "label int, vector array<float>").toPandas()  # at most limit rows
    network = Network(np.stack(rows["vector"]).astype(float), rows["label"].to_numpy(float)) if len(rows) else None

    def score(batches):
        for b in batches:
            x = pooled(b.column("text"), vectors).astype(float)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(network.score(x) if network else np.full(len(x), 0.5))],
                                             ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double").select(
        "doc_id", (fold(F.col("doc_id"), folds) == held).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def documents_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality_scores(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
