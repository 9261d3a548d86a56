"""Toxicity: a weighted finite-state grammar over clauses.

Words become symbols: insult, threat, target, negation, reported speech or
other.  Small transducers read a clause's symbols side by side; together their
states say whether an insult or threat is aimed at someone, negated or
reported.  Each kind of match has a weight learned from labelled documents,
so isolated words count only as far as the labels say.  The insults
themselves are learned too: words and stems that occur in many different
contexts, and nearly only in toxic documents.  Those with less proof are slights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.llm import text as T
from vatio.llm.labelled import fold, training_sample

#: Bounds of the labelled sample and of the learned insults.
MAX_LABELLED, MAX_INSULTS = 10_000, 5_000
#: A slight needs so many different words before it, and an insult so few chances in a million to be one by accident.
MIN_CONTEXTS, ACCIDENTS = 3, 1.0
STEM_BYTES = 4

SYMBOLS = {
    "threat": "kill hurt destroy die tuer frapper töten schlagen matar golpear".split(),
    "target": "you your yourself he she they them him her tu toi vous ton ta il elle du dich dir sie er ihr tú te usted él ella".split(),
    "negation": "not no never isn't don't ne pas jamais non nicht kein keine nie nunca jamás tampoco".split(),
    "report": "said says called wrote quoted dit disait écrit sagte sagt schrieb dijo dice escribió".split(),
}
OTHER, INSULT, SLIGHT, THREAT, TARGET, NEGATION, REPORT = range(7)
#: How many words a negation or a target reaches.
REACH = 3
KINDS = [(hit, aimed, negated, reported) for hit in ("insult", "slight", "threat") for aimed in (0, 1) for negated in (0, 1) for reported in (0, 1)]

_TRIM = np.isin(np.arange(256), [*b".,;:!?\"'()"])
_STOP = np.isin(np.arange(256), [*b".;!?"])


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash without outer marks, hash of the stem, whether a clause ends after it) of every word."""
    starts, ends, first = T.word_spans(data, offsets)
    if not len(starts):
        return starts, np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, bool)
    stop = _STOP[data[ends - 1]] | (np.append(data, 10)[ends] == 10)
    stop[first[1:][first[1:] > 0] - 1] = True
    for _ in range(3):
        ends = ends - (_TRIM[data[ends - 1]] & (ends > starts + 1))
        starts = starts + (_TRIM[data[starts]] & (ends > starts + 1))
    sums = T.prefix_hashes(data, T.FOLDED_VALUES)
    stems = T.mix(T.span_hashes(sums, starts, np.minimum(ends, starts + STEM_BYTES)))
    return np.repeat(np.arange(len(offsets) - 1), np.diff(first)), T.span_hashes(sums, starts, ends), stems, stop


def learned_insults(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and stems that mark toxic documents, the strongest MAX_INSULTS, and their symbols."""
    def contexts(batches):
        for b in batches:
            toxic = b.column("label").to_numpy()
            for row, data, offsets in T.text_slices(b.column("text")):
                owner, words, stems, _ = _words(data, offsets)
                before = np.append(np.zeros(1, np.uint64), words[:-1]) if len(words) else words
                yield pa.RecordBatch.from_arrays(
                    [pa.array(T.signed(np.append(words, stems))), pa.array(T.signed(np.append(before, before))),
                     pa.array(np.tile(toxic[row + owner], 2), pa.int32())], ["word", "before", "toxic"])

    seen = sample.mapInArrow(contexts, "word long, before long, toxic int").groupBy("word", "before").agg(F.min("toxic").alias("toxic"))
    per = seen.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    share = min(max(sample.agg(F.avg("label")).first()[0] or 0.0, 1e-6), 0.9)
    rows = (per.where((F.col("bad") >= MIN_CONTEXTS) & (F.col("bad") > 8 * F.col("good")))
            .orderBy(F.desc("bad"), "word").limit(MAX_INSULTS).collect())
    needed = np.log(ACCIDENTS * 1e-6) / np.log(share)
    return (np.array([r.word for r in rows], np.int64).view(np.uint64),
            np.array([INSULT if r.bad >= needed else SLIGHT for r in rows], np.int64))


def lexicon(insults: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sorted word hashes, their symbols); an insult keeps that symbol even if another list has it."""
    hashes, symbols = [insults], [kinds]
    for symbol, words in enumerate(SYMBOLS.values(), THREAT):
        data = [w.encode() for w in words]
        ends = np.cumsum([len(w) for w in data])
        sums = T.prefix_hashes(np.frombuffer(b"".join(data), np.uint8), T.FOLDED_VALUES)
        hashes.append(T.span_hashes(sums, np.append(0, ends[:-1]), ends))
        symbols.append(np.full(len(data), symbol))
    keys, first = np.unique(np.concatenate(hashes), return_index=True)
    return keys, np.concatenate(symbols)[first]


def clause_matches(symbols: list[int]) -> list[int]:
    """The composed transducers over one clause: a kind (see KINDS) for each insult, slight or threat.

    States: words left that a negation and a target reach, and whether speech
    is reported.  A target that follows within reach aims earlier matches too.
    """
    negated = aimed = reported = 0
    found, recent = [], []
    for symbol in symbols:
        if INSULT <= symbol <= THREAT:
            found.append([symbol - INSULT, aimed > 0, negated > 0, reported])
            recent.append([REACH, found[-1]])
        elif symbol == TARGET:
            for _, match in recent:
                match[1] = True
        aimed, negated = max(0, aimed - 1), max(0, negated - 1)
        recent = [[left - 1, match] for left, match in recent if left > 1]
        if symbol == TARGET:
            aimed = REACH
        elif symbol == NEGATION:
            negated = REACH
        elif symbol == REPORT:
            reported = 1
    return [8 * hit + 4 * at + 2 * no + said for hit, at, no, said in found]


def match_counts(texts: pa.Array, keys: np.ndarray, symbol_of: np.ndarray) -> np.ndarray:
    """How often each kind of match occurs in each text."""
    out = np.zeros((len(texts), len(KINDS)))
    for row, data, offsets in T.text_slices(texts):
        owner, words, stems, stop = _words(data, offsets)
        symbols = np.zeros(len(words), np.int64)
        for hashes in (stems, words):  # a word's own symbol goes before its stem's
            at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            symbols = np.where(keys[at] == hashes, symbol_of[at], symbols)
        ends = np.flatnonzero(stop)
        hit = np.unique(np.searchsorted(ends, np.flatnonzero((symbols >= INSULT) & (symbols <= THREAT))))
        for clause in hit.tolist():  # only clauses with a match to judge
            begin = int(ends[clause - 1]) + 1 if clause else 0
            for kind in clause_matches(symbols[begin:int(ends[clause]) + 1].tolist()):
                out[row + owner[begin], kind] += 1
    return out


def fit_weights(x: np.ndarray, y: np.ndarray, steps: int = 800, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Logistic weights, never below 0, of log counts, and the bias."""
    w, bias = np.zeros(x.shape[1]), -1.0
    z = np.log1p(x)
    for _ in range(steps if len(y) else 0):
        p = 1 / (1 + np.exp(-np.clip(z @ w + bias, -30, 30)))
        error = (p - y) / len(y)
        w, bias = np.maximum(0, w - 2 * (z.T @ error / max(z.var(0).max(), 0.05) + penalty * w)), bias - 2 * error.sum()
    return w, bias


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 3, held: int = 1, limit: int = MAX_LABELLED,
                    threshold: float = 0.7) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document.

    The grammar learns from at most ``limit`` labelled documents outside fold
    ``held``.  A text without a match, an empty or null one too, has the score
    of the bias.  Repeated rows get equal scores, and an empty table gives no
    rows.
    """
    sample = training_sample(docs, labels, "toxic", folds, held, limit)
    keys, symbol_of = lexicon(*learned_insults(sample))

    def count(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column("label"), pa.array(list(match_counts(b.column("text"), keys, symbol_of)), pa.list_(pa.float64()))],
                                             ["label", "counts"])

    rows = sample.mapInArrow(count, "label int, counts array<double>").toPandas()  # at most limit rows
    counts = np.stack(rows["counts"]) if len(rows) else np.zeros((0, len(KINDS)))
    weights, bias = fit_weights(counts, rows["label"].to_numpy(float))
    # Kinds that the sample lacks weigh as the plain match of their sort, or half if negated or reported.
    if len(counts):
        plain = np.repeat(weights[::8], 8) * np.where(np.arange(len(KINDS)) % 4 == 0, 1.0, 0.5)
        weights = np.where(counts.sum(0) > 0, weights, plain)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            logit = np.log1p(match_counts(b.column("text"), keys, symbol_of)) @ weights + bias
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double").select(
        "doc_id", (fold(F.col("doc_id"), folds) == held).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def documents_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return toxicity_scores(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
