"""Quality rules: simple counts, then divergence of a text's letters and common words from its language.

Each text's histogram of character classes and of common words is compared
with language references by the Jensen-Shannon distance.  The references are
the mean histograms of the corpus's own texts that pass the counting rules,
so nothing depends on a stored language label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.llm import text as T
from vatio.session import staged

#: The most frequent words of each language.
COMMON_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not he this are or his from at which".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il avec".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus".split(),
    "es": "de la que el en y a los del se las por un para con no una su al lo como más pero sus le".split(),
}
WINDOW = 5
REPEAT_PERCENT = 20
MIN_WORDS = 10
MAX_DISTANCE = 0.27
#: Shorter texts have too rough a histogram of characters, or of common words, to judge.
MIN_CHARS, MIN_COMMON = 60, 100

# Classes of characters, by first byte: letters, capitals, digits, white space, sentence marks, symbols, other scripts.
N_CLASSES = 7
_CLASS = np.full(256, 5)
_CLASS[[*b"abcdefghijklmnopqrstuvwxyz"]] = 0
_CLASS[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 1
_CLASS[[*b"0123456789"]] = 2
_CLASS[T.WHITE] = 3
_CLASS[[*b".,;:'\"?()-"]] = 4
_CLASS[128:] = 0
_CLASS[0xE0:] = 6
_SYMBOL = np.isin(np.arange(256), [*b"#*$%&|<>"])

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_FEATURES = (f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, n_chars long, "
             "classes array<int>, common array<int>")


def _common_hashes() -> np.ndarray:
    """Hashes of the common words, one row for each language."""
    words = [w.encode() for lang in COMMON_WORDS.values() for w in lang]
    ends = np.cumsum([len(w) for w in words])
    sums = T.prefix_hashes(np.frombuffer(b"".join(words), np.uint8), T.FOLDED_VALUES)
    return T.span_hashes(sums, np.concatenate([[0], ends[:-1]]), ends).reshape(len(COMMON_WORDS), -1)


def _repeated(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Positions of hashes that occur earlier, and of all that occur more than once, within their text."""
    keys = T.mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_[order[1:]] |= same
    any_[order[:-1]] |= same
    return later, any_


def slice_features(data: np.ndarray, offsets: np.ndarray, common: np.ndarray) -> dict[str, np.ndarray]:
    """The counts and histograms of each text in a slice."""
    n = len(offsets) - 1
    starts, ends, first = T.word_spans(data, offsets)
    owner = np.repeat(np.arange(n), np.diff(first))
    per_text = lambda where: np.diff(np.concatenate([[0], np.cumsum(where)])[offsets])
    char = (data & 0xC0) != 0x80
    out = {"n_words": np.diff(first), "word_chars": per_text(char & ~T.WHITE[data]), "n_symbols": per_text(_SYMBOL[data]),
           "n_chars": per_text(char)}

    # Lines that hold a word, each from its first byte to its newline.
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    cut[1:] |= data == 10
    line = np.flatnonzero(cut)
    begin, end = line[:-1], line[1:]
    stop = end - (data[end - 1] == 10) if len(end) else end
    full = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    sums = T.prefix_hashes(data)
    lines = np.searchsorted(offsets, begin[full], "right") - 1
    later, _ = _repeated(T.span_hashes(sums, begin[full], stop[full]), lines)
    out["n_dup_lines"] = np.bincount(lines[later], minlength=n)

    runs = T.windows(T.span_hashes(sums, starts, ends), WINDOW)
    inside = np.flatnonzero(owner[:len(runs)] == owner[WINDOW - 1:]) if len(runs) else np.zeros(0, int)
    _, again = _repeated(runs[inside], owner[inside])
    covered = np.zeros(len(starts), bool)
    for i in range(WINDOW):
        covered[inside[again] + i] = True
    out["n_repeat_words"] = np.bincount(owner[covered], minlength=n)

    classes = np.searchsorted(offsets, np.flatnonzero(char), "right") - 1
    out["classes"] = np.bincount(classes * N_CLASSES + _CLASS[data[char]], minlength=n * N_CLASSES).reshape(n, -1)
    words = T.span_hashes(T.prefix_hashes(data, T.FOLDED_VALUES), starts, ends)
    flat = np.unique(common)
    at = np.minimum(np.searchsorted(flat, words), len(flat) - 1)
    hit = flat[at] == words
    counts = np.bincount(owner[hit] * len(flat) + at[hit], minlength=n * len(flat)).reshape(n, -1)
    out["common"] = counts
    return out


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    common = _common_hashes()
    for batch in batches:
        for row, data, offsets in T.text_slices(batch.column("text")):
            f = slice_features(data, offsets, common)
            rows = lambda m: pa.ListArray.from_arrays(pa.array(np.arange(len(m) + 1) * m.shape[1], pa.int32()),
                                                      pa.array(m.ravel(), pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, len(offsets) - 1), *(pa.array(f[c], pa.int64()) for c in COUNTS),
                 pa.array(f["n_chars"], pa.int64()), rows(f["classes"]), rows(f["common"])],
                ["doc_id", *COUNTS, "n_chars", "classes", "common"])


def _shares(classes: np.ndarray, common: np.ndarray, n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Histograms as shares: of characters by class, and of words by language word or other."""
    common_hashes = _common_hashes()
    which = np.searchsorted(np.unique(common_hashes), common_hashes)
    words = np.maximum(n_words, 1)[:, None, None]
    own = common[:, which] / words
    return (classes / np.maximum(classes.sum(1, keepdims=True), 1),
            np.concatenate([own, 1 - own.sum(2, keepdims=True)], 2))


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, 0 to 1, over the last axis."""
    m = (p + q) / 2
    part = lambda x: np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(m > 0, m, 1)), 0).sum(-1)
    return np.sqrt(np.clip((part(p) + part(q)) / 2, 0, 1))


def _matrices(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    flat = lambda c: batch.column(c).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    return flat("classes"), flat("common"), batch.column("n_words").to_numpy(zero_copy_only=False)


def language_references(features: DataFrame) -> dict[str, np.ndarray]:
    """Mean histograms of each language over all texts given: ``classes`` and ``common``, one row a language.

    A text counts for the language that has most of its words.  Each task
    sends one sum for each language.
    """
    n = len(COMMON_WORDS)

    def sums(batches):
        total = None
        for b in batches:
            if b.num_rows:
                classes, common = _shares(*_matrices(b))
                lang = common[:, :, -1].argmin(1)
                flat = np.concatenate([common[np.arange(len(lang)), lang], classes, np.ones((len(lang), 1))], 1)
                total = np.zeros((n, flat.shape[1])) if total is None else total
                np.add.at(total, lang, flat)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(n), pa.int32()), pa.array(list(total))], ["lang", "sums"])

    parts = features.mapInArrow(sums, "lang int, sums array<double>")
    per = parts.select("lang", F.posexplode("sums")).groupBy("lang", "pos").agg(F.sum("col").alias("s"))
    width = len(next(iter(COMMON_WORDS.values()))) + 1
    total = np.zeros((n, width + N_CLASSES + 1))
    for r in per.collect():  # one number for each language and histogram bar
        total[r.lang, r.pos] = r.s
    total /= np.maximum(total[:, -1:], 1)
    return {"common": total[:, :width], "classes": total[:, width:-1], "seen": total[:, -1] > 0}


def quality_verdicts(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """One row for each document: the counts, base_failed, both distances and kept.

    ``base_failed``: fewer than 10 words, or over a fifth of the words lie in
    five-word runs that the text repeats.  ``kept`` is false for those, and
    for texts whose characters or common words lie further than
    ``max_distance`` from every language reference.  Texts under 60
    characters, or 100 words, aren't judged by characters, or common words.
    Null and empty texts have no words and fail.  Repeated rows get equal
    results.  An empty table gives no rows.
    """
    features = staged(docs.select("doc_id", "text").mapInArrow(_features, _FEATURES), "quality-features")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words"))
    features = features.withColumn("base_failed", failed)
    refs = language_references(features.where(~failed))

    def judge(batches):
        for b in batches:
            classes, common, n_words = _matrices(b)
            if not b.num_rows or not refs["seen"].any():
                char = word = np.zeros(b.num_rows)
            else:
                classes, common = _shares(classes, common, n_words)
                word = js_distance(common, refs["common"][None])[:, refs["seen"]].min(1)
                char = js_distance(classes[:, None], refs["classes"][None])[:, refs["seen"]].min(1)
            long_enough = b.column("n_chars").to_numpy(zero_copy_only=False) >= MIN_CHARS
            bad = (long_enough & (char > max_distance)) | ((n_words >= MIN_COMMON) & (word > max_distance))
            kept = ~b.column("base_failed").to_numpy(zero_copy_only=False) & ~bad
            yield pa.RecordBatch.from_arrays(
                [b.column(c) for c in ["doc_id", *COUNTS, "base_failed"]] + [pa.array(kept), pa.array(char), pa.array(word)],
                ["doc_id", *COUNTS, "base_failed", "kept", "char_distance", "word_distance"])

    schema = f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, kept boolean, " \
             "char_distance double, word_distance double"
    return features.mapInArrow(judge, schema)


def documents_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_verdicts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
