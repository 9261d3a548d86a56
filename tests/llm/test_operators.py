"""Each operator against a plain version of itself, on small made-up texts with odd rows among them."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vatio.llm import (fingerprints, line_dedup, mixing, ngram_join, packing, quality_classifier, quality_rules,
                       repeated_text, toxicity, wavelet)
from vatio.session import scratch_dir, staged

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts():
    rng = random.Random(11)
    words = [f"{a}{b}{c}" for a in "bdgklm" for b in "aeiouéß" for c in ("n", "r", "st", "")]
    line = lambda n: " ".join(rng.choice(words) for _ in range(n)) + "."
    passage = "\n".join(line(12) for _ in range(12))
    texts = ["\n".join(line(rng.randint(3, 20)) for _ in range(rng.randint(1, 12))) for _ in range(40)]
    near = texts[0].split(" ")
    near[len(near) // 2] = "changed"
    return texts + [texts[0], texts[1], " ".join(near), line(5) + "\n" + passage + "\n" + line(9), line(30) + "\n" + passage,
                    "\n".join(line(15) for _ in range(600)), None, None, "", " \n\t ", "one", "Two words", "TWO  words", "ab " * 300, "x" * 900,
                    "😀 é ß \x1c\n\nlast"]


@pytest.fixture(scope="module")
def rows():
    made = [(i * 7 % 101, t, None if i % 9 == 0 else "en", [None, "b", "a", "hot", "hot"][i % 5], None, "clash", "clash")
            for i, t in enumerate(made_up_texts())]
    return made + made[3:4]  # a row that is there twice


@pytest.fixture(scope="module")
def docs(spark, rows):
    return staged(spark.createDataFrame(rows, SCHEMA).repartition(3), "made-up-docs")


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = Tokenizer.from_file(path)
    encoder.encode_special_tokens = True
    return path, lambda text: encoder.encode(text or "", add_special_tokens=False).ids


def test_mix_meets_every_target(docs, none, rows):
    got = mixing.mix_sources(docs).collect()
    size = {}
    for _, text, _, source, *_ in rows:
        size[source] = size.get(source, 0) + len(WORD.findall(text or ""))
    weight, target, spare = dict(zip(["a", "b", "hot", None], (1, 2, 3, 1))), {}, sum(size.values())
    while (level := spare / sum(weight[s] for s in size if s not in target)) and (
            full := [s for s in size if s not in target and level * weight[s] > 3 * size[s]]):
        target |= {s: 3 * size[s] for s in full}
        spare = sum(size.values()) - sum(target.values())
    target |= {s: level * weight[s] for s in size if s not in target}
    for s in size:
        own = [r for r in got if r.source == s]
        assert {r.source_size for r in own} == {size[s]} and own[0].target == pytest.approx(target[s])
        assert sum(r.taken for r in own) == pytest.approx(target[s], abs=1)
    assert len(got) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in got)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    assert mixing.mix_sources(none).count() == 0


@pytest.mark.parametrize("sizes", [(10, 20), (100, 200, 300)])
def test_sources_that_fill_at_the_same_level_are_taken_once(spark, sizes):
    table = spark.createDataFrame(list(zip("abc", sizes)), "source string, size long")
    assert sorted((r.source, r.target) for r in mixing.source_targets(table).collect()) == list(zip("abc", sizes))


def test_ngram_groups_match_all_pairs(docs, none, rows):
    def grams(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = [(r[0], grams(r[1])) for r in rows]
    group = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = ngram_join.similar_groups(docs, words=4, percent=85).collect()
    assert sorted(tuple(r) for r in got) == sorted((i, len(s), group[i]) for i, s in sets)
    assert len(set(group.values())) < len(group) - 3
    assert ngram_join.similar_groups(none).count() == 0


def test_repeated_strings_match_all_starts(docs, none, rows):
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = {}
    for _, b in texts:
        for p in range(len(b) - 199):
            seen[b[p:p + 200]] = seen.get(b[p:p + 200], 0) + 1
    want = []
    for i, b in texts:
        gone = {q for p in range(len(b) - 199) if seen[b[p:p + 200]] > 1 for q in range(p, p + 200)}
        want.append((i, len(b), len(gone), sum(q - 1 not in gone for q in gone), bytes(c for q, c in enumerate(b) if q not in gone)))
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_text.remove_repeated_text(docs).collect()]
    assert sorted(got) == sorted(want)
    assert repeated_text.remove_repeated_text(none).count() == 0


def test_only_strings_at_the_edge_of_a_match_are_compared_singly(spark, monkeypatch):
    rng = random.Random(5)
    text = "".join(rng.choice("abcdefgh ") for _ in range(4000))
    docs = spark.createDataFrame([(1, text), (2, text[:2000] + "#" + text[2001:])], "doc_id long, text string")  # made up for the test
    compared, parts = {}, repeated_text._parts
    monkeypatch.setattr(repeated_text, "_parts", lambda docs, length, width: compared.setdefault(width, parts(docs, length, width)))
    got = {r.doc_id: (r.n_removed, r.n_spans) for r in repeated_text.remove_repeated_text(docs).collect()}
    assert got == {1: (3999, 2), 2: (3999, 2)}
    assert compared[1].count() < 200  # of about 600 strings around the edit in both texts


def test_edited_texts_and_fingerprints(spark, none):
    texts = made_up_texts()
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        k = len(text) // 3
        assert got[i].edited_sha256 == hashlib.sha256((text[:len(text) - k] + after[:k]).encode()).hexdigest()
    assert len(got) == len(texts) and got[0].fingerprint == got[40].fingerprint
    assert np.mean([got[i].near_edited for i in range(40)]) > np.mean([got[i].near_next for i in range(40)]) + 0.2
    assert fingerprints.edited_fingerprints(none).count() == 0


def test_quality_counts(docs, none, rows):
    def counts(text):
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        again = {i + j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(5)} if len(words) < 2000 else set()
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))

    short = docs.where("coalesce(length(text), 0) < 20000")
    got = quality_rules.quality_verdicts(short).collect()
    assert sorted((r.doc_id, *(r[c] for c in quality_rules.COUNTS)) for r in got) == sorted(
        (r[0], *counts(r[1])) for r in rows if len(r[1] or "") < 20000)
    assert all(r.base_failed == (r.n_words < 10 or 5 * r.n_repeat_words > r.n_words) and not (r.base_failed and r.kept) for r in got)
    assert quality_rules.quality_verdicts(none).count() == 0
    assert quality_rules.js_distance(np.array([1.0, 0]), np.array([0, 1.0])) == pytest.approx(1)


def test_line_chunks_go_once_and_texts_stay_whole(docs, none, rows):
    again = docs.select("text", line_dedup.chunks_of(F.col("text")).alias("c")).where("text is not null").collect()
    assert all("\n".join(c.text for c in r.c) == r.text and sum(c.lines for c in r.c) == r.text.count("\n") + 1 for r in again)
    got = {r.doc_id: r for r in line_dedup.remove_repeated_chunks(docs).collect()}
    text = {r[0]: r[1] for r in rows}
    copy, first = 40 * 7 % 101, 0
    assert got[first].text == text[first] and len(got[copy].text) < len(text[copy]) / 2
    passage = [43 * 7 % 101, 44 * 7 % 101]
    assert got[min(passage)].removed_lines == 0 and got[max(passage)].removed_lines >= 4
    assert all(r.text == text[i] for i, r in got.items() if not r.removed_lines) and got[first].score == "clash"
    assert line_dedup.remove_repeated_chunks(none).count() == 0


def plain_chunks(text):
    """[(text, text without blank lines)] by the same rule: a cut after each line whose hash is less than its neighbours'."""
    lines = re.split(r"\n(?=[^\S\n]*\S)", text)
    bare = [line.rstrip(line_dedup.WHITE) for line in lines]
    h = [int(np.uint64(xxhash.xxh64_intdigest(line.encode(), 42)).astype(np.int64)) for line in bare]
    ends = [i for i in range(2, len(lines) - 1) if h[i - 1] < h[i - 2] and h[i - 1] <= h[i]] + [len(lines)]
    return [("\n".join(lines[i:j]), "\n".join(bare[i:j]), j - i) for i, j in zip([0, *ends], ends)]


def test_repeated_chunks_go_and_their_first_copy_stays(spark):
    rng = random.Random(5)
    # Made-up lines; few different ones, so that short passages repeat at all places.
    some = [f"line number {i} of a made-up text" for i in range(12)]
    texts = ["\n".join(rng.choice(some) + rng.choice(["", "", " ", "\n"]) for _ in range(rng.randint(1, 25))) for _ in range(150)]
    texts += [texts[3] * 2, "\n\n" + texts[5], texts[5] + "\n \n"]
    seen, want, removed = set(), [], []
    for i, text in enumerate(texts):
        kept, gone = [], 0
        for chunk, bare, size in plain_chunks(text):
            if bare in seen:
                gone += chunk.count("\n") + 1
                removed.append(bare)
            else:
                kept.append(chunk)
                if size > 1 and len(bare) >= line_dedup.MIN_CHARS:
                    seen.add(bare)
        want.append((i, "\n".join(kept), gone))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = sorted(map(tuple, line_dedup.remove_repeated_chunks(docs).collect()))
    assert got == want and len(removed) > 100
    left = ["\n".join(line.rstrip(line_dedup.WHITE) for line in text.split("\n") if line.strip()) for _, text, _ in got]
    assert all(any(passage.strip("\n") in text for text in left) for passage in set(removed))


def test_line_dedup_loses_no_text(spark):
    # Made-up passages that overlap, and made-up code files that end alike.
    a, b, c = (f"{name} is a line that is long enough to count on its own" for name in ("alpha", "bravo", "charlie"))
    code = ["def {0}() {{\n  if (x) {{\n    call({0});\n  }}\n}}".format(name) for name in ("first", "second", "third")]
    texts = [f"{b}\n{c}", f"{a}\n{b}\n{c}", f"{a}\n{b}", *code, f"{a}\n{b}"]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, _gone int, _rest int")
    got = {r.doc_id: r for r in line_dedup.remove_repeated_chunks(docs).collect()}
    assert [got[i].text for i in range(6)] == texts[:6] and got[6].text == "" and got[6].removed_lines == 2
    assert (got[0]["_gone"], got[0]["_rest"]) == (1, 2)


def test_packing_is_gapless_and_keeps_every_id(docs, none, rows):
    path, encode = tokenizer("byte_bpe_50k.json")
    packed = packing.pack(staged(packing.token_pieces(docs, path, end_id=0), "pieces")).collect()
    ids = {r[0]: encode(r[1]) + [0] for r in rows}
    for r in packed:
        assert np.frombuffer(r.ids, "<u4").tolist() == ids[r.doc_id][r.start:r.start + r.length] and r.doc_tokens == len(ids[r.doc_id])
    assert sum(r.length for r in packed) == sum(len(ids[r[0]]) for r in rows)
    sequences = {}
    for r in sorted(packed, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert sum(n != 1024 for n in sequences.values()) <= 1 and max(sequences.values()) <= 1024
    assert packing.pack(staged(packing.token_pieces(none, path, end_id=0), "pieces")).count() == 0


def test_token_shards_round_trip(spark, docs, none, rows):
    path, encode = tokenizer("word_bpe_49k.json")
    folder, empty = scratch_dir(spark, "shards"), scratch_dir(spark, "shards")
    wavelet.write_token_shards(docs, folder, path, end_id=1, shard_tokens=3000)
    got, start = sorted(wavelet.document_digests(wavelet.read_token_shards(spark, folder)).collect(), key=lambda r: r.start), 0
    for r, row in zip(got, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = np.array(encode(row[1]) + [1], "<u4")
        assert tuple(r) == (row[0], start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    wavelet.write_token_shards(none, empty, path, end_id=1)
    assert wavelet.document_digests(wavelet.read_token_shards(spark, empty)).count() == 0


def test_wavelet_access_rank_and_select():
    tokens = np.random.default_rng(2).integers(0, 50, 3000).astype(np.int32)
    _, _, matrix = wavelet.read_shard(wavelet.write_shard(np.array([4]), np.array([0, 3000]), tokens))
    assert (matrix.tokens() == tokens).all() and [matrix.access(i) for i in range(0, 3000, 97)] == tokens[::97].tolist()
    for token in (0, 7, 49, 60):
        places = np.flatnonzero(tokens == token)
        assert matrix.rank(token, 2000) == (places < 2000).sum()
        assert [matrix.select(token, k) for k in range(0, len(places), 20)] == places[::20].tolist()
        assert matrix.select(token, len(places)) == -1


@pytest.mark.parametrize("scores, label", [(quality_classifier.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")])
def test_classifiers_on_held_out_documents(spark, data_root, scores, label, none):
    tables = [spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels")]
    odd = spark.createDataFrame([(-1, None), (-2, ""), (None, "word")], "doc_id long, text string")
    got = staged(scores(tables[0].select("doc_id", "text").unionByName(odd), tables[1]), "scores")
    assert got.where("score is null or score < 0 or score > 1").isEmpty() and got.count() == tables[0].count() + 3
    right = got.where("held_out").join(tables[1], "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert right > 0.93
    assert scores(none, tables[1].limit(0)).count() == 0


def test_grammar_tells_aimed_negated_and_reported_matches():
    t = toxicity
    kind = lambda *symbols: [t.KINDS[k][1:] for k in t.clause_matches(list(symbols))]
    assert kind(t.TARGET, t.OTHER, t.INSULT) == [(1, 0, 0)] and kind(t.INSULT, t.OTHER, t.TARGET) == [(1, 0, 0)]
    assert kind(t.NEGATION, t.INSULT) == [(0, 1, 0)] and kind(t.REPORT, *[t.OTHER] * 5, t.THREAT) == [(0, 0, 1)]
    assert kind(t.TARGET, *[t.OTHER] * 4, t.INSULT) == [(0, 0, 0)]


def test_parity_bits_never_exceed_the_difference_of_two_sets():
    rng = np.random.default_rng(5)
    for size, changed in [(1, 1), (3, 0), (90, 20), (2000, 700)]:
        a = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        b = np.unique(np.concatenate([a[changed:], rng.integers(0, 2**64, changed, dtype=np.uint64)]))
        bits = sum(int(x).bit_count() for x in (ngram_join.parities(a) ^ ngram_join.parities(b)).view(np.uint64))
        assert bits <= len(np.setxor1d(a, b))
        assert (bits == 0) == (changed == 0)


def test_similar_sets_share_one_of_few_signatures():
    rng, bands = np.random.default_rng(7), ngram_join.Bands(85)
    for n in range(40, 1500, 37):
        a = np.unique(rng.integers(0, 2**64, n, dtype=np.uint64))
        n, new = len(a), rng.integers(0, 2**64, n, dtype=np.uint64)
        changed = 15 * n // 185  # as many as two similar sets of this size may have changed
        for b in (np.sort(np.append(a[rng.permutation(n)[changed:]], new[:changed])), a[np.sort(rng.permutation(n)[:-(-85 * n // 100)])],
                  np.sort(np.append(a, new[:15 * n // 85]))):
            assert np.isin(bands.signatures(a), bands.signatures(b)).any()
        # For each of at most two bands, one more than the n-grams in which a partner can differ.
        assert len(bands.signatures(a)) <= 2 * (15 * n // 85 + 1)
