"""Benchmark passages, hard negatives and clusters against plain versions, on small made-up rows with odd ones among them."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from vatio.llm import centroids, decontamination, hard_negatives

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(texts, items, size=10):
    out = []
    for text in texts:
        words, hit, found = words_of(text), set(), set()
        for item_id, item in items:
            own = words_of(item)
            n = min(size, len(own))
            runs = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in runs:
                    hit |= set(range(i, i + n))
                    found.add(item_id)
        out.append((len(words), len(hit), sorted(f for f in found if f is not None)))
    return out


def made_up_passages():
    rng = random.Random(5)
    vocabulary = ["a", "the", "of", "Été", "x1", "42", "日本", "end", "go"]
    some = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, some(n)) for i, n in enumerate([14, 25, 11, 10, 40, 9, 3, 6])] + [
        (8, "lonely"), (9, None), (10, ""), (11, "--- !"), (None, some(12)), (1, some(13))]
    items.append((12, items[1][1]))  # the same passage under another id
    texts = [some(rng.randint(0, 60)) for _ in range(30)]
    texts += [f"{some(5)}, {item.upper()} - {some(7)}" for _, item in items if item]
    texts += [" ".join(items[4][1].split()[3:12]), " ".join(items[4][1].split()[3:13]), "Lonely", None, "", "!!!", some(30000),
              f"{some(3)} {items[1][1]} {items[1][1]}"]
    return texts, items


def test_winnowing_finds_every_shared_passage(spark):
    texts, items = made_up_passages()
    docs = spark.createDataFrame([(i, t, "clash", 7) for i, t in enumerate(texts)], "doc_id long, text string, _row string, spans int")
    table = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.benchmark_hits(docs.repartition(3), table).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in got] == plain_hits(texts, items)
    assert got[0]["_row"] == "clash" and all(s.end - s.start >= 1 for r in got for s in r.spans)
    assert decontamination.benchmark_hits(docs.limit(0), table).count() == 0
    assert {r.n_hit for r in decontamination.benchmark_hits(docs, table.limit(0)).collect()} == {0}


def test_repeated_documents_get_equal_hits(spark):
    text = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (1, "other")], "doc_id long, text string")
    items = spark.createDataFrame([(3, text)], "item_id long, text string")
    got = decontamination.benchmark_hits(docs, items).collect()
    assert sorted((r.text == text, r.n_hit) for r in got) == [(False, 0), (True, 11), (True, 11), (True, 11)]


def test_passage_search_stays_out_of_python(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    plan = decontamination.benchmark_hits(docs, docs.withColumnRenamed("doc_id", "item_id"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "InArrow" not in plan


def made_up_vectors(n=700, dims=64):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, dims))
    rows = []
    for i in range(n):
        v = centres[i % 12] * (i % 3) + rng.normal(size=dims)
        rows.append([i, [float(x) for x in np.float32(v / np.linalg.norm(v))], int(rng.integers(0, 10))])
    rows[20][1] = rows[21][1] = rows[120][1]  # ties
    rows[30][1], rows[31][1], rows[32][1] = None, [float("nan")] + [0.5] * 63, [0.5] * 63 + [None]
    rows[33][1], rows[34][2], rows[35][1] = [float("inf")] * 64, None, [0.0] * 64
    return rows


def whole(v):
    return v is not None and all(x is not None and np.isfinite(x) for x in v)


def plain_negatives(rows):
    rows = [(i, np.floor(256 * np.array(v)).astype(int), label) for i, v, label in rows if whole(v) and label is not None]
    out = set()
    for i, v, label in rows:
        if i % 100:
            continue
        ranked = sorted((-int(v @ w), j, other) for j, w, other in rows if j != i)
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and -30 * score <= -100 * r[0] <= -90 * score][:10]
            out |= {(i, positive, rank, j, -score, -s) for rank, (s, j, _) in enumerate(fits, 1)}
    return out


VECTORS = "vec_id long, embedding array<float>, label int"


def test_hard_negatives_match_a_full_search(spark, monkeypatch):
    rows = made_up_vectors()
    monkeypatch.setattr(hard_negatives, "ANCHORS", 3)  # several blocks of anchors
    table = spark.createDataFrame(rows, VECTORS).repartition(3)
    got = [tuple(r) for r in hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 100 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_negatives(rows)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 100 == 0).count() == 0


@pytest.mark.parametrize("size", [1, 2**20])
def test_scores_above_a_threshold_are_complete_and_exact(size):
    rng = np.random.default_rng(1)
    rows = rng.integers(-99, 99, (300, 40)) * size
    rows[:100, :25] = 0
    rows[100:200, 25:] //= 50
    anchors = rows[::17]
    exact = anchors @ rows.T
    for share in (0.9, 0.5, 0.1, -9.0):
        least = (anchors ** 2).sum(1) * share
        a, r, score = hard_negatives.scores_above(anchors, least, rows)
        assert set(zip(a, r)) == set(zip(*np.nonzero(exact >= least[:, None]))) and (score == exact[a, r]).all()


def plain_clusters(rows, k=16, rounds=3):
    kept = [(i, np.floor(64 * np.array(v)).astype(int)) for i, v, _ in rows if whole(v) and len(v) == 64]
    centres = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:k]]
    nearest = lambda v: min((int(((v - c) ** 2).sum()), j) for j, c in enumerate(centres))
    for _ in range(rounds):
        places = [nearest(v)[1] for _, v in kept]
        centres = [np.array([v for (_, v), p in zip(kept, places) if p == j]).sum(0) // places.count(j) if j in places else c
                   for j, c in enumerate(centres)]
    return {i: nearest(v) for i, v in kept}, centres


def test_clusters_match_a_plain_search(spark):
    rows = made_up_vectors()
    table = spark.createDataFrame([(*r, 5) for r in rows], VECTORS + ", _whole int").repartition(3)
    assigned, centres = centroids.cluster(table)
    expected, plain_centres = plain_clusters(rows)
    assert {r.vec_id: (r.distance, r.cluster) for r in assigned.collect()} == expected
    got = {r.cluster: r for r in centres.collect()}
    assert [got[j].centroid for j in range(16)] == [list(c) for c in plain_centres]
    assert got[0].inertia == sum(d for d, _ in expected.values()) == sum(r.cluster_inertia for r in got.values())
    assert centroids.cluster(table.limit(0))[0].count() == 0
    assert {r.cluster for r in centroids.cluster(table.where("vec_id < 2"))[0].collect()} == {0, 1}


@pytest.mark.parametrize("n", [1, 3, 4, 90])
def test_tree_finds_the_first_of_equally_near_centroids(n):
    rng = np.random.default_rng(n)
    some = rng.integers(-3, 3, (n, 4))
    some[n // 2:] = some[:n - n // 2]  # repeated centroids
    vectors = rng.integers(-4, 4, (500, 4))
    away = ((vectors[:, None] - some) ** 2).sum(2)
    who, distance = centroids.VantageTree(some).nearest(vectors)
    assert (who == away.argmin(1)).all() and (distance == away.min(1)).all()
