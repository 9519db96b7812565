"""Vector clusters, vector groups and repeated runs against brute force, on small invented rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from shoplens.llm import centroids, close_vectors, periodic_runs

VECTORS = "vec_id long, embedding array<float>, label int, vector string, cluster string"
# Rows that cannot be compared: missing, short, zero and broken vectors, and one without a label.
BROKEN = [None, [], [0.0] * 8, [1.0, None] + [0.5] * 6, [float("nan")] + [0.5] * 7, [float("inf")] + [0.5] * 7]


def close_to(rng, centre, spread):
    return [float(np.float32(x + rng.gauss(0, spread))) for x in centre]


@pytest.fixture(scope="module")
def vectors(spark):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    rows = [(close_to(rng, rng.choice(centres), 0.2), rng.choice([1, 1, 1, 2])) for _ in range(500)]
    rows += [(rows[0][0], rows[0][1])] * 40 + [([2 * x for x in rows[1][0]], rows[1][1])]  # copies, and a longer one
    rows += [(v, 1) for v in BROKEN] + [(rows[0][0], None), (rows[0][0][:5], 1), (rows[0][0][:5], 1)]
    table = [(1000 - i, v, label, "clash", "clash") for i, (v, label) in enumerate(rows)]
    return spark.createDataFrame(table, VECTORS).repartition(3).cache()


def expected_groups(rows):
    usable = [r for r in rows if r.embedding and r.label is not None and any(r.embedding)
              and all(x is not None and np.isfinite(x) for x in r.embedding)]
    links = {r.vec_id: set() for r in rows}
    for a in usable:
        for b in usable:
            if a.vec_id < b.vec_id and a.label == b.label and len(a.embedding) == len(b.embedding):
                x, y = np.array(a.embedding), np.array(b.embedding)
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.93:
                    links[a.vec_id].add(b.vec_id)
                    links[b.vec_id].add(a.vec_id)
    found = {}
    for first in sorted(links):
        reached = [] if first in found else [first]
        while reached:
            i = reached.pop()
            if i not in found:
                found[i] = first
                reached += links[i]
    return {i: (len(links[i]), found[i]) for i in links}


@pytest.mark.parametrize("cell_rows,shard_rows", [(4000, 16000), (40, 16000), (40, 20), (4000, 20)])
def test_vector_groups_equal_brute_force(vectors, cell_rows, shard_rows):
    got = close_vectors.close_vectors(vectors, cell_rows=cell_rows, shard_rows=shard_rows).collect()
    want = expected_groups(vectors.collect())
    assert sum(n > 0 for n, _ in want.values()) > 400 and len({c for _, c in want.values()}) > 15
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want and len(got) == len(want)


def test_rows_with_one_id_or_none_are_vectors_of_their_own(spark):
    rows = [(7, [1.0, 2.0], 1), (7, [1.0, 2.0], 1), (7, [-1.0, 2.0], 1), (None, [1.0, 2.0], 1), (None, [5.0, -9.0], 1)]
    got = close_vectors.close_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert sorted((str(r.vec_id), r.n_links, str(r.component_id)) for r in got) == [
        ("7", 0, "7"), ("7", 2, "7"), ("7", 2, "7"), ("None", 0, "None"), ("None", 2, "7")]


def test_clusters_equal_brute_force(vectors):
    members, clusters = centroids.cluster_vectors(vectors, clusters=9, rounds=4, dimensions=8)
    rows = [r for r in vectors.collect() if r.embedding and len(r.embedding) == 8
            and all(x is not None and np.isfinite(x) for x in r.embedding)]
    rows.sort(key=lambda r: hashlib.sha256(f"2:{r.vec_id}".encode()).hexdigest())
    whole = np.floor(256 * np.array([r.embedding for r in rows], float)).astype(int)
    centres = whole[:9].copy()
    distances = lambda: ((whole[:, None] - centres[None]) ** 2).sum(2)
    for _ in range(4):
        nearest = distances().argmin(1)
        for k in set(nearest.tolist()):
            centres[k] = whole[nearest == k].sum(0) // (nearest == k).sum()
    nearest, least = distances().argmin(1), distances().min(1)
    assert {r.vec_id: (r.cluster, r.distance) for r in members.collect()} == {
        r.vec_id: (k, d) for r, k, d in zip(rows, nearest.tolist(), least.tolist())}
    assert {r.cluster: (r["size"], r.inertia, r.centroid) for r in clusters.collect()} == {
        k: (int((nearest == k).sum()), int(least[nearest == k].sum()), centres[k].tolist()) for k in range(9)}


def test_nearest_centroid_of_ties_is_the_first():
    planes = centroids.Bisectors(np.array([[4, 0], [0, 0], [0, 0], [2, 2]]))
    assert planes.nearest(np.array([[2, 0], [0, 1], [2, 1], [9, 9]]))[0].tolist() == [0, 1, 3, 3]


def test_few_or_no_vectors(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0, 2.0]), (2, [1e30, 0.0])]
    few = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as label")
    members, clusters = centroids.cluster_vectors(few, clusters=3, dimensions=2)
    assert members.count() == 3 and clusters.count() == 3
    members, clusters = centroids.cluster_vectors(few.limit(0), dimensions=2)
    assert members.count() == clusters.count() == 0
    assert close_vectors.close_vectors(few.limit(0)).count() == 0


def brute_runs(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(least, 2 * period):
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted(((a, b - a, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng = random.Random(8)
    texts = []
    for _ in range(1500):
        words = [rng.randrange(2)]
        for _ in range(rng.randint(1, 4)):  # repetitions of repetitions, with odd words between
            words = (words * rng.randint(1, 5))[:rng.randint(1, 60)] + [rng.randrange(3)] * rng.randint(0, 2)
        texts.append(" ".join(map(str, words * 2 + words[:rng.randint(0, len(words))])).encode())
    for least in (2, 12):
        for text, (runs, _) in zip(texts, periodic_runs.search_texts(texts, least)):
            assert runs == brute_runs(text.split(), least), text


def test_runs_of_documents(spark):
    # Texts made up for the test; \x85 and \x1c are no white space here.
    texts = [None, "", " \n\t", "é " * 12, "a\x0bb\x0cc\rd " * 3 + "a end", "x " * 11, "a\x85b\x1c " * 12, "la la " * 40_000, None]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    found = periodic_runs.repeated_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed string"))
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in found.collect()}
    assert got == {0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([(0, 12, 1)], "é"), 4: ([(0, 13, 4)], "a b c d end"),
                   5: ([], " ".join("x" * 11)), 6: ([(0, 12, 1)], "a\x85b\x1c"), 7: ([(0, 80_000, 1)], "la"), 8: ([], "")}
    assert found.columns == ["doc_id", "text", "runs", "collapsed"] and periodic_runs.repeated_runs(found.limit(0)).count() == 0
