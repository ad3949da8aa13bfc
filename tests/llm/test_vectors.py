"""Whitening and clustering against plain versions over all vectors at once."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mrrkit.llm import clusters, whitening
from mrrkit.llm.vectors import whole_vectors

ODD = [None, [], [1.0, None, 3.0], [1.0, float("nan"), 3.0], [1.0, float("inf"), 3.0]]


def frame(spark, vectors, parts=3):
    """Vectors with ids from 0, and a column named like one of the results'."""
    rows = [(i, v if v is None else [None if x is None else float(x) for x in v], "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string").repartition(parts)


def plain_clusters(x: dict[int, list[int]], count: int, rounds: int, seed: int):
    """K-means by all distances, in whole numbers."""
    drawn = sorted(x, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:count]
    centroids = [list(x[i]) for i in drawn]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for v in x.values():
            members.setdefault(nearest(v)[1], []).append(v)
        for n, held in members.items():
            centroids[n] = [sum(column) // len(held) for column in zip(*held, strict=True)]
    return {i: nearest(v)[::-1] for i, v in x.items()}, centroids


@pytest.mark.parametrize("count", [1, 2, 9, 500])
def test_clusters_equal_plain_k_means(spark, count):
    rng = np.random.default_rng(count)
    # Few different values, so that many distances tie, with a third of all rows alike.
    vectors = [*rng.integers(-3, 4, (300, 5)).tolist(), *([[1, 1, 1, 1, 1]] * 150), *ODD, [1.0] * 4]
    whole = whole_vectors(frame(spark, vectors), 2, 5)
    assigned, centroids = clusters.cluster_vectors(whole, clusters.drawn_centroids(whole, count, seed=7), rounds=4)
    x = {i: [2 * c for c in v] for i, v in enumerate(vectors[:450])}
    expected, plain = plain_clusters(x, count, 4, 7)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in assigned.collect()} == expected
    assert centroids.tolist() == plain


def test_embedding_clusters(spark, data_dir):
    source = str(data_dir / "odd")
    rows = clusters.embedding_clusters(spark, source).collect()
    given = spark.read.parquet(f"{source}/embeddings.parquet").collect()
    x = {
        r["vec_id"]: [math.floor(256 * c) for c in r["embedding"]] for r in given
        if r["embedding"] and len(r["embedding"]) == 64 and all(c is not None and math.isfinite(c) for c in r["embedding"])
    }
    expected, centroids = plain_clusters(x, 40, 5, 2)
    total = sum(d for _, d in expected.values())
    assert len(rows) == len(x)
    for r in rows:
        number, distance = expected[r["vec_id"]]
        assert (r["cluster"], r["distance"], r["inertia"]) == (number, distance, total)
        assert r["cluster_inertia"] == sum(d for n, d in expected.values() if n == number)
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[number])).encode()).hexdigest()


def plain_whitening(x: np.ndarray, components: int):
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    order = np.argsort(-values)[:components]
    deviation = [sum((len(fit) * int(c) - int(s)) ** 2 for c, s in zip(v, fit.sum(0), strict=True)) for v in x]
    return (x - fit.mean(0)) @ (axes[:, order] / np.sqrt(values[order])), values[order] / values.sum(), deviation, len(fit)


def check_whitening(rows, x: dict[int, list[int]], components: int = 4):
    ids = sorted(x)
    white, explained, deviation, count = plain_whitening(np.array([x[i] for i in ids]), components)
    assert len(rows) == components * len(ids)
    got = {(r["vec_id"], r["component"]): r for r in rows}
    for c in range(components):
        found = np.array([got[i, c + 1]["whitened"] for i in ids])
        sign = np.sign(found @ white[:, c])
        assert np.abs(found * sign - white[:, c]).max() < 1e-8
        assert abs(got[ids[0], c + 1]["explained"] / explained[c] - 1) < 1e-9
    assert [got[i, 1]["deviation"] for i in ids] == deviation
    assert {r["n"] for r in rows} == {count}
    assert {r["identity_error"] for r in rows}.pop() < 1e-9


@pytest.mark.parametrize("width", [6, 50])
def test_whitening_equals_a_full_decomposition(spark, width):
    rng = np.random.default_rng(width)
    spread = np.linspace(40, 20, width)
    vectors = np.round(rng.standard_normal((900, width)) * spread + 5).tolist()
    vectors += [vectors[0]] * 400  # copies count once for the covariance
    whole = whole_vectors(frame(spark, [*vectors, *ODD]), 1)
    check_whitening(whitening.whiten(whole).collect(), {i: v for i, v in enumerate(vectors)})


def test_whitened_embeddings(spark, data_dir):
    given = spark.read.parquet(str(data_dir / "odd/embeddings.parquet")).where(F.col("embedding").isNotNull()).collect()
    x = {r["vec_id"]: [math.floor(256 * c) for c in r["embedding"]] for r in given}
    check_whitening(whitening.whitened_embeddings(spark, str(data_dir / "odd")).collect(), x)


def test_vectors_without_spread(spark):
    assert not whitening.whiten(whole_vectors(frame(spark, [[1, 2, 3]] * 5 + ODD), 1)).count()
    assert not whitening.whiten(whole_vectors(frame(spark, ODD), 1)).count()
    line = whole_vectors(frame(spark, [[i, 2 * i, 0] for i in range(9)]), 1)
    assert {r["component"] for r in whitening.whiten(line).collect()} == {1}


def test_deviations_stay_exact_beyond_64_bits(spark):
    vectors = [[i * 7919 * 10**4 % 10**9, i * 104729 * 10**3 % 10**9] for i in range(50)]
    rows = whitening.whiten(whole_vectors(frame(spark, vectors), 1), 2).collect()
    sums = [sum(c) for c in zip(*vectors, strict=True)]
    expected = {i: sum((50 * c - s) ** 2 for c, s in zip(v, sums, strict=True)) for i, v in enumerate(vectors)}
    assert max(expected.values()) > 2**63
    assert {r["vec_id"]: int(r["deviation"]) for r in rows} == expected
