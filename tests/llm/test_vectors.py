"""Near-duplicate vectors and nearest neighbours against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir

from fleetlens.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, n_links string"


@pytest.fixture(scope="module")
def points():
    draw = np.random.default_rng(5)
    base = draw.normal(size=(600, 16))
    near = np.repeat(base[:40], 5, axis=0) + draw.normal(size=(200, 16)) * 0.15
    return np.concatenate([base, near, base[:3]]).astype(np.float32)


def table(spark, points):
    rows = [(i, [float(x) for x in p], None) for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0, 2.0]]
    rows += [(10_000 + 100 * i, v, None) for i, v in enumerate(odd)] + [rows[50], rows[50]]
    return spark.createDataFrame(rows, SCHEMA)


def test_links_and_components(spark, points):
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= vectors.MIN_COSINE
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(table(spark, points)).collect()}
    assert len(found) == len(points) + 6
    links = linked.sum(axis=1) - 1
    assert [found[i].n_links for i in range(len(points))] == links.tolist()
    label = np.arange(len(points))
    for _ in range(len(points)):
        low = np.where(linked, label, len(points)).min(axis=1)
        if (low == label).all():
            break
        label = low
    assert [found[i].component_id for i in range(len(points))] == label.tolist()
    assert all(found[10_000 + 100 * i].n_links == 0 and found[10_000 + 100 * i].kept for i in range(6))
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_vectors_of_a_rarer_length_are_compared_too(spark, points):
    few = [(50_000, [1.0, 2.0], None), (50_001, [2.0, 4.0], None), (50_002, [2.0, -1.0], None), (50_003, [1.0, 2.0, 0.0], None)]
    every = table(spark, points[:300]).where("vec_id < 10000").unionByName(spark.createDataFrame(few, SCHEMA))
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(every).where("vec_id >= 50000").collect()}
    assert [(found[50_000 + i].n_links, found[50_000 + i].component_id) for i in range(4)] == [
        (1, 50_000), (1, 50_000), (0, 50_002), (0, 50_003)]
    near = vectors.nearest_vectors(every, every.where("vec_id = 50002")).orderBy("rank").collect()
    assert [r.vec_id for r in near] == [50_000, 50_001]


def test_lists_in_many_parts_lose_no_link(spark, points, monkeypatch):
    monkeypatch.setattr(vectors, "GROUP_ROWS", 7)
    monkeypatch.setattr(vectors, "QUERY_ROWS", 11)
    test_links_and_components(spark, points)


def test_nearest_neighbours(spark, points):
    every = table(spark, points)
    found = {}
    for r in vectors.nearest_vectors(every, every.where(F.col("vec_id") % 10 == 0)).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    queries = range(0, len(points), 10)
    assert set(found) == set(queries)
    hits = 0
    for q in queries:
        away = np.sqrt(((points.astype(float) - points[q].astype(float)) ** 2).sum(axis=1))
        away[q] = np.inf
        assert [rank for rank, *_ in found[q]] == list(range(1, 11))
        assert all(score == pytest.approx(away[v]) for _, v, score in found[q])
        hits += len({v for _, v, _ in found[q]} & set(np.argsort(away, kind="stable")[:10].tolist()))
    assert hits / (10 * len(queries)) >= 0.9
    few = spark.createDataFrame([(i, [float(i), 1.0], None) for i in range(3)], SCHEMA)
    assert vectors.nearest_vectors(few, few).count() == 6
    assert vectors.nearest_vectors(every.limit(0), every.limit(0)).count() == 0


def test_neighbours_among_many_equal_vectors(spark, points):
    """Ties go to the smallest ids, even if equal vectors or repeated rows outnumber the candidates."""
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    rows += [(20_000 - i, rows[7][1]) for i in range(900)] + [rows[7]] * 900
    every = spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(1)
    found = vectors.nearest_vectors(every, every.where("vec_id = 20000")).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(v, 0.0) for v in [7, *range(19_101, 19_110)]]


def recall(spark, points, queries, k=10):
    """Share of the true neighbours that are found when one task holds all of ``points``."""
    every = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>").coalesce(1)
    found = {}
    for r in vectors.nearest_vectors(every, every.where(F.col("vec_id").isin([int(q) for q in queries])), k).collect():
        found.setdefault(r.query_id, []).append(r.score)
    hits = 0
    for q in queries:
        away = np.sqrt(((np.delete(points, q, axis=0) - points[q]) ** 2).sum(axis=1))
        hits += (np.array(found[q]) <= np.partition(away, k - 1)[k - 1] + 1e-9).sum()
    return hits / (k * len(queries))


@pytest.fixture(scope="module")
def embeddings(spark):
    rows = vectors.usable_vectors(spark.read.parquet(f"{data_dir('sf0.1')}/embeddings.parquet")).orderBy("vec_id").collect()
    return np.array([r.embedding for r in rows], dtype=float)


def test_recall_where_a_tenth_are_candidates(spark, embeddings):
    assert len(embeddings) >= 1500
    assert recall(spark, embeddings, range(0, len(embeddings), 5)) >= 0.9


def test_many_copies_of_a_vector_do_not_push_out_nearer_ones(spark, embeddings):
    """Queries near a much copied vector, each with at least ten nearer neighbours."""
    squares = (embeddings**2).sum(axis=1)
    away = squares[:, None] + squares - 2 * embeddings @ embeddings.T
    central = np.argsort(away, axis=1).argsort(axis=1).sum(axis=0).argmin()  # near to many others
    nearer = (away < away[:, [central]]).sum(axis=1) - 1
    queries = np.flatnonzero((nearer >= 10) & (nearer < 100))
    assert len(queries) >= 50
    points = np.concatenate([embeddings, np.repeat(embeddings[[central]], len(embeddings) // 2, axis=0)])
    assert recall(spark, points, queries) >= 0.9


def test_near_duplicates_in_different_lists_are_counted_once_each(spark):
    """Many vectors around one direction fall into many lists; every link counts at both ends."""
    draw = np.random.default_rng(9)
    points = (draw.normal(size=24) + draw.normal(size=(700, 24)) * 0.2).astype(np.float32).astype(float)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    links = (unit @ unit.T >= vectors.MIN_COSINE).sum(axis=1) - 1
    every = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    found = {r.vec_id: r.n_links for r in vectors.near_duplicate_vectors(every).collect()}
    assert [found[i] for i in range(len(points))] == links.tolist()


def test_links_between_vectors_that_vary_in_few_directions(spark):
    """Such links reach far across the borders of lists, however long the vectors are."""
    draw = np.random.default_rng(9)
    spread = draw.normal(size=(700, 4)) @ np.linalg.qr(draw.normal(size=(96, 4)))[0].T
    points = (draw.normal(size=96) + spread).astype(np.float32).astype(float)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    links = (unit @ unit.T >= vectors.MIN_COSINE).sum(axis=1) - 1
    every = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    found = {r.vec_id: r.n_links for r in vectors.near_duplicate_vectors(every).collect()}
    assert [found[i] for i in range(len(points))] == links.tolist()
