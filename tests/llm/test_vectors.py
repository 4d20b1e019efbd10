"""Whitening and clustering of vectors against plain numpy."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkscope.llm import centroids, whitening
from linkscope.llm.search import quantized


def table(spark, vectors):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id bigint, x array<bigint>").withColumn("n_rows", F.lit("kept"))


@pytest.mark.parametrize("tasks", [32, 1])
def test_whitening_matches_plain_decomposition(spark, monkeypatch, tasks):
    # Small blocks and tasks, so that the rows need several matrices.
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 64)
    monkeypatch.setattr(whitening, "TASK_NUMBERS", 600)
    monkeypatch.setattr(whitening, "TASKS", tasks)
    x = (np.random.default_rng(3).normal(size=(150, 6)) * [90, 60, 40, 20, 10, 5]).astype(int)
    rows = [*x.tolist(), *[x[0].tolist()] * 80, None]
    got = whitening.whiten(table(spark, rows), F.col("x")).toPandas()
    distinct = np.unique(x, axis=0)
    n, mean = len(distinct), distinct.mean(0)
    variance, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(got) == 4 * 230 and set(got["n"]) == {n} and set(got["n_rows"]) == {"kept"}
    assert got["identity_error"].max() < 1e-9
    for component, one in got.groupby("component"):
        one = one.sort_values("vec_id")
        want = (np.array(rows[:-1]) - mean) @ axes[:, -component] / np.sqrt(variance[-component])
        assert np.allclose(one["whitened"], want) or np.allclose(one["whitened"], -want)
        assert np.allclose(one["explained"], variance[-component] / variance.sum())
        assert one["deviation"].tolist() == [int(((n * np.array(r) - distinct.sum(0)) ** 2).sum()) for r in rows[:-1]]


def test_whitening_of_odd_tables(spark):
    values = lambda rows: whitening.whiten(table(spark, rows), F.col("x"))
    assert values([]).count() == 0 and values([None, []]).count() == 0 and values([[1, 2]] * 5).count() == 0
    # One direction only; the shorter list counts as (3, 0).
    line = values([[1, 0], [3], [1, 0]]).orderBy("vec_id").collect()
    assert [(r["component"], r["n"], r["deviation"]) for r in line] == [(1, 2, 4)] * 3
    assert sorted({round(r["whitened"], 9) for r in line}) == [-1, 1]
    assert values([[2**62, 1], [1, 1]]).where("deviation is null").count() == 2


def plain_clusters(x, centres, rounds):
    for _ in range(rounds + 1):
        distance = ((x[:, None] - centres[None]) ** 2).sum(2)
        number, last = distance.argmin(1), centres
        centres = np.array([x[number == i].sum(0) // (number == i).sum() if (number == i).any() else c for i, c in enumerate(centres)])
    return number, distance.min(1), last


@pytest.mark.parametrize(("rounds", "width"), [(0, 5), (3, 5), (10, 1), (10, 12)])
def test_clusters_match_brute_force(spark, rounds, width):
    x = np.random.default_rng(width).integers(-40, 40, (400, width))
    x[100:250] = x[7]
    got = centroids.cluster(table(spark, [*x.tolist(), None]), F.col("x"), F.col("vec_id"), 8, rounds).orderBy("vec_id").toPandas()
    number, distance, centres = plain_clusters(x, x[:8], rounds)
    assert got["cluster"].tolist() == number.tolist() and got["distance"].tolist() == distance.tolist()
    assert got["cluster_inertia"].tolist() == [distance[number == i].sum() for i in number]
    assert set(got["inertia"]) == {distance.sum()}
    assert got["centroid_sha256"][0] == hashlib.sha256(",".join(map(str, centres[number[0]])).encode()).hexdigest()


def test_clusters_of_odd_tables(spark):
    find = lambda rows: centroids.cluster(table(spark, rows), F.col("x"), F.col("vec_id")).orderBy("vec_id").collect()
    assert find([]) == find([None, [], [2**40, 1]]) == []
    equal = find([[3, 4]] * 5)
    assert [(r["cluster"], r["distance"], r["inertia"]) for r in equal] == [(0, 0, 0)] * 5
    assert len(find([[1, 1], [-(2**63), 1]])) == 1


def test_apex_bounds_hold_exact_distances():
    x = np.random.default_rng(5).integers(-1000, 1000, (60, 16))
    simplex = centroids.Simplex(x[:6])
    apexes = simplex.apexes(x)
    assert apexes.shape == (60, 6)
    exact = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    plane = ((apexes[:, None, :-1] - apexes[None, :, :-1]) ** 2).sum(2)
    height = apexes[:, -1]
    assert (np.sqrt(plane + (height[:, None] - height) ** 2) <= exact + 1e-3).all()
    assert (np.sqrt(plane + (height[:, None] + height) ** 2) >= exact - 1e-3).all()


def test_steps_leave_out_broken_vectors(spark):
    rows = [([0.5, -0.1],), ([None, 1.0],), ([float("nan")],), ([float("-inf")],), (None,)]
    got = spark.createDataFrame(rows, "v array<float>").select(quantized(F.col("v"), 256).alias("x")).collect()
    assert [r["x"] for r in got] == [[128, -26], None, None, None, None]
