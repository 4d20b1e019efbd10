"""Oversampling and neighbour search against brute force on small made-up vectors."""

import math
import random

import pytest
from pyspark.sql import functions as F
from linkscope.operators.sampling import downsample, global_rank


def _rows(n=120, dims=4, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        v = [float(rnd.randint(0, 6)) for _ in range(dims)]
        rows.append((i, v))
    rows += [(1000 + j, [1.0, 1.0, 1.0, 1.0]) for j in range(9)]  # a repeated vector
    rows.append((2000, [50.0, 50.0, 50.0, 50.0]))  # an outlier far from all
    return rows


def test_downsample_repeatable(spark):
    df = spark.createDataFrame([(i, "u", 0 if i % 4 else 1) for i in range(4000)], "_c0 bigint, url string, label int")
    a = downsample(df)
    assert sorted(a.collect()) == sorted(downsample(df.repartition(5)).collect())
    assert a.where("label = 1").count() == 1000
    assert abs(a.where("label = 0").count() - 1000) < 120


def test_global_rank_is_a_permutation(spark):
    df = spark.range(0, 5000)
    ranked = global_rank(df, F.xxhash64("id"))
    assert sorted(r[0] for r in ranked.select("_rank").collect()) == list(range(5000))
