"""Metrics on the worked example and against brute force."""

import random

import pytest

from linkscope.operators import metrics


def _scored(spark, rows, name="m"):
    return spark.createDataFrame([(name, lab, s, 1.0 if s > 0.5 else 0.0) for lab, s in rows],
                                 "model_name string, label int, s double, prediction double")


def test_worked_example(spark):
    df = _scored(spark, [(1, 0.9), (1, 0.6), (1, 0.3), (0, 0.6), (0, 0.2), (0, 0.1)])
    r = metrics.metrics_table(df).first()
    assert r["accuracy"] == pytest.approx(2 / 3) and r["precision"] == pytest.approx(2 / 3)
    assert r["recall"] == pytest.approx(2 / 3) and r["f1"] == pytest.approx(2 / 3)
    assert r["auc"] == pytest.approx(5 / 6)
    assert metrics.auc_binned(df).first()["auc"] == pytest.approx(5 / 6)


def _brute_auc(rows):
    pos = [s for lab, s in rows if lab == 1]
    neg = [s for lab, s in rows if lab == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 1), round(rnd.random(), 2)) for _ in range(400)] + [(1, 1.0), (0, 0.0), (0, 1.0)]
    df = _scored(spark, rows)
    assert metrics.auc_exact(df).first()["auc"] == pytest.approx(_brute_auc(rows), abs=1e-12)
    assert metrics.auc_binned(df, num_bins=1000).first()["auc"] == pytest.approx(_brute_auc(rows), abs=1e-12)
    assert abs(metrics.auc_binned(df, num_bins=10).first()["auc"] - _brute_auc(rows)) < 0.02


def test_one_class_model_has_no_auc(spark):
    df = _scored(spark, [(1, 0.2), (1, 0.9)])
    assert metrics.auc_exact(df).count() == 0
