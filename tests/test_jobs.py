"""Jobs that store their results: lookups, models, curated URLs; and profiles with hand-worked values."""

import datetime as dt
import os
import socket
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from linkscope.functions.lexical import DNS_FEATURES
from linkscope.plans import dns, profile, training
from linkscope.plans import models as M
from linkscope.sources import tables

T0 = dt.datetime(2026, 3, 1)


def test_lookup_failures_are_told_apart(spark):
    def lookup(host):
        errors = {"gone": dns.HostNotFound(), "none": socket.gaierror(socket.EAI_NONAME, ""), "slow": TimeoutError(), "bad": OSError()}
        if host in errors:
            raise errors[host]
        return ["192.0.2.1", "192.0.2.2"] if host == "ok" else []

    hosts = spark.createDataFrame([(h,) for h in ("gone", "none", "slow", "bad", "ok", "empty", "ok")], "host string")
    got = sorted((r["host"], r["status"], r["answer_rank"], r["address"]) for r in dns.lookup_resolver(lookup)(hosts).where("answer_rank is null or answer_rank = 1").collect())
    assert got == [("bad", "servfail", None, None), ("empty", "noanswer", None, None), ("gone", "nxdomain", None, None),
                   ("none", "nxdomain", None, None), ("ok", "ok", 1, "192.0.2.2"), ("slow", "timeout", None, None)]


def test_refresh_appends_and_resumes(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="store-"), "answers")
    rows = [(5, "a.example", T0, "ok", 0, "192.0.2.1", 60), (6, "b.example", T0, "timeout", None, None, None)]
    spark.createDataFrame(rows, tables.DNS_ANSWERS_SCHEMA).write.parquet(store)
    hosts = spark.createDataFrame([("a.example", 1), ("b.example", 2), ("c.example", 3)], "dns_host string, n_rows bigint")

    def lookup(host):
        if host == "c.example":
            raise dns.HostNotFound
        return ["192.0.2.9"]

    new = dns.refresh_lookups(spark, hosts, store, dns.lookup_resolver(lookup)).collect()
    assert sorted((r["host"], r["status"], r["address"]) for r in new) == [("b.example", "ok", "192.0.2.9"), ("c.example", "nxdomain", None)]
    assert len({r["lookup_id"] for r in new} | {5, 6}) == 4 and all(r["resolved_at"] > T0 for r in new)
    assert dns.refresh_lookups(spark, hosts, store, dns.lookup_resolver(lookup)).count() == 0
    assert spark.read.parquet(store).count() == 4


def test_failed_save_keeps_the_old_model(spark):
    folder = tempfile.mkdtemp(prefix="models-")
    rows = spark.createDataFrame([(float(i), i % 2) for i in range(20)], "x double, label int")
    model = M.single_pipeline("lr", ["x"]).fit(rows)
    M.save_model(model, M.model_path(folder, "lr"))

    class Broken:
        def save(self, path):
            PipelineModel(stages=model.stages[:1]).save(path)
            raise OSError("disk full")

    with pytest.raises(OSError):
        M.save_model(Broken(), M.model_path(folder, "lr"))
    assert len(M.load_model(spark, folder, "lr").stages) == 2


def test_search_picks_the_better_candidate(spark):
    rows = spark.createDataFrame([(f"u{i}", float(i % 7), float((i * 13) % 5), int(i % 7 > 3)) for i in range(300)], "url string, a double, b double, label int")
    best, maps, scores = M.tune("rf", rows, ["a", "b"], {"numTrees": [1, 5], "maxDepth": [0, 3]}, "cv")
    assert len(maps) == 4 and max(scores) == 1.0 and min(scores) == 0.5
    assert M.params_text(maps[M.best_index(scores)])["maxDepth"] == "3" and len(best.stages) == 2


def test_correlations(spark):
    rows = spark.createDataFrame([(i, i + 3, 7, -i, i % 2) for i in range(10)], "a int, b int, c int, d int, label int")
    r = {(x["feature_a"], x["feature_b"]): x["r"] for x in profile.correlation_matrix(rows, ["a", "b", "c", "d"]).collect()}
    assert r["c", "c"] is None and r["a", "c"] is None and r["a", "a"] == pytest.approx(1) and r["a", "d"] == pytest.approx(-1)
    ranked = [x["feature"] for x in profile.correlation_with(rows, ["b", "a", "c", "d"], "label").orderBy("rank").collect()]
    assert ranked == ["a", "b", "d", "c"]


def test_feature_drift(spark):
    one = spark.createDataFrame([(0,), (0,), (1,), (1,)], "x int")
    two = spark.createDataFrame([(1,), (1,), (1,), (3,)], "x int")
    drift = lambda a, b: tuple(profile.feature_drift(a, b, ["x"]).first())
    assert drift(one, two) == ("x", 0.5, 1.5, 0.5) and drift(two, one)[3] == 0.5 and drift(one, one)[3] == 0
    assert drift(one, two.limit(0)) == ("x", 0.5, None, None)


def test_agreed_labels(spark):
    rows = [(1, "u", 1), (2, "u", 1), (3, "u", 0), (4, "v", 0), (5, "v", 1), (6, "", 0), (7, None, 1)]
    got = {r["url"]: tuple(r) for r in profile.agreed_labels(spark.createDataFrame(rows, "_c0 bigint, url string, label int")).collect()}
    assert got == {"u": (1, "u", 1, 3, 2), "v": (None, "v", None, 2, 1), "": (6, "", 0, 1, 1)}


def test_stray_quote_stays_in_its_row(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="raw-"), "feed.tsv")
    with open(path, "w") as f:
        f.write("\turl\tlabel\n0\t\"http://a.example/\t1\n1\thttp://b.example/\t0\n2\t\"http://c.example/\"\t1\n")
    got = [tuple(r) for r in tables.read_raw_feed(spark, path).orderBy("_c0").collect()]
    assert [r[0] for r in got] == [0, 1, 2] and got[1:] == [(1, "http://b.example/", "0"), (2, "http://c.example/", "1")]


def test_host_table_merges_batches_in_any_order(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [(5, "A.example.", T0, "ok", 1, " 192.0.2.2", 60), (5, "a.example", T0, "ok", 0, "192.0.2.1", 60),
            (6, "a.example", later, "timeout", None, None, None), (7, "b.example", later, "ok", 0, "192.0.2.3", 60),
            (8, "b.example", later, "ok", 1, "192.0.2.5", 60), (8, "b.example", later, "ok", 0, "192.0.2.4", 60)]
    want = [("a.example", 6, later, "timeout", 0, None), ("b.example", 8, later, "ok", 2, "192.0.2.4")]
    for batches in ([rows], [rows[:1], rows[1:5], rows[5:]], [rows[4:], rows[2:4], rows[:2], rows[4:]]):
        store = os.path.join(tempfile.mkdtemp(prefix="store-"), "hosts")
        for batch in batches:
            dns.merge_lookups(spark, store, spark.createDataFrame(batch, tables.DNS_ANSWERS_SCHEMA))
        assert sorted(tuple(r) for r in dns.stored_lookups(spark, store).collect()) == want


def test_retraining_keeps_the_better_model(spark):
    def rows(n, flip):
        return spark.createDataFrame([(f"{flip}-{i}", float(i % 10), int((i % 10 > 4) != flip)) for i in range(n)], "url string, x double, label int")

    folder = tempfile.mkdtemp(prefix="models-")
    M.save_model(M.single_pipeline("rf", ["x"]).fit(rows(200, True)), M.model_path(folder, "rf"))
    args = rows(200, False), rows(400, False)
    first = {r["candidate"]: r for r in training.retrain_and_promote(spark, folder, "rf", *args, slots=["x"]).collect()}
    assert first["retrained"]["in_use"] and not first["current"]["in_use"] and first["retrained"]["auc"] == 1.0
    assert first["retrained"]["n_train"] + first["retrained"]["n_test"] == 600
    # The saved model is as good now, so it stays.
    again = {r["candidate"]: r["in_use"] for r in training.retrain_and_promote(spark, folder, "rf", *args, slots=["x"]).collect()}
    assert again == {"current": True, "retrained": False}


def test_candidates_that_mean_the_same_forest_share_a_fit():
    est = M.classifier("rf")

    def keys(width, **grid):
        return [M.fit_key(est, m, width) for m in M.param_maps("rf", grid, est)]

    rules = ["auto", "sqrt", "log2"]
    assert len(set(keys(36, featureSubsetStrategy=rules))) == 1  # six features each
    assert len(set(keys(100, featureSubsetStrategy=rules))) == 2  # ten, ten and seven
    assert len(set(keys(36, featureSubsetStrategy=rules, numTrees=[1]))) == 3  # one tree: auto means all
