"""Streaming jobs: exactly-once output across a stop and restart, and final counts."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from linkscope.sources.tables import SCORE_REQUESTS_SCHEMA
from linkscope.streaming import requests as rq

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _write(folder, name, rows):
    # Requests are made up for the test.
    cols = list(zip(*rows))
    table = pa.table({
        "request_id": pa.array(cols[0], pa.int64()),
        "received_at": pa.array(cols[1], pa.timestamp("us", tz="UTC")),
        "url": pa.array(cols[2]), "model_name": pa.array(cols[3]),
        "is_stacking": pa.array(cols[4]), "base_model_names": pa.array(cols[5], pa.list_(pa.string())),
        "meta_model_name": pa.array(cols[6], pa.string()),
    })
    pq.write_table(table, os.path.join(folder, name))


def _req(i, minutes=0, model="rf", stack=False, bases=None, meta=None):
    return (i, T0 + dt.timedelta(minutes=minutes), f"http://u{i % 3}.example/", model, stack, bases, meta)


def test_validation_reasons(spark):
    rows = [_req(1, model="rf"), _req(2, model="RF"), _req(3, model=" gbt "), _req(4, model="rf", stack=True,
            bases=["rf", "gbt"], meta="lr"), _req(5, model="xgboost", stack=True, bases=["rf", "rf"], meta="lr"),
            _req(6, model="lr", bases=["svm"], meta=None), _req(7, stack=True, bases=[], meta="lr")]
    df = spark.createDataFrame(rows, SCORE_REQUESTS_SCHEMA)
    got = {r["request_id"]: (r["accepted"], r["reason"]) for r in rq.validate(df).collect()}
    assert got == {1: (True, None), 2: (False, "model"), 3: (False, "model"), 4: (True, None),
                   5: (False, "stacking"), 6: (True, None), 7: (False, "stacking")}


def test_windows_count_late_requests(spark):
    rows = [_req(1, 0), _req(2, 1), _req(3, 6), _req(4, 2 * 24 * 60), _req(5, 1, model="lr")]
    df = spark.createDataFrame(rows, SCORE_REQUESTS_SCHEMA)
    got = {(r["window_start"], r["model_name"]): (r["n_requests"], r["n_urls"])
           for r in rq.volume_windows(rq.url_window_counts(df)).collect()}
    assert got[(T0, "rf")] == (2, 2) and got[(T0, "lr")] == (1, 1)
    assert got[(T0 + dt.timedelta(minutes=5), "rf")] == (1, 1)
    assert len(got) == 4


def test_unfinished_batches_do_not_count(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="stream-out-"), "table")
    assert rq.read_batches(spark, table, "id bigint").count() == 0
    rq.write_batch(spark.range(3), table, 0)
    spark.range(50, 60).write.parquet(os.path.join(table, f"{0:012d}", "99999999999999999999-unfinished"))
    assert sorted(r[0] for r in rq.read_batches(spark, table, "id bigint").collect()) == [0, 1, 2]
    rq.write_batch(spark.range(4), table, 0)  # the same batch, replayed
    rq.write_batch(spark.range(10, 11), table, 1)
    got = rq.read_batches(spark, table, "id bigint, _batch bigint").collect()
    assert sorted(map(tuple, got)) == [(0, 0), (1, 0), (2, 0), (3, 0), (10, 1)]


def _outcomes(folder, name, rows):
    # Verdicts are made up for the test.
    cols = list(zip(*rows))
    pq.write_table(pa.table({
        "outcome_id": pa.array(cols[0], pa.int64()), "request_id": pa.array(cols[1], pa.int64()),
        "decided_at": pa.array(cols[2], pa.timestamp("us", tz="UTC")), "label": pa.array(cols[3], pa.int32()),
    }), os.path.join(folder, "request_outcomes.parquet", name))
