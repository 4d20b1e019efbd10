"""DNS host features and enrichment, worked by hand, and the skew-safe join."""

import datetime as dt

from pyspark.sql import functions as F

from linkscope.operators import dns as dns_ops
from linkscope.operators.joins import lookup_join

T0 = dt.datetime(2026, 3, 1)


def _answers(spark, rows):
    return spark.createDataFrame(rows, "lookup_id bigint, host string, resolved_at timestamp, status string, "
                                       "answer_rank int, address string, ttl int")


def test_worked_example(spark):
    answers = _answers(spark, [
        (1, "a.example", T0, "ok", 0, "192.0.2.7", 60), (1, "a.example", T0, "ok", 1, "192.0.2.1", 60),
        (1, "a.example", T0, "ok", 1, "192.0.2.1", 60),  # a copy of the row above
        (2, "A.EXAMPLE.", T0 - dt.timedelta(days=1), "ok", 0, "10.0.0.1", 60),  # older lookup
        (3, "gone.example", T0, "nxdomain", None, None, None),
        (4, "v6.example", T0, "ok", 0, "2001:db8::1", 60),
        (5, "pad.example", T0, "ok", 0, " 010.000.001.002 ", 60),
    ])
    feats = {r["host"]: r for r in dns_ops.host_features(dns_ops.current_lookups(answers)).collect()}
    a = feats["a.example"]
    assert (a.num_dns_answers, a.num_ip_octets, a.sum_ip_octets, a.has_ip_address, a.domain_length) == (2, 4, 201, 1, 9)
    assert feats["gone.example"].has_ip_address == 0 and feats["v6.example"].num_ip_octets == 0
    assert feats["pad.example"].sum_ip_octets == 13
    urls = spark.createDataFrame([(0, "https://A.example/x"), (1, "a.example/x"), (2, "http://gone.example"), (3, "")],
                                 "_c0 bigint, url string")
    got = {r["_c0"]: tuple(r[c] for c in dns_ops.DNS_FEATURES)
           for r in dns_ops.enrich(urls, dns_ops.host_features(dns_ops.current_lookups(answers))).collect()}
    assert got == {0: (2, 4, 201, 1, 9), 1: (2, 4, 201, 1, 9), 2: (0, 0, 0, 0, 0), 3: (0, 0, 0, 0, 0)}


def test_current_lookup_independent_of_batches(spark):
    rows = [(i, "h.example", T0 + dt.timedelta(hours=i % 3), "ok", 0, f"10.0.0.{i}", 60) for i in range(6)]
    whole = dns_ops.current_lookups(_answers(spark, rows)).collect()
    late_first = dns_ops.current_lookups(_answers(spark, rows[3:] + rows[:3] + rows[:2])).collect()
    assert whole == late_first
    assert whole[0]["lookup_id"] == 5  # latest time, ties to the larger id


def test_lookup_join_hot_key_path(spark):
    # One key holds most rows; force the split path by refusing a broadcast.
    left = spark.range(0, 2000).select(F.col("id"), F.when(F.col("id") % 10 < 7, F.lit("hot"))
                                       .otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("k"))
    right = spark.createDataFrame([("hot", 1)] + [(f"k{i}", i) for i in range(0, 50, 2)], "k string, v int")
    got = lookup_join(left, right, "k", max_broadcast_bytes=0, min_hot_rows=100)
    want = left.join(right, "k", "left")
    assert got.count() == 2000
    assert sorted(got.select("id", "v").collect()) == sorted(want.select("id", "v").collect())


def test_enrich_keeps_row_count(spark, small_dir):
    from linkscope.plans.dns import dns_enrich, dns_lookup_hosts
    from linkscope.sources import tables
    n = tables.feed(spark, small_dir).select("_c0").distinct().count()
    assert dns_enrich(spark, small_dir).count() == n
    hosts = dns_lookup_hosts(spark, small_dir)
    assert hosts.count() == hosts.select("dns_host").distinct().count()
