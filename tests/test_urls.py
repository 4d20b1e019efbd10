"""URL parsing and lexical features against hand-worked rows and the standard library."""

import math
import urllib.parse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkscope.functions.lexical import FULL40, LEXICAL35, url_entropy
from linkscope.operators.featurize import with_lexical_features, with_url_parts

# url, url_length, num_dots, num_hyphens, subdomain_level, path_level, no_https, random_string,
# ip_address, domain_in_paths, hostname_length, count_sensitive_words, fd_length, num_slash, url_entropy
GOLDEN = [
    ("https://www.example.com/a/b.html", 32, 2, -1, 1, 2, 0, 0, 0, 0, 15, 0, 1, 4, 3.8431),
    ("example.com/login", 17, 0, -1, 0, 1, 1, 0, 0, 0, 0, 1, 5, 1, 3.6169),
    ("http://localhost", 16, -1, -1, -1, 0, 1, 0, 0, 0, 9, 0, 0, 2, 3.2028),
    ("HTTPS://User:pw@Secure-Login.Example.com:8443/", 46, 1, 0, 1, 1, 0, 0, 0, 0, 24, 2, 0, 3, 4.7516),
    ("http://192.0.2.7/webscr;sid=1?x=1", 33, 2, -1, 2, 1, 1, 0, 1, 0, 9, 1, 6, 3, 4.3697),
    ("http://1.2.3.4.example.net", 26, 4, -1, 4, 0, 1, 0, 1, 0, 19, 0, 0, 2, 3.7343),
    ("jvvru://a.example/go//a.example", 31, 1, -1, 0, 3, 1, 0, 0, 1, 9, 0, 2, 5, 3.6765),
    ("http://a_b.example/a b", 22, 0, -1, 0, 1, 1, 0, 0, 0, 11, 0, 3, 3, 3.6635),
    ("example.com:8080/x", 18, 0, -1, 0, 1, 1, 0, 0, 0, 0, 0, 1, 1, 3.6144),
    ("http://[2001:db8::1]/x", 22, -1, -1, -1, 1, 1, 0, 0, 0, 11, 0, 1, 3, 3.6069),
    ("http://[broken/x", 16, -1, -1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 3, 3.5778),
    ("http://a.example/loginloginlogin", 32, 0, -1, 0, 1, 1, 1, 0, 0, 9, 1, 15, 3, 3.7570),
    ("", 0, -1, -1, 0, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0.0),
    (None, 0, -1, -1, 0, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0.0),
]
COLS = ["url_length", "num_dots", "num_hyphens", "subdomain_level", "path_level", "no_https",
        "random_string", "ip_address", "domain_in_paths", "hostname_length", "count_sensitive_words",
        "fd_length", "num_slash", "url_entropy"]


def test_golden_rows(spark):
    df = spark.createDataFrame([(i, g[0]) for i, g in enumerate(GOLDEN)], "_c0 bigint, url string")
    got = {r["_c0"]: r for r in with_lexical_features(df).collect()}
    for i, g in enumerate(GOLDEN):
        for c, want in zip(COLS, g[1:]):
            v = got[i][c]
            if c == "url_entropy":
                assert round(v, 4) == pytest.approx(want, abs=1e-4), (g[0], c)
            else:
                assert v == want, (g[0], c, v, want)


def test_slot_orders():
    assert len(FULL40) == 40 and len(set(FULL40)) == 40
    assert len(LEXICAL35) == 35
    assert FULL40.index("url_entropy") == 20


def test_no_feature_is_null_and_laws(spark, small_dir):
    from linkscope.plans.features import featurize_full40
    df = featurize_full40(spark, small_dir)
    from pyspark.sql import functions as F
    nulls = df.select([F.count_if(F.col(c).isNull()).alias(c) for c in FULL40]).first()
    assert all(nulls[c] == 0 for c in FULL40)
    bad = df.where((F.col("num_dash") != F.col("num_hyphens") + 1) | (F.col("num_dot") != F.col("num_dots") + 1)
                   | (F.col("url_entropy") < 0) | (F.col("url_entropy") > F.log2(F.greatest(F.col("url_length"), F.lit(1))) + 1e-9))
    assert bad.count() == 0
    assert df.count() == df.select("_c0").distinct().count()


def _py_entropy(s):
    n = len(s)
    if n == 0:
        return 0.0
    counts = {}
    for ch in s:
        counts[ch] = counts.get(ch, 0) + 1
    return -sum(c / n * math.log2(c / n) for c in counts.values())


def _py_parts(u):
    """Standard-library reference for the parse (scheme, host, path, valid)."""
    try:
        p = urllib.parse.urlparse(u)
        host = p.hostname or ""
        return p.scheme, host, p.path, True
    except ValueError:
        return "", "", "", False


url_text = st.lists(st.sampled_from(list("abcAB019.-_:/@?#;%[]~ \t") + ["http://", "https://", "//", "é", "😀"]),
                    max_size=20).map("".join)


@settings(max_examples=60, deadline=None)
@given(st.lists(url_text, min_size=1, max_size=40))
def test_parts_match_urlparse(spark, urls):
    # Inputs are made up for the test: random URL-like strings.
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "_c0 bigint, url string")
    rows = {r["_c0"]: r for r in with_url_parts(df).collect()}
    ent = {r["_c0"]: r["url_entropy"] for r in with_lexical_features(df, "url", ["url_entropy"]).collect()}
    for i, u in enumerate(urls):
        scheme, host, path, valid = _py_parts(u)
        r = rows[i]
        if valid and r["valid"]:
            assert (r["scheme"], r["host"], r["path"]) == (scheme, host, path), u
        elif not valid:
            # Bracketed hosts rejected by the standard library are malformed here too.
            assert not r["valid"] or "[" not in u, u
        assert ent[i] == pytest.approx(_py_entropy(u), abs=1e-9)


def test_ensure_scheme_and_dns_host(spark):
    from pyspark.sql import functions as F
    from linkscope.functions.urls import dns_host, ensure_scheme
    urls = ["example.com/login", "https://a.example", "example.com:8080/x", "", "HTTPS://A.Example./x", "http://[broken"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [(r[0], r[1]) for r in df.select(ensure_scheme(F.col("url")), dns_host(F.col("url"))).collect()]
    assert got == [("http://example.com/login", "example.com"), ("https://a.example", "a.example"),
                   ("example.com:8080/x", None), ("http://", None), ("HTTPS://A.Example./x", "a.example"),
                   ("http://[broken", None)]


def test_prefix_buckets(spark):
    from pyspark.sql import functions as F
    from linkscope.functions.urls import url_prefix
    urls = ["HTTP://x", "  http://x", "https://x", "jvvru://x", "jvvr://x", "http://x", None]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r[0] for r in df.select(url_prefix(F.col("url"))).collect()] == \
        ["other", "other", "https", "jvvru", "jvvr", "http", "other"]
    old = [r[0] for r in df.select(url_prefix(F.col("url"), ["http", "jvvru", "jvvr"])).collect()]
    assert "https" not in old


def test_processed_table_round_trips(spark, data_root):
    import os
    from pyspark.sql import functions as F
    from linkscope.functions.lexical import CORE36
    from linkscope.plans.features import featurize_core36, read_processed, write_processed
    odd = os.path.join(data_root, "odd")
    original = featurize_core36(spark, odd)
    base = os.path.join(spark.sparkContext.getCheckpointDir(), "roundtrip")
    for suffix in (".csv", ".parquet"):
        path = base + suffix
        write_processed(original, path, legacy_names=True)
        back = read_processed(spark, path, "core36")
        assert back.columns == ["_c0", "url", "label", *CORE36]
        a = original.select("_c0", "url", "label", *[c for c in CORE36 if c != "url_entropy"],
                            F.round("url_entropy", 9).alias("e"))
        b = back.select("_c0", "url", "label", *[c for c in CORE36 if c != "url_entropy"],
                        F.round("url_entropy", 9).alias("e"))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, suffix
    with pytest.raises(ValueError):
        read_processed(spark, base + ".json")


def test_entropy_counts_each_character_once(spark):
    texts = ["", "aaaa", "http://a.example/?q=1", "éé🙂a"]
    df = spark.createDataFrame([(t,) for t in texts], "u string").select("u", url_entropy(F.col("u")).alias("h"))
    for r in df.collect():
        shares = [r["u"].count(c) / len(r["u"]) for c in set(r["u"])]
        assert abs(r["h"] + sum(p * math.log2(p) for p in shares)) < 1e-12
    assert str(url_entropy(F.col("u"))).count("replace(") == 1


def test_a_url_is_matched_once_for_all_its_parts(spark, capsys):
    df = spark.createDataFrame([("\tHTTP://A.example\n/b?c",)], "url string")
    found = with_url_parts(df)
    assert found.select("scheme", "host", "path", "valid").first() == ("http", "a.example", "/b", True)
    capsys.readouterr()
    found.explain()
    assert "regexp_extract(regexp_replace" not in (plan := capsys.readouterr().out)
    assert plan.count("[^?#]*") == 1
