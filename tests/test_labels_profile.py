"""Label cleaning and profiling queries, checked against DuckDB and by hand."""

import importlib

import pytest
from pyspark.sql import functions as F

from linkscope.functions.labels import clean_label


def test_dirty_labels(spark):
    texts = ["0", "1", "1.0", "1.7", "2", "x", "NaN", "", None, "-1", "1e0", "true", " 1", "0 ", "0.0", "phishing"]
    df = spark.createDataFrame([(t,) for t in texts], "label string")
    got = [r[0] for r in df.select(clean_label(F.col("label"))).collect()]
    assert got == [0, 1, 1, 1, 2, None, None, None, None, -1, 1, None, 1, 0, 0, None]


def _sorted(rows):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


def test_prefix_rate_matches_sql(spark, small_dir, duck):
    from linkscope.plans.profile import PREFIX_PHISHING_RATE_SQL, prefix_phishing_rate
    assert _sorted(prefix_phishing_rate(spark, small_dir).collect()) == _sorted(duck.execute(PREFIX_PHISHING_RATE_SQL).fetchall())


def test_class_distribution_counts_every_row(spark, small_dir):
    from linkscope.plans.profile import class_distribution
    from linkscope.sources import tables
    total = class_distribution(spark, small_dir).agg(F.sum("n_rows")).first()[0]
    assert total == tables.feed(spark, small_dir).select("_c0").distinct().count()


def test_preview_rows_smallest_index(spark, small_dir):
    from linkscope.plans.profile import preview_rows
    rows = preview_rows(spark, small_dir).collect()
    assert sorted(r["_c0"] for r in rows) == [0, 1, 2, 3, 4]


def test_missing_values_odd_table(spark, data_root):
    import os
    from linkscope.plans.profile import missing_values
    odd = os.path.join(data_root, "odd")
    got = {r["column_name"]: r for r in missing_values(spark, odd).collect()}
    assert set(got) == {"_c0", "url", "label"}
    assert got["url"]["n_nan"] is None


ORACLES = [
    ("linkscope.plans.profile", "class_distribution", "CLASS_DISTRIBUTION_SQL"),
    ("linkscope.plans.profile", "label_conflicts", "LABEL_CONFLICTS_SQL"),
    ("linkscope.plans.profile", "duplicate_url_report", "DUPLICATE_URL_REPORT_SQL"),
    ("linkscope.plans.profile", "imbalance_ratio", "IMBALANCE_RATIO_SQL"),
    ("linkscope.plans.dns", "dns_status_summary", "DNS_STATUS_SUMMARY_SQL"),
]


@pytest.mark.parametrize("module,query,sql", ORACLES)
def test_query_matches_sql(spark, small_dir, duck, module, query, sql):
    mod = importlib.import_module(module)
    got = sorted(_sorted(getattr(mod, query)(spark, small_dir).collect()), key=repr)
    want = sorted(_sorted(duck.execute(getattr(mod, sql)).fetchall()), key=repr)
    # Sums in another order can round the sixth digit the other way.
    same = lambda a, b: abs(a - b) < 1.5e-6 if isinstance(a, float) and isinstance(b, float) else a == b
    assert [len(r) for r in got] == [len(r) for r in want]
    assert all(same(a, b) for g, w in zip(got, want) for a, b in zip(g, w))
