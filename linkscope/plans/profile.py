"""Profiling queries: label damage, class balance, prefixes, duplicates, correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkscope.functions.labels import is_binary
from linkscope.functions.lexical import FULL40
from linkscope.functions.urls import url_prefix
from linkscope.operators import dns as dns_ops
from linkscope.plans.features import feature_table
from linkscope.sources import tables
from linkscope.workspace import scratch_path


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct feed rows whose clean label is 0 or 1."""
    return tables.feed_rows(spark, data_dir).where(is_binary(F.col("label")))


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with label exactly 0 or 1 after cleaning."""
    return clean_rows(spark, data_dir)


def class_subset(spark: SparkSession, data_dir: str, label: int = 1) -> DataFrame:
    """Clean rows of one class."""
    return clean_rows(spark, data_dir).where(F.col("label") == label)


def missing_values_of(df: DataFrame) -> DataFrame:
    """NULLs per column, and NaNs per floating-point column, in one pass."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))}
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{len(aggs)}"))
        aggs.append((F.count_if(F.isnan(c)) if f.name in floating else F.lit(None).cast("bigint"))
                    .alias(f"n{len(aggs)}"))
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column_name"),
                        F.col(f"n{2 * i}").alias("n_null"), F.col(f"n{2 * i + 1}").alias("n_nan"))
               for i, f in enumerate(df.schema.fields)]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the stored feed, every row counting."""
    return missing_values_of(tables.feed(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per clean label value, NULL and invalid values included."""
    return tables.feed_labels(spark, data_dir).groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"))


def _prefixed(spark: SparkSession, data_dir: str, prefixes: list[str] | None) -> DataFrame:
    return clean_rows(spark, data_dir).select(url_prefix(F.col("url"), prefixes).alias("prefix"), "label")


def prefix_label_pivot(spark: SparkSession, data_dir: str, prefixes: list[str] | None = None) -> DataFrame:
    """Prefix bucket by label counts, empty cells 0."""
    return (_prefixed(spark, data_dir, prefixes).groupBy("prefix").pivot("label", [0, 1]).count()
            .na.fill(0).select("prefix", F.col("0").alias("n_label_0"), F.col("1").alias("n_label_1")))


def prefix_phishing_rate(spark: SparkSession, data_dir: str, prefixes: list[str] | None = None) -> DataFrame:
    """Share of phishing rows per URL prefix bucket."""
    return (_prefixed(spark, data_dir, prefixes).groupBy("prefix").agg(
        F.sum("label").cast("bigint").alias("phishing_count"),
        F.count(F.lit(1)).alias("total_count"))
        .withColumn("phishing_percentage", F.col("phishing_count") * 100.0 / F.col("total_count")))


# Oracle of prefix_phishing_rate over the url_feed view, for tests.
PREFIX_PHISHING_RATE_SQL = r"""
WITH r AS (SELECT DISTINCT ON (_c0) _c0, url, label FROM url_feed),
c AS (
  SELECT coalesce(url, '') AS u,
         CASE WHEN regexp_full_match(trim(label, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                     '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN trunc(CAST(trim(label, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE))
         END AS lab
  FROM r)
SELECT CASE WHEN starts_with(u, 'https') THEN 'https' WHEN starts_with(u, 'http') THEN 'http'
            WHEN starts_with(u, 'jvvru') THEN 'jvvru' WHEN starts_with(u, 'jvvr') THEN 'jvvr'
            ELSE 'other' END AS prefix,
       CAST(sum(CASE WHEN lab = 1 THEN 1 ELSE 0 END) AS BIGINT) AS phishing_count,
       CAST(count(*) AS BIGINT) AS total_count,
       100.0 * sum(CASE WHEN lab = 1 THEN 1 ELSE 0 END) / count(*) AS phishing_percentage
FROM c WHERE lab IN (0, 1) GROUP BY 1
"""


# Clean feed rows for the oracle statements below: one row per _c0, label cleaned.
_CLEAN_FEED_SQL = r"""
WITH r AS (SELECT DISTINCT ON (_c0) _c0, url, label AS raw_label FROM url_feed),
t AS (SELECT _c0, url, trim(raw_label, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS lt FROM r),
f AS (SELECT _c0, url, CASE WHEN regexp_full_match(lt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                            THEN CAST(lt AS DOUBLE) END AS d FROM t),
clean AS (SELECT _c0, url, CASE WHEN d > -2147483649.0 AND d < 2147483648.0 THEN CAST(trunc(d) AS INTEGER) END AS label
          FROM f)
"""

# Oracle of class_distribution, for tests.
CLASS_DISTRIBUTION_SQL = _CLEAN_FEED_SQL + """
SELECT label, CAST(count(*) AS BIGINT) AS n_rows FROM clean GROUP BY label
"""

# Oracle of label_conflicts, for tests.
LABEL_CONFLICTS_SQL = _CLEAN_FEED_SQL + """
SELECT url, CAST(count(*) AS BIGINT) AS n_rows, CAST(sum(label) AS BIGINT) AS n_label_1
FROM clean WHERE label IN (0, 1) AND url IS NOT NULL GROUP BY url
HAVING sum(label) > 0 AND sum(label) < count(*)
"""

# Oracle of duplicate_url_report, for tests.
DUPLICATE_URL_REPORT_SQL = _CLEAN_FEED_SQL + """
SELECT url, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT label) AS BIGINT) AS n_labels,
       CAST(count(*) * count(*) AS BIGINT) AS join_rows
FROM clean WHERE url IS NOT NULL GROUP BY url HAVING count(*) >= 2
"""

# Oracle of imbalance_ratio, for tests.
IMBALANCE_RATIO_SQL = _CLEAN_FEED_SQL + """
SELECT CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS n_label_0,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS n_label_1,
       CASE WHEN count(*) FILTER (WHERE label = 1) > 0
            THEN CAST(trunc(count(*) FILTER (WHERE label = 0) / count(*) FILTER (WHERE label = 1)) AS BIGINT) END AS ratio
FROM clean
"""


def imbalance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legitimate over phishing rows, truncated toward zero."""
    counts = tables.feed_labels(spark, data_dir).agg(
        F.count_if(F.col("label") == 0).alias("n_label_0"),
        F.count_if(F.col("label") == 1).alias("n_label_1"))
    return counts.withColumn("ratio", F.try_divide(F.col("n_label_0"), F.col("n_label_1")).cast("bigint"))


def correlation_matrix(features: DataFrame, names: list[str]) -> DataFrame:
    """Pearson r of every ordered pair of columns, long form, NULL when constant.

    Spark ML's correlation runs one distributed tree aggregation of the
    assembled vectors; only the k x k matrix reaches the driver, whatever
    the row count.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation, Summarizer
    vec = VectorAssembler(inputCols=list(names), outputCol="_v").transform(
        features.select(*[F.col(n).cast("double").alias(n) for n in names])).select("_v").persist()
    try:
        variance = vec.select(Summarizer.variance(F.col("_v"))).first()[0]
        matrix = Correlation.corr(vec, "_v", "pearson").first()[0].toArray()
    finally:
        vec.unpersist()
    rows = []
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            r = float(matrix[i][j]) if variance[i] > 0 and variance[j] > 0 else float("nan")
            rows.append((a, b, None if r != r else max(-1.0, min(1.0, r))))
    return features.sparkSession.createDataFrame(rows, "feature_a string, feature_b string, r double")


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the 40 features."""
    return correlation_matrix(feature_table(spark, data_dir, "full40"), FULL40)


def correlation_with(features: DataFrame, names: list[str], target: str) -> DataFrame:
    """Pearson r of each column with ``target``, ranked from most positive."""
    x = features.select(*[F.col(n).cast("double").alias(f"x{i}") for i, n in enumerate(names)],
                        F.col(target).cast("double").alias("y"))
    stats = x.agg(*[F.try_divide(F.covar_samp(f"x{i}", "y"),
                                 F.stddev_samp(f"x{i}") * F.stddev_samp("y")).alias(f"r{i}")
                    for i in range(len(names))])
    long = stats.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature"),
                 F.when(F.col(f"r{i}").isNull() | F.isnan(F.col(f"r{i}")), None).otherwise(
                     F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(f"r{i}")))).alias("r"))
        for i, n in enumerate(names)])).alias("e")).select("e.*")
    # At most one row per feature: ranking them in one task is bounded.
    # Rounding keeps columns that differ by a constant from being ranked by noise.
    w = Window.orderBy(F.desc_nulls_last(F.round("r", 10)), F.asc("feature"))
    return long.withColumn("rank", F.row_number().over(w))


def label_correlation(spark: SparkSession, data_dir: str, target: str = "label") -> DataFrame:
    """Pearson correlation of each of the 40 features with the label (or another column)."""
    rows = feature_table(spark, data_dir, "full40").where(is_binary(F.col("label")))
    return correlation_with(rows, FULL40, target)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest index, with their raw text.

    The cut-off index is found with top-k scans of the index column alone,
    widened until ``n`` distinct values are seen, so only a bounded number
    of values ever reaches the driver; the rows are then read back with the
    cut-off pushed into the scan.
    """
    raw = tables.feed(spark, data_dir)
    take = max(n, 1)
    while True:
        seen = [r[0] for r in raw.select("_c0").orderBy("_c0").limit(take).collect()]
        distinct = sorted(set(seen))
        if len(distinct) >= n or len(seen) < take:
            break
        take *= 4
    if n <= 0 or not distinct:
        return raw.where(F.lit(False))
    cutoff = distinct[min(n, len(distinct)) - 1]
    return tables.distinct_rows(raw.where(F.col("_c0") <= cutoff), "_c0")


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs listed with both labels."""
    rows = clean_rows(spark, data_dir).where(F.col("url").isNotNull())
    return (rows.groupBy("url").agg(F.count(F.lit(1)).alias("n_rows"),
                                    F.sum("label").cast("bigint").alias("n_label_1"))
            .where((F.col("n_label_1") > 0) & (F.col("n_label_1") < F.col("n_rows"))))


def duplicate_url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs held by two or more rows and the rows a self-join on them would give."""
    rows = tables.feed_rows(spark, data_dir).where(F.col("url").isNotNull())
    return (rows.groupBy("url").agg(F.count(F.lit(1)).alias("n_rows"),
                                    F.count_distinct("label").alias("n_labels"))
            .where(F.col("n_rows") >= 2)
            .withColumn("join_rows", F.col("n_rows") * F.col("n_rows")))


def approx_distinct_hosts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct DNS hosts per label, from a mergeable sketch."""
    rows = dns_ops.with_dns_host(clean_rows(spark, data_dir)).where(F.col("dns_host").isNotNull())
    return rows.groupBy("label").agg(
        F.approx_count_distinct("dns_host", rsd).cast("double").alias("approx_hosts"))


def approx_url_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile URL length per label."""
    rows = clean_rows(spark, data_dir).select("label", F.length(F.coalesce("url", F.lit(""))).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("label").agg(q.alias("q")).select(
        "label", F.col("q")[0].cast("int").alias("q50"), F.col("q")[1].cast("int").alias("q90"),
        F.col("q")[2].cast("int").alias("q99"))


def feature_drift(train: DataFrame, batch: DataFrame, names: list[str]) -> DataFrame:
    """Means of each feature on both sides, and the largest gap between their distribution functions.

    Values are counted per feature first, so the running sums go over distinct values only.
    A side without rows makes its mean and the gap NULL.
    """
    def values(rows: DataFrame, side: int) -> DataFrame:
        pairs = [F.struct(F.lit(n).alias("feature"), F.round(F.col(n).cast("double"), 6).alias("v"), F.col(n).cast("double").alias("x")) for n in names]
        return rows.select(F.explode(F.array(*pairs)).alias("e")).select("e.*", F.lit(side).alias("side"))

    on = lambda side: F.col("side") == side
    counts = (values(train, 0).union(values(batch, 1)).groupBy("feature", "v").agg(
        *(F.count_if(on(i)).alias(f"n{i}") for i in (0, 1)), *(F.sum(F.when(on(i), F.col("x"))).alias(f"s{i}") for i in (0, 1))))
    all_values = Window.partitionBy("feature")
    upto = all_values.orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda i: F.try_divide(F.sum(f"n{i}").over(upto), F.sum(f"n{i}").over(all_values))
    gaps = counts.withColumn("gap", F.abs(share(0) - share(1)))
    found = gaps.groupBy("feature").agg(
        F.try_divide(F.sum("s0"), F.sum("n0")).alias("train_mean"), F.try_divide(F.sum("s1"), F.sum("n1")).alias("batch_mean"), F.max("gap").alias("ks"))
    every = train.sparkSession.createDataFrame([(n,) for n in names], "feature string")
    return every.join(found, "feature", "left")


def url_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each of the 40 features of the next feed export lies from the training table."""
    from linkscope.operators.featurize import featurize
    batch = tables.labelled_rows(tables.read_raw_feed(spark, tables.table_path(data_dir, "feed_batch")))
    batch = featurize(batch.where(is_binary(F.col("label"))), tables.dns_answers(spark, data_dir), "full40", keep=["_c0"])
    return feature_drift(feature_table(spark, data_dir, "full40").where(is_binary(F.col("label"))), batch, FULL40)


def agreed_labels(rows: DataFrame) -> DataFrame:
    """One row per URL of labelled rows: rows, rows with the more frequent label, that label (NULL if tied) and one of its rows."""
    ones = F.col("label") == 1
    votes = rows.where(F.col("url").isNotNull()).groupBy("url").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(ones).alias("n1"),
        F.min(F.when(ones, F.col("_c0"))).alias("row1"), F.min(F.when(~ones, F.col("_c0"))).alias("row0"))
    label = F.when(F.col("n1") * 2 > F.col("n_rows"), 1).when(F.col("n1") * 2 < F.col("n_rows"), 0)
    return (votes.withColumn("label", label.cast("int"))
            .select(F.when(F.col("label") == 1, F.col("row1")).when(F.col("label") == 0, F.col("row0")).alias("_c0"), "url", "label", "n_rows",
                    F.greatest("n1", F.col("n_rows") - F.col("n1")).alias("n_agree")))


def curate_training_urls(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Writes one row and one agreed label per URL under ``out``/curated, and evenly split URLs under ``out``/quarantine."""
    out = out or scratch_path(spark, "training_urls")
    voted = agreed_labels(clean_rows(spark, data_dir)).persist()
    voted.where("label is not null").write.parquet(f"{out}/curated")
    voted.where("label is null").select("url", "n_rows").write.parquet(f"{out}/quarantine")
    voted.unpersist()
    return spark.read.parquet(f"{out}/curated")
