"""URL parsing and featurizing queries over the stored feed.

Every query reads the feed with its declared schema and keeps one row per
export index ``_c0`` (rows sharing it are copies). All features are native
expressions, so featurizing is a single scan with no shuffle beyond the
de-duplication and the DNS join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.functions import lexical as lx
from linkscope.functions.labels import is_binary
from linkscope.functions.urls import ensure_scheme as ensure_scheme_expr
from linkscope.functions.urls import with_parts
from linkscope.functions.urls import url_prefix as url_prefix_expr
from linkscope.operators.featurize import (
    feature_array, featurize, rename_legacy_columns, with_lexical_features,
)
from linkscope.sources import tables
from linkscope.workspace import latest_version, mark_complete, new_version, scratch_path


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.distinct_rows(tables.feed(spark, data_dir).select("_c0", "url"), "_c0")


def url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheme, host, path and validity of every feed URL."""
    return with_parts(_rows(spark, data_dir), "url", "p").select(
        "_c0", "p.scheme", "p.host", "p.path", "p.valid")


def ensure_scheme(spark: SparkSession, data_dir: str) -> DataFrame:
    """The form of each URL used for DNS lookups."""
    parsed = with_parts(_rows(spark, data_dir), "url", "p")
    return parsed.select("_c0", ensure_scheme_expr(F.col("url"), F.col("p")).alias("dns_url"))


def url_prefix(spark: SparkSession, data_dir: str, prefixes: list[str] | None = None) -> DataFrame:
    """Prefix bucket of each URL: https, http, jvvru, jvvr or other."""
    return _rows(spark, data_dir).select("_c0", url_prefix_expr(F.col("url"), prefixes).alias("prefix"))


def _feature_group(spark: SparkSession, data_dir: str, names: list[str]) -> DataFrame:
    rows = _rows(spark, data_dir)
    return with_lexical_features(rows, "url", names).select("_c0", *names)


def size_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL length and character-class counts."""
    return _feature_group(spark, data_dir, lx.SIZE_FEATURES)


def host_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host-based lexical features."""
    return _feature_group(spark, data_dir, lx.HOST_FEATURES)


def path_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path-based lexical features."""
    return _feature_group(spark, data_dir, lx.PATH_FEATURES)


def pattern_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pattern flags and counts read from the raw URL."""
    return _feature_group(spark, data_dir, lx.PATTERN_FEATURES)


def url_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shannon entropy of each URL's characters."""
    return _feature_group(spark, data_dir, ["url_entropy"])


def symbol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the fourteen punctuation symbols."""
    return _feature_group(spark, data_dir, lx.SYMBOL_FEATURES)


def feature_table(spark: SparkSession, data_dir: str, slots: str = "full40") -> DataFrame:
    """``_c0``, ``url``, clean ``label`` and the features of a slot order."""
    rows = tables.feed_rows(spark, data_dir)
    return featurize(rows, tables.dns_answers(spark, data_dir), slots, keep=["_c0", "url", "label"])


def featurize_core36(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service's 36-feature table."""
    return feature_table(spark, data_dir, "core36")


def featurize_full40(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notebook's 40-feature table."""
    return feature_table(spark, data_dir, "full40")


def featurize_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 40 features of crawled page URLs, unlabelled, for batch scoring."""
    rows = tables.pages(spark, data_dir)
    return featurize(rows, tables.dns_answers(spark, data_dir), "full40", keep=["page_id", "url"])


def raw_url_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored feed row with the label cast to an int and the index dropped."""
    from linkscope.functions.labels import clean_label
    return tables.feed(spark, data_dir).select("url", clean_label(F.col("label")).alias("label"))


# Text form of processed tables: every value quoted, white space kept, and
# NULL written as U+0001 so that it stays apart from the empty URL.
_CSV_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
                "nullValue": "\u0001"}


# Column types of a processed feature table, by name.
def processed_schema(slots: str) -> list[tuple[str, str]]:
    base = [("_c0", "bigint"), ("url", "string"), ("label", "int")]
    return base + [(f, "double" if f in lx.DOUBLE_FEATURES else "int") for f in lx.SLOT_ORDERS[slots]]


def read_processed(spark: SparkSession, path: str, slots: str = "core36") -> DataFrame:
    """A processed feature table from Parquet or comma-separated text.

    Old symbol column names are accepted and renamed, and every feature is
    cast by name. Any suffix other than ``.parquet`` or ``.csv`` is refused
    before reading.
    """
    if path.endswith(".parquet"):
        df = spark.read.parquet(path)
    elif path.endswith(".csv"):
        df = spark.read.options(header=True, multiLine=True, **_CSV_OPTIONS, emptyValue="").csv(path)
    else:
        raise ValueError(f"unsupported feature table format: {path!r} (use .parquet or .csv)")
    df = rename_legacy_columns(df)
    return df.select(*[F.col(f"`{name}`").cast(kind).alias(name) for name, kind in processed_schema(slots)])


def write_processed(df: DataFrame, path: str, legacy_names: bool = False) -> None:
    """Writes a feature table as Parquet or header CSV to a new path."""
    if legacy_names:
        df = df.withColumnsRenamed({new: old for old, new in lx.LEGACY_SYMBOL_NAMES.items()})
    if path.endswith(".parquet"):
        df.write.parquet(path)
    elif path.endswith(".csv"):
        df.write.options(header=True, quoteAll=True, **_CSV_OPTIONS).csv(path)
    else:
        raise ValueError(f"unsupported feature table format: {path!r} (use .parquet or .csv)")


def processed_features_scan(spark: SparkSession, data_dir: str, fmt: str = "csv") -> DataFrame:
    """Round trip of the core36 table through a stored copy with old column names.

    The table is written once as ``fmt`` (``csv`` or ``parquet``) with the
    symbol-named columns an older writer used, then read back typed.
    """
    path = scratch_path(spark, "processed") + f".{fmt}"
    write_processed(featurize_core36(spark, data_dir), path, legacy_names=True)
    return read_processed(spark, path, "core36")


def build_feature_store(spark: SparkSession, data_dir: str, out_path: str, slots: str = "full40") -> DataFrame:
    """Featurizes the whole feed with stored DNS answers and writes it as Parquet.

    A rerun replaces the table whole: it writes a new version under ``out_path``, which
    counts once it is complete. Until then, or if the run fails, readers see the one before.
    Returns the table read back with its declared schema.
    """
    version = new_version(out_path) + ".parquet"
    write_processed(feature_table(spark, data_dir, slots), version)
    mark_complete(spark, version)
    return read_feature_store(spark, out_path, slots)


def read_feature_store(spark: SparkSession, path: str, slots: str = "full40") -> DataFrame:
    """The latest complete version of the feature table that ``build_feature_store`` keeps at ``path``."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete feature table at {path}")
    return read_processed(spark, version, slots)


def feature_store_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the processed full40 table under the session's work folder."""
    return build_feature_store(spark, data_dir, scratch_path(spark, "feature_store"))


def labelled_vectors(features: DataFrame, slots: str = "full40") -> DataFrame:
    """``_c0``, ``label`` and the feature array, for labels 0 and 1 only."""
    return features.where(is_binary(F.col("label"))).select(
        "_c0", "label", feature_array(slots).alias("features"))


def assemble_vectors(spark: SparkSession, data_dir: str, slots: str = "full40") -> DataFrame:
    """Each labelled row's features as an array in a named slot order."""
    return labelled_vectors(feature_table(spark, data_dir, slots), slots)
