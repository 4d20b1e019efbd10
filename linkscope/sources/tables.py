"""Readers of the stored tables, always with declared schemas.

Schema inference costs an extra pass over text input and guesses types from
whatever rows it samples, so every reader here declares its schema. Paths
are arguments; a table ``name`` stored under a folder is ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.functions.labels import clean_label

# The raw labelled export: an index column, the URL and the label, as text.
RAW_FEED_SCHEMA = "_c0 bigint, url string, label string"
RAW_FEED_TEXT_SCHEMA = "_c0 string, url string, label string"

DNS_ANSWERS_SCHEMA = (
    "lookup_id bigint, host string, resolved_at timestamp, status string, "
    "answer_rank int, address string, ttl int"
)

SCORE_REQUESTS_SCHEMA = (
    "request_id bigint, received_at timestamp, url string, model_name string, "
    "is_stacking boolean, base_model_names array<string>, meta_model_name string"
)

REQUEST_OUTCOMES_SCHEMA = "outcome_id bigint, request_id bigint, decided_at timestamp, label int"

TRAIN_REQUESTS_SCHEMA = (
    "request_id bigint, submitted_at timestamp, file_path string, model_name string, "
    "search_type string, user_params array<struct<name:string,values:array<string>>>, "
    "is_processed boolean, is_stacking boolean, base_model_names array<string>, "
    "meta_model_name string"
)

HOLDOUT_SCORES_SCHEMA = (
    "row_id bigint, url string, label int, model_name string, prediction double, "
    "probability array<double>, raw_prediction array<double>"
)

PAGES_SCHEMA = "page_id bigint, url string"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw_feed(spark: SparkSession, path: str) -> DataFrame:
    """The raw labelled export, label kept as text.

    ``.tsv`` (and raw ``.csv``) exports are tab-separated with a header
    whose first name is blank; everything is read as text and the index is
    cast. A record is one line, so files can be split, and a stray quote reaches
    no further than its own field. Parquet exports are read with the same declared
    columns.
    """
    if path.endswith((".tsv", ".csv", ".txt")):
        df = (spark.read.schema(RAW_FEED_TEXT_SCHEMA)
              .option("sep", "\t").option("header", True)
              .option("escape", '"')
              .csv(path))
        return df.select(F.col("_c0").try_cast("bigint").alias("_c0"), "url", "label")
    return spark.read.schema(RAW_FEED_SCHEMA).parquet(path)


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ``url_feed`` under ``data_dir``, every stored row (copies included)."""
    return read_raw_feed(spark, table_path(data_dir, "url_feed"))


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per key; rows sharing the key are copies of each other.

    Because copies agree in every column, whole-row de-duplication gives the
    same rows as keeping one per key, and it runs as a hash aggregation over
    the columns (partially on the map side) with no sort.
    """
    if key not in df.columns:
        raise ValueError(f"no key column {key!r}")
    return df.distinct()


def labelled_rows(raw: DataFrame) -> DataFrame:
    """``(_c0, url, label)`` with the label cleaned to an int; one row per ``_c0``."""
    return distinct_rows(raw, "_c0").select("_c0", "url", clean_label(F.col("label")).alias("label"))


def feed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(_c0, label)`` of the distinct feed rows, for counts that need no URL."""
    raw = feed(spark, data_dir).select("_c0", "label")
    return distinct_rows(raw, "_c0").select("_c0", clean_label(F.col("label")).alias("label"))


def feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of the feed under ``data_dir`` with clean labels."""
    return labelled_rows(feed(spark, data_dir))


def dns_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored A-record answers, one row per answer (or per failed lookup)."""
    return spark.read.schema(DNS_ANSWERS_SCHEMA).parquet(table_path(data_dir, "dns_answers"))


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SCORE_REQUESTS_SCHEMA).parquet(table_path(data_dir, "score_requests"))


def train_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(TRAIN_REQUESTS_SCHEMA).parquet(table_path(data_dir, "train_requests"))


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(HOLDOUT_SCORES_SCHEMA).parquet(table_path(data_dir, "holdout_scores"))


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawled pages as unlabelled URLs (the HTML is not read)."""
    return spark.read.schema(PAGES_SCHEMA).parquet(table_path(data_dir, "pages"))


def inline_urls(spark: SparkSession, urls: list[str]) -> DataFrame:
    """A small unlabelled table from a list of URLs, keyed by list position."""
    return spark.createDataFrame(list(enumerate(urls)), "_c0 bigint, url string")
