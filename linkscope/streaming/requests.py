"""Streaming jobs over incoming scoring requests.

Each job is a function from a streaming DataFrame of requests to a
streaming result, plus a sink that makes it restartable: the query keeps its
progress and operator state in a checkpoint folder, and every micro-batch is
written as a version of the batch with its id, so a batch replayed after a crash
supersedes its own output instead of adding to it. Aggregations write only the
rows that a batch changed; readers take the latest of each.

Deliveries sharing a ``request_id`` are copies; de-duplication keeps every
id seen in state, because a copy may arrive after arbitrarily many later
requests and late first deliveries must still count. Windowed counts are
kept per event-time window with no watermark, for the same reason: a
request arriving days late still lands in its own window.
"""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.functions.times import utc_day
from linkscope.operators.topk import top_k_per_group
from linkscope.workspace import latest_versions, mark_complete, new_version

MODELS = ["rf", "gbt", "lr"]


def dedup(requests: DataFrame) -> DataFrame:
    """Each request once, whatever the number and timing of its deliveries."""
    return requests.dropDuplicates(["request_id"])


def rejection_reason() -> Column:
    """First failing check of a scoring request, NULL when it may be scored.

    A single-model request must name rf, gbt or lr exactly (leftover stack
    fields are ignored); a stack needs distinct known bases and a known meta
    model, and its model name is ignored.
    """
    model_name = F.col("model_name")
    bases = F.col("base_model_names")
    stack_ok = (bases.isNotNull() & (F.size(bases) > 0)
                & F.forall(bases, lambda b: F.coalesce(b.isin(MODELS), F.lit(False)))
                & (F.size(F.array_distinct(bases)) == F.size(bases))
                & F.coalesce(F.col("meta_model_name").isin(MODELS), F.lit(False)))
    single_ok = F.coalesce(model_name.isin(MODELS), F.lit(False))
    return (F.when(F.col("is_stacking"), F.when(~stack_ok, F.lit("stacking")))
            .otherwise(F.when(~single_ok, F.lit("model"))))


def validate(requests: DataFrame) -> DataFrame:
    """Adds ``reason`` and ``accepted`` to each request."""
    return requests.withColumn("reason", rejection_reason()).withColumn("accepted", F.col("reason").isNull())


def url_window_counts(requests: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Requests and stack requests per event-time window, model name and URL."""
    return (requests.groupBy(F.window("received_at", width).alias("w"), "model_name", "url")
            .agg(F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("is_stacking")).alias("n_stacking"))
            .select(F.col("w.start").alias("window_start"), "model_name", "url", "n_requests", "n_stacking"))


def volume_windows(url_counts: DataFrame) -> DataFrame:
    """Requests, distinct URLs and stack requests per window and model name, from current counts by URL."""
    return (url_counts.groupBy("window_start", "model_name")
            .agg(F.sum("n_requests").alias("n_requests"), F.count("url").alias("n_urls"), F.sum("n_stacking").alias("n_stacking")))


def latest_counts(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The current row of each key from all that a growing count gave: the largest."""
    counts = [c for c in updates.columns if c not in keys]
    return updates.groupBy(*keys).agg(*[F.max(c).alias(c) for c in counts])


def url_day_counts(requests: DataFrame) -> DataFrame:
    """Requests per UTC day of event time and URL."""
    return (requests.groupBy(utc_day("received_at").alias("day"), "url")
            .agg(F.count(F.lit(1)).alias("n_requests")))


def hot_urls(day_counts: DataFrame, k: int = 3, min_requests: int = 2) -> DataFrame:
    """The ``k`` most requested URLs per day with at least ``min_requests``."""
    hot = day_counts.where(F.col("n_requests") >= min_requests)
    return top_k_per_group(hot, ["day"], [F.desc("n_requests"), F.asc("url")], k).select(
        "day", "rank", "url", "n_requests")


def approx_daily_urls(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct URLs per UTC day, from a mergeable sketch kept in state."""
    return (requests.groupBy(utc_day("received_at").alias("day"))
            .agg(F.approx_count_distinct("url", rsd).cast("double").alias("approx_urls")))


def verdict_updates(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The URL and the verdict that counts of each request with both, whichever came first.

    Both streams are folded into one row of state per request: the latest verdict, ties to
    the larger ``outcome_id``. A revised verdict gives the request's row anew.
    """
    verdict = "struct<decided_at:timestamp,outcome_id:bigint,label:int>"
    arrived = requests.select("request_id", F.struct("url").alias("request"), F.lit(None).cast(verdict).alias("verdict"))
    decided = outcomes.where(F.col("label").isin(0, 1) & F.col("request_id").isNotNull()).select(
        "request_id", F.lit(None).cast("struct<url:string>").alias("request"),
        F.struct("decided_at", "outcome_id", "label").alias("verdict"))
    return (arrived.unionByName(decided).groupBy("request_id")
            .agg(F.max("request").alias("request"), F.max("verdict").alias("verdict"))
            .where(F.col("request").isNotNull() & F.col("verdict").isNotNull())
            .select("request_id", "request.url", "verdict.*"))


def latest_verdicts(updates: DataFrame) -> DataFrame:
    """One labelled URL per request from all rows that :func:`verdict_updates` gave."""
    newest = F.max(F.struct("decided_at", "outcome_id", "label", "url"))
    return (updates.groupBy("request_id").agg(newest.alias("v"))
            .select("request_id", "v.url", "v.label", "v.decided_at"))


# ---- sinks --------------------------------------------------------------

def write_batch(batch: DataFrame, table_path: str, batch_id: int) -> None:
    """Stores a micro-batch, its id in ``_batch``; it counts once it is whole, in place of an earlier try."""
    version = new_version(os.path.join(table_path, f"{batch_id:012d}"))
    batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.parquet(version)
    mark_complete(batch.sparkSession, version)


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession):
    """Queries started in this block keep their state on local disk, unless the session names a store of its own.

    Every id ever seen stays in state. The default store holds all of it in memory and copies it in each batch.
    """
    chosen = spark.conf.get(_STATE_STORE, _IN_MEMORY)
    if not chosen.endswith(_IN_MEMORY.rpartition(".")[2]):
        yield
        return
    spark.conf.set(_STATE_STORE, _ON_DISK)
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, chosen)


def append_batches(stream: DataFrame, table_path: str, checkpoint: str, transform=None, mode: str = "append"):
    """Starts a query that adds each micro-batch to the table at ``table_path``, exactly once.

    ``transform(batch_df, batch_id)`` may reshape each batch first. Mode ``update`` appends the
    changed rows of an aggregation.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch, batch_id) if transform else batch, table_path, batch_id)

    with state_on_disk(stream.sparkSession):
        return (stream.writeStream.foreachBatch(write)
                .option("checkpointLocation", checkpoint).outputMode(mode).start())


def read_batches(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """The table written by :func:`append_batches`; ``schema`` may name ``_batch``."""
    paths = latest_versions(spark, table_path)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
