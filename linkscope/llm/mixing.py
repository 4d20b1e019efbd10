"""Samples documents so that sources, languages and topics get the shares asked for.

Tokens are counted for each combination of source, language and topic. Iterative
proportional fitting rakes these counts to the three sets of shares in turn, never above
what a combination has, until they hold together. The ratio of raked to counted tokens is
the probability with which each document of the combination is drawn.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.llm.components import FREQUENT
from linkscope.llm.scripts import word_count
from linkscope.sources.tables import table_path
from linkscope.workspace import scratch_path

AXES = ("source", "lang", "topic")
KEYS = [f"_{axis}" for axis in AXES]
#: Up to so many combinations are raked as arrays in one process and then broadcast, about 100 MB; more stay in Spark.
MAX_LOCAL_CELLS = 500_000
#: Raking ends after so many rounds, or when no sum is off by more than this share of all tokens.
ROUNDS, CLOSE = 500, 1e-6
#: Or when a round moves no combination by more than this share of all tokens.
STILL = 1e-13


def text_form(text: str = "text") -> Column:
    """A coarse topic from what a text is made of: tables, licence terms, contacts or prose."""
    t = F.coalesce(F.col(text), F.lit(""))
    return (F.when(t.contains(" | "), "table").when(t.contains("License"), "licence")
            .when(t.contains("@"), "contact").otherwise("prose"))


def token_count(text: str = "text") -> Column:
    """Words split by blanks, and each letter of scripts that have none; at least 1, also for NULL."""
    t = F.coalesce(F.col(text), F.lit(""))
    blanks = F.char_length(t) - F.char_length(F.translate(t, " ", ""))
    return word_count(t, blanks + 1).cast("bigint")


def rake(tokens: np.ndarray, shares: list[np.ndarray], budget: float, places: list[np.ndarray] | None = None) -> np.ndarray:
    """Cells between 0 and ``tokens`` whose sums along each axis are ``budget`` times its shares.

    ``places`` gives each cell's place along each axis, so that empty cells can be left out;
    without it, ``tokens`` has a dimension for each axis. If no such cells exist, the result
    is as near as the last round came.
    """
    places = list(np.indices(tokens.shape)) if places is None else places
    cells = tokens * min(1.0, budget / max(tokens.sum(), 1e-300))
    for _ in range(ROUNDS):
        off, before = 0.0, cells
        for place, share in zip(places, shares, strict=True):
            sums, goal = np.bincount(place.ravel(), cells.ravel(), len(share)), share * budget
            off = max(off, float(np.abs(sums - goal).max(initial=0)))
            factor = np.where(sums > 0, goal / np.maximum(sums, 1e-300), 1)
            cells = np.minimum(cells * factor[place], tokens)
        if off <= CLOSE * budget or np.abs(cells - before).max(initial=0) <= STILL * budget:
            break
    return cells


def _rake_rows(cells: DataFrame, sizes: dict[str, int], budget: float, total: float) -> DataFrame:
    """``cells`` with ``raked`` added: what ``rake`` does, for any number of rows.

    Each round is written to the shared work folder, and the one before it is removed.
    """
    spark = cells.sparkSession
    now = cells.withColumn("raked", F.col("tokens") * min(1.0, budget / total))
    written = None
    for _ in range(ROUNDS):
        now = now.withColumns({"off": F.lit(0.0), "before": F.col("raked")})
        for key in KEYS:
            sums = now.groupBy(key).agg(F.sum("raked").alias("sum"))
            goal = F.col(f"{key}_share") * budget
            now = (now.join(F.broadcast(sums) if sizes[key] <= MAX_LOCAL_CELLS else sums, key)
                   .withColumns({"off": F.greatest("off", F.abs(F.col("sum") - goal)),
                                 "raked": F.when(F.col("sum") > 0, F.least(F.col("raked") * (goal / F.nullif("sum", F.lit(0.0))), "tokens")).otherwise(0.0)})
                   .drop("sum"))
        path = scratch_path(spark, "raked")
        now.write.parquet(path)
        now = spark.read.parquet(path)
        if written is not None:
            written.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(written, True)
        written = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        off, moved = now.agg(F.max("off"), F.max(F.abs(F.col("raked") - F.col("before")))).first()
        if off <= CLOSE * budget or moved <= STILL * budget:
            break
    return now


def mix(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, keep: float = 0.8, power: float = 0.7,
        topic: Column | None = None, seed: int = 17) -> DataFrame:
    """Rows of ``docs`` drawn to fit the target shares, with topic, n_tokens, probability and weight added.

    ``docs`` needs doc_id, text, source and lang. ``targets`` gives shares by column (source,
    lang, topic) and value; without one, the column's own shares are raised to ``power``, which
    gives large sources less and small ones more. About ``keep`` of all tokens are
    drawn. ``weight`` is 1 / probability. NULL is a value like others. Draws follow a hash of
    the document, so equal rows are drawn together and a rerun draws the same.
    """
    value = lambda c: F.coalesce(F.col(f"_{c}"), F.lit("<null>"))
    keyed = docs.drop("topic", "n_tokens", "probability", "weight").withColumns({
        "_source": F.col("source").cast("string"), "_lang": F.col("lang").cast("string"),
        "topic": topic if topic is not None else text_form(), "n_tokens": token_count()})
    keyed = keyed.withColumns({"_source": value("source"), "_lang": value("lang"), "_topic": F.coalesce("topic", F.lit("<null>"))})
    cells = keyed.groupBy(*KEYS).agg(F.sum("n_tokens").cast("double").alias("tokens"), F.count("*").alias("n")).persist()
    n_cells, total, n_docs = cells.agg(F.count("*"), F.sum("tokens"), F.sum("n")).first()
    shared, sizes = cells, {}
    for axis, key in zip(AXES, KEYS, strict=True):
        shares, sizes[key] = _shares(cells, key, (targets or {}).get(axis), power)
        shared = shared.join(shares, key)

    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), F.lit(1 << 52)) / float(1 << 52)
    if n_cells <= MAX_LOCAL_CELLS:
        drawn = keyed.join(F.broadcast(_local_rates(shared, keep)), KEYS)
    else:
        rates = _rake_rows(shared, sizes, keep * total, total).select(*KEYS, "n", (F.col("raked") / F.col("tokens")).alias("probability"))
        # Documents of a frequent combination meet a broadcast, so they don't all go to one task.
        often = F.broadcast(rates.where(F.col("n") * FREQUENT > n_docs).drop("n"))
        seldom = rates.where(F.col("n") * FREQUENT <= n_docs).drop("n")
        drawn = keyed.join(often, KEYS).unionByName(keyed.join(often, KEYS, "left_anti").join(seldom, KEYS))
    cells.unpersist()
    return drawn.where(draw < F.col("probability")).withColumn("weight", 1 / F.col("probability")).drop(*KEYS)


def _shares(cells: DataFrame, key: str, asked: Mapping[str, float] | None, power: float) -> tuple[DataFrame, int]:
    """The share that each value of ``key`` is to get, and the number of values."""
    sums = cells.groupBy(key).agg(F.sum("tokens").alias("_sum"))
    weight = F.pow("_sum", F.lit(power))
    n, total = sums.agg(F.count("*"), F.sum(weight)).first()
    if asked:
        wanted = cells.sparkSession.createDataFrame([(v, share / sum(asked.values())) for v, share in asked.items()], f"{key} string, _asked double")
        return sums.join(wanted, key, "left").select(key, F.coalesce("_asked", F.lit(0.0)).alias(f"{key}_share")), n
    return sums.select(key, (weight / F.lit(total)).alias(f"{key}_share")), n


def _local_rates(cells: DataFrame, keep: float) -> DataFrame:
    """The probability of each combination, raked in this process."""
    table = cells.toArrow().combine_chunks()
    tokens, places, shares = table["tokens"].to_numpy(), [], []
    for key in KEYS:
        coded = pa.array(table[key].to_pylist(), pa.string()).dictionary_encode()
        places.append(coded.indices.to_numpy())
        shares.append(np.zeros(len(coded.dictionary)))
        shares[-1][places[-1]] = table[f"{key}_share"].to_numpy()
    raked = rake(tokens, shares, keep * tokens.sum(), places)
    return cells.sparkSession.createDataFrame(table.select(KEYS).append_column("probability", pa.array(raked / tokens, pa.float64())))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn when large sources, languages and topics are toned down."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return mix(docs).select("doc_id", "source", "lang", "topic", "n_tokens", "probability", "weight")
