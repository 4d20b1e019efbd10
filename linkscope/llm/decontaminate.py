"""Search for short benchmark items inside long documents.

A sketch of a long document says next to nothing about a short passage in it,
so only the items are sketched. Items are split into partitions by size, and each
partition has its own number of MinHash functions. For each function the item keeps
the shingle with the smallest hash; a document that holds a share ``c`` of the
item's shingles holds that shingle with probability ``c``. Documents that hold
any of them are candidates, and every candidate pair is checked by counting the
item's shingles in the document. All steps are DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkscope.llm.repeats import version_of
from linkscope.llm.scripts import spaced
from linkscope.sources.tables import table_path
from linkscope.workspace import checkpoint_dir

#: Item shingles that may be broadcast: 16 bytes each, so 32 MB. Beyond it the join shuffles.
MAX_BROADCAST_ROWS = 2_000_000


def shingle_hashes(text: Column, width: int) -> Column:
    """Hashes of every ``width`` consecutive words, lower case, signs ignored; empty for shorter texts.

    In scripts without blanks between words, each letter counts as a word.
    """
    words = F.split(F.trim(F.regexp_replace(F.lower(spaced(text)), r"[^\p{L}\p{N}]+", " ")), " ")
    return F.transform(F.array(words), lambda w: F.when(
        F.size(w) >= width,
        F.transform(F.sequence(F.lit(1), F.size(w) - width + 1), lambda i: F.xxhash64(*(F.get(w, i + k - 1) for k in range(width)))),
    ).otherwise(F.array().cast("array<bigint>")))[0]


def sketch_size(n_shingles: int, threshold: float, recall: float) -> int:
    """MinHash functions that find an item of so many shingles with the given probability."""
    return min(n_shingles, math.ceil(math.log(1 - recall) / math.log(1 - threshold))) if threshold < 1 else 1


def _document() -> Column:
    """What tells documents apart: doc_id, and the text where that is NULL. Never NULL itself, so joins find it."""
    return F.struct("doc_id", F.when(F.col("doc_id").isNull(), version_of()).alias("version"))


def contained_items(docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """(doc_id, item_id, containment): items of which a document holds ``threshold`` or more.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are
    ignored. Items of fewer than ``width`` words, and NULL texts, match nothing. Rows
    of one doc_id count as one document, rows of one item_id as one item. Rows without a
    doc_id are told apart by their text.
    """
    found = _contained(docs.select(_document().alias("document"), "text"), items, width, threshold, recall)
    return found.select("document.doc_id", "item_id", "containment")


def _contained(docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """``contained_items`` for ``docs`` (document, text)."""
    spark = docs.sparkSession
    known = (items.select("item_id", F.explode(shingle_hashes(F.col("text"), width)).alias("shingle")).distinct()
             .withColumn("n_shingles", F.count("*").over(Window.partitionBy("item_id"))).persist())
    n_known = known.count()
    # Partitions double in size; within one, each item has as many functions as its smallest size needs.
    partition = F.floor(F.log2("n_shingles")).cast("int")
    sizes = [r[0] for r in known.select(partition).distinct().collect()]
    functions = F.coalesce(*(F.when(partition == p, F.lit(sketch_size(2 ** (p + 1) - 1, threshold, recall))) for p in sizes), F.lit(0))
    sketch = (known.withColumn("seed", F.explode(F.sequence(F.lit(1), functions))) if sizes else known.withColumn("seed", F.lit(1)))
    sketch = (sketch.groupBy("item_id", "seed").agg(F.min_by("shingle", F.xxhash64("shingle", "seed")).alias("shingle"))
              .select("item_id", "shingle").distinct())

    bounded = F.broadcast if n_known <= MAX_BROADCAST_ROWS else (lambda df: df)
    vocabulary = known.select("shingle").distinct()
    hits = (docs.select("document", F.explode(shingle_hashes(F.col("text"), width)).alias("shingle"))
            .join(bounded(vocabulary), "shingle", "left_semi").distinct())
    checkpoint_dir(spark)
    hits = hits.checkpoint()
    candidates = hits.join(bounded(sketch), "shingle").select("document", "item_id").distinct()
    return (candidates.join(bounded(known), "item_id").join(hits, ["document", "shingle"]).groupBy("document", "item_id")
            .agg(F.count("*").alias("n_shared"), F.first("n_shingles").alias("n_shingles"))
            .where(F.col("n_shared") >= threshold * F.col("n_shingles") - 1e-9)
            .select("document", "item_id", (F.col("n_shared") / F.col("n_shingles")).alias("containment")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    return contained_items(spark.read.parquet(table_path(data_dir, "documents")),
                           spark.read.parquet(table_path(data_dir, "benchmark")))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = _contained(docs.select(_document().alias("document"), "text"), items).select(F.col("document").alias("_document")).distinct()
    return docs.withColumn("_document", _document()).join(found, "_document", "left_anti").select(*docs.columns)
