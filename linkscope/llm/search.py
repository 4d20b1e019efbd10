"""Exact search for the vectors with the highest integer inner products, by MaxScore.

Every component is a term, and a block of vectors holds one posting list for each.
The largest product a term can give in the block bounds its share of a score. For each
query, the terms with the largest bounds are essential: without them no vector reaches
the current threshold. Essential postings are traversed for all vectors; the other terms
are probed only for vectors that can still compete. The best of every block are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkscope.sources.tables import table_path

#: Vectors in a block of candidates, and queries that meet it at a time.
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 2_048
#: Vectors scored in full to get a first threshold, and terms probed at a time.
FIRST, STEP = 1_024, 8

_FOUND = "query_id bigint, vec_id bigint, score bigint"


def quantized(vector: Column, steps: int = 64) -> Column:
    """floor(steps * x) of every component; NULL unless all components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.when(F.forall(vector, finite), F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column; shorter lists are filled up with zeros."""
    lists = column.combine_chunks()
    at, values = np.asarray(lists.offsets), np.asarray(lists.values)
    out = np.zeros((len(lists), width), np.int64)
    size = np.diff(at)
    row = np.repeat(np.arange(len(lists)), size)
    out[row, np.arange(at[0], at[-1]) - at[row]] = values[at[0] : at[-1]]
    return out


def max_score(queries: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int):
    """(query row, vector row, score) of the ``k`` best vectors for each query; ties go to smaller ids.

    A vector with the query's own id takes no part.
    """
    reach = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    kind = np.float32 if reach < 2**24 else np.float64 if reach < 2**53 else np.int64
    q, v = queries.astype(kind), vectors.astype(kind)
    bounds = np.maximum(q * v.max(0), q * v.min(0)).clip(min=0)
    order = np.argsort(-bounds, axis=1, kind="stable")
    # rest[i, n]: the most that all terms after the first n can add for query i
    rest = np.cumsum(np.take_along_axis(bounds, order, 1)[:, ::-1], 1)[:, ::-1].astype(np.float64)
    rest = np.concatenate([rest, np.zeros((len(q), 1))], 1)
    slack = 1e-6 * (1 + rest[:, :1]) if kind is np.float32 else 1e-12 * (1 + rest[:, :1])

    first = q @ v[:FIRST].T
    own = query_ids[:, None] == ids[None, :FIRST]
    first = np.where(own, -np.inf, first)
    threshold = np.partition(first, -k, 1)[:, -k] if first.shape[1] >= k else np.full(len(q), -np.inf)
    essential = np.minimum((rest + slack >= threshold[:, None]).sum(1), q.shape[1])
    # Terms that aren't essential get weight 0, so that one product traverses the essential postings of all queries.
    weights = np.zeros_like(q)
    np.put_along_axis(weights, order, np.where(np.arange(q.shape[1]) < essential[:, None], np.take_along_axis(q, order, 1), 0), 1)
    partial = weights @ v.T
    out = []
    for i in range(len(q)):
        done = essential[i]
        rows = np.flatnonzero((partial[i] + rest[i, done] + slack[i] >= threshold[i]) & (ids != query_ids[i]))
        score = partial[i, rows]
        while done < q.shape[1] and len(rows):
            terms = order[i, done : done + STEP]
            score = score + v[np.ix_(rows, terms)] @ q[i, terms]
            done = min(done + STEP, q.shape[1])
            if len(rows) > k:
                lead = score + rest[i, done] + slack[i] >= threshold[i]
                rows, score = rows[lead], score[lead]
        best = np.lexsort((ids[rows], -score))[:k]
        out.append((np.full(len(best), i), rows[best], score[best].astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the highest inner product for each query.

    Both inputs hold vec_id and ``terms``, a list of integers; products must fit 64 bits.
    Rows whose terms are NULL take no part. Lists of other lengths count as filled up
    with zeros. Ties go to the smaller vec_id; a vector with the query's own id is not
    compared. Repeated queries count once.
    """
    queries = queries.where("terms is not null and vec_id is not null").select("vec_id", "terms").distinct()
    vectors = vectors.where("terms is not null and vec_id is not null").select("vec_id", "terms")
    (n, width), (m, wide) = (df.agg(F.count("*"), F.coalesce(F.max(F.size("terms")), F.lit(0))).first() for df in (vectors, queries))
    width = max(1, width, wide)
    shards, blocks = n // BLOCK_VECTORS + 1, m // BLOCK_QUERIES + 1
    spread = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = queries.select("vec_id", "terms", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), spread(shards).alias("shard"))
    right = vectors.select("vec_id", "terms", F.pmod(F.xxhash64("vec_id", "terms"), F.lit(shards)).cast("int").alias("shard"), spread(blocks).alias("block"))

    def best(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64)] * 3
        if queries.num_rows and vectors.num_rows:
            query_ids, ids = np.asarray(queries["vec_id"]), np.asarray(vectors["vec_id"])
            postings, parts = _matrix(vectors["terms"], width), []
            wanted = _matrix(queries["terms"], width)
            for at in range(0, len(wanted), 256):
                row, vector, score = max_score(wanted[at : at + 256], postings, query_ids[at : at + 256], ids, k)
                parts.append((query_ids[at + row], ids[vector], score))
            found = [np.concatenate(x) for x in zip(*parts, strict=True)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    found = left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard")).applyInArrow(best, _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches, among all embeddings, of every twentieth one."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).select("vec_id", quantized(F.col("embedding")).alias("terms"))
    return top_products(vectors.where("vec_id % 20 = 0"), vectors)
