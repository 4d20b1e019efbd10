"""Whitens vectors: their leading principal components, each scaled to variance 1.

Centred vectors are indexed into the blocks of a distributed ``BlockMatrix``. Its transpose
times itself gives the scatter matrix, as small as a vector is wide, whose eigenvectors are
found locally. Multiplying the blocks by the scaled eigenvectors projects every row.

Spark spreads a tall matrix over only the square root of its partitions, so matrices are made
of a bounded number of rows at a time and get the square of the tasks that they need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.llm.search import quantized
from linkscope.sources.tables import table_path
from linkscope.workspace import scratch_path

#: Rows of a matrix block, numbers that one task multiplies, and tasks for the rows taken at a time.
BLOCK_ROWS, TASK_NUMBERS, TASKS = 1_024, 1 << 22, 32
#: Share of the total variance below which a component counts as constant.
CONSTANT = 1e-10

_SCHEMA = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def _stored(spark: SparkSession, rows: DataFrame, count: int) -> tuple[DataFrame, int]:
    """``rows`` written in even parts, each row with its part and its place there; and the number of parts."""
    parts, path = min(2_000, count // 8_192 + 1), scratch_path(spark, "vectors")
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    rows.repartition(parts).withColumns({"_part": F.spark_partition_id(), "_at": place}).write.parquet(path)
    return spark.read.parquet(path), parts


def _matrices(stored: DataFrame, parts: int, mean: list[float]) -> Iterator[tuple[DataFrame, BlockMatrix, int]]:
    """Rows with their ``_index``, the matrix of these rows less the mean, and the tasks it needs.

    An index without a row stands for zeros, which add nothing to a scatter matrix. Each matrix
    is kept (memory, then disk) until the next one is asked for.
    """
    width, height = len(mean), BLOCK_ROWS
    task_rows = max(height, TASK_NUMBERS // width)
    end, step = stored.agg(F.max("_at")).first()[0] + 1, max(1, TASKS * task_rows // parts)

    def centred(rows: pa.Table) -> pa.Table:
        out, index = np.zeros((height, width)), np.asarray(rows["_index"])
        out[index % height] = np.asarray(rows["_x"].combine_chunks().flatten()).reshape(-1, width) - np.array(mean)
        return pa.table({"number": index[:1] // height, "numbers": pa.array([out.ravel("F")], pa.list_(pa.float64()))})

    for low in range(0, end, step):
        high = min(low + step, end)
        rows = (stored.where((F.col("_at") >= low) & (F.col("_at") < high))
                .withColumn("_index", (F.col("_at") - low) * parts + F.col("_part")))
        count = (high - low) * parts
        tasks = -(-count // task_rows)
        blocks = (rows.select("_index", "_x", F.floor(F.col("_index") / height).alias("_block")).repartition(tasks**2, "_block")
                  .groupBy("_block").applyInArrow(centred, "number bigint, numbers array<double>"))
        dense = blocks.rdd.map(lambda r: ((r["number"], 0), DenseMatrix(height, width, r["numbers"])))
        matrix = BlockMatrix(dense, height, width, -(-count // height) * height, width)
        matrix.persist(StorageLevel.MEMORY_AND_DISK)
        yield rows, matrix, tasks
        matrix._java_matrix_wrapper._java_model.blocks().unpersist(False)


def _scatter(matrix: BlockMatrix, tasks: int) -> np.ndarray:
    """The matrix's transpose times itself, summed over ``tasks`` groups of its rows."""
    # Python's multiply lacks the number of groups, without which one task gets all rows.
    left, right = matrix.transpose()._java_matrix_wrapper, matrix._java_matrix_wrapper._java_model
    width = matrix.numCols()
    return BlockMatrix(left.call("multiply", right, tasks), width, width).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, x: Column, components: int = 4) -> DataFrame:
    """Every row of ``vectors`` once for each of the first ``components`` principal components.

    ``x`` holds a list of integers. Rows where it is NULL are left out; shorter lists count as
    filled up with zeros. Mean and covariance are those of the distinct lists, so that copies
    don't count. Components are numbered from 1 by falling variance, and constant ones left out:
    a table without two different lists gives no rows. Columns added (names in ``vectors`` must differ):

    * ``n``: distinct lists; ``deviation``: squared distance of n * x from their sum, NULL beyond 64 bits
    * ``whitened``: the row's value; ``explained``: the component's share of all variance
    * ``identity_error``: how far the covariance of the whitened distinct lists is from the identity
    """
    spark, names = vectors.sparkSession, vectors.columns
    rows = vectors.withColumn("_x", x).where("_x is not null")
    count, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("_x")), F.lit(0))).first()
    empty = spark.createDataFrame([], _SCHEMA)
    if not width:
        return vectors.limit(0).join(empty)
    filled = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.coalesce(F.get("_x", i), F.lit(0)).cast("bigint"))
    stored, parts = _stored(spark, rows.withColumn("_x", filled), count)
    distinct = stored.select("_x").distinct()
    n, *sums = distinct.agg(F.count("*"), *(F.sum(F.get("_x", F.lit(i)).cast("decimal(20,0)")) for i in range(width))).first()
    sums = [int(s) for s in sums]
    mean = [s / n for s in sums]

    fit = *_stored(spark, distinct, n), mean
    covariance = sum(_scatter(matrix, tasks) for _, matrix, tasks in _matrices(*fit)) / n
    variance, axes = np.linalg.eigh(covariance)
    total = float(np.trace(covariance))
    order = [i for i in np.argsort(-variance, kind="stable")[:components] if variance[i] > CONSTANT * total]
    if not order:
        return vectors.limit(0).join(empty)
    scaled = axes[:, order] / np.sqrt(variance[order])
    weights = IndexedRowMatrix(spark.sparkContext.parallelize(list(enumerate(scaled.tolist())), 1)).toBlockMatrix(width, len(order))
    identity = sum(_scatter(matrix.multiply(weights), tasks) for _, matrix, tasks in _matrices(*fit)) / n
    error = float(np.abs(identity - np.eye(len(order))).max())

    summed = F.array(*(F.lit(s if abs(s) < 1 << 63 else None).cast("bigint") for s in sums))
    apart = F.zip_with("_x", summed, lambda a, s: F.try_subtract(F.try_multiply(a, F.lit(n).cast("bigint")), s))
    deviation = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    shares = F.array(*(F.lit(float(variance[i]) / total) for i in order))
    path = scratch_path(spark, "whitened")
    for part, matrix, _ in _matrices(stored, parts, mean):
        projected = matrix.multiply(weights).blocks.flatMap(
            lambda b: ((b[0][0] * b[1].numRows + i, row) for i, row in enumerate(b[1].toArray().tolist())))
        (part.select("_index", *names, deviation.alias("deviation"))
         .join(spark.createDataFrame(projected, "_index bigint, _values array<double>"), "_index")
         .write.mode("append").parquet(path))
    return (spark.read.parquet(path).select(*names, "deviation", F.posexplode("_values").alias("_i", "whitened"))
            .select(*names, (F.col("_i") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("_i")).alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings, in steps of 1/256, on their first four whitened components."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return whiten(vectors.select("vec_id", "embedding"), quantized(F.col("embedding"), 256)).drop("embedding")
