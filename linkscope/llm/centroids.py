"""Groups vectors around centroids with exact integer arithmetic, by n-simplex projection.

The distances of a vector to a few pivots are measured once. Pivots and vector span a simplex,
and the place of its apex follows from these distances alone. The distance of two apexes is never
more than that of their vectors; with one apex mirrored in the pivots' plane it is never less.
In every round these bounds leave few centroids to compare with a vector component by component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.llm.search import quantized
from linkscope.sources.tables import table_path
from linkscope.workspace import scratch_path

#: Components of this size or more could give squared distances beyond 64 bits.
TOO_LARGE = 1 << 27
#: A pivot must stand this far out of the plane of the others, as a share of the largest distance between pivots.
INDEPENDENT = 0.1


class Simplex:
    """Pivots in general position, and apex coordinates over them."""

    def __init__(self, candidates: np.ndarray):
        """Takes the first candidate and each further one that lies well outside the plane of those before."""
        self.pivots, self.base = candidates[:1], np.zeros((0, 0))
        reach = np.sqrt(max(_squared(candidates, c).max() for c in candidates))
        for c in candidates[1:]:
            apex = self.apexes(c[None])[0]
            if apex[-1] > INDEPENDENT * reach:
                # The apex of a new pivot becomes its corner of the simplex.
                size = len(self.base)
                self.base = np.block([[self.base, np.zeros((size, 1))], [apex[None]]])
                self.pivots = np.vstack([self.pivots, c])

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of each vector in the pivots' plane, then its height above the plane."""
        squares = np.stack([_squared(vectors, p) for p in self.pivots], 1).astype(float)
        out = np.zeros((len(vectors), len(self.pivots)))
        for i, corner in enumerate(self.base):
            rest = (squares[:, 0] - squares[:, i + 1] + corner @ corner) / 2
            out[:, i] = (rest - out[:, :i] @ corner[:i]) / corner[i]
        out[:, -1] = np.sqrt(np.maximum(squares[:, 0] - (out[:, :-1] ** 2).sum(1), 0))
        return out


def _squared(vectors: np.ndarray, one: np.ndarray) -> np.ndarray:
    return ((vectors - one) ** 2).sum(1)


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, corners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and squared distance to it; ties go to the smaller number.

    ``corners`` are the apexes of the centroids.
    """
    plane = np.stack([((apexes[:, :-1] - c[:-1]) ** 2).sum(1) for c in corners], 1)
    low = np.sqrt(plane + (apexes[:, -1:] - corners[:, -1]) ** 2)
    high = np.sqrt(plane + (apexes[:, -1:] + corners[:, -1]) ** 2)
    # Rounding moves heights by about the root of a double's precision.
    slack = 1e-5 * (1 + np.sqrt((apexes**2).sum(1)) + np.sqrt((corners**2).sum(1)).max())
    near = low <= (high.min(1) + slack)[:, None]
    best, cluster = np.full(len(vectors), np.iinfo(np.int64).max), np.zeros(len(vectors), np.int32)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(near[:, number])
        distance = _squared(vectors[rows], centroid)
        closer = distance < best[rows]
        best[rows[closer]], cluster[rows[closer]] = distance[closer], number
    return cluster, best


def _array(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return np.asarray(batch[name].flatten()).reshape(batch.num_rows, -1)


def _lists(values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())


def cluster(vectors: DataFrame, x: Column, order: Column, centroids: int = 8, rounds: int = 10) -> DataFrame:
    """Every row of ``vectors`` with its cluster, after ``rounds`` rounds of assigning and averaging.

    ``x`` holds lists of integers, all equally long. Rows where it is NULL or has a component of
    2^27 or more in size are left out. The rows with the smallest ``order`` are the first centroids,
    numbered from 0; ties go to the smaller list, and fewer rows give fewer centroids. A centroid
    moves to the mean of its rows, rounded down; one without rows stays. Columns added (names in
    ``vectors`` must differ): ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and all rows, NULL beyond 64 bits) and ``centroid_sha256``.
    """
    spark, names = vectors.sparkSession, vectors.columns
    rows = vectors.withColumns({"_x": x, "_order": order}).where(F.forall("_x", lambda v: (v > -TOO_LARGE) & (v < TOO_LARGE)) & (F.size("_x") > 0))
    first = rows.orderBy(F.col("_order").asc_nulls_last(), "_x").select("_x").limit(centroids).collect()
    if not first:
        return vectors.limit(0).join(spark.createDataFrame(
            [], "cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"))
    centres = np.array([r["_x"] for r in first], np.int64)
    simplex, width = Simplex(centres), centres.shape[1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("_apex", _lists(simplex.apexes(_array(batch, "_x"))))

    path = scratch_path(spark, "apexes")
    rows = rows.drop("_order")
    rows.mapInArrow(measure, rows.withColumn("_apex", F.array(F.lit(0.0))).schema).write.parquet(path)
    stored = spark.read.parquet(path)

    def assigned(batch: pa.RecordBatch, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values = _array(batch, "_x")
        return values, *nearest(values, _array(batch, "_apex"), centres, simplex.apexes(centres))

    for _ in range(rounds):
        def totals(batches: Iterator[pa.RecordBatch], centres: np.ndarray = centres) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centres), width + 1), np.int64)
            for batch in batches:
                if batch.num_rows:
                    values, number, _ = assigned(batch, centres)
                    for i in range(len(centres)):
                        mine = values[number == i]
                        total[i] += np.append(mine.sum(0), len(mine))
            yield pa.record_batch({"cluster": np.arange(len(centres), dtype=np.int32), "total": _lists(total)})

        # One row for each centroid and component reaches the driver.
        sums = (stored.select("_x", "_apex").mapInArrow(totals, "cluster int, total array<bigint>")
                .select("cluster", F.posexplode("total").alias("i", "value")).groupBy("cluster", "i").agg(F.sum("value").alias("value")).collect())
        total = np.zeros((len(centres), width + 1), np.int64)
        for r in sums:
            total[r["cluster"], r["i"]] = r["value"]
        filled = total[:, -1:] > 0
        moved = np.where(filled, total[:, :-1] // np.maximum(total[:, -1:], 1), centres)
        if (moved == centres).all():
            break
        centres = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, number, distance = assigned(batch, centres)
                yield batch.select(names).append_column("cluster", pa.array(number)).append_column("distance", pa.array(distance))

    path = scratch_path(spark, "clusters")
    stored.mapInArrow(assign, vectors.withColumns({"cluster": F.lit(0), "distance": F.lit(0).cast("bigint")}).schema).write.parquet(path)
    found = spark.read.parquet(path)
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()}
    whole = None if None in inertia.values() else sum(inertia.values())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    each = F.array(*(F.lit(inertia.get(i, 0)).cast("bigint") for i in range(len(centres))))
    return found.withColumns({
        "cluster_inertia": F.get(each, F.col("cluster")),
        "inertia": F.lit(whole if whole is not None and whole < 1 << 63 else None).cast("bigint"),
        "centroid_sha256": F.get(F.array(*map(F.lit, digests)), F.col("cluster"))})


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings of 64 components, in steps of 1/1024, in eight clusters."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).select("vec_id", "embedding")
    steps = F.when(F.size("embedding") == 64, quantized(F.col("embedding"), 1_024))
    order = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    return cluster(vectors.withColumn("_steps", steps).drop("embedding"), F.col("_steps"), order).drop("_steps")
