"""Documents packed into shards of nearly equal size, copies of a text together.

Best-fit decreasing: groups of equal texts, largest first, go to the shard whose free
space they fill best. A balanced tree holds the shards by free space. Groups that are
small against a shard are packed in parcels, chosen by a hash of the text, so the number
of things to pack depends on the number of shards and not on the number of documents.
"""

from __future__ import annotations

from math import ceil

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkscope.sources.tables import table_path

#: Parcels for each shard; groups above the mean parcel are packed on their own.
PARCELS = 64
#: Shards packed by one task, and documents numbered by one.
REGION_SHARDS, BUCKET_ROWS = 1_000, 50_000
#: Rows of the packing plan that may be broadcast, at 24 bytes each.
MAX_BROADCAST_ROWS = 500_000


class FreeSpace:
    """A treap of (free space, shard): a search tree balanced by hashed priorities."""

    def __init__(self) -> None:
        self.root: list | None = None

    @staticmethod
    def _split(node: list | None, key: tuple[int, int]) -> tuple[list | None, list | None]:
        if node is None:
            return None, None
        if node[0] < key:
            node[2], high = FreeSpace._split(node[2], key)
            return node, high
        low, node[1] = FreeSpace._split(node[1], key)
        return low, node

    @staticmethod
    def _join(low: list | None, high: list | None) -> list | None:
        if low is None or high is None:
            return low or high
        if low[3] > high[3]:
            low[2] = FreeSpace._join(low[2], high)
            return low
        high[1] = FreeSpace._join(low, high[1])
        return high

    def add(self, free: int, shard: int) -> None:
        low, high = self._split(self.root, (free, shard))
        node = [(free, shard), None, None, (shard * 0x9E3779B97F4A7C15 + free * 0xD6E8FEB86659FD93) % (1 << 64)]
        self.root = self._join(self._join(low, node), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Removes the shard with the least free space that holds ``size``; None if none does."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            self.root = low
            return None
        parent, node = None, high
        while node[1] is not None:
            parent, node = node, node[1]
        if parent is None:
            high = node[2]
        else:
            parent[1] = node[2]
        self.root = self._join(low, high)
        return node[0]

    def take_emptiest(self) -> tuple[int, int]:
        parent, node = None, self.root
        while node[2] is not None:
            parent, node = node, node[2]
        if parent is None:
            self.root = node[1]
        else:
            parent[2] = node[1]
        return node[0]


def best_fit(sizes: list[int], capacity: int | None = None, shards: int | None = None) -> list[int]:
    """Shard of each size, by best-fit decreasing.

    With a ``capacity``, a shard is opened only for what fits no open one, and anything
    larger gets a shard of its own. With a number of ``shards``, the capacity is their
    mean size; what fits none goes to the emptiest.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    out, opened, left = [0] * len(sizes), 0, sum(sizes)
    while shards and opened < min(shards - 1, len(order)) and sizes[order[opened]] * (shards - opened) > left:
        out[order[opened]] = opened
        left -= sizes[order[opened]]
        opened += 1
    room = capacity if shards is None else ceil(left / (shards - opened))
    free = FreeSpace()
    for i in order[opened:]:
        found = free.take_tightest(sizes[i])
        if found is None:
            if shards is None or opened < shards:
                found, opened = (room, opened), opened + 1
            else:
                found = free.take_emptiest()
        out[i] = found[1]
        free.add(found[0] - sizes[i], found[1])
    return out


def text_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text, none for NULL, and 16 for the row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 16


def assign_shards(docs: DataFrame, shards: int | None = None, capacity: int | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (from 0 without gaps within the shard) added.

    Give the number of ``shards``, or the ``capacity`` of one in bytes to get as few as
    possible. Equal texts stay together, NULL counting as empty; a group above the mean
    shard size has a shard for itself as far as there are enough. Columns named shard or
    slot are replaced.
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either shards or capacity")
    docs = docs.drop("shard", "slot")
    key = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    groups = docs.select(key.alias("_key"), text_size(text).alias("size")).groupBy("_key").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).persist()
    total, n_rows = groups.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("rows"), F.lit(0))).first()
    wanted = shards or max(1, ceil(total / capacity))
    regions = ceil(wanted / REGION_SHARDS)
    region = lambda k: F.pmod(F.xxhash64(k, F.lit(1)), F.lit(regions)).cast("int")
    parcel = lambda k: F.pmod(F.xxhash64(k, F.lit(2)), F.lit(PARCELS * ceil(wanted / regions))).cast("bigint")
    large = F.col("size") * (PARCELS * wanted) > total
    units = (groups.select(region(F.col("_key")).alias("_region"), large.alias("_alone"), F.when(large, F.col("_key")).otherwise(parcel(F.col("_key"))).alias("_unit"), "size")
             .groupBy("_region", "_alone", "_unit").agg(F.sum("size").alias("size")))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["_alone", "_unit"])
        r = int(part["_region"].iloc[0])
        share = (r + 1) * shards // regions - r * shards // regions if shards else None
        return part.assign(_local=best_fit(part["size"].tolist(), capacity, share))[["_region", "_alone", "_unit", "_local"]]

    plan = units.groupBy("_region").applyInPandas(pack, "_region int, _alone boolean, _unit bigint, _local int").persist()
    opened = {r["_region"]: r["n"] for r in plan.groupBy("_region").agg((F.max("_local") + 1).alias("n")).collect()}
    first, offsets = 0, []
    for r in range(regions):
        offsets.append(r * shards // regions if shards else first)
        first += opened.get(r, 0)
    plan = plan.withColumn("shard", F.col("_local") + F.get(F.array(*map(F.lit, offsets)), F.col("_region"))).drop("_local")
    # At most PARCELS parcels and as many large groups for each shard.
    bounded = F.broadcast if 2 * PARCELS * wanted <= MAX_BROADCAST_ROWS else (lambda df: df)
    alone = plan.where("_alone").select(F.col("_unit").alias("_key"), F.col("shard").alias("_own"))
    parcels = plan.where("not _alone").select("_region", "_unit", "shard")
    placed = (docs.withColumn("_key", key).withColumns({"_region": region(F.col("_key")), "_unit": parcel(F.col("_key"))})
              .join(bounded(alone), "_key", "left").join(bounded(parcels), ["_region", "_unit"], "left")
              .withColumn("shard", F.coalesce("_own", "shard")).drop("_own", "_region", "_unit"))
    return _numbered(placed, ceil(n_rows / wanted / BUCKET_ROWS) or 1, wanted).select(*docs.columns, "shard", "slot")


def _numbered(placed: DataFrame, buckets: int, shards: int) -> DataFrame:
    """``slot`` within each shard: rows are numbered in buckets, which start where the one before ends."""
    by = ["doc_id", "_key"] if "doc_id" in placed.columns else ["_key"]
    placed = placed.withColumn("_bucket", F.pmod(F.xxhash64(*by), F.lit(buckets)))
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "_bucket").agg(F.count("*").alias("_n"))
              .select("shard", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    starts = F.broadcast(starts) if buckets * shards <= MAX_BROADCAST_ROWS else starts
    order = Window.partitionBy("shard", "_bucket").orderBy(*by)
    return (placed.withColumn("_row", F.row_number().over(order)).join(starts, ["shard", "_bucket"])
            .withColumn("slot", F.col("_start") + F.col("_row") - 1).drop("_start", "_row", "_bucket"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    checksum = F.crc32(F.coalesce(F.col("text"), F.lit("")))
    return (assign_shards(docs.select("doc_id", "text", text_size().alias("size"), checksum.alias("text_crc32")), shards=shards)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))
