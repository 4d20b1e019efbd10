"""Splitting, weighting and downsampling labelled rows, all repeatable.

Randomness comes from hashes of row content and a seed, never from
``rand()``: ``rand`` depends on how rows happen to be partitioned, so a
rerun after a lost executor, or on another cluster size, would pick other
rows. A hash gives every rerun and every partitioning the same answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEED = 42
TRAIN = "train"
TEST = "test"


def url_bucket(url: Column, seed: int = SEED) -> Column:
    """Bucket 0-99 of a URL: first 8 hex digits of ``md5(url || ':' || seed)`` mod 100.

    Plain md5 and hex parsing keep the bucket portable to other engines.
    """
    text = F.concat(F.coalesce(url, F.lit("")), F.lit(f":{seed}"))
    return F.pmod(F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint"), F.lit(100))


def split_side(url: Column, train_percent: int = 80, seed: int = SEED) -> Column:
    """``'train'`` or ``'test'``: every copy of a URL falls on the same side."""
    return F.when(url_bucket(url, seed) < train_percent, F.lit(TRAIN)).otherwise(F.lit(TEST))


def split(df: DataFrame, train_percent: int = 80, seed: int = SEED, url_col: str = "url") -> tuple[DataFrame, DataFrame]:
    """Train and test sides of ``df`` by URL hash."""
    side = split_side(F.col(url_col), train_percent, seed)
    return df.where(side == TRAIN), df.where(side == TEST)


def uniform(*cols: Column, seed: int = SEED) -> Column:
    """A repeatable uniform draw in [0, 1) from the hash of ``cols`` and a seed."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))


def class_weights(df: DataFrame, label: str = "label", out: str = "class_weight") -> DataFrame:
    """Adds ``N / (2 * n_c)`` to each row of class ``c``.

    The class counts form a table of one row per label value, so it is
    broadcast; the rows themselves never move.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n_c"))
    total = Window.partitionBy()
    weights = counts.select(label, (F.sum("_n_c").over(total) / (2.0 * F.col("_n_c"))).alias(out))
    return df.join(F.broadcast(weights), label, "left")


def class_counts(df: DataFrame, label: str = "label") -> dict[int, int]:
    """Rows per label value (a tiny aggregate brought to the driver)."""
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def downsample(df: DataFrame, seed: int = SEED, key: str = "_c0", label: str = "label") -> DataFrame:
    """Keeps every minority row and each majority row with probability n_min / n_maj.

    The majority is the larger class (0 on a tie). Draws hash the row key,
    so reruns keep the same rows.
    """
    counts = class_counts(df, label)
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    majority, n_maj, n_min = (0, n0, n1) if n0 >= n1 else (1, n1, n0)
    if n_maj == 0:
        return df
    p = n_min / n_maj
    keep = (F.col(label) != majority) | (uniform(F.col(key), seed=seed) < p)
    return df.where(keep)


def global_rank(df: DataFrame, order: Column, bits: int = 16) -> DataFrame:
    """Adds ``_rank``, the 0-based position of each row by a bigint ``order`` column.

    Rows are cut into ``2**bits`` ranges by the top bits of the order value,
    a bounded table of range sizes gives each range its offset, and only the
    rows of one range are sorted together. No single task sorts the table.
    ``order`` should spread evenly over the long range (e.g. a hash).
    """
    keyed = df.withColumn("_ord", order).withColumn(
        "_bin", F.shiftright(F.col("_ord"), 64 - bits).cast("int"))
    sizes = keyed.groupBy("_bin").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bin", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_bin").orderBy("_ord")
    return (keyed.join(F.broadcast(offsets), "_bin")
            .withColumn("_rank", F.col("_off") + F.row_number().over(within) - 1)
            .drop("_bin", "_off", "_ord"))
