"""Skew-safe enrichment join.

URL feeds are heavily skewed: one URL or host may hold a large share of all
rows. A plain sort-merge join sends every row of a hot key to one task. The
join below handles that explicitly instead of hoping for runtime re-planning:

* when the lookup side is small (its size in bytes is checked against a limit),
  it is broadcast and no row of the big side moves at all;
* otherwise the hot keys of the big side are found with one partially
  aggregated count. A key is hot when it holds at least ``min_hot_rows``
  rows, so there are at most ``rows / min_hot_rows`` of them: that bound is
  what makes broadcasting the hot keys (and their lookup rows) safe. Hot
  rows join against that broadcast table where they are; only cold rows are
  shuffled for a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_BYTES = 256 << 20
DEFAULT_MIN_HOT_ROWS = 1_000_000


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    *,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    min_hot_rows: int = DEFAULT_MIN_HOT_ROWS,
) -> DataFrame:
    """Left outer join of ``left`` to ``right``, which has at most one row per ``key``.

    Every row of ``left`` comes out exactly once. NULL keys never match.
    ``right`` is measured once, as JSON text, for the size check; beyond the limit ``left``
    is read twice (once to count its hot keys), so persist it first when it
    is expensive to recompute.
    """
    size = right.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    if (size or 0) <= max_broadcast_bytes:
        return left.join(F.broadcast(right), key, "left")

    hot = (left.where(F.col(key).isNotNull())
           .groupBy(key).count()
           .where(F.col("count") >= min_hot_rows)
           .select(key, F.lit(True).alias("_hot_key")))
    right_hot = right.join(F.broadcast(hot.select(key)), key, "left_semi")
    tagged = left.join(F.broadcast(hot), key, "left")
    hot_rows = (tagged.where(F.col("_hot_key")).drop("_hot_key")
                .join(F.broadcast(right_hot), key, "left"))
    cold_rows = tagged.where(F.col("_hot_key").isNull()).drop("_hot_key").join(right, key, "left")
    return hot_rows.unionByName(cold_rows)
