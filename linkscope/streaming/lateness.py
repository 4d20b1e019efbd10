"""Lateness of requests behind the latest event time already seen, in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows over which one task takes a running maximum.
STRETCH_ROWS = 500_000
# Bucket upper bounds in seconds, in order; anything later is 'days'.
BUCKETS = [("on_time", 60), ("minutes", 600), ("hour", 3600), ("hours", 86400)]


def lateness_profile(requests: DataFrame) -> DataFrame:
    """Requests and largest lateness per lateness bucket.

    ``requests`` is read from files; arrival order is the order of file paths,
    then of rows in the file. A running maximum of event time over that order is
    taken in two levels: the maximum of each stretch of rows goes into a small
    table whose prefix maxima give every stretch the event time seen before it;
    inside a stretch a running window adds the rest.
    Copies of a request count once, at their first delivery.
    """
    row = F.col("_metadata.row_index")
    ordered = requests.select("request_id", "received_at",
                              F.struct("_metadata.file_path", F.floor(row / STRETCH_ROWS).alias("n")).alias("_part"),
                              F.struct("_metadata.file_path", row.alias("row")).alias("_pos"))
    per_part = ordered.groupBy("_part").agg(F.max("received_at").alias("_part_max"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", F.max("_part_max").over(before).alias("_seen_before"))
    inside = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.col("_seen_before"), F.max("received_at").over(inside))
    late = (ordered.join(F.broadcast(offsets), "_part")
            .withColumn("lateness", F.greatest(
                F.lit(0.0),
                F.coalesce(F.unix_micros(seen) - F.unix_micros("received_at"), F.lit(0)).cast("double") / 1e6)))
    first = late.groupBy("request_id").agg(F.min_by("lateness", "_pos").alias("lateness"))
    bucket = F.lit("days")
    for name, bound in reversed(BUCKETS):
        bucket = F.when(F.col("lateness") <= bound, F.lit(name)).otherwise(bucket)
    return first.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_requests"), F.max("lateness").alias("max_lateness_seconds"))
