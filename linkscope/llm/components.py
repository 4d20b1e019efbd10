"""Connected components of a graph whose edges are rows.

Large-star and small-star steps alternate: each node hands its neighbours on to
the smallest of them, until every component is a star around its smallest node.
That takes a number of rounds logarithmic in the longest path. No step gathers
the neighbours of a node in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.workspace import checkpoint_dir

#: A key with more than one in so many rows is frequent, so there are fewer frequent keys than this.
FREQUENT = 1_000


def join_counted(rows: DataFrame, table: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Left join of ``rows`` to ``table``, which has one row per key, with the number of its ``rows`` in ``n``.

    ``n_rows`` is the number of ``rows``. Frequent keys are looked up in a broadcast, and
    their rows, like those with a NULL key, are then spread evenly. ``n`` is left out.
    """
    often = F.col("n") * FREQUENT > n_rows
    values = F.struct(*[c for c in table.columns if c not in (key, "n")])
    frequent = F.broadcast(table.where(often).select(key, values.alias("_often")))
    rest = table.where(~often).select(F.col(key).alias("_key"), values.alias("_seldom"))
    place = F.when(F.col("_often").isNull() & F.col(key).isNotNull(), F.col(key)).otherwise(F.xxhash64(*rows.columns))
    found = F.when(F.col(key).isNotNull(), F.coalesce("_often", "_seldom")).alias("_found")
    return (rows.join(frequent, key, "left").join(rest, place == F.col("_key"), "left")
            .select(*rows.columns, found).select(*rows.columns, "_found.*"))


def _star(edges: DataFrame, n_edges: int, large: bool) -> DataFrame:
    """Links each node's larger (or smaller) neighbours, and then itself, to the smallest of them all."""
    link = lambda a, b: F.struct(F.col(a).alias("a"), F.col(b).alias("b"))
    both = edges.select(F.inline(F.array(link("a", "b"), link("b", "a")))) if large else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"), F.count("*").alias("n"))
    linked = join_counted(both, least, "a", n_edges)
    if large:
        moved = linked.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = linked.select(F.inline(F.array(link("b", "least"), link("a", "least"))))
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``, whose two columns are bigint node ids.

    The component is its smallest node. Loops, repeated edges and either direction
    are allowed; rows with a NULL are left out.
    """
    checkpoint_dir(edges.sparkSession)
    left, right = edges.columns
    now = (edges.where(F.col(left) != F.col(right))
           .select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).distinct().checkpoint())
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        now = _star(_star(now, state[0], large=True), state[0], large=False).checkpoint()
    return (now.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
