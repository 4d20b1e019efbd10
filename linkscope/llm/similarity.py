"""Join of texts whose word n-grams overlap, by a MinHash LSH forest.

A text is the set of hashes of its runs of five words. Texts with equal sets are
one class from the start. Each tree of the forest labels a set with a sequence of
MinHash values; sets under a common prefix of labels are candidates. Prefixes start
at full depth and are shortened until a pair at the threshold shares one in some
tree with the target probability.

Candidates are then compared exactly. Groups of sets linked by prefixes are cut
into blocks, and each task compares two blocks and returns counts for each set, so
no row is made for a pair, however many near copies a text has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.llm.components import components, join_counted
from linkscope.llm.hashing import WordHasher, hashed_rows, mix, windows
from linkscope.llm.repeats import version_of
from linkscope.sources.tables import table_path
from linkscope.workspace import checkpoint_dir

#: Sets in a block of the exact comparison.
BLOCK_SETS = 400
#: Distinct shingles compared at a time.
COLUMNS = 4096


def prefix_length(threshold: float, trees: int, depth: int, recall: float) -> int:
    """Longest prefix, from ``depth`` down, under which a pair at the threshold meets with probability ``recall``."""
    length = depth
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def shingle_sets(texts: pa.Array, width: int, hasher: WordHasher) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``width`` words.

    A shorter text has one for all its words; a text without words has none.
    """
    for _, words, offsets in hashed_rows(texts, hasher):
        hashes = windows(words, width)
        for start, end in zip(offsets[:-1], offsets[1:], strict=True):
            if end - start >= width:
                yield np.unique(hashes[start : end - width + 1])
            else:
                yield windows(words[start:end], int(end - start)) if end > start else np.empty(0, np.uint64)


class Forest:
    """MinHash labels of shingle sets, as keys of their prefixes in each tree."""

    def __init__(self, trees: int, length: int, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.shape = (trees, length)
        self.factors = rng.integers(0, 1 << 31, trees * length, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.masks = rng.integers(0, 1 << 32, trees * length, dtype=np.uint32)

    def keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """One row of tree keys for each non-empty set."""
        starts = np.cumsum([0, *map(len, sets[:-1])])
        low = np.concatenate(sets)
        low = (low ^ (low >> np.uint64(32))).astype(np.uint32)
        labels = np.empty((len(self.factors), len(sets)), np.uint64)
        for i, (factor, mask) in enumerate(zip(self.factors, self.masks, strict=True)):
            x = (low ^ mask) * factor
            x ^= x >> np.uint32(15)
            x *= np.uint32(0x2C1B3C6D)
            labels[i] = np.minimum.reduceat(x ^ (x >> np.uint32(16)), starts)
        trees, length = self.shape
        out = np.repeat(np.arange(1, trees + 1, dtype=np.uint64)[:, None], len(sets), axis=1)
        for i in range(length):
            out = mix(out * np.uint64(0x9E3779B97F4A7C15) + labels[i::length][:trees])
        return out.T


#: Stands for a NULL doc_id while documents are compared.
_NO_ID = -(2**63)


def _signatures(docs: DataFrame, width: int, forest: Forest) -> DataFrame:
    """(doc_id, version, set_id, keys) of every row; set_id is NULL and keys empty for texts without words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            ids, held, keys = [], [], []

            def label():
                some = [s for s in held if len(s)]
                rows = iter(forest.keys(some).view(np.int64) if some else ())
                keys.extend(next(rows) if len(s) else [] for s in held)
                held.clear()

            for shingles in shingle_sets(batch["text"], width, hasher):
                ids.append(_set_id(shingles))
                held.append(shingles)
                if len(shingles) > 1 << 18 or len(held) >= 256:
                    label()
            label()
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["version"], pa.array(ids, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                                             names=["doc_id", "version", "set_id", "keys"])

    return docs.mapInArrow(sign, "doc_id bigint, version bigint, set_id bigint, keys array<bigint>")


def _set_id(shingles: np.ndarray) -> int | None:
    if not len(shingles):
        return None
    with np.errstate(over="ignore"):
        return int(mix(np.array([mix(shingles).sum() + mix(shingles * np.uint64(3)).sum() * np.uint64(5) + np.uint64(len(shingles))])).view(np.int64)[0])


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of common shingles of every set in ``left`` with every set in ``right``."""
    out = np.zeros((len(left), len(right)), np.float32)
    a, b = np.concatenate(left), np.concatenate(right)
    common = np.intersect1d(a, b)
    rows = [np.repeat(np.arange(len(s)), list(map(len, s))) for s in (left, right)]
    places = [np.searchsorted(common, x) for x in (a, b)]
    hits = [(p < len(common)) & (common[np.minimum(p, len(common) - 1)] == x) if len(common) else np.zeros(len(x), bool) for p, x in zip(places, (a, b), strict=True)]
    sides = []
    for r, p, h in zip(rows, places, hits, strict=True):
        order = np.argsort(p[h], kind="stable")
        sides.append((r[h][order], p[h][order]))
    for at in range(0, len(common), COLUMNS):
        dense = []
        for (row, place), sets in zip(sides, (left, right), strict=True):
            low, high = np.searchsorted(place, [at, at + COLUMNS])
            part = np.zeros((len(sets), min(COLUMNS, len(common) - at)), np.float32)
            part[row[low:high], place[low:high] - at] = 1
            dense.append(part)
        out += dense[0] @ dense[1].T
    return out


def _links(left: list[np.ndarray], right: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs have a Jaccard similarity of ``threshold`` or more."""
    common = _overlaps(left, right).astype(np.float64)
    total = np.array(list(map(len, left)))[:, None] + np.array(list(map(len, right)))[None, :]
    return common * (1 + threshold) >= threshold * total - 1e-6


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the smallest row that links lead to."""
    roots = np.arange(len(linked))
    while True:
        least = np.minimum(roots, np.where(linked, roots, len(roots)).min(1, initial=len(roots)))
        least = least[least]
        if (least == roots).all():
            return roots
        roots = least


def _compare(table: pa.Table, threshold: float) -> pa.Table:
    """For each set of a task: documents linked to it there, and one set of those that links lead to there.

    Rows of several small groups can share a task; only sets of one group are compared.
    """
    ids, copies, groups, sides = (np.asarray(table[c]) for c in ("set_id", "copies", "group", "side"))
    shingles = table["shingles"].combine_chunks()
    at, flat = np.asarray(shingles.offsets), np.asarray(shingles.values).view(np.uint64)
    order = np.lexsort((ids, sides, groups))
    out: tuple[list, list, list] = ([], [], [])

    for group in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
        sets, mine, n, side = [flat[at[i] : at[i + 1]] for i in group], ids[group], copies[group], sides[group]
        cut = int(np.searchsorted(side, side[-1]))
        linked = np.zeros((len(sets), len(sets)), bool)
        if cut:
            linked[:cut, cut:] = _links(sets[:cut], sets[cut:], threshold)
            linked |= linked.T
        else:
            linked = _links(sets, sets, threshold) & ~np.eye(len(sets), dtype=bool)
        for column, values in zip(out, (mine, linked @ n, mine[_roots(linked)]), strict=True):
            column.append(values)
    return pa.table({k: pa.array(np.concatenate(v), pa.int64()) for k, v in zip(("set_id", "n_links", "near"), out, strict=True)})


def similar_classes(docs: DataFrame, width: int = 5, threshold: float = 0.8, trees: int = 32, depth: int = 10,
                    recall: float = 0.9995) -> DataFrame:
    """(doc_id, version, class_id, class_version, n_links): the near-duplicate class of every row of ``docs`` (doc_id, text).

    Two documents are linked if the Jaccard similarity of their sets of ``width``-word
    shingles is ``threshold`` or more; classes are what links connect, directly or
    through others. class_id is the smallest doc_id of the class, n_links the number of
    other documents linked to this one. Words are split at white space and compared
    unchanged. Texts without words, NULL included, are a class without links each.
    One row out per row in, repeated rows included. ``version`` is a checksum of the text,
    which tells apart rows of one doc_id; class_version is that of the class's first row.
    NULL ids count as the smallest.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("doc_id"), version_of().alias("version"), "text")
    rows = _signatures(docs, width, Forest(trees, prefix_length(threshold, trees, depth, recall))).checkpoint()
    sets = rows.where("set_id is not null").groupBy("set_id").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "version")).alias("first"), F.first("keys").alias("keys")).withColumn("first_id", F.col("first.doc_id")).persist()

    under = sets.select("set_id", F.explode("keys").alias("key"))
    shared = under.groupBy("key").agg(F.min("set_id").alias("least"), F.max("set_id").alias("most")).where("least < most")
    groups = components(under.join(shared.select("key", "least"), "key").select("set_id", "least"))

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"), F.count("*").alias("n"))
    placed = (join_counted(groups, sizes, "component", groups.count()).join(sets.select("set_id", "copies", "first_id"), F.col("node") == F.col("set_id"))
              .select("set_id", "copies", "first_id", "component", "blocks", F.pmod(F.xxhash64("set_id"), "blocks").alias("side")))
    n_placed = placed.count()
    with_text = docs.select(F.col("doc_id").alias("first_id"), "text").join(
        placed.select("first_id").distinct(), "first_id", "left_semi")
    content = _shingles(with_text, width)
    members = placed.drop("first_id").join(content, "set_id")
    # A group of one block shares its task with others of the kind; larger ones meet block by block.
    task = F.when(F.col("blocks") == 1, F.struct(F.lit(-1).cast("bigint").alias("group"),
                                                  F.pmod(F.xxhash64("component"), F.lit(n_placed // BLOCK_SETS + 1)).alias("i"),
                                                  F.lit(0).cast("bigint").alias("j")))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - F.lit(1).cast("bigint"))).alias("other")
    pairs = (members.select("*", other)
             .withColumn("task", F.coalesce(task, F.struct(F.col("component").alias("group"), F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"))))
             .select("task.*", F.col("component"), "set_id", "copies", "side", "shingles"))
    found = (pairs.withColumnsRenamed({"group": "owner", "component": "group"}).groupBy("owner", "i", "j")
             .applyInArrow(lambda table: _compare(table, threshold), "set_id bigint, n_links bigint, near bigint").checkpoint())

    links = found.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    classes = components(found.where("set_id != near").select("set_id", "near"))
    labelled = (sets.select("set_id", "copies", "first")
                .join(classes.withColumnsRenamed({"node": "set_id"}), "set_id", "left").join(links, "set_id", "left")
                .withColumn("component", F.coalesce("component", "set_id")))
    firsts = labelled.groupBy("component").agg(F.min("first").alias("class"), F.count("*").alias("n"))
    known = join_counted(labelled, firsts, "component", sets.count()).select(
        "set_id", "class", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.col("copies").alias("n")).checkpoint()
    result = join_counted(rows.select("doc_id", "version", "set_id"), known, "set_id", rows.count())
    return result.select(F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "version",
                         F.nullif(F.coalesce("class.doc_id", "doc_id"), F.lit(_NO_ID)).alias("class_id"),
                         F.coalesce("class.version", "version").alias("class_version"),
                         F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"))


def _shingles(docs: DataFrame, width: int) -> DataFrame:
    """(set_id, shingles), one row for each distinct set of ``docs``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            sets = [s for s in shingle_sets(batch["text"], width, hasher) if len(s)]
            yield pa.RecordBatch.from_arrays([pa.array(map(_set_id, sets), pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                                             names=["set_id", "shingles"])

    return docs.select("text").mapInArrow(cut, "set_id bigint, shingles array<bigint>").dropDuplicates(["set_id"])


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return similar_classes(spark.read.parquet(table_path(data_dir, "documents"))).drop("version", "class_version")


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate class: the smallest doc_id, then the smallest text checksum.

    All rows whose text has no words stay, but for repeats of the same row.
    """
    same = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["_version"] == b["version"])
    found = similar_classes(docs).checkpoint()
    first = F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("version") == F.col("class_version"))
    others = found.where(~first).select("doc_id", "version").distinct()
    marked = docs.withColumn("_version", version_of())
    kept = marked.join(others, same(marked, others), "left_anti")
    again = found.where(first).groupBy("doc_id", "version").count().where("count > 1").drop("count")
    if not again.isEmpty():
        kept = kept.join(again, same(kept, again), "left_anti").union(kept.join(again, same(kept, again), "left_semi").dropDuplicates(["doc_id", "_version"]))
    return kept.select(*docs.columns)
