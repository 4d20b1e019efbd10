"""Removal of passages that already stand earlier in the corpus.

Every window of a fixed number of words gets a Rabin-Karp hash. A window whose
words also start earlier is a repeat; overlapping repeats merge into maximal
intervals, and their words are removed.

What is shuffled is kept small. Within a slice of the corpus, repeats are found
at once, so a passage that stands in a third of all documents leaves each slice a
single time. Windows go to buckets by the smallest hash of the shorter windows
inside them; equal windows have equal minima, and neighbours mostly share theirs,
so they travel as runs with one position for several hashes. Minima that a sample
shows to be very common, as those of a line that stands on every page, would fill
one bucket; their windows are dealt out by their own hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.llm.hashing import WordHasher, hashed_rows, windows
from linkscope.sources.tables import table_path

#: Text whose windows meet in one bucket, in bytes. More text makes more buckets.
BUCKET_BYTES = 16 << 20
#: Windows in which repeats are looked for before anything is sent.
SLICE_WINDOWS = 1 << 20
#: Documents sampled for common minima, and the share of them that makes one common.
SAMPLE_DOCS, COMMON_SHARE = 20_000, 0.002

_RUNS = "bucket int, doc_id array<bigint>, version array<bigint>, start array<int>, length array<int>, hashes array<bigint>"
_SPANS = "doc_id bigint, version bigint, start array<int>, end array<int>"


def _minima(hashes: np.ndarray, reach: int) -> np.ndarray:
    """Smallest of every ``reach`` consecutive hashes."""
    out, size = hashes, 1
    while size * 2 <= reach:
        out, size = np.minimum(out[:-size], out[size:]), size * 2
    return np.minimum(out[: len(out) - (reach - size)], out[reach - size :]) if reach > size else out


def _runs(breaks: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the runs that begin where ``breaks`` is true."""
    starts = np.flatnonzero(breaks)
    return starts, np.diff(np.append(starts, n))


def _lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values).cast(kind))


def _spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping or touching spans of a document merged; input sorted by (doc, start)."""
    if not len(doc):
        return doc, start, end
    # Shifting each document by more than its length turns the running maximum into one per document.
    shift = doc.astype(np.int64) << 33
    far = np.maximum.accumulate(end + shift)
    new = np.concatenate([[True], start[1:] + shift[1:] > far[:-1]])
    first, n = _runs(new, len(doc))
    return doc[first], start[first], far[first + n - 1] - shift[first]


def _hashed(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window, and the smallest hash of the windows a quarter as long in it."""
    inner = max(1, width // 4)
    return windows(words, width), _minima(windows(words, inner), width - inner + 1)


class _Slice:
    """Windows of some documents, held until there are enough to compare."""

    def __init__(self, width: int, buckets: int, common: np.ndarray):
        self.width, self.buckets, self.common = width, buckets, common
        self.clear()

    def clear(self) -> None:
        self.parts, self.ids, self.versions, self.size = [], [], [], 0

    def add(self, words: np.ndarray, offsets: np.ndarray, ids: np.ndarray, versions: np.ndarray) -> None:
        hashes, least = _hashed(words, self.width)
        least = np.where(np.isin(least, self.common), hashes, least)
        doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(hashes)]
        position = np.arange(len(hashes)) - offsets[doc]
        whole = np.arange(len(hashes)) + self.width <= offsets[doc + 1]
        self.parts.append((hashes[whole], (least[whole] % np.uint64(self.buckets)).astype(np.int32),
                           (doc[whole] + sum(map(len, self.ids))).astype(np.int32), position[whole].astype(np.int32)))
        self.ids.append(ids)
        self.versions.append(versions)
        self.size += int(whole.sum())

    def flush(self) -> Iterator[pa.RecordBatch]:
        """One row for each bucket: the first of all equal windows as runs, and spans of the others."""
        if self.size:
            hashes, bucket, doc, position = (np.concatenate(x) for x in zip(*self.parts, strict=True))
            ids, versions = np.concatenate(self.ids), np.concatenate(self.versions)
            rank = np.empty(len(ids), np.int64)
            rank[np.lexsort((versions, ids))] = np.arange(len(ids))
            first = _first_of_equals(hashes, rank[doc], position, ids, versions, doc)
            yield from _batches(*self._rows(ids, versions, doc[~first], position[~first], doc[first], position[first], bucket[first], hashes[first]))
        self.clear()

    def _rows(self, ids, versions, old_doc, old_position, doc, position, bucket, hashes):
        span_doc, start, end = _spans(old_doc, old_position.astype(np.int64), old_position.astype(np.int64) + self.width)
        order = np.lexsort((position, doc, bucket))
        doc, position, bucket, hashes = doc[order], position[order], bucket[order], hashes[order]
        new = np.ones(len(doc), bool)
        new[1:] = (bucket[1:] != bucket[:-1]) | (doc[1:] != doc[:-1]) | (position[1:] != position[:-1] + 1)
        at, n = _runs(new, len(doc))
        # Spans already known pass through the buckets as runs without hashes: length is minus the span's.
        where = np.concatenate([span_doc.astype(np.int64) % self.buckets, bucket[at]]).astype(np.int32)
        run_doc = np.concatenate([span_doc, doc[at]])
        run_start, run_length = np.concatenate([start, position[at]]), np.concatenate([start - end, n])
        order = np.argsort(where, kind="stable")
        where, run_doc, run_start, run_length = where[order], run_doc[order], run_start[order], run_length[order]
        found, per_bucket = np.unique(where, return_counts=True)
        n_hashes = np.zeros(self.buckets, np.int64)
        np.add.at(n_hashes, where, np.maximum(run_length, 0))
        return found, per_bucket, ids[run_doc], versions[run_doc], run_start, run_length, n_hashes[found], hashes.view(np.int64)


def _first_of_equals(hashes, rank, position, ids, versions, doc) -> np.ndarray:
    """Which windows are the earliest of all with their hash; copies of one row count as the same window."""
    order = np.lexsort((position, rank, hashes))
    h, p, d = hashes[order], position[order], doc[order]
    start, n = _runs(np.concatenate([[True], h[1:] != h[:-1]]), len(h))
    lead = np.repeat(start, n)
    same = (p == p[lead]) & (ids[d] == ids[d[lead]]) & (versions[d] == versions[d[lead]])
    out = np.empty(len(h), bool)
    out[order] = same
    return out


def _batches(found, per_bucket, ids, versions, start, length, n_hashes, hashes) -> Iterator[pa.RecordBatch]:
    yield pa.RecordBatch.from_arrays(
        [pa.array(found, pa.int32()), _lists(ids, per_bucket, pa.int64()), _lists(versions, per_bucket, pa.int64()),
         _lists(start, per_bucket, pa.int32()), _lists(length, per_bucket, pa.int32()), _lists(hashes, n_hashes, pa.int64())],
        names=["bucket", "doc_id", "version", "start", "length", "hashes"])


def _repeats_in_bucket(table: pa.Table, width: int) -> pa.Table:
    """Spans of the bucket's windows that aren't the first with their hash, one row per document."""
    flat = lambda name: np.asarray(table[name].combine_chunks().flatten() if table.num_rows else [])
    ids, versions, start, length = flat("doc_id"), flat("version"), flat("start").astype(np.int64), flat("length").astype(np.int64)
    hashes = flat("hashes").view(np.uint64)
    n = np.maximum(length, 0)
    run = np.repeat(np.arange(len(n)), n)
    position = start[run] + np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
    order = np.lexsort((start, versions, ids))
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids))
    old = ~_first_of_equals(hashes, rank[run], position, ids, versions, run)
    known = length < 0
    run = np.concatenate([run[old], np.flatnonzero(known)])
    low = np.concatenate([position[old], start[known]])
    high = np.concatenate([position[old] + width, (start - length)[known]])
    new = np.ones(len(ids), bool)
    new[1:] = (ids[order][1:] != ids[order][:-1]) | (versions[order][1:] != versions[order][:-1])
    doc = np.empty(len(ids), np.int64)
    doc[order] = np.cumsum(new) - 1
    some = order[new]
    order = np.lexsort((low, doc[run]))
    doc, low, high = _spans(doc[run][order], low[order], high[order])
    found, counts = np.unique(doc, return_counts=True)
    return pa.table({"doc_id": ids[some][found].astype(np.int64), "version": versions[some][found].astype(np.int64),
                     "start": _lists(low, counts, pa.int32()), "end": _lists(high, counts, pa.int32())})


def _common_minima(rows: DataFrame, n_rows: int, width: int) -> np.ndarray:
    """Minima found in a large share of sampled documents; they steer where windows meet, not what is found."""
    def minima(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for _, words, offsets in hashed_rows(batch["text"], hasher):
                least = _hashed(words, width)[1]
                found = [np.unique(least[a : max(a, b - width + 1)]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], names=["least"])

    sample = rows.where(F.pmod(F.xxhash64("doc_id", "version"), F.lit(n_rows // SAMPLE_DOCS + 1)) == 0)
    often = max(10, int(COMMON_SHARE * min(n_rows, SAMPLE_DOCS)))
    found = sample.mapInArrow(minima, "least bigint").groupBy("least").count().where(F.col("count") >= often).collect()
    return np.array([r["least"] for r in found], np.int64).view(np.uint64)


def version_of(text: str = "text") -> Column:
    """Tells apart rows that share a doc_id but not their text."""
    return F.crc32(F.coalesce(F.col(text), F.lit("")))


def repeated_spans(docs: DataFrame, width: int = 20) -> DataFrame:
    """(doc_id, version, start, end): word spans [start, end) whose windows all stand earlier.

    Earlier means in a document with a smaller doc_id, or before in the same
    document. Spans of one document may overlap and come in several rows. Rows that
    share a doc_id are told apart by their text's checksum, in whose order they
    count; fully equal rows count as one. NULL ids count as the smallest.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63))).alias("doc_id"), version_of().alias("version"), "text")
    n_rows, total = rows.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // BUCKET_BYTES + 1)

    common = _common_minima(rows, n_rows, width)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, hasher = _Slice(width, buckets, common), WordHasher()
        for batch in batches:
            ids, versions = np.asarray(batch["doc_id"]), np.asarray(batch["version"])
            for row, words, offsets in hashed_rows(batch["text"], hasher):
                last = row + len(offsets) - 1
                held.add(words, offsets, ids[row:last], versions[row:last])
                if held.size >= SLICE_WINDOWS:
                    yield from held.flush()
        yield from held.flush()

    return (rows.mapInArrow(send, _RUNS).groupBy("bucket")
            .applyInArrow(lambda table: _repeats_in_bucket(table, width), _SPANS))


def remove_repeats(docs: DataFrame, width: int = 20) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): every document's words that no repeated window covers.

    ``kept`` is the remaining words joined by single blanks. Words are runs of
    anything but ASCII white space, unchanged. A NULL or empty text has no words, and
    one shorter than ``width`` words loses none. One row out per row in.
    """
    spans = (repeated_spans(docs, width).groupBy("doc_id", "version")
             .agg(F.flatten(F.collect_list("start")).alias("start"), F.flatten(F.collect_list("end")).alias("end")))
    keyed = docs.select("doc_id", "text", version_of().alias("version"),
                        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63))).alias("_id"))
    joined = (keyed.join(spans.withColumnRenamed("doc_id", "_id"), ["_id", "version"], "left")
              .select("doc_id", "text", "start", "end"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, start, end in zip(batch["text"], batch["start"], batch["end"], strict=True):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                counts.append(len(words))
                if start.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, np.asarray(start.values), 1)
                    np.add.at(edges, np.asarray(end.values), -1)
                    stays = np.cumsum(edges[:-1]) == 0
                    words = [w for w, stay in zip(words, stays.tolist(), strict=True) if stay]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"])

    return joined.mapInArrow(cut, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words bigint, n_removed bigint, kept string")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat earlier passages of 20 words, and a digest of the rest."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept"), 256).alias("kept_sha256"))
