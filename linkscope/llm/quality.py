"""Quality scores from random-indexing word vectors and a small neural network.

Every frequent word gets a sparse random index vector. A word's own vector is
that index vector plus the summed index vectors of the words around it. A
document is the mean of its words' vectors, and a network with one hidden layer
turns that mean into a probability, calibrated by a temperature.

Words are runs of letters, of digits, or of one kind of other signs. Marker
words stand for what lower-casing would hide: a word in capitals, and a word that
repeats the one before.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.sources.tables import table_path

WORD = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")
RARE, CAPITALS, REPEAT = "<rare>", "<capitals>", "<repeat>"
#: Characters split into words at a time.
PIECE = 1 << 20


def words_of(text: str | None) -> Iterator[list[str]]:
    """Marked, lower-case words of a text, in pieces; signs keep at most three of a run."""
    for at in range(0, len(text or ""), PIECE):
        yield WORD.findall(text[at : at + PIECE])


def counted(text: str | None) -> Counter:
    """How often each marked word stands in the text."""
    out: Counter = Counter()
    for words in words_of(text):
        out[REPEAT] += sum(map(eq, words, words[1:]))
        for word, n in Counter(words).items():
            if len(word) > 1 and word.isupper():
                out[CAPITALS] += n
            out[word.lower()[:24]] += n
    return +out


@dataclass
class WordVectors:
    """Row ``index[word]`` of ``vectors`` belongs to the word; all others share the row of RARE."""

    index: dict[str, int]
    vectors: np.ndarray

    def pooled(self, text: str | None) -> np.ndarray:
        """Mean vector of the text's words; zeros if it has none."""
        counts = np.zeros(len(self.vectors), np.float32)
        rare = self.index[RARE]
        for word, n in counted(text).items():
            counts[self.index.get(word, rare)] += n
        return counts @ self.vectors / max(1.0, counts.sum())


@dataclass
class QualityModel:
    words: WordVectors
    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    out: np.ndarray
    temperature: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        a = np.tanh(_ones((x - self.mean) / self.scale) @ self.hidden)
        return _ones(a) @ self.out

    def scores(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(x) / self.temperature)


def _ones(x: np.ndarray) -> np.ndarray:
    return np.concatenate([x, np.ones((len(x), 1), x.dtype)], axis=1)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -60, 60)))


def fit_word_vectors(sample: DataFrame, size: int = 4096, dim: int = 96, reach: int = 2, seed: int = 11) -> WordVectors:
    """Random-indexing vectors of the ``size`` words found in most texts of ``sample``.

    Each task sums the contexts of its own texts into one matrix of fixed size;
    the matrices are added up.
    """
    @F.pandas_udf("array<string>")
    def vocabulary(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(counted(t)))

    common = (sample.select(F.explode(vocabulary("text")).alias("word")).groupBy("word").count()
              .orderBy(F.desc("count"), "word").limit(size).collect())
    index = {w: i for i, w in enumerate(dict.fromkeys([RARE, CAPITALS, REPEAT, *(r["word"] for r in common)]))}
    rng = np.random.default_rng(seed)
    own = rng.choice(np.array([-1, 0, 1], np.float32), (len(index), dim), p=[0.05, 0.9, 0.05])

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(index), own.shape[1]), np.float64)
        seen = np.zeros(len(index))
        for batch in batches:
            for text in batch["text"]:
                for words in words_of(text):
                    ids = np.array([index.get(w.lower()[:24], 0) for w in words], np.int64)
                    near = np.zeros((len(ids), own.shape[1]), np.float32)
                    for step in range(1, min(reach, len(ids) - 1) + 1):
                        near[step:] += own[ids[:-step]]
                        near[:-step] += own[ids[step:]]
                    order = np.argsort(ids, kind="stable")
                    found, first = np.unique(ids[order], return_index=True)
                    if len(found):
                        total[found] += np.add.reduceat(near[order], first)
                        seen[found] += np.diff([*first, len(ids)])
        yield pd.DataFrame({"total": [total.tobytes()], "seen": [seen.tobytes()]})

    total, seen = np.zeros((len(index), dim)), np.zeros(len(index))
    for row in sample.select("text").mapInPandas(contexts, "total binary, seen binary").toLocalIterator():
        total += np.frombuffer(row["total"]).reshape(total.shape)
        seen += np.frombuffer(row["seen"])
    context = total / np.maximum(seen, 1)[:, None]
    return WordVectors(index, (own + context - context[seen > 0].mean(0, keepdims=True) if seen.any() else own).astype(np.float32))


def fit_network(x: np.ndarray, y: np.ndarray, words: WordVectors, hidden: int = 24, steps: int = 400, seed: int = 5) -> QualityModel:
    """Trains on four fifths of the rows with Adam; the rest sets the temperature."""
    rng = np.random.default_rng(seed)
    mean, scale = x.mean(0), x.std(0) + 1e-6
    part = rng.permutation(len(x))
    held, fit = part[: len(x) // 5], part[len(x) // 5 :]
    z, t = _ones((x[fit] - mean) / scale), y[fit].astype(np.float64)
    w = [rng.normal(0, z.shape[1] ** -0.5, (z.shape[1], hidden)), np.zeros(hidden + 1)]
    first, second = [np.zeros_like(p) for p in w], [np.zeros_like(p) for p in w]
    for i in range(1, steps + 1):
        a = np.tanh(z @ w[0])
        error = (_sigmoid(_ones(a) @ w[1]) - t) / len(t)
        grads = [z.T @ (np.outer(error, w[1][:-1]) * (1 - a * a)) + 2e-3 * w[0], _ones(a).T @ error + 2e-3 * w[1]]
        for p, g, m, v in zip(w, grads, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= 0.02 * (m / (1 - 0.9**i)) / (np.sqrt(v / (1 - 0.99**i)) + 1e-9)
    model = QualityModel(words, mean, scale, w[0], w[1], 1.0)
    if len(held):
        logits, truth = model.logits(x[held]), y[held]
        loss = lambda k: -np.mean(np.log(np.where(truth == 1, _sigmoid(logits / k), _sigmoid(-logits / k)) + 1e-12))
        model.temperature = float(min(np.geomspace(0.25, 8, 61), key=loss))
    return model


def fit_quality(labelled: DataFrame, max_rows: int = 12_000) -> QualityModel:
    """Learns from ``labelled`` (text, label 0 or 1), a table of at most about ``max_rows`` rows."""
    words = fit_word_vectors(labelled)

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "x": [words.pooled(t).tobytes() for t in batch["text"]]})

    rows = labelled.select("label", "text").mapInPandas(pool, "label int, x binary").limit(2 * max_rows).collect()
    if not rows:
        raise ValueError("no labelled text to learn from")
    rows.sort(key=lambda r: (r["label"], r["x"]))
    x = np.array([np.frombuffer(r["x"], np.float32) for r in rows], np.float64)
    return fit_network(x, np.array([r["label"] for r in rows]), words)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``quality_score`` added; NULL and empty texts get the score of a text without words."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            x = np.array([model.words.pooled(t) for t in batch], np.float64).reshape(len(batch), -1)
            yield pd.Series(model.scores(x) if len(batch) else [], dtype="float64")

    return docs.withColumn("quality_score", score(F.col(text)))


def document_quality(spark: SparkSession, data_dir: str, max_rows: int = 12_000) -> DataFrame:
    """Quality score of every document, learned from labelled documents that are not held out.

    Documents whose crc32(doc_id as text) leaves 1 on division by 3 are held out.
    At most ``max_rows`` labelled documents, chosen by a hash of their id, are learned from.
    Without documents there are no rows; documents without any labelled text are an error.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    if docs.isEmpty():
        return docs.select("doc_id", held_out.alias("held_out"), F.lit(None).cast("double").alias("score"),
                           F.lit(None).cast("int").alias("predicted"))
    chosen = (spark.read.parquet(table_path(data_dir, "labels")).where("quality in (0, 1)").where(~held_out)
              .select("doc_id", F.col("quality").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    sample = docs.join(F.broadcast(chosen), "doc_id").select("text", "label").persist()
    model = fit_quality(sample, max_rows)
    sample.unpersist()
    return (score_quality(docs, model)
            .select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
                    (F.col("quality_score") >= 0.5).cast("int").alias("predicted")))
