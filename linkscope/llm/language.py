"""Language identification by compression.

Each language gets a Zstandard raw-content dictionary made of sample texts. A
text is encoded once with every dictionary; the language whose dictionary
gives the smallest output wins. Long texts are encoded in blocks, so that the
dictionary counts throughout the text and not only at its start. Where outputs are
equally small, which happens with texts too short to be compressed at all, the text
is repeated and a slower coder that finds shorter matches decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkscope.sources.tables import table_path

UNKNOWN = "und"
BLOCK_CHARS = 512
#: Bytes by which a size difference must grow for the odds to grow by e.
BYTES_PER_NAT = 2.0
#: Leads up to this are too narrow to tell a language. Of labelled texts kept out of the fit, half in another
#: language or made of junk, many lie below it; those in one language throughout lie above, but for a few.
MIN_MARGIN = 0.02


@dataclass
class LanguageModel:
    """Sample text of each language; compressors are made where they are used."""

    samples: dict[str, bytes]
    level: int = 3
    careful_level: int = 19
    _coders: dict = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return {**self.__dict__, "_coders": {}}

    def _coders_of(self, level: int) -> dict[str, zstandard.ZstdCompressor]:
        if level not in self._coders:
            made = self._coders[level] = {}
            for lang, sample in sorted(self.samples.items()):
                words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                words.precompute_compress(level=level)
                made[lang] = zstandard.ZstdCompressor(dict_data=words, write_content_size=False)
        return self._coders[level]

    def sizes(self, text: str, level: int) -> list[tuple[int, str]]:
        """(encoded bytes of the whole text, language), smallest first."""
        coders = self._coders_of(level)
        blocks = [text[at : at + BLOCK_CHARS].lower().encode("utf-8", "replace") for at in range(0, len(text), BLOCK_CHARS)]
        return sorted((sum(len(coder.compress(b)) for b in blocks), lang) for lang, coder in coders.items())

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """(language, score, margin): score is the winner's share of the odds, margin its relative lead.

        NULL, and text without a letter, gives ``und`` with 0 for both. Equal
        sizes go to the language that sorts first, with margin 0.
        """
        if not self.samples or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, 0.0
        ranked = self.sizes(text, self.level)
        if len(ranked) > 1 and ranked[0][0] == ranked[1][0]:
            ranked = self.sizes(f"{text} " * 8, self.careful_level)
        best = ranked[0][0]
        odds = sum(math.exp(max(-700.0, (best - n) / BYTES_PER_NAT)) for n, _ in ranked)
        margin = (ranked[1][0] - best) / ranked[1][0] if len(ranked) > 1 else 1.0
        return ranked[0][1], 1.0 / odds, margin


def fit_languages(labelled: DataFrame, per_language: int = 200, chars: int = 1000) -> LanguageModel:
    """Learns from ``labelled`` (doc_id, text, lang); rows with a NULL language or text are left out.

    The fit reads a bounded sample: ``per_language`` texts of each language,
    chosen by a hash of their id, and up to ``chars`` characters of each.
    """
    known = labelled.where("lang is not null and text is not null and text != ''")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (known.select("doc_id", "lang").withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= per_language).select("doc_id", "lang").distinct())
    rows = (known.join(F.broadcast(chosen), ["doc_id", "lang"])
            .select("lang", F.lower(F.substring("text", 1, chars)).alias("text")).collect())
    texts: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["text"])):
        texts.setdefault(row["lang"], []).append(row["text"])
    return LanguageModel({lang: "\n".join(t).encode() for lang, t in texts.items()})


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", min_margin: float = MIN_MARGIN) -> DataFrame:
    """``docs`` with lang_pred, lang_score, lang_margin and lang_rejected added, one row out per row in.

    A row is rejected if it has no letter or if the winner's lead is
    ``min_margin`` or less. Columns of these names in ``docs`` are replaced.
    """
    @F.pandas_udf("lang string, score double, margin double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([model.predict(t) for t in batch], columns=["lang", "score", "margin"])

    out = docs.withColumn("_lang", predict(F.col(text)))
    return (out.withColumns({"lang_pred": F.col("_lang.lang"), "lang_score": F.col("_lang.score"), "lang_margin": F.col("_lang.margin")})
            .withColumn("lang_rejected", (F.col("lang_pred") == UNKNOWN) | (F.col("lang_margin") <= min_margin))
            .drop("_lang"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones.

    Documents whose crc32(doc_id as text) leaves 2 on division by 4 are held out of the fit.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return (identify(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
                    F.col("lang_margin").alias("margin"), F.col("lang_rejected").alias("rejected")))


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose language can't be told, learned from the table's own ``lang``.

    If no row with text has a ``lang``, there is nothing to tell languages by, and every text with a letter stays.
    """
    model = fit_languages(docs)
    if not model.samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(docs, model)
    return found.where(~F.col("lang_rejected")).select(*docs.columns)
