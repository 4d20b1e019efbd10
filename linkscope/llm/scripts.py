"""Letters of scripts that write words without blanks between them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Chinese, Japanese, Thai, Lao, Khmer and Burmese letters.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def spaced(text: Column) -> Column:
    """``text`` with blanks around each such letter, so that each counts as a word; other texts unchanged."""
    return F.when(text.rlike(UNSPACED), F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(text)


def word_count(text: Column, otherwise: Column) -> Column:
    """Words between blanks, each such letter being one, if ``text`` has any; else ``otherwise``."""
    word = f"{UNSPACED}|[^ {UNSPACED[1:-1]}]+"
    return F.when(text.rlike(UNSPACED), F.regexp_count(text, F.lit(word))).otherwise(otherwise)
