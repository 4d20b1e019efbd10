"""Cleaning of label text into integer classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PHISHING = 1
LEGITIMATE = 0

# ASCII white space trimmed from both ends of label text.
_ASCII_SPACE = " \t\n\r\x0b\x0c"
_DECIMAL = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def clean_label(text: Column) -> Column:
    """Integer label from its text, or NULL.

    The text is trimmed of ASCII white space, read as a decimal number (sign,
    fraction and exponent allowed) and truncated toward zero. Anything that
    is not a finite number in int range - words, ``NaN``, empty text, NULL -
    gives NULL. So ``'1.7'`` is 1, ``' 1'`` is 1, ``'1e0'`` is 1 and ``'2'``
    stays 2 (and is later dropped by :func:`is_binary`).
    """
    t = F.trim(text, F.lit(_ASCII_SPACE))
    d = F.when(t.rlike(_DECIMAL), t.try_cast("double"))
    in_range = (d > F.lit(-2147483649.0)) & (d < F.lit(2147483648.0))
    return F.when(in_range, d.cast("long").cast("int"))


def is_binary(label: Column) -> Column:
    """True for labels 0 and 1; NULL and other values are false."""
    return F.coalesce(label.isin(LEGITIMATE, PHISHING), F.lit(False))
