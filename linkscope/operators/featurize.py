"""Featurizing URL rows: lexical features, DNS features and feature vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.functions.lexical import (
    DNS_FEATURES, LEGACY_SYMBOL_NAMES, LEXICAL35, SLOT_ORDERS, lexical_features,
)
from linkscope.functions.urls import with_parts
from linkscope.operators import dns as dns_ops

_U = "_u"
_P = "_parts"


def with_url_parts(df: DataFrame, url_col: str = "url") -> DataFrame:
    """Adds ``scheme``, ``host``, ``path`` and ``valid`` of the URL column."""
    return with_parts(df, url_col, _P).select(
        *df.columns, f"{_P}.scheme", f"{_P}.host", f"{_P}.path", f"{_P}.valid")


def with_lexical_features(df: DataFrame, url_col: str = "url", names: list[str] | None = None) -> DataFrame:
    """Appends lexical features (all 35 by default), keeping every row and column.

    The URL parts are computed in their own projection, so each regex runs
    once per row however many features read the parse.
    """
    wanted = names if names is not None else LEXICAL35
    staged = with_parts(df.withColumn(_U, F.coalesce(F.col(url_col), F.lit(""))), url_col, _P)
    exprs = lexical_features(F.col(_U), F.col(_P))
    return staged.withColumns({n: exprs[n] for n in wanted}).drop(_U, _P)


def featurize(rows: DataFrame, answers: DataFrame | None, slots: str = "full40",
              url_col: str = "url", keep: list[str] | None = None, **join_options) -> DataFrame:
    """Feature table in a named slot order.

    ``rows`` holds one row per record with the URL; ``keep`` lists the
    columns that precede the features in the output (by default every
    column of ``rows``). DNS features come from the stored ``answers``
    (zeros when ``answers`` is None).
    """
    order = SLOT_ORDERS[slots]
    keep = keep if keep is not None else rows.columns
    lexical = with_lexical_features(rows.select(*keep) if url_col in keep else rows, url_col,
                                    [f for f in order if f not in DNS_FEATURES])
    if any(f in DNS_FEATURES for f in order):
        if answers is None:
            lexical = lexical.withColumns({c: F.lit(0) for c in DNS_FEATURES})
        else:
            features = dns_ops.host_features(dns_ops.current_lookups(answers))
            lexical = dns_ops.enrich(lexical, features, url_col, **join_options)
    return lexical.select(*keep, *order)


def rename_legacy_columns(df: DataFrame) -> DataFrame:
    """Gives old symbol-named feature columns their word names."""
    present = {old: new for old, new in LEGACY_SYMBOL_NAMES.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def feature_array(slots: str = "full40") -> F.Column:
    """Array of doubles holding the features of a slot order, slot i first."""
    return F.array(*[F.col(f).cast("double") for f in SLOT_ORDERS[slots]])
