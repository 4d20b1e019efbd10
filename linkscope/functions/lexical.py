"""Lexical URL features as native column expressions, and the named slot orders.

Every feature reads either the raw URL (NULL read as ``''``) or the parts
produced by :func:`linkscope.functions.urls.url_parts`. Counts keep the
historical definitions models were trained with, including ``num_dots`` and
``num_hyphens`` being one below the true count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkscope.functions.urls import count_char

# Words whose presence in the lower-cased URL counts toward count_sensitive_words.
SENSITIVE_WORDS = ["secure", "account", "webscr", "login", "ebayisapi", "signin"]

# The fourteen punctuation counts: (column name, character counted).
SYMBOL_COUNTS = [
    ("num_at", "@"),
    ("num_question", "?"),
    ("num_dash", "-"),
    ("num_equals", "="),
    ("num_dot", "."),
    ("num_hash", "#"),
    ("num_percent", "%"),
    ("num_plus", "+"),
    ("num_dollar", "$"),
    ("num_exclamation", "!"),
    ("num_asterisk", "*"),
    ("num_comma", ","),
    ("num_slash", "/"),
    ("num_query_symbol", "&"),
]

# Older processed tables name five symbol counts after the symbol itself.
LEGACY_SYMBOL_NAMES = {
    "num_@": "num_at",
    "num_?": "num_question",
    "num_-": "num_dash",
    "num_=": "num_equals",
    "num_//": "num_slash",
}

SIZE_FEATURES = ["url_length", "num_dots", "num_hyphens", "num_digits", "num_alpha"]
HOST_FEATURES = [
    "subdomain_level", "count_dashes_hostname", "domain_in_subdomains",
    "https_in_hostname", "hostname_length",
]
PATH_FEATURES = ["path_level", "domain_in_paths", "fd_length"]
PATTERN_FEATURES = [
    "no_https", "random_string", "ip_address", "count_sensitive_words",
    "count_www", "has_prefix_jvvr", "has_prefix_jvvru",
]
SYMBOL_FEATURES = [name for name, _ in SYMBOL_COUNTS]
DNS_FEATURES = [
    "num_dns_answers", "num_ip_octets", "sum_ip_octets", "has_ip_address", "domain_length",
]

# Slot order of the service's 36-feature vector.
CORE36 = [
    "url_length", "num_dots", "num_hyphens", "num_digits", "num_alpha",
    "subdomain_level", "path_level", "count_dashes_hostname", "no_https",
    "random_string", "ip_address", "domain_in_subdomains", "domain_in_paths",
    "https_in_hostname", "hostname_length", "count_sensitive_words",
    "url_entropy",
    *SYMBOL_FEATURES,
    *DNS_FEATURES,
]

# Slot order of the notebook's 40-feature vector: four features sit before
# url_entropy, so CORE36 is not a prefix of it.
FULL40 = [
    "url_length", "num_dots", "num_hyphens", "num_digits", "num_alpha",
    "subdomain_level", "path_level", "count_dashes_hostname", "no_https",
    "random_string", "ip_address", "domain_in_subdomains", "domain_in_paths",
    "https_in_hostname", "hostname_length", "count_sensitive_words",
    "count_www", "fd_length", "has_prefix_jvvr", "has_prefix_jvvru",
    "url_entropy",
    *SYMBOL_FEATURES,
    *DNS_FEATURES,
]

LEXICAL35 = [f for f in FULL40 if f not in DNS_FEATURES]
LEXICAL31 = [f for f in CORE36 if f not in DNS_FEATURES]

SLOT_ORDERS = {"core36": CORE36, "full40": FULL40, "lexical35": LEXICAL35}

DOUBLE_FEATURES = {"url_entropy"}


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False)).cast("int")


def size_features(u: Column) -> dict[str, Column]:
    """Length and character-class counts of the raw URL ``u`` (non-NULL)."""
    return {
        "url_length": F.length(u),
        "num_dots": count_char(u, ".") - 1,
        "num_hyphens": count_char(u, "-") - 1,
        "num_digits": F.regexp_count(u, F.lit("[0-9]")).cast("int"),
        "num_alpha": F.regexp_count(u, F.lit("[a-zA-Z]")).cast("int"),
    }


def host_features(parts: Column) -> dict[str, Column]:
    """Features of the parsed host; all 0 when malformed or host-less."""
    host = parts["host"]
    ok = parts["valid"] & (host != "")
    dots = count_char(host, ".")
    zero = F.lit(0)
    return {
        "subdomain_level": F.when(ok, dots - 1).otherwise(zero),
        "count_dashes_hostname": F.when(ok, count_char(host, "-")).otherwise(zero),
        "domain_in_subdomains": F.when(ok, (dots >= 2).cast("int")).otherwise(zero),
        "https_in_hostname": F.when(ok, host.contains("https").cast("int")).otherwise(zero),
        "hostname_length": F.when(ok, F.length(host)).otherwise(zero),
    }


def path_features(parts: Column) -> dict[str, Column]:
    """Features of the parsed path; all 0 when malformed."""
    host, path, valid = parts["host"], parts["path"], parts["valid"]
    zero = F.lit(0)
    first_dir = F.get(F.split(path, "/"), 1)
    return {
        "path_level": F.when(valid, count_char(path, "/")).otherwise(zero),
        "domain_in_paths": F.when(valid, _flag((host != "") & path.contains(host))).otherwise(zero),
        "fd_length": F.when(valid, F.coalesce(F.length(first_dir), zero)).otherwise(zero),
    }


def pattern_features(u: Column, parts: Column) -> dict[str, Column]:
    """Flags and counts read from the raw URL ``u``; ``no_https`` uses the parse."""
    lowered = F.lower(u)
    words = None
    for w in SENSITIVE_WORDS:
        term = lowered.contains(w).cast("int")
        words = term if words is None else words + term
    return {
        "no_https": _flag(parts["valid"] & (parts["scheme"] != "https")),
        "random_string": _flag(u.rlike("[a-zA-Z]{10}")),
        "ip_address": _flag(u.rlike(r"^https?://\p{Nd}+(?:\.\p{Nd}+){3}")),
        "count_sensitive_words": words,
        "count_www": count_char(u, "www"),
        "has_prefix_jvvr": _flag(u.startswith("jvvr")),
        "has_prefix_jvvru": _flag(u.startswith("jvvru")),
    }


def url_entropy(u: Column) -> Column:
    """Shannon entropy, in bits, of the code points of ``u`` (0.0 when empty).

    Each distinct code point is counted once, by the bytes that a native ``replace``
    takes away; these lengths are stored, while counting characters reads the text.
    """
    n = F.length(u).cast("double")
    distinct = F.array_distinct(F.split(u, ""))

    def share(c: Column) -> Column:
        removed = F.octet_length(u) - F.octet_length(F.replace(u, c, F.lit("")))
        return (removed / F.octet_length(c)) / n

    # The shares are an array of their own, so the sum reads each one instead of counting it again.
    return F.when(n > 0, F.aggregate(F.transform(distinct, share), F.lit(0.0), lambda acc, p: acc - p * F.log2(p))) \
        .otherwise(F.lit(0.0))


def symbol_counts(u: Column) -> dict[str, Column]:
    """Occurrences of each of the fourteen symbols in the raw URL ``u``."""
    return {name: count_char(u, ch) for name, ch in SYMBOL_COUNTS}


def lexical_features(u: Column, parts: Column) -> dict[str, Column]:
    """All 35 lexical features, keyed by name (order as in FULL40)."""
    exprs: dict[str, Column] = {}
    exprs.update(size_features(u))
    exprs.update(host_features(parts))
    exprs.update(path_features(parts))
    exprs.update(pattern_features(u, parts))
    exprs["url_entropy"] = url_entropy(u)
    exprs.update(symbol_counts(u))
    return {name: exprs[name] for name in LEXICAL35}
