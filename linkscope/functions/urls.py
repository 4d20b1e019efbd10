"""Lenient URL splitting as native Spark column expressions.

The rules follow the standard library's ``urllib.parse.urlparse`` closely
enough for feature extraction, but run inside the JVM so that featurizing a
feed never leaves whole-stage code generation:

1. Strip leading characters U+0000 to U+0020, then delete every tab, CR, LF.
2. Match ``^(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)`` into
   scheme (lower-cased), authority and path; an absent part is ``''``.
3. The host is the authority after its last ``@``; inside the brackets when
   it holds ``[``, else the text before the first ``:``; lower-cased up to
   its first ``%``.
4. For the schemes that carry parameters (and for no scheme), the path is
   cut at the first ``;`` after its last ``/``.
5. An authority holding only one of ``[`` and ``]``, or brackets around
   text that is not an IPv6 address, is malformed: ``valid`` is false and
   scheme, host and path are ``''``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

URL_PATTERN = r"^(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)"

# Schemes whose paths may carry ";params", as listed by urllib.parse.uses_params.
PARAM_SCHEMES = [
    "", "ftp", "hdl", "prospero", "http", "imap", "https", "shttp",
    "rtsp", "rtsps", "rtspu", "sip", "sips", "mms", "sftp", "tel",
]


def _ipv6_pattern() -> str:
    """Anchored regex for an IPv6 address with an optional zone.

    Built from the grammar rather than spelled out: eight 16-bit hex groups,
    at most one ``::`` that stands for one group or more, and an optional
    dotted IPv4 tail worth two groups (octets 0-255 without leading zeros).
    """
    h = "[0-9A-Fa-f]{1,4}"
    octet = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    v4 = rf"{octet}(?:\.{octet}){{3}}"
    forms = [rf"(?:{h}:){{7}}{h}", rf"(?:{h}:){{6}}{v4}"]
    for left in range(0, 8):
        head = "" if left == 0 else rf"{h}(?::{h}){{{left - 1}}}"
        hex_room = 7 - left
        if hex_room == 0:
            forms.append(rf"{head}::")
        else:
            forms.append(rf"{head}::(?:{h}(?::{h}){{0,{hex_room - 1}}})?")
        v4_room = 5 - left
        if v4_room >= 0:
            forms.append(rf"{head}::(?:{h}:){{0,{v4_room}}}{v4}")
    return r"^(?:" + "|".join(forms) + r")(?:%[^%]+)?\z"


IPV6_PATTERN = _ipv6_pattern()


def _lit(s: str) -> Column:
    return F.lit(s)


def count_char(s: Column, ch: str) -> Column:
    """Occurrences of a literal substring, counted without overlap."""
    removed = F.octet_length(s) - F.octet_length(F.replace(s, _lit(ch), _lit("")))
    return (removed / len(ch.encode())).cast("int")


def sanitize(u: Column) -> Column:
    """Rule 1: strip leading C0 controls and spaces, drop tabs, CR and LF."""
    out = F.ltrim(u, _lit("".join(map(chr, range(0x21)))))
    for c in "\t\r\n":
        out = F.replace(out, _lit(c), _lit(""))
    return out


def url_parts(url: Column) -> Column:
    """Struct ``(scheme, host, path, valid)`` of a URL column; NULL reads as ``''``."""
    s = sanitize(F.coalesce(url, _lit("")))
    scheme = F.lower(F.regexp_extract(s, URL_PATTERN, 1))
    authority = F.regexp_extract(s, URL_PATTERN, 2)
    raw_path = F.regexp_extract(s, URL_PATTERN, 3)

    has_open = F.instr(authority, "[") > 0
    has_close = F.instr(authority, "]") > 0
    bracketed = F.regexp_extract(authority, r"\[([^\]]*)", 1)
    valid = (has_open == has_close) & (~has_open | bracketed.rlike(IPV6_PATTERN))

    hostinfo = F.substring_index(authority, "@", -1)
    raw_host = F.when(
        F.instr(hostinfo, "[") > 0, F.regexp_extract(hostinfo, r"\[([^\]]*)", 1)
    ).otherwise(F.substring_index(hostinfo, ":", 1))
    pct = F.instr(raw_host, "%")
    host = F.when(pct > 0, F.concat(F.lower(F.substring_index(raw_host, "%", 1)),
                                    _substr_from(raw_host, pct))).otherwise(F.lower(raw_host))
    path = F.when(scheme.isin(PARAM_SCHEMES), F.regexp_replace(raw_path, r";[^/]*\z", "")).otherwise(raw_path)

    empty = _lit("")
    return F.struct(
        F.when(valid, scheme).otherwise(empty).alias("scheme"),
        F.when(valid, host).otherwise(empty).alias("host"),
        F.when(valid, path).otherwise(empty).alias("path"),
        valid.alias("valid"),
    )


def with_parts(df, url_col: str, out: str):
    """Adds struct column ``out`` = ``(scheme, host, path, valid)`` of ``url_col``.

    Same rules as :func:`url_parts`, but each intermediate (sanitized text,
    regex groups, host info) is its own projection, so every regex runs once
    per row instead of once per place that reads it.
    """
    t = [f"_{out}_{k}" for k in ("s", "scheme", "auth", "rpath", "valid", "rhost")]
    s_, scheme, auth, rpath, valid, rhost = (F.col(c) for c in t)
    # One match gives all three groups, on a line each: sanitized text has no line feed of its own.
    groups = F.regexp_replace(sanitize(F.coalesce(F.col(url_col), _lit(""))), rf"(?s){URL_PATTERN}.*", "$1\n$2\n$3")
    df = df.withColumn(t[0], F.split(groups, "\n", 3))
    df = df.withColumns({t[1]: F.lower(F.get(s_, 0)), t[2]: F.get(s_, 1), t[3]: F.get(s_, 2)}).drop(t[0])
    has_open, has_close = F.instr(auth, "[") > 0, F.instr(auth, "]") > 0
    bracketed = F.regexp_extract(auth, r"\[([^\]]*)", 1)
    hostinfo = F.substring_index(auth, "@", -1)
    df = df.withColumns({
        t[4]: (has_open == has_close) & (~has_open | bracketed.rlike(IPV6_PATTERN)),
        t[5]: F.when(F.instr(hostinfo, "[") > 0, F.regexp_extract(hostinfo, r"\[([^\]]*)", 1))
               .otherwise(F.substring_index(hostinfo, ":", 1)),
    }).drop(t[2])
    pct = F.instr(rhost, "%")
    host = F.when(pct > 0, F.concat(F.lower(F.substring_index(rhost, "%", 1)), _substr_from(rhost, pct))) \
        .otherwise(F.lower(rhost))
    path = F.when(scheme.isin(PARAM_SCHEMES), F.regexp_replace(rpath, r";[^/]*\z", "")).otherwise(rpath)
    empty = _lit("")
    return df.withColumn(out, F.struct(
        F.when(valid, scheme).otherwise(empty).alias("scheme"),
        F.when(valid, host).otherwise(empty).alias("host"),
        F.when(valid, path).otherwise(empty).alias("path"),
        valid.alias("valid"),
    )).drop(*t[1:])


def _substr_from(s: Column, pos: Column) -> Column:
    """``s`` from 1-based position ``pos`` to its end."""
    return F.call_function("substr", s, pos)


def ensure_scheme(url: Column, parts: Column | None = None) -> Column:
    """URL as used for DNS lookups: ``http://`` prefixed when it has no scheme.

    Malformed URLs and URLs with a scheme are returned unchanged; leading
    white space is kept. A NULL URL reads as ``''`` and becomes ``http://``.
    """
    u = F.coalesce(url, _lit(""))
    p = parts if parts is not None else url_parts(url)
    return F.when(p["valid"] & (p["scheme"] == ""), F.concat(_lit("http://"), u)).otherwise(u)


def dns_host(url: Column) -> Column:
    """Host to resolve for a URL, or NULL when it has none.

    Parses the ``ensure_scheme`` form, drops one trailing dot, and requires
    a valid parse with a non-empty host.
    """
    p = url_parts(ensure_scheme(url))
    h = F.regexp_replace(p["host"], r"\.\z", "")
    return F.when(p["valid"] & (p["host"] != ""), h)


# Prefix buckets checked in order; the longest candidates come first so that
# every bucket is reachable.
DEFAULT_PREFIXES = ["https", "http", "jvvru", "jvvr"]


def url_prefix(url: Column, prefixes: list[str] | None = None) -> Column:
    """First prefix in ``prefixes`` that the raw URL starts with, else ``'other'``.

    The test is case-sensitive on the URL as given, with no trimming.
    """
    u = F.coalesce(url, _lit(""))
    out = _lit("other")
    for p in reversed(prefixes if prefixes is not None else DEFAULT_PREFIXES):
        out = F.when(u.startswith(p), _lit(p)).otherwise(out)
    return out
