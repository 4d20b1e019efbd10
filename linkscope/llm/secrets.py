"""Finds secrets in texts: passwords, access keys, digests and other strings that look random.

Three rules name secrets by their form. For the rest, each long string of key characters is
a candidate. A window slides over its runs of one character class (hexadecimal, base64) and
keeps the count of every character in it, so a step changes two counts and the Shannon
entropy with them. Windows above the threshold of their class merge into a span. Strings that
only look random, such as UUIDs and embedded images, are on an allow-list.
"""

from __future__ import annotations

import bisect
import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.sources.tables import table_path

#: Kinds of secrets with a known form: pattern, group whose length counts, and its least length.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
ENTROPY = "entropy"

#: Characters in a window; shorter strings are no candidates.
WINDOW = 24
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}")

#: Strings that look random and aren't secret. Each is searched in the candidate and the BEFORE characters before it.
ALLOWED = (
    r"[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}",  # UUID
    r"data:[\w.+/-]+;base64,[A-Za-z0-9+/=]+",  # file inside a page
    r"sha(?:1|256|384|512)[-:=][A-Za-z0-9+/=]+",  # checksum of a public file
    r"(?:ABCDEFGHIJKLMNOPQRSTUVWXYZ|abcdefghijklmnopqrstuvwxyz)[A-Za-z0-9+/_=-]*",  # alphabet
)
BEFORE = 64
#: A candidate with this word in it is a placeholder in instructions.
_PLACEHOLDER = re.compile("example", re.IGNORECASE)


@dataclass(frozen=True)
class CharacterClass:
    """Characters that a kind of key is written in, and when a window of them looks random.

    ``bits`` is the least entropy of a window. ``mix`` lists groups of characters of which a
    window must hold at least two each; words and numbers lack one of them.
    """

    run: re.Pattern
    bits: float
    mix: tuple[str, ...]


_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CLASSES = (
    CharacterClass(re.compile(rf"[0-9a-f]{{{WINDOW},}}|[0-9A-F]{{{WINDOW},}}"), 3.0, (_DIGITS, "abcdefABCDEF")),
    CharacterClass(re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"), 3.9, (_DIGITS, _LOWER, _UPPER)),
)

#: n * log2(n) for every count that a window can hold.
_TERMS = [n * math.log2(n) if n else 0.0 for n in range(WINDOW + 1)]


def random_spans(text: str, kind: CharacterClass) -> Iterator[tuple[int, int]]:
    """Merged (start, end) of the windows in ``text``, all of one class, that look random."""
    group = {c: i for i, chars in enumerate(kind.mix) for c in chars}
    counts, mixed = dict.fromkeys(text, 0), [0] * (len(kind.mix) + 1)
    # The entropy of a window is log2(WINDOW) - total / WINDOW.
    most = (math.log2(WINDOW) - kind.bits) * WINDOW
    total, start, end = 0.0, 0, 0
    for at, c in enumerate(text):
        n = counts[c]
        total += _TERMS[n + 1] - _TERMS[n]
        counts[c] = n + 1
        mixed[group.get(c, -1)] += 1
        if at + 1 < WINDOW:
            continue
        first = at + 1 - WINDOW
        if total <= most and min(mixed[:-1]) >= 2:
            if first > end:
                if end:
                    yield start, end
                start = first
            elif not end:
                start = first
            end = at + 1
        c = text[first]
        n = counts[c]
        total += _TERMS[n - 1] - _TERMS[n]
        counts[c] = n - 1
        mixed[group.get(c, -1)] -= 1
    if end:
        yield start, end


def find_secrets(text: str | None, allowed: Sequence[str] = ALLOWED) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in ``text``, by start and then in the order of the kinds.

    Positions count characters; ``end`` is exclusive. Matches of one form don't overlap; a match
    that is too short is passed over whole. A random-looking span is left out if spans of the forms
    cover it, or if it overlaps something on the allow-list. NULL counts as an empty text.
    """
    if not text:
        return []
    found = [(m.start(), rank, m.end()) for rank, (form, group, least) in enumerate(FORMS.values())
             for m in form.finditer(text) if m.end(group) - m.start(group) >= least]
    known = _merged({(start, end) for start, _, end in found})
    harmless = re.compile("|".join(allowed)) if allowed else None
    for candidate in _CANDIDATE.finditer(text):
        spans = {(run.start() + a, run.start() + b) for kind in CLASSES for run in kind.run.finditer(text, *candidate.span())
                 for a, b in random_spans(run.group(), kind)}
        if not spans or _PLACEHOLDER.search(text, *candidate.span()):
            continue
        near = [m.span() for m in harmless.finditer(text, max(0, candidate.start() - BEFORE), candidate.end())] if harmless else []
        for start, end in _merged(spans):
            held, allowed_before = _last_before(known, start + 1), _last_before(near, end)
            if not (held and end <= held[1]) and not (allowed_before and start < allowed_before[1]):
                found.append((start, len(FORMS), end))
    kinds = (*FORMS, ENTROPY)
    return [(kinds[rank], start, end) for start, rank, end in sorted(found)]


def _last_before(spans: list[tuple[int, int]], at: int) -> tuple[int, int] | None:
    """The last of some sorted spans that starts before ``at``."""
    i = bisect.bisect_left(spans, (at,))
    return spans[i - 1] if i else None


def _merged(spans: set[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def secret_spans(text: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """Array of (kind, start, end) for the secrets of each text; empty where there is none."""
    @F.pandas_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t, allowed)] for t in batch], dtype=object)

    return scan(text)


def joined(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: secrets of each form counted, a digest of their spans, and the spans of all secrets."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", secret_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return docs.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in FORMS),
        F.sha2(joined(F.filter("found", lambda s: s["kind"] != ENTROPY)), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"), count(ENTROPY).alias("n_entropy"))
