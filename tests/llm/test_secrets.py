"""Secrets in texts. All keys and passwords here are made up for the test."""

import math
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from linkscope.llm import secrets

HEX = "9f86d081884c7d659a2feaa0c55ad015"
KEY = "q7Zt9LwX2bV5nR8sKd3Fh6Jm1PcYg4Ua"


@pytest.mark.parametrize(("text", "want"), [
    ("Password = 'hunter22' ok", [("assign", 0, 20)]),
    ("api_key: abc", []),
    ("token=short secret=longer1", [("assign", 12, 26)]),
    ("AKIA" + "A1" * 8, [("access", 0, 20)]),
    ("AKIA" + "A1" * 7 + "A", []),
    (f"token:{HEX}", [("assign", 0, 38), ("hex", 6, 38)]),
    ("0" * 24 + " " + "a" * 23, [("hex", 0, 24)]),
    ("\U0001f600 passwd:abcdef", [("assign", 2, 15)]),
    (f"see {KEY} there", [("entropy", 4, 36)]),
    (None, []), ("", []),
])
def test_forms_and_random_strings(text, want):
    assert secrets.find_secrets(text) == want


@pytest.mark.parametrize("text", [
    "id 123E4567-E89B-12D3-A456-426614174000 end", f"data:image/png;base64,{KEY}", f"sha256-{KEY}", f"example-{KEY}",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "a-perfectly-normal-page-title-with-many-words",
])
def test_harmless_strings_are_allowed(text):
    assert secrets.find_secrets(text) == []


def test_allow_list_is_the_callers():
    assert secrets.find_secrets(f"sha256-{KEY}", allowed=()) != []
    assert secrets.find_secrets(f"see {KEY}", allowed=(re.escape(KEY),)) == []


def test_sliding_entropy_matches_recounting():
    draw = random.Random(4)
    kind = secrets.CLASSES[1]
    for _ in range(60):
        text = "".join(draw.choice(draw.choice(["abc", "ABCxyz0189", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOP0123456789"])) for _ in range(90))
        inside = set()
        for at in range(len(text) - secrets.WINDOW + 1):
            window = text[at : at + secrets.WINDOW]
            bits = -sum(n / len(window) * math.log2(n / len(window)) for n in map(window.count, set(window)))
            if bits >= kind.bits and all(sum(c in group for c in window) >= 2 for group in kind.mix):
                inside |= set(range(at, at + secrets.WINDOW))
        assert {i for a, b in secrets.random_spans(text, kind) for i in range(a, b)} == inside


def test_long_strings_take_linear_time():
    start = time.monotonic()
    draw = random.Random(1)
    blob = "".join(draw.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOP0123456789", k=500_000))
    assert secrets.find_secrets(blob)
    assert len(secrets.find_secrets(f"{KEY} token={HEX} " * 5_000)) == 15_000
    assert time.monotonic() - start < 20


def test_spans_of_a_table(spark):
    rows = spark.createDataFrame([(1, f"token:{HEX}"), (1, None), (None, "")], "doc_id bigint, text string").withColumn("spans", F.lit(1))
    found = rows.select(secrets.joined(secrets.secret_spans(F.col("text"))).alias("found"))
    assert sorted(r["found"] for r in found.collect()) == ["", "", "assign:0:38,hex:6:38"]
    assert rows.limit(0).select(secrets.secret_spans(F.col("text"))).count() == 0
