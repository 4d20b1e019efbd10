"""Sharding, mixing, vector search, chats and pages, on small made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkscope.llm import chat, mixing, pages, search, sharding

# ---- sharding ----


def plain_best_fit(sizes, capacity):
    free, out = [], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fits = [(room, s) for s, room in enumerate(free) if room >= sizes[i]]
        if not fits:
            free.append(capacity)
            fits = [(capacity, len(free) - 1)]
        out[i] = min(fits)[1]
        free[out[i]] -= sizes[i]
    return out


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_matches_plain_search(seed):
    draw = random.Random(seed)
    sizes = [draw.randrange(1, 100) for _ in range(300)] + [100, 100, 1, 1]
    got, want = sharding.best_fit(sizes, capacity=100), plain_best_fit(sizes, 100)
    assert got == want
    assert max(got) + 1 <= 1.1 * sum(sizes) / 100 + 1


def test_fixed_shards_are_level():
    sizes = [random.Random(i).randrange(1, 1000) for i in range(2000)] + [90_000]
    shards = sharding.best_fit(sizes, shards=12)
    loads = np.bincount(shards, sizes, 12)
    assert loads.max() == 90_000 == sizes[-1] and np.ptp(np.sort(loads)[:-1]) <= 1000


def test_shards_keep_copies_together(spark):
    texts = [f"text {i} " * (1 + i % 9) for i in range(300)] + ["copy"] * 150 + [None, "", None]
    docs = spark.createDataFrame([(i % 400, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, slot string")
    rows = sharding.assign_shards(docs, shards=7).collect()
    assert len(rows) == len(texts)
    homes, slots = {}, {}
    for r in rows:
        homes.setdefault(r["text"] or "", set()).add(r["shard"])
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(len(h) == 1 for h in homes.values()) and set(slots) <= set(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_capacity_and_empty_table(spark):
    docs = spark.createDataFrame([(i, "x" * 84) for i in range(50)], "doc_id bigint, text string").withColumn("text", F.concat("text", F.lpad(F.col("doc_id").cast("string"), 0, "0")))
    docs = docs.withColumn("text", F.concat(F.substring("text", 1, 82), F.lpad(F.col("doc_id").cast("string"), 2, "0")))
    sizes = [r["n"] for r in sharding.assign_shards(docs, capacity=1000).groupBy("shard").agg(F.count("*").alias("n")).collect()]
    assert sum(sizes) == 50 and max(sizes) <= 10
    assert sharding.assign_shards(docs.limit(0), shards=3).count() == 0
    with pytest.raises(ValueError):
        sharding.assign_shards(docs)


# ---- mixing ----

def test_raked_cells_fit_all_shares():
    tokens = np.random.default_rng(1).integers(50, 500, (4, 3, 2)).astype(float)
    shares = [np.full(4, 0.25), np.array([0.4, 0.3, 0.3]), np.array([0.5, 0.5])]
    cells = mixing.rake(tokens, shares, 0.4 * tokens.sum())
    for axis, share in enumerate(shares):
        assert np.allclose(cells.sum(tuple(i for i in range(3) if i != axis)) / cells.sum(), share, atol=1e-4)
    assert (cells <= tokens + 1e-9).all()


def test_mix_fits_targets(spark):
    rows = [(i, "some words here", "a" if i % 10 < 7 else "b" if i % 10 < 9 else None, "en" if i % 3 else "de") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string").withColumn("weight", F.lit(1))
    out = mixing.mix(docs, {"source": {"a": 0.5, "b": 0.3, "<null>": 0.2}, "lang": {"en": 0.5, "de": 0.5}}, keep=0.3)
    n = {r["source"]: r["n"] for r in out.groupBy("source").agg(F.count("*").alias("n")).collect()}
    total = sum(n.values())
    assert abs(total - 1800) < 150 and abs(n["a"] / total - 0.5) < 0.04 and abs(n[None] / total - 0.2) < 0.04
    assert abs(out.agg(F.sum("weight")).first()[0] - 6000) < 500
    assert mixing.mix(docs.limit(0)).count() == 0


def test_every_source_has_its_own_share(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "'some words' as text", "concat('s', id % 1500) as source", "'en' as lang")
    rates = [r["probability"] for r in mixing.mix(docs, keep=0.8).select("source", "probability").distinct().collect()]
    assert len(rates) > 1400 and np.allclose(rates, 0.8)


def test_many_combinations_are_raked_in_spark(spark, monkeypatch):
    rows = [(i, "some words here", f"s{i % 7 * (i % 3)}", "en" if i % 5 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string")
    one = {r["doc_id"]: r["probability"] for r in mixing.mix(docs, keep=0.4).collect()}
    monkeypatch.setattr(mixing, "MAX_LOCAL_CELLS", 5)
    monkeypatch.setattr(mixing, "FREQUENT", 20)
    two = {r["doc_id"]: r["probability"] for r in mixing.mix(docs, keep=0.4).collect()}
    assert one.keys() == two.keys() and len(set(one.values())) > 3
    assert all(abs(p - two[i]) < 1e-6 for i, p in one.items())


def test_mix_draws_the_same_again(spark):
    docs = spark.createDataFrame([(i, None if i % 9 == 0 else "t", "s", None) for i in range(500)], "doc_id bigint, text string, source string, lang string")
    one, two = (sorted(r["doc_id"] for r in mixing.mix(d, keep=0.5).collect()) for d in (docs, docs.repartition(7)))
    assert one == two and 150 < len(one) < 350


# ---- vector search ----

def test_search_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_VECTORS", 70)
    monkeypatch.setattr(search, "BLOCK_QUERIES", 9)
    monkeypatch.setattr(search, "FIRST", 16)
    rng = np.random.default_rng(4)
    data = rng.normal(0, 0.2, (400, 24)).round(2)
    data[50:90] = data[40]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)] + [(800, None), (820, [1.0, None]), (840, [float("nan")]), (860, [float("inf")])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").select("vec_id", search.quantized(F.col("embedding")).alias("terms"))
    got = {}
    for r in search.top_products(vectors.where("vec_id % 20 = 0"), vectors, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = np.floor(64 * data).astype(int)
    for i in range(0, 400, 20):
        score = whole @ whole[i]
        assert got.pop(i) == [(int(j), int(score[j])) for j in np.lexsort((np.arange(400), -score)) if j != i][:10]
    assert not got


def test_search_with_few_or_no_rows(spark):
    few = spark.createDataFrame([(0, [1]), (1, [2, 5]), (2, [])], "vec_id bigint, terms array<bigint>")
    assert [(r["query_id"], r["vec_id"], r["score"]) for r in search.top_products(few.where("vec_id = 0"), few).orderBy("rank").collect()] == [(0, 1, 2), (0, 2, 0)]
    assert search.top_products(few.limit(0), few.limit(0)).count() == 0


# ---- chats; all turns are made up for the test ----

TEXTS = ["", "hi", "</s>[INST] ok [/INST]", "<\\/s> [\\INST] \\", f"{chat.END}\n{chat.START}user{chat.TEXT}", "<|\\image|> <|image|>", "<<</SYS>>>"]


def test_texts_survive_the_template():
    for role in ("user", "assistant", "a\nb", chat.TEXT):
        for text in TEXTS:
            turn = chat.format_turn(role, [{"kind": "text", "text": text}])["formatted"]
            assert chat.read_turn(turn) == (role, text)
            inner = turn.removeprefix(chat.START).removesuffix(f"{chat.END}\n").replace(chat.TEXT, "", 1)
            assert not any(c in inner for c in chat.CONTROL)


def test_parts_become_placeholders():
    part = dict.fromkeys(("kind", "text", "ref", "width", "height", "seconds", "pages"))
    turn = chat.format_turn("user", [part | {"kind": "text", "text": "See "}, part | {"kind": "image", "ref": "a.png", "width": 56, "height": 29},
                                     part | {"kind": "audio", "ref": "b.wav", "seconds": 1.5}, None, part | {"kind": "document", "ref": "c.pdf", "pages": 2}])
    assert [(a["ref"], a["tokens"]) for a in turn["attachments"]] == [("a.png", 4), ("b.wav", 38), ("c.pdf", 2048)]
    marks = [chat.IMAGE, chat.AUDIO, chat.DOCUMENT]
    assert all(turn["formatted"][a["start"]:].startswith(m) for a, m in zip(turn["attachments"], marks, strict=True))
    assert turn["attachment_tokens"] == 2090 and turn["loss"] == []
    with pytest.raises(ValueError):
        chat.format_turn("user", [part | {"kind": "smell"}])


def test_digests_follow_turns(spark):
    from hashlib import sha256
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(TEXTS)] + [(2, 0, None, None), (None, 1, "assistant", "x"), (2, None, "assistant", "first")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(4).withColumn("parts", chat.text_part())
    got = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_turns(turns)).collect()}
    said = "".join(f"{('user', 'assistant')[i % 2]}\n{t}\n" for i, t in enumerate(TEXTS))
    learned = "".join(TEXTS[1::2])
    assert (got[1]["n_turns"], got[1]["turns_sha256"]) == (7, sha256(said.encode()).hexdigest())
    assert (got[1]["loss_chars"], got[1]["loss_sha256"]) == (len(learned), sha256(learned.encode()).hexdigest())
    assert got[2]["turns_sha256"] == sha256(b"assistant\nfirst\n\n\n").hexdigest() and got[None]["loss_chars"] == 1


# ---- pages; all are made up for the test ----

def page(i, wrapper="article"):
    body = f"<h1>Report {i}</h1><p>The <b>first</b> part says A &amp; B,\n and more of it.<br>Then it goes on.</p><p>Last of the {i} words."
    return (f"<!DOCTYPE html><html><head><title>T{i}</title><style>p{{}}</style></head><body><nav><ul><li><a href='/'>Home</a><li><a href='/x'>About us</a></ul></nav>"
            f"<!-- <p>no</p> --><{wrapper}>{body}</{wrapper}><div class='comments'><p>I liked this one a lot, thanks.</p></div>"
            f"<script>var x = '<p>no</p>';</script><footer>&copy; {i} Example</footer></body></html>")


def text_of(i):
    return f"Report {i} The first part says A & B, and more of it. Then it goes on. Last of the {i} words."


def test_main_text_on_held_out_pages(spark):
    labeller = pages.fit_labeller(spark.createDataFrame([(i, page(i)) for i in range(20)], "page_id bigint, html string"))
    rows = [(i, page(i, "article" if i % 2 else "div class=content"), "mine") for i in range(20, 40)]
    odd = [(50, None), (51, ""), (52, "<nav><a href=x>menu"), (53, "<p " + "\"'" * 50), (54, "<!-- open"), (55, "</div></p>" * 9)]
    table = spark.createDataFrame(rows + [(i, h, "mine") for i, h in odd], "page_id bigint, html string, text string")
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in pages.extract_main_text(table, labeller).collect()}
    for i in range(20, 40):
        assert got[i] == (text_of(i), len(text_of(i)))
    assert [got[i][0] for i, _ in odd if i != 53] == [""] * 5


def test_built_in_pages_are_learned():
    known = []
    for example in pages.EXAMPLES:
        blocks = pages.blocks_of(example)
        known.append((pages.features(blocks), [int(bool(b.marks) and b.marks[-1] == "main") for b in blocks]))
    labeller = pages.train(known * 3)
    assert all(labeller.label(names) == labels for names, labels in known)
    assert labeller.label([]) == []


def test_tags_that_begin_like_hidden_ones_keep_the_page():
    page = "<article><p>one</p>{}<p>two</p></article>"
    texts = lambda tag: [b.text for b in pages.blocks_of(page.format(tag))]
    assert texts("<title-card>x</title-card>") == texts("<select-menu>x</select-menu>") == ["one", "x", "two"]
    assert texts("<svg/>") == texts('<svg width="1" />') == texts("<svg><title>x</title></svg>") == texts("<title>x</title>") == ["one", "two"]
