"""Language, quality, repeated passages, near duplicates, contamination and the pipeline, on small made-up texts."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linkscope.llm import decontaminate, language, mixing, quality, repeats, similarity
from linkscope.llm.components import components, join_counted
from linkscope.llm.hashing import WordHasher, hashed_rows, windows

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ODD = [None, "", "   ", "one", "?!?", " wide blank ", "a\tb\nc\rd\x0be\x0cf"]


def words(n, seed, vocabulary=400):
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(n)]


def table(spark, texts, **columns):
    rows = [(i, t, columns.get("lang", "en"), "s0", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


# ---- hashes ----

def test_hashes_depend_on_words_only():
    texts = pa.array(["a bb ccc a", None, "", "  a\tbb\nccc a ", "bb a", "x" * 50 + " a"])
    rows = [w[o[i]:o[i + 1]] for _, w, o in hashed_rows(texts, WordHasher()) for i in range(len(o) - 1)]
    assert [len(r) for r in rows] == [4, 0, 0, 4, 2, 2]
    assert (rows[0] == rows[3]).all() and rows[0][0] == rows[0][3] == rows[4][1] == rows[5][1]


def test_windows_match_by_content():
    h = np.arange(60, dtype=np.uint64) % np.uint64(30)
    for width in (1, 5, 20):
        w = windows(h, width)
        assert len(w) == 61 - width and (w[:30 - width] == w[30:60 - width]).all() and len(set(w[:30].tolist())) == 30


def test_long_text_is_hashed_in_pieces(monkeypatch):
    text = " ".join(words(4000, 1))
    whole = [w for _, w, _ in hashed_rows(pa.array([text]), WordHasher())][0]
    monkeypatch.setattr("linkscope.llm.hashing.SLICE_BYTES", 500)
    assert (whole == [w for _, w, _ in hashed_rows(pa.array([text]), WordHasher())][0]).all()


# ---- repeated passages ----

def plain_removal(rows, width):
    """Word by word, in order of id: what a window seen before covers goes."""
    seen, out = set(), {}
    for key, text in sorted(rows, key=lambda r: r[0]):
        w = (text or "").encode().split()
        drop = set()
        for i in range(len(w) - width + 1):
            window = tuple(w[i:i + width])
            if window in seen:
                drop.update(range(i, i + width))
            seen.add(window)
        out[key] = (len(w), len(drop), b" ".join(x for i, x in enumerate(w) if i not in drop).decode())
    return out


@pytest.mark.parametrize("slice_windows", [40, 1 << 20])
def test_repeats_match_plain_search(spark, monkeypatch, slice_windows):
    monkeypatch.setattr(repeats, "SLICE_WINDOWS", slice_windows)
    passage = " ".join(words(45, 0))
    texts = [f"{' '.join(words(30, i))} {passage} {' '.join(words(25, 1000 + i))}" for i in range(1, 30)]
    texts += [texts[3], texts[3], "go " * 70, passage[: len(passage) // 2], *ODD]
    docs = table(spark, texts).repartition(5)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in repeats.remove_repeats(docs).collect()}
    want = plain_removal([(i, t) for i, t in enumerate(texts)], 20)
    assert got == want
    assert got[29][1] == got[29][0] and got[31][1] > 0 and got[0][1] == 0


def test_repeats_of_common_passage_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(repeats, "COMMON_SHARE", 0.01)
    line = " ".join(words(24, 5))
    texts = [f"{' '.join(words(12, 100 + i, 10**6))} {line}" for i in range(60)]
    got = {r["doc_id"]: r["n_removed"] for r in repeats.remove_repeats(table(spark, texts)).collect()}
    assert got == {0: 0} | dict.fromkeys(range(1, 60), 24)


def test_repeats_with_odd_ids(spark):
    text = " ".join(words(30, 9))
    rows = [(None, text), (5, text), (5, text), (5, "short"), (7, text)]
    got = Counter((r["doc_id"], r["n_removed"]) for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect())
    assert got == {(None, 0): 1, (5, 30): 2, (5, 0): 1, (7, 30): 1}
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


# ---- similarity join ----

def near_copies(n, base, edits, seed):
    draw = random.Random(seed)
    for _ in range(n):
        w = list(base)
        for _ in range(draw.randrange(edits + 1)):
            w[draw.randrange(len(w))] = f"e{draw.randrange(10**6)}"
        yield " ".join(w)


def plain_links(texts):
    sets = []
    for t in texts:
        w = (t or "").encode().split()
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    links, root = [0] * len(texts), list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) * 5 >= len(a | b) * 4:
                links[i] += 1
                links[j] += 1
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return list(zip(root, links, strict=True))


def test_classes_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_SETS", 15)  # the large group takes several blocks
    texts = [*near_copies(70, words(150, 1), 6, 1), *near_copies(5, words(60, 2), 1, 2), *(" ".join(words(80, 50 + i)) for i in range(20))]
    texts += [texts[0], texts[0], "one two", "one two", "one  two\n", *ODD]
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in similarity.similar_classes(table(spark, texts).repartition(4)).collect()}
    assert [got[i] for i in range(len(texts))] == plain_links(texts)


def test_chain_of_links_is_one_class():
    linked = np.zeros((6, 6), bool)
    for a, b in ((0, 2), (1, 3), (2, 3)):
        linked[a, b] = linked[b, a] = True
    assert similarity._roots(linked).tolist() == [0, 0, 0, 0, 4, 5]


def test_prefix_gets_shorter_until_recall():
    lengths = [similarity.prefix_length(0.8, 32, 10, r) for r in (0.5, 0.9, 0.99, 0.9999)]
    assert lengths == sorted(lengths, reverse=True)
    assert all(1 - (1 - 0.8**k) ** 32 >= r for k, r in zip(lengths, (0.5, 0.9, 0.99, 0.9999), strict=True))


def test_one_of_each_class_stays(spark):
    copies = list(near_copies(6, words(120, 3), 2, 3))
    rows = [(10 + i, t) for i, t in enumerate(copies)] + [(4, copies[2]), (4, copies[2]), (4, "another text of the same id that is its own"), (50, None), (51, "alone here")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("class_id", F.lit("mine"))
    kept = similarity.keep_one_of_each_class(docs)
    assert kept.columns == ["doc_id", "text", "class_id"]
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect() if r["text"]) == [(4, "another text of the same id that is its own"), (4, copies[2]), (51, "alone here")]


def test_components_of_chain_and_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "u bigint, v bigint")).collect()}
    assert got == dict.fromkeys(range(21), 0) | dict.fromkeys(range(100, 130), 100) | {200: 200, 201: 200}
    assert components(spark.createDataFrame([], "u bigint, v bigint")).count() == 0


def test_quality_without_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    found = quality.document_quality(spark, str(tmp_path))
    assert found.columns == ["doc_id", "held_out", "score", "predicted"] and found.count() == 0


# ---- contamination ----

def test_frequent_rare_and_missing_keys_are_looked_up(spark, monkeypatch):
    monkeypatch.setattr("linkscope.llm.components.FREQUENT", 4)
    keys = [1] * 30 + [2] * 5 + [3] * 2 + [None] * 3 + [9]
    rows = spark.createDataFrame(list(enumerate(keys)), "i bigint, key bigint")
    names = spark.createDataFrame([(1, "a", 30), (2, "b", 5), (3, None, 2), (4, "d", 0)], "key bigint, name string, n bigint")
    got = join_counted(rows, names, "key", len(keys))
    assert got.columns == ["i", "key", "name"]
    assert sorted(map(tuple, got.collect())) == [(i, k, {1: "a", 2: "b"}.get(k)) for i, k in enumerate(keys)]


def test_contamination_matches_counting(spark):
    items = [" ".join(words(n, 300 + n, 10**6)) for n in (5, 9, 14, 40, 120)] + ["too short item", None, ""]
    inside = [f"{' '.join(words(900, i))} {item} {' '.join(words(900, -i))}" for i, item in enumerate(items[:5])]
    half = " ".join(items[3].split()[:20])
    near = items[4].split()
    near[60] = "changed"
    docs = [*inside, half, " ".join(near).upper(), ", ".join(items[2].split()), *ODD]
    found = decontaminate.contained_items(table(spark, docs), spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string"))
    got = {(r["doc_id"], r["item_id"]): round(r["containment"], 4) for r in found.collect()}
    assert got == {**{(i, i): 1.0 for i in range(5)}, (6, 4): round(111 / 116, 4), (7, 2): 1.0}


def test_contamination_without_ids(spark):
    item = " ".join(words(12, 5, 10**6))
    docs = spark.createDataFrame([(None, f"before {item} after"), (None, "a clean text without an id"), (None, None), (1, item), (2, "clean")], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    assert {tuple(r) for r in decontaminate.contained_items(docs, items).collect()} == {(None, 7, 1.0), (1, 7, 1.0)}
    kept = decontaminate.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} == {(None, "a clean text without an id"), (None, None), (2, "clean")}


def test_contamination_in_scripts_without_blanks(spark):
    # Made-up items, one copied into a longer text, one with its letters in another order.
    items = spark.createDataFrame([(1, "水在什么温度下会沸腾？"), (2, "ที่ไหนมีน้ำมากที่สุด")], "item_id bigint, text string")
    docs = table(spark, ["昨天我们读到：水在什么温度下会沸腾？没有人知道答案。", "腾沸会下度温么什在水", "เขาถามว่า ที่ไหนมีน้ำมากที่สุด แล้วก็เงียบ", "a b c d e f"])
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.contained_items(docs, items).collect()}
    first = min(r["doc_id"] for r in docs.collect())
    assert found == {(first, 1), (first + 2, 2)}


def test_tokens_of_scripts_without_blanks(spark):
    texts = [("one two three", 3), ("水在什么温度", 6), ("Tom 说 好", 3), ("Tom说 ok好", 4), ("", 1), (None, 1)]
    rows = spark.createDataFrame(texts, "text string, n long").select("n", mixing.token_count().alias("got")).collect()
    assert [r["got"] for r in rows] == [r["n"] for r in rows]


def test_contamination_without_items(spark):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert decontaminate.contained_items(table(spark, ["a b c d e f"]), none).count() == 0


# ---- language and quality ----

def sentence(seed, letters):
    draw = random.Random(seed)
    common = ["".join(random.Random(f"{letters}{i}").choices(letters, k=5)) for i in range(60)]
    return " ".join(draw.choice(common) for _ in range(draw.randrange(3, 60)))


def test_language_on_held_out_texts(spark):
    alphabets = {"aa": "abcdefgh", "bb": "efghijklm", "cc": "klmnopqr"}
    rows = [(i, sentence(i, alphabets[lang]), lang) for i, lang in enumerate(list(alphabets) * 60)]
    model = language.fit_languages(spark.createDataFrame(rows[:120], "doc_id bigint, text string, lang string"))
    tests = [(i, t, lang) for i, t, lang in rows[120:]] + [(900 + i, t, None) for i, t in enumerate(ODD)]
    found = language.identify(spark.createDataFrame(tests, "doc_id bigint, text string, lang_pred string"), model).collect()
    right = [r["lang_pred"] == list(alphabets)[r["doc_id"] % 3] for r in found if r["doc_id"] < 900]
    assert sum(right) >= 0.95 * len(right)
    assert all(0 <= r["lang_score"] <= 1 for r in found)
    assert [r["lang_pred"] == "und" for r in sorted(found, key=lambda r: r["doc_id"])[-7:]] == [True, True, True, False, True, False, False]


def test_narrow_margins_are_rejected(spark):
    alphabets = {"aa": "abcdefgh", "bb": "ijklmnop"}
    rows = [(i, sentence(i, alphabets[lang]), lang) for i, lang in enumerate(list(alphabets) * 60)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    halves = [[" ".join(" ".join(sentence(i + 100 * j, letters) for j in range(12)).split()[:200]) for letters in alphabets.values()] for i in range(900, 912)]
    clean = [t for pair in halves for t in pair]
    texts = [" ".join(pair) for pair in halves] + clean + [" ".join(t.split()[:3]) for t in clean[:2]]
    found = language.identify(table(spark, texts), model).orderBy("doc_id").collect()
    assert all(r["lang_margin"] > 0 for r in found)
    assert sum(r["lang_rejected"] for r in found[:12]) >= 8 and not any(r["lang_rejected"] for r in found[12:])


def test_language_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id bigint, text string, lang string")
    assert language.identify(docs, language.fit_languages(docs)).first()["lang_pred"] == "und"


def test_texts_stay_if_no_language_is_known(spark):
    docs = table(spark, ["some text", "12 34", None, "", "été"]).withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r["doc_id"] for r in language.drop_unidentified(docs).collect()) == [0, 4]


def test_quality_on_held_out_texts(spark):
    good = [" ".join(words(40, i)) for i in range(150)]
    bad = [" ".join(w.upper() + "!!" for w in words(40, 900 + i)) if i % 2 else " ".join(["same"] * 40 + words(5, i)) for i in range(150)]
    rows = [(t, 1) for t in good] + [(t, 0) for t in bad]
    model = quality.fit_quality(spark.createDataFrame(rows[:100] + rows[150:250], "text string, label int"))
    held = spark.createDataFrame([*rows[100:150], *rows[250:], *((t, None) for t in ODD)], "text string, quality_score int")
    scored = quality.score_quality(held.withColumnRenamed("quality_score", "truth"), model).collect()
    assert all(0 <= r["quality_score"] <= 1 for r in scored)
    assert sum((r["quality_score"] >= 0.5) == (r["truth"] == 1) for r in scored if r["truth"] is not None) >= 95


def test_words_are_marked():
    got = quality.counted("The CAT cat cat ##!! 42")
    assert got == {"the": 1, "cat": 3, "##!!": 1, "42": 1, quality.CAPITALS: 1, quality.REPEAT: 1}
    assert not quality.counted(None)


# ---- pipeline ----

def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    clean = [" ".join(words(60, 700 + i)) for i in range(60)]
    item = " ".join(words(30, 4, 10**6))
    texts = clean + [clean[5], clean[5] + " end", f"{clean[0]} {item}", None, "12 34"]
    table(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    assert sorted(r["doc_id"] for r in docs.collect()) == list(range(60))
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns[-2:] == ["shard", "slot"] and 30 <= out.count() <= 60
    assert hashlib.sha256(b"").hexdigest() not in {r["text"] for r in out.collect()}
