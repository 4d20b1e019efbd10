"""Main text of web pages, found by a conditional random field over their text blocks.

A page is read as a sequence of leaf blocks: stretches of text between the tags that
start a new line. Each block is described by its ancestor tags, by words in their class
and id, and by its text. A linear-chain conditional random field weighs these features and
the order of the labels; Viterbi decoding picks the most likely labelling of the page.

It is trained on labelled pages: a few built-in ones, and pages of the table whose markup
names their main part. In half of the latter that part's tag is hidden from the
features, so that text and surroundings learn to tell it as well.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.sources.tables import table_path

#: Elements whose content is never shown as text of the page.
HIDDEN = "script style title template noscript iframe svg object select textarea"
#: Elements that don't start a new block.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: An open element of the second kind ends where one of the first begins.
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
ENDS_PARAGRAPH = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split())
MAIN = {"article", "main"}
#: Words in class and id by which pages name what isn't their main text.
ASIDE_WORDS = set("ad ads advert advertisement banner breadcrumb comment comments consent cookie disqus footer header login masthead menu nav navbar "
                  "navigation newsletter notice pagination popup promo recommended related replies reply share sharing sidebar signup social sponsor "
                  "sponsored subscribe toolbar widget".split())
ASIDE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button"}

TOKEN = re.compile(
    rf"<!--(?:.*?-->|.*)|<svg(?:\s[^>]*)?/>|<({'|'.join(HIDDEN.split())})(?=[\s/>])[^>]*>(?:.*?</\1\s*>|.*)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)>|<[!?/][^>]*>|([^<]+|<)", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Made-up pages to learn from. Blocks inside an element marked ``data-main`` are main text,
#: but for those marked ``data-aside``.
EXAMPLES = (
    """<header class="masthead"><a href="/">The Daily Example</a><ul class="menu"><li><a href="/a">News</a><li><a href="/b">Sport</a></ul></header>
    <div class="content"><div data-main><h1>River reaches its highest level in years</h1><p>After a week of rain, the river rose again on Monday, and the
    town closed two bridges.</p><p>Officials expect the water to fall by the end of the week.</p><div class="comments" data-aside><h3>Comments</h3><p>Stay safe, everyone!</p>
    <p>We had the same last year, and it took a month to dry.</p></div></div></div><div class="sidebar"><h3>Related</h3><a href="/c">Older floods</a></div>
    <footer>&copy; The Daily Example. All rights reserved.</footer>""",
    """<div class="cookie-notice">We use cookies. <button>Accept</button></div><nav><a href="/">Home</a> <a href="/docs">Docs</a></nav>
    <main data-main><h1>Installing the tool</h1><p>Download the package and unpack it into a folder of your choice.</p><pre>tool --install</pre>
    <ul><li>It needs about ten megabytes of space.</li><li>Restart the shell afterwards.</li></ul></main><aside class="promo">Try our paid plan today!</aside>
    <form class="newsletter"><label>Your address</label><button>Subscribe</button></form><footer><p>Imprint</p></footer>""",
    """<div id="header"><h2>My travel notes</h2></div><table><tr><td class="navbar"><a href="1">Asia</a><br><a href="2">Europe</a></td>
    <td data-main><h1>Three days by the lake</h1><p>We arrived in the evening, when the shops had already closed.<p>The next morning was clear, and we walked
    around the whole lake, which took five hours with two stops.</td></tr></table><div class="ad">Cheap flights from 9.99!</div>
    <div id="comments"><p>Lovely pictures. Which camera did you use?</p></div><div class="footer">Made with care, 2024.</div>""",
    """<article data-main><header><h1>Soup for cold days</h1></header><p>Chop the onions, and let them soften in butter.</p><div class="share-buttons" data-aside>
    <a href="x">Share</a><a href="y">Print</a></div><p>Add stock and potatoes, and cook it all for half an hour.</p><section class="comments" data-aside>
    <p>I added carrots, and the children loved it.</p></section></article><div class="related-posts"><a href="z">More soups that you can make in half an hour</a></div>""",
)


@dataclass
class Block:
    tags: list[str]
    names: set[str]
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    marks: tuple[str, ...] = ()

    @property
    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def blocks_of(page: str | None) -> list[Block]:
    """Text blocks of a page in order, white space tidied; never fails on broken markup."""
    stack: list[tuple[str, frozenset[str], str]] = []
    out: list[Block] = []
    now: Block | None = None
    for token in TOKEN.finditer(page or ""):
        text, tag = token[5], (token[3] or "").lower()
        if text is not None:
            if now is None:
                now = Block([t for t, _, _ in stack if t not in INLINE], set().union(*(n for _, n, _ in stack)), marks=tuple(m for _, _, m in stack if m))
                out.append(now)
            now.parts.append(text)
            if any(t == "a" for t, _, _ in stack):
                now.linked += len(text.strip())
            continue
        if not tag:
            continue
        if tag not in INLINE:
            now = None
        if token[2]:
            if any(t == tag for t, _, _ in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        ends = CLOSES.get(tag, {"p"} if tag in ENDS_PARAGRAPH else ())
        while stack and ends and (stack[-1][0] in ends or stack[-1][0] in INLINE and any(t in ends for t, _, _ in stack)):
            if stack.pop()[0] in ends:
                break
        if tag not in VOID and not token[4].endswith("/"):
            found = " ".join("".join(m) for m in NAMES.findall(token[4])).lower()
            mark = "aside" if "data-aside" in token[4] else "main" if "data-main" in token[4] else ""
            stack.append((tag, frozenset(re.findall(r"[a-z]+", found)), mark))
    return [b for b in out if b.text]


def features(blocks: list[Block], hide: frozenset[str] = frozenset()) -> list[list[str]]:
    """Names of the features of each block."""
    out = []
    for i, b in enumerate(blocks):
        text = b.text
        words = text.split()
        linked = b.linked / max(1, len(text))
        aside = bool(b.names & ASIDE_WORDS) or any(t in ASIDE_TAGS for t in b.tags if not (t == "header" and b.tags[-1][:1] == "h" and MAIN & set(b.tags)))
        out.append([
            "bias", *{f"in {t}" for t in b.tags if t not in hide and t not in ("html", "body", "head")}, f"leaf {b.tags[-1] if b.tags else ''}",
            f"words {min(6, len(words).bit_length())}", f"linked {int(4 * min(1, linked))}", f"aside {aside}",
            f"ends {text[-1] in '.!?:;…。'}", "first" if i == 0 else "last" if i == len(blocks) - 1 else "inner"])
    return out


@dataclass
class BlockLabeller:
    """Weights of a linear-chain conditional random field; label 1 is main text."""

    index: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray

    def label(self, names: list[list[str]]) -> list[int]:
        """Most likely labels of a page's blocks, by Viterbi."""
        (s00, s01), (s10, s11) = self.steps.tolist()
        at, w = self.index, self.weights.tolist()
        back, a, b = [], 0.0, 0.0
        for i, row in enumerate(names):
            known = [w[at[n]] for n in row if n in at]
            x, y = sum(k[0] for k in known), sum(k[1] for k in known)
            if i:
                back.append((int(b + s10 > a + s00), int(b + s11 > a + s01)))
                a, b = max(a + s00, b + s10), max(a + s01, b + s11)
            a, b = a + x, b + y
        out = [int(b > a)]
        for choice in reversed(back):
            out.append(choice[out[-1]])
        return out[::-1] if names else []


def train(pages: list[tuple[list[list[str]], list[int]]], rounds: int = 150, decay: float = 1e-3) -> BlockLabeller:
    """Maximises the likelihood of the pages' labels; forward and backward sums run over all pages at once."""
    pages = [p for p in pages if p[0]]
    index = {n: i for i, n in enumerate(sorted({n for names, _ in pages for row in names for n in row}))}
    length = max(len(names) for names, _ in pages)
    x = np.zeros((len(pages), length, len(index)), np.float32)
    y = np.zeros((len(pages), length), np.int64)
    real = np.zeros((len(pages), length), bool)
    for p, (names, labels) in enumerate(pages):
        for i, row in enumerate(names):
            x[p, i, [index[n] for n in row]] = 1
        y[p, : len(labels)], real[p, : len(labels)] = labels, True
    truth = np.eye(2)[y] * real[..., None]
    pairs = (truth[:, :-1, :, None] * truth[:, 1:, None, :]).sum((0, 1))
    w, s = np.zeros((len(index), 2)), np.zeros((2, 2))
    state = [np.zeros_like(v) for v in (w, w, s, s)]
    both = real[:, 1:]
    for n in range(1, rounds + 1):
        score = x @ w
        ahead, behind = score.copy(), np.zeros_like(score)
        for i in range(1, length):
            ahead[:, i] = np.where(real[:, i, None], score[:, i] + np.logaddexp.reduce(ahead[:, i - 1, :, None] + s, axis=1), ahead[:, i - 1])
        for i in range(length - 2, -1, -1):
            behind[:, i] = np.where(real[:, i + 1, None], np.logaddexp.reduce(s + (score[:, i + 1] + behind[:, i + 1])[:, None, :], axis=2), 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        expected = np.exp(ahead + behind - total[:, None, None]) * real[..., None]
        joint = np.exp(ahead[:, :-1, :, None] + s + (score[:, 1:] + behind[:, 1:])[:, :, None, :] - total[:, None, None, None]) * both[..., None, None]
        grads = [np.tensordot(x, expected - truth, ((0, 1), (0, 1))) / len(pages) + decay * w, (joint.sum((0, 1)) - pairs) / len(pages) + decay * s]
        for k, (value, g) in enumerate(zip((w, s), grads, strict=True)):
            m, v = state[2 * k], state[2 * k + 1]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            value -= 0.1 * (m / (1 - 0.9**n)) / (np.sqrt(v / (1 - 0.99**n)) + 1e-8)
    return BlockLabeller(index, w, s)


def labelled_by_markup(page: str | None) -> tuple[list[Block], list[int]] | None:
    """Blocks and labels of a page that says by its tags which part is the main one."""
    blocks = blocks_of(page)
    inside = [bool(MAIN & set(b.tags)) for b in blocks]
    if not any(inside) or all(inside):
        return None
    inner = lambda b: b.tags[min(b.tags.index(t) for t in MAIN if t in b.tags):]
    return blocks, [int(i and not b.names & ASIDE_WORDS and not set(inner(b)) & (ASIDE_TAGS - {"header"})) for i, b in zip(inside, blocks, strict=True)]


def fit_labeller(pages: DataFrame, max_pages: int = 300, max_blocks: int = 200) -> BlockLabeller:
    """Learns from the built-in pages and from ``pages`` (page_id, html) that label themselves.

    At most ``max_pages`` pages, chosen by a hash of their id, are read for the fit, and of each
    at most ``max_blocks`` blocks.
    """
    known = []
    for page in EXAMPLES:
        blocks = blocks_of(page)
        labels = [int(bool(b.marks) and b.marks[-1] == "main") for b in blocks]
        known += [(features(blocks), labels), (features(blocks, frozenset(MAIN)), labels)] * 5
    chosen = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(max_pages).distinct()
    sample = pages.join(F.broadcast(chosen), "page_id").where(F.length("html") < 200_000).select("html").limit(2 * max_pages)
    for i, row in enumerate(sorted(r["html"] for r in sample.collect())):
        if found := labelled_by_markup(row):
            blocks, labels = found
            known.append((features(blocks, frozenset(MAIN) if i % 2 else frozenset())[:max_blocks], labels[:max_blocks]))
    return train(known)


def main_text(page: str | None, labeller: BlockLabeller) -> str:
    """Texts of the blocks labelled as main, joined by blanks; empty for a page without any."""
    blocks = blocks_of(page)
    return " ".join(b.text for b, label in zip(blocks, labeller.label(features(blocks)), strict=True) if label)


def extract_main_text(pages: DataFrame, labeller: BlockLabeller | None = None) -> DataFrame:
    """``pages`` with ``text`` and ``n_chars`` added, read from ``html``; NULL counts as an empty page."""
    labeller = labeller or fit_labeller(pages)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda page: main_text(page, labeller)).astype(object)

    return pages.withColumn("text", extract("html")).withColumn("n_chars", F.char_length("text").cast("bigint"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(spark.read.parquet(table_path(data_dir, "pages"))).select("page_id", "url", "text", "n_chars")
