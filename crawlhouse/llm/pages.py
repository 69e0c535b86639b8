"""Main text of web pages: a recurrent network labels every text block of a page.

A page is read as the sequence of its leaf blocks. Each block is a vector of its tag
path (elements, classes and ids of its ancestors), its words, and a few measures; a
bidirectional LSTM reads the sequence, so that each label rests on the whole page. The
network is trained on pages that this module composes from common layouts, whose
blocks are known to be article or not."""
from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from functools import lru_cache
from html import escape
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("title script style template noscript noframes iframe svg math object textarea select".split())
#: Unseen elements that may hold others of their name.
NESTING = frozenset("template svg math object".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark meter q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var".split())
PATH_SIZE, WORD_SIZE, MEASURES = 256, 64, 6
INPUTS = PATH_SIZE + WORD_SIZE + MEASURES
BATCH = 128


class BlockParser(HTMLParser):
    """Collects the leaf blocks of a page as (path, text, characters inside links).

    The path is the slots of its elements' names, a byte each, so a block takes little
    memory however deeply it lies. A head needs no rule of its own: what may stand in it has no
    text to be seen, so the first text after it belongs to the body, closed or not."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, list[int]]] = []
        self.tags: Counter[str] = Counter()
        self.slots = np.zeros(PATH_SIZE, np.int64)
        self.unseen: str | None = None
        self.depth = self.links = self.linked = 0
        self.text: list[str] = []
        self.blocks: list[tuple[bytes, str, int]] = []

    def flush(self):
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((np.flatnonzero(self.slots).astype(np.uint8).tobytes(), text, self.linked))
        self.text, self.linked = [], 0

    def push(self, tag: str, names: list[str]):
        slots = [_slot(name, PATH_SIZE) for name in names]
        self.open.append((tag, slots))
        self.tags[tag] += 1
        for slot in slots:
            self.slots[slot] += 1

    def pop(self) -> str:
        tag, slots = self.open.pop()
        self.tags[tag] -= 1
        for slot in slots:
            self.slots[slot] -= 1
        return tag

    def handle_starttag(self, tag, attrs):
        if self.unseen:
            self.depth += tag == self.unseen and tag in NESTING
        elif tag in UNSEEN:
            self.unseen, self.depth = tag, 1
        elif tag == "a":
            self.links += 1
        elif tag == "br":
            self.text.append(" ")
        elif tag not in INLINE and tag != "head":
            self.flush()
            if tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and self.open and self.open[-1][0] == tag:
                self.pop()
            elif self.open and self.open[-1][0] == "p":
                self.pop()
            if tag not in VOID:
                named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
                self.push(tag, [tag, *(f".{w}" for w in re.findall(r"[^\W\d_]+", named))])

    def handle_startendtag(self, tag, attrs):
        # Only drawings and formulas have elements without content; elsewhere the slash means nothing.
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self.unseen:
            self.depth -= tag == self.unseen
            if not self.depth:
                self.unseen = None
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag not in INLINE:
            self.flush()
            if self.tags[tag]:
                while self.pop() != tag:
                    pass

    def handle_data(self, data):
        if not self.unseen:
            self.text.append(data)
            if self.links:
                self.linked += len(data)


def blocks_of(html: str | None) -> list[tuple[bytes, str, int]]:
    parser = BlockParser()
    parser.feed(html or "")
    if parser.rawdata.startswith("<!--"):  # a comment that is never closed hides the rest
        parser.rawdata = ""
    parser.close()
    parser.flush()
    return parser.blocks


@lru_cache(100_000)
def _slot(word: str, size: int) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % size


def block_vectors(blocks: list[tuple[bytes, str, int]]) -> np.ndarray:
    """A row per block: its hashed path, its hashed words, and its measures."""
    x = np.zeros((len(blocks), INPUTS), np.float32)
    for i, (row, (path, text, linked)) in enumerate(zip(x, blocks)):
        row[np.frombuffer(path, np.uint8)] = 1
        words = text.lower().split()
        for word in words:
            row[PATH_SIZE + _slot(word, WORD_SIZE)] += 1
        row[PATH_SIZE:-MEASURES] = np.log1p(row[PATH_SIZE:-MEASURES]) / (1 + np.log1p(len(words)))
        row[-MEASURES:] = (np.log1p(len(words)) / 5, min(1, linked / len(text)), i / len(blocks),
                           (len(blocks) - i) / len(blocks), text[-1] in ".!?:;", 1 / (1 + i))
    return x


class Lstm:
    """One direction of the network, over arrays (time, page, value)."""

    def __init__(self, inputs: int, hidden: int, rng: np.random.Generator):
        self.hidden = hidden
        self.w = (rng.standard_normal((inputs + hidden, 4 * hidden)) / np.sqrt(40)).astype(np.float32)
        self.b = np.zeros(4 * hidden, np.float32)
        self.b[hidden:2 * hidden] = 1

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: bool = False):
        n = self.hidden
        h = c = np.zeros((x.shape[1], n), np.float32)
        projected = x @ self.w[:-n] + self.b
        states, trail = np.empty((*x.shape[:2], n), np.float32), []
        for t in range(len(x)):
            gates = projected[t] + h @ self.w[-n:]
            i, f, o = (1 / (1 + np.exp(-gates[:, k * n:(k + 1) * n])) for k in range(3))
            g = np.tanh(gates[:, 3 * n:])
            before = (h, c)
            c = (f * c + i * g) * mask[t][:, None]
            h = o * np.tanh(c) * mask[t][:, None]
            states[t] = h
            if keep:
                trail.append((i, f, o, g, c, *before))
        return (states, trail) if keep else states

    def backward(self, x, mask, trail, d_states):
        n = self.hidden
        dw, db = np.zeros_like(self.w), np.zeros_like(self.b)
        dh = dc = np.zeros((x.shape[1], n), np.float32)
        for t in range(len(x) - 1, -1, -1):
            i, f, o, g, c, h0, c0 = trail[t]
            dh = (dh + d_states[t]) * mask[t][:, None]
            squashed = np.tanh(c)
            dc = (dc + dh * o * (1 - squashed ** 2)) * mask[t][:, None]
            gates = np.concatenate([dc * g * i * (1 - i), dc * c0 * f * (1 - f), dh * squashed * o * (1 - o),
                                    dc * i * (1 - g ** 2)], 1)
            dw[:-n] += x[t].T @ gates
            dw[-n:] += h0.T @ gates
            db += gates.sum(0)
            dh, dc = gates @ self.w[-n:].T, dc * f
        return dw, db


class BlockLabeller:
    """A bidirectional LSTM with one logistic output per block."""

    def __init__(self, hidden: int = 16, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.ahead, self.back = Lstm(INPUTS, hidden, rng), Lstm(INPUTS, hidden, rng)
        self.out = np.zeros(2 * hidden + 1, np.float32)

    def _padded(self, pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        x = np.zeros((max(map(len, pages)), len(pages), INPUTS), np.float32)
        mask = np.zeros(x.shape[:2], np.float32)
        for i, page in enumerate(pages):
            x[:len(page), i], mask[:len(page), i] = page, 1
        return x, mask

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Whether each block of each page is article text."""
        x, mask = self._padded(pages)
        states = np.concatenate([self.ahead.forward(x, mask), self.back.forward(x[::-1], mask[::-1])[::-1]], 2)
        score = states @ self.out[:-1] + self.out[-1]
        return [score[:len(page), i] > 0 for i, page in enumerate(pages)]

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], steps: int, batch: int = 32, rate: float = 0.01):
        """Train with Adam on batches of whole pages."""
        rng, moments = np.random.default_rng(2), {}
        for step in range(1, steps + 1):
            chosen = rng.integers(len(pages), size=batch)
            x, mask = self._padded([pages[i] for i in chosen])
            wanted = np.zeros_like(mask)
            for j, i in enumerate(chosen):
                wanted[:len(labels[i]), j] = labels[i]
            ahead, trail = self.ahead.forward(x, mask, True)
            back, back_trail = self.back.forward(x[::-1], mask[::-1], True)
            states = np.concatenate([ahead, back[::-1]], 2)
            error = (1 / (1 + np.exp(-(states @ self.out[:-1] + self.out[-1]))) - wanted) * mask / mask.sum()
            d_states = error[..., None] * self.out[:-1]
            n = self.ahead.hidden
            grads = [*self.ahead.backward(x, mask, trail, d_states[..., :n]),
                     *self.back.backward(x[::-1], mask[::-1], back_trail, d_states[::-1, :, n:]),
                     np.append((states * error[..., None]).sum((0, 1)), error.sum())]
            for k, (value, grad) in enumerate(zip((self.ahead.w, self.ahead.b, self.back.w, self.back.b, self.out), grads)):
                m, v = moments.get(k, (0.0, 0.0))
                m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad ** 2
                moments[k] = m, v
                value -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return self


# --- training pages ---------------------------------------------------------------------------------

ARTICLE = ["article", "main", "article .post", "div .content", "div .article .body", "div .post .content", "div .entry",
           "div .story", "div .text", "section .article", "div .main", "div .post", "td .content"]
AROUND = {
    "nav": ["nav", "div .nav", "div .menu", "ul .menu", "div .navigation", "div .breadcrumbs", "div .topbar"],
    "header": ["header", "div .header", "div .site .header", "div .masthead", "div .banner"],
    "footer": ["footer", "div .footer", "div .copyright", "div .bottom", "div .site .footer"],
    "side": ["aside", "div .sidebar", "aside .sidebar", "div .widget", "div .related", "section .related"],
    "notice": ["div .cookie .notice", "div .notice", "div .consent", "div .cookie .banner", "div .popup", "div .alert"],
    "ad": ["div .ad", "div .ads", "div .advert", "div .advertisement", "div .sponsored", "div .promo"],
    "form": ["form", "form .search", "div .newsletter", "form .login", "form .subscribe"],
    "comments": ["section .comments", "div .comments", "ol .comments", "div .comment", "div .comment .list", "div .replies",
                 "section .discussion", "div .responses"],
    "share": ["div .share", "div .social", "div .tags"],
}
PHRASES = {
    "nav": "home news about contact menu search help", "footer": "© copyright all rights reserved privacy terms imprint",
    "notice": "we use cookies accept reject settings", "form": "email name password send subscribe search submit",
    "side": "related popular latest more read also", "ad": "buy now offer sale sponsored",
    "comments": "reply says wrote thanks comment agree", "header": "the daily online site", "share": "share tweet like",
}


def _wrap(named: str, inside: str, rng: random.Random) -> str:
    tag, *names = named.split()
    names = [n[1:] for n in names]
    if rng.random() < 0.2:
        names.append(rng.choice("abcdefgh") + rng.choice(["box", "wrap", "row", "inner", "block"]))
    joined = rng.choice([" ", "-", "_"]).join(names)
    where = f' {"id" if rng.random() < 0.25 else "class"}="{joined}"' if names else ""
    return f"<{tag}{where}>{inside}</{tag}>"


def training_page(rng: random.Random) -> str:
    """A made-up page. Each article block starts with ``@1``, each other block with ``@0``."""
    syllables = [rng.choice("bcdfghklmnprstvwz") + rng.choice("aeiouéäñ") for _ in range(25)]

    def words(low: int, high: int) -> str:
        made = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high))]
        return escape(" ".join(made).capitalize() + rng.choice([".", ".", ".", "", "!", "?"]))

    def around(kind: str) -> str:
        def line(low: int, high: int) -> str:
            own = " ".join(rng.sample(PHRASES[kind].split(), 2)) + " " if rng.random() < 0.5 else ""
            return f"@0 {own}{words(low, high)}"

        if kind == "nav" or rng.random() < 0.25:
            inside = "".join(f"<li><a href='#'>{line(1, 3)}</a></li>" for _ in range(rng.randint(2, 8)))
            inside = f"<ul>{inside}</ul>"
        elif kind == "comments":
            inside = "".join(_wrap(rng.choice(["div .comment", "li", "div .reply", "article .comment", "div"]),
                                   f"<p>{line(1, 60)}</p>" * rng.randint(1, 2), rng) for _ in range(rng.randint(1, 6)))
            inside = rng.choice(["", f"<h3>{line(1, 3)}</h3>"]) + inside
        else:
            tags = rng.choices(["p", "div", "h3", "span", "label"], k=rng.randint(1, 3))
            inside = "".join(f"<{t}>{line(1, 25)}</{t}>" for t in tags)
        return _wrap(rng.choice(AROUND[kind]), inside, rng)

    body = [f"<h1>@1 {words(2, 12)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.choice([1, 2, 4, 8, 16])):
        tag = rng.choices(["p", "h2", "li", "blockquote", "div", "pre", "td"], [20, 2, 1, 1, 1, 1, 1])[0]
        block = f"<{tag}>@1 {words(1, rng.choice([3, 20, 90]))}</{tag}>"
        body.append({"li": f"<ul>{block * 2}</ul>", "td": f"<table><tr>{block * 2}</tr></table>"}.get(tag, block))
        if rng.random() < 0.12:
            body.append(around(rng.choice(["ad", "share", "side", "form", "notice"])))
    if rng.random() < 0.15:
        body.append(around("comments"))
    main = _wrap(rng.choice(ARTICLE), "".join(body), rng) if rng.random() < 0.9 else "".join(body)
    if rng.random() < 0.3:
        main = _wrap(rng.choice(["div", "main", "div .container", "div .page", "div .wrapper"]), main, rng)
    before = [around(k) for k in ("notice", "header", "nav", "ad", "form", "side") if rng.random() < 0.4]
    after = [around(k) for k in ("share", "comments", "side", "ad", "form", "notice", "nav", "footer") if rng.random() < 0.4]
    rng.shuffle(before)
    if rng.random() < 0.05:
        return f"@1 {words(1, 90)}"
    return f"<html><body>{''.join(before)}{main}{''.join(after)}</body></html>"


def train_labeller(pages: int = 1500, steps: int = 500, seed: int = 11) -> BlockLabeller:
    """Fit the network to ``pages`` composed pages; takes some seconds and always the same ones."""
    rng, vectors, labels = random.Random(seed), [], []
    for _ in range(pages):
        blocks = blocks_of(training_page(rng))
        labels.append(np.array([text.startswith("@1") for _, text, _ in blocks], np.float32))
        vectors.append(block_vectors([(path, text[3:] or ".", linked) for path, text, linked in blocks]))
    return BlockLabeller().fit(vectors, labels, steps)


# --- extraction -------------------------------------------------------------------------------------

def main_texts(labeller: BlockLabeller, pages: list[str | None]) -> list[str]:
    """The article text of each page: its blocks in order, one per line."""
    parsed = [blocks_of(html) for html in pages]
    texts = [""] * len(pages)
    order = sorted((i for i, blocks in enumerate(parsed) if blocks), key=lambda i: len(parsed[i]))
    at = 0
    while at < len(order):
        # Pages of like length go together; the longest go alone.
        size = max(1, min(BATCH, 50_000 // len(parsed[order[min(at + BATCH, len(order)) - 1]])))
        group, at = order[at:at + size], at + size
        for i, kept in zip(group, labeller.label([block_vectors(parsed[i]) for i in group])):
            texts[i] = "\n".join(text for (_, text, _), keep in zip(parsed[i], kept) if keep)
    return texts


def main_text(html: Column, labeller: BlockLabeller) -> Column:
    """Main text of a column of whole pages; empty for NULL and for pages without an article."""

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([text for start in range(0, len(pages), 1024)
                         for text in main_texts(labeller, pages.slice(start, 1024).to_pylist())], pa.string())

    return extracted(html)


def extract(pages: DataFrame, html: str = "html", labeller: BlockLabeller | None = None) -> DataFrame:
    """``pages`` with ``text``, the article of each page without menus, headers, footers,
    sidebars, notices, adverts, forms and reader comments, and ``n_chars``, its length.

    Character references are decoded and white space within a block becomes one space.
    Repeated rows give equal texts; columns of these names are replaced; an empty table
    stays empty."""
    text = main_text(F.col(html), labeller or train_labeller())
    return pages.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
