"""Extract the main text of web pages with a recurrent block labeller.

A page is cut into its leaf blocks of text. Each block is described by hashes
of its tag path (element names, classes and ids), hashes of its words and a few
ratios. A small bidirectional LSTM in numpy reads a page's whole sequence of
blocks and says for each whether it belongs to the article.

The labeller is trained once per session on generated pages: articles of
invented words amid menus, adverts, notices, forms, side bars and comments, under
many names and nestings. So training needs no labelled pages and always gives
the same model.

Defined results: a null page counts as an empty one and has empty text, as do
pages without an article. Comments, scripts, styles and other invisible
elements are never text. Unclosed and stray tags are tolerated; a head left open
ends where the first content begins, and a tag cut off at the end of the page is no text.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A tag that never ends reaches to the next > or the end of the page, so that no part is searched twice.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)[^>]*+>?", re.DOTALL
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_INVISIBLE = frozenset("head title script style noscript template svg iframe object select button textarea".split())
_RAW = frozenset("script style textarea title".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time u var wbr".split()
)
# Elements that may stand in a head; any other ends it.
_IN_HEAD = frozenset("html head title base link meta script style noscript template".split())
# Elements that end an open element of the same name.
_CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())

#: Elements nested deeper than this don't count for the path of a block.
_DEEPEST = 128
_PATH_SIZE, _WORD_SIZE, _RATIOS = 192, 24, 4
INPUTS = _PATH_SIZE + _WORD_SIZE + _RATIOS


@dataclass
class Block:
    """A run of text between block-level tags."""

    path: tuple[str, ...]
    text: str
    linked: int  # characters inside links


def blocks_of(page: str) -> list[Block]:
    """The visible text blocks of a page, in order; white space is folded."""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    held: list[str] = []
    opened: Counter[str] = Counter()  # how many elements of each name are open
    state = {"linked": 0, "hidden": 0, "links": 0}

    def take(raw: str) -> None:
        if raw and not state["hidden"]:
            held.append(raw)
            state["linked"] += len(raw) * bool(state["links"])

    def close_block() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            found.append(Block(tuple(n for _, names in stack[:_DEEPEST] for n in names), text, state["linked"]))
        held.clear()
        state["linked"] = 0

    def pop(name: str) -> None:
        while stack:
            top, _ = stack.pop()
            opened[top] -= 1
            state["hidden"] -= top in _INVISIBLE
            state["links"] -= top == "a"
            if top == name:
                return

    at = 0
    while tag := _TAG.search(page, at):
        if stack and stack[-1][0] == "head" and page[at : tag.start()].strip():
            pop("head")
        take(page[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name not in _INLINE:
            close_block()
        if closing:
            if opened[name]:
                pop(name)
            continue
        if name == "body" and opened["head"] or stack and stack[-1][0] == "head" and name not in _IN_HEAD:
            pop("head")
        if name in _VOID or tag[3].endswith("/") and (name == "svg" or opened["svg"]):
            continue
        if name in _CLOSES_ITSELF and any(n == name for n, _ in stack[-3:]) and not any(n in ("ul", "ol", "table") for n, _ in stack[-2:]):
            pop(name)
        named = next((m[1] or m[2] or m[3] or "" for m in _NAMES.finditer(tag[3])), "") if "=" in tag[3] else ""
        own = () if name in _INLINE else (name, *(f".{w}" for w in re.split(r"[^a-z]+", named.lower()) if w))
        stack.append((name, own))
        opened[name] += 1
        state["hidden"] += name in _INVISIBLE
        state["links"] += name == "a"
        if name in _RAW:  # everything up to the closing tag is raw text
            end = re.compile(rf"</{name}", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
    take(page[at:])
    close_block()
    return found


@lru_cache(maxsize=100_000)
def _slot(name: str, size: int) -> int:
    return zlib.crc32(name.encode()) % size


def describe(blocks: list[Block]) -> np.ndarray:
    """One row of inputs per block."""
    rows = np.zeros((len(blocks), INPUTS), np.float32)
    for row, block in zip(rows, blocks, strict=True):
        row[[_slot(name, _PATH_SIZE) for name in block.path]] = 1
        words = block.text.lower().split()
        slots = np.bincount([zlib.crc32(w.encode()) % _WORD_SIZE for w in words], minlength=_WORD_SIZE)
        row[_PATH_SIZE:-_RATIOS] = 0.1 * slots / len(words)
        size = len(block.text)
        row[-_RATIOS:] = (np.log1p(len(words)) / 5, min(1, block.linked / size), sum(map(block.text.count, ".,;")) / size, 1)
    return rows


class Labeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, hidden: int = 12, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {
            name: rng.normal(0, (1 / (INPUTS**0.5 if name[0] == "x" else hidden**0.5)), shape).astype(np.float32)
            for name, shape in {
                "x0": (INPUTS, 4 * hidden),
                "x1": (INPUTS, 4 * hidden),
                "h0": (hidden, 4 * hidden),
                "h1": (hidden, 4 * hidden),
                "out": (2 * hidden + INPUTS, 1),
            }.items()
        }

    @staticmethod
    def _sigmoid(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))

    def _read(self, x: np.ndarray, mask: np.ndarray, way: int) -> tuple[np.ndarray, list]:
        """Hidden states of one direction, shape (steps, pages, hidden), and what training needs."""
        pages, n = x.shape[1], self.hidden
        state, cell = np.zeros((pages, n), np.float32), np.zeros((pages, n), np.float32)
        driven, states, kept = x @ self.weights[f"x{way}"], np.zeros((len(x), pages, n), np.float32), []
        for t in range(len(x))[:: -1 if way else 1]:
            gates = driven[t] + state @ self.weights[f"h{way}"]
            i, f, o = (self._sigmoid(gates[:, k * n : (k + 1) * n] + (k == 1)) for k in range(3))
            g, on = np.tanh(gates[:, 3 * n :]), mask[t][:, None]
            new = f * cell + i * g
            squashed = np.tanh(new)
            kept.append((t, state, cell, i, f, o, g, squashed, on))
            state, cell = np.where(on, o * squashed, state), np.where(on, new, cell)
            states[t] = state
        return states, kept

    def scores(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """The probability of each block, shape (steps, pages), for padded sequences."""
        both = np.concatenate((self._read(x, mask, 0)[0], self._read(x, mask, 1)[0], x), axis=2)
        return self._sigmoid((both @ self.weights["out"])[..., 0])

    def gradients(self, x: np.ndarray, mask: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy, by back-propagation through time."""
        runs = [self._read(x, mask, way) for way in (0, 1)]
        both = np.concatenate((runs[0][0], runs[1][0], x), axis=2)
        error = (self._sigmoid((both @ self.weights["out"])[..., 0]) - wanted) * mask / mask.sum()
        n, found = self.hidden, {"out": np.einsum("tpf,tp->f", both, error)[:, None]}
        for way, (_, kept) in enumerate(runs):
            outer = error[..., None] * self.weights["out"][way * n : (way + 1) * n, 0]
            back_state = back_cell = np.zeros((x.shape[1], n), np.float32)
            wx, wh = np.zeros_like(self.weights[f"x{way}"]), np.zeros_like(self.weights[f"h{way}"])
            for t, state, cell, i, f, o, g, squashed, on in reversed(kept):
                total = back_state + outer[t]
                to_cell = back_cell + total * o * (1 - squashed**2)
                gates = np.concatenate(
                    (to_cell * g * i * (1 - i), to_cell * cell * f * (1 - f), total * squashed * o * (1 - o), to_cell * i * (1 - g**2)), axis=1
                ) * on
                wx += x[t].T @ gates
                wh += state.T @ gates
                back_state = np.where(on, gates @ self.weights[f"h{way}"].T, total)
                back_cell = np.where(on, to_cell * f, back_cell)
            found |= {f"x{way}": wx, f"h{way}": wh}
        return found


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, pages))
    x, mask = np.zeros((steps, len(pages), INPUTS), np.float32), np.zeros((steps, len(pages)), bool)
    for k, page in enumerate(pages):
        x[: len(page), k], mask[: len(page), k] = page, True
    return x, mask


def generated_page(rng: random.Random) -> str:
    """A made-up page; blocks of its article start with the mark ``\\x02``."""
    word = lambda: "".join(rng.choice(("an", "be", "ti", "or", "st", "e", "ü", "que", "ñ")) for _ in range(rng.randrange(1, 5)))
    text = lambda low, high: " ".join(word() for _ in range(rng.randrange(low, high))).capitalize() + rng.choice(("", ".", "."))
    links = lambda: "<ul>" + "".join(f"<li><a href='/'>{text(1, 4)}</a></li>" for _ in range(rng.randrange(2, 9))) + "</ul>"
    named = lambda names: rng.choice(names.split())
    other = {
        "menu": lambda: rng.choice((f"<nav>{links()}</nav>", f"<div class='{named('menu nav navbar navigation breadcrumb')}'>{links()}</div>")),
        "header": lambda: f"<header><p>{text(1, 8)}</p>{rng.choice(('', links()))}</header>",
        "advert": lambda: f"<div class='{named('ad ads advert advertisement banner sponsored promo')}'>{text(3, 40)}</div>",
        "notice": lambda: f"<div class='{named('cookie cookies notice consent banner popup newsletter')}'><p>{text(3, 30)}</p></div>",
        "form": lambda: f"<form><label>{text(1, 5)}</label><p>{text(2, 9)}</p><button>{word()}</button></form>",
        "side": lambda: rng.choice((f"<aside><h3>{text(1, 5)}</h3><p>{text(4, 40)}</p></aside>", f"<div class='{named('sidebar related widget share social')}'><p>{text(3, 40)}</p>{links()}</div>")),
        "comments": lambda: f"<{(e := named('section div'))} {named('class id')}='{named('comments comment discussion')}'>" + "".join(f"<p>{text(3, 50)}</p>" for _ in range(rng.randrange(1, 5))) + f"</{e}>",
        "footer": lambda: rng.choice((f"<footer>{text(3, 30)}</footer>", f"<div class='footer'><p>{text(3, 30)}</p></div>")),
    }
    inner = [f"<h1>\x02{text(1, 12)}</h1>"]
    for _ in range(rng.randrange(0, 12)):
        kind, body = rng.random(), "\x02" + text(1, rng.choice((6, 90)))
        if kind < 0.75:
            inner.append(f"<p>{body}</p>" if kind < 0.6 else f"<p><b>{body}<br>")
        elif kind < 0.85:
            inner.append(f"<{(e := named('h2 h3 blockquote pre figcaption'))}>{body}</{e}>")
        elif kind < 0.93:
            inner.append("<ul>" + "".join(f"<li>\x02{text(1, 15)}</li>" for _ in range(rng.randrange(1, 4))) + "</ul>")
        else:
            inner.append(other[named("advert side form notice")]())
    if rng.random() < 0.2:
        inner.append(other["comments"]())
    opening = rng.choice(("article", "article", "article", "main", "div class='content'", "div class='article post'", "div id='main'", "section class='entry'"))
    article = f"<{opening}>{''.join(inner)}</{opening.split()[0]}>"
    before = [other[k]() for k in ("header", "menu", "notice", "advert") if rng.random() < 0.6]
    after = [other[k]() for k in ("side", "comments", "form", "advert", "menu", "footer") if rng.random() < 0.5]
    return f"<html><head><title>{text(1, 9)}</title></head><body>{''.join(before)}{article}{''.join(after)}</body></html>"


@lru_cache(maxsize=1)
def trained_labeller(steps: int = 260, pages: int = 24, rate: float = 0.02, seed: int = 11) -> Labeller:
    """The labeller, fitted with Adam to ``steps`` batches of ``pages`` generated pages."""
    rng, model = random.Random(seed), Labeller(seed=seed)
    first = {name: np.zeros_like(w) for name, w in model.weights.items()}
    second = {name: np.zeros_like(w) for name, w in model.weights.items()}
    for step in range(1, steps + 1):
        inputs, labels = [], []
        for _ in range(pages):
            blocks = blocks_of(generated_page(rng))
            labels.append(np.array([b.text.startswith("\x02") for b in blocks], np.float32))
            inputs.append(describe([Block(b.path, b.text.replace("\x02", "") or "x", b.linked) for b in blocks]))
        x, mask = _padded(inputs)
        wanted = np.zeros(mask.shape, np.float32)
        for k, label in enumerate(labels):
            wanted[: len(label), k] = label
        for name, slope in model.gradients(x, mask, wanted).items():
            first[name] = 0.9 * first[name] + 0.1 * slope
            second[name] = 0.99 * second[name] + 0.01 * slope**2
            size = rate * (1 - step / (steps + 1)) / (1 - 0.9**step)
            model.weights[name] -= (size * first[name] / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def _groups(lengths: list[int], most_pages: int = 64, most_blocks: int = 50_000) -> Iterator[slice]:
    """Neighbours to read together, given ascending lengths: up to ``most_blocks`` in all once padded, or one longer page."""
    start = 0
    for at, length in enumerate(lengths):
        if at > start and (at - start == most_pages or (at - start + 1) * length > most_blocks):
            yield slice(start, at)
            start = at
    if lengths:
        yield slice(start, len(lengths))


def main_texts(pages: list[str], model: Labeller) -> list[str]:
    """The article text of each page; pages of like length are read together."""
    cut = [blocks_of(page) for page in pages]
    order = sorted((k for k in range(len(cut)) if cut[k]), key=lambda k: len(cut[k]))
    found = [""] * len(pages)
    for places in _groups([len(cut[k]) for k in order]):
        some = order[places]
        x, mask = _padded([describe(cut[k]) for k in some])
        chosen = model.scores(x, mask) >= 0.5
        for place, k in enumerate(some):
            found[k] = " ".join(b.text for b, yes in zip(cut[k], chosen[:, place]) if yes)
    return found


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Add the main ``text`` to the pages' ids and urls."""
    model = trained_labeller()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at : at + 500]
                yield pd.DataFrame({"id": rows["id"], "url": rows["url"], "text": main_texts(rows["html"].to_list(), model)})

    chosen = pages.select(F.col(id_col).alias("id"), "url", F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInPandas(read, f"id {kind}, url string, text string").withColumnRenamed("id", id_col)
