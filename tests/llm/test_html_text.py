import random
import time

import numpy as np

from regiscope.llm import html_text


def test_unseen_pages_are_read_right():
    rng, right, total = random.Random(99), 0, 0
    pages = [html_text.generated_page(rng) for _ in range(150)]
    wanted = [" ".join(b.text.replace("\x02", "") for b in html_text.blocks_of(p) if b.text.startswith("\x02")) for p in pages]
    found = html_text.main_texts([p.replace("\x02", "") for p in pages], html_text.trained_labeller())
    right = sum(a == b for a, b in zip(wanted, found, strict=True))
    assert right >= 0.9 * len(pages)


def test_gradients_match_differences():
    rng = np.random.default_rng(3)
    model = html_text.Labeller(hidden=3)
    model.weights = {name: w.astype(np.float64) for name, w in model.weights.items()}
    x, mask = rng.normal(size=(4, 2, html_text.INPUTS)), np.array([[1, 1], [1, 1], [1, 1], [1, 0]], bool)
    wanted = rng.integers(0, 2, mask.shape)

    def loss():
        p = model.scores(x, mask)
        return -(np.where(wanted == 1, np.log(p), np.log(1 - p)) * mask).sum() / mask.sum()

    for name, slope in model.gradients(x, mask, wanted).items():
        place = tuple(rng.integers(0, n) for n in slope.shape)
        before = model.weights[name][place]
        model.weights[name][place] = before + 1e-3
        up = loss()
        model.weights[name][place] = before - 1e-3
        down = loss()
        model.weights[name][place] = before
        assert abs((up - down) / 2e-3 - slope[place]) < 1e-3


def test_blocks_of_untidy_markup():
    page = "<p>a &amp;  b<br>c<b>d</b>e<p>f<script>var t='</p>x';</script><!-- no --><div>g</i></div><style>h</style>i < j"
    assert [b.text for b in html_text.blocks_of(page)] == ["a & b", "cde", "f", "g", "i < j"]


def test_open_heads_and_empty_drawings_hide_nothing():
    texts = lambda page: [b.text for b in html_text.blocks_of(page)]
    head = "<html><head><meta charset=utf-8><title>t</title><style>s</style>"
    assert texts(f"{head}<body><p>a</p>b") == ["a", "b"]
    assert texts(f"{head}<noscript><link><body><p>a</p>") == ["a"]
    assert texts(f"{head}<p>a</p><p>b</p>") == ["a", "b"]
    assert texts(f"{head} a <b>b</b><title>t</title>") == ["a b"]
    assert texts(f"{head}</head><body><p>a</p>") == ["a"]
    assert texts("<div><svg/>a<p>b</p></div>c") == ["a", "b", "c"]
    assert texts("<div><svg class='x'><style/><path d='M0'/>no</svg>a</div>b") == ["a", "b"]


def test_odd_pages(table):
    article = "<body><nav><ul><li><a href='/'>Menu</a></li></ul></nav><article><h1>Title</h1><p>Some text, read.</p></article></body>"
    rows = [(1, "u", article), (1, None, article), (2, "u", None), (3, "u", ""), (None, "u", "<<>"), (4, "u", "<article>" + "<p>word</p>" * 5000 + "</article>")]
    pages = table([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    found = html_text.extract_text(pages).collect()
    assert sorted(r.text for r in found if r.page_id == 1) == ["Title Some text, read."] * 2
    assert [r.text for r in found if r.page_id in (2, 3)] == ["", ""]
    assert [r.text for r in found if r.page_id == 4] == [" ".join(["word"] * 5000)]
    assert html_text.extract_text(pages.filter("false")).count() == 0


def test_hard_pages_take_linear_time():
    size = 1_000_000
    parts = ["<a ", "<a '", '<a "\'', "<!-", "<! ", "<div>", "</b>", "<div></b>", "<svg/>", "<style>", "&amp;", "<p title='>"]
    started = time.monotonic()
    for part in parts:
        html_text.blocks_of("<p>text" + part * (size // len(part)) + '">')
    assert time.monotonic() - started < 30
    few = html_text.main_texts(["<article><p>word</p></article>", "<div>x" * 20_000], html_text.trained_labeller())
    assert few[0] == "word"
