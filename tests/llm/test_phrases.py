"""Phrases, compared with plain counts of all word sequences."""

import re
from collections import Counter
from fractions import Fraction

import pyarrow as pa

from regiscope.llm import phrases


def plain_phrases(docs, least, top=2000):
    counts, words = {}, Counter()
    for lang, text in docs:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", text):
            piece = re.findall("[^ \t]+", piece)
            words[lang] += len(piece)
            found.update(tuple(piece[i : i + n]) for n in (1, 2, 3) for i in range(len(piece) - n + 1))
    rows = []
    for lang, f in counts.items():
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in common.items():
            longer = [b for q, b in common.items() if len(q) > len(p) and p in (q[:2], q[1:])]
            if any(100 * b >= 50 * a for b in longer):
                continue
            cuts = [(int(Fraction(10**6 * a * a, f[p[:k]] * f[p[k:]])), k) for k in range(1, len(p))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(rows)


def test_whole_table(small_documents):
    docs = [(r.lang, r.text) for r in small_documents.collect()]
    found = sorted(map(tuple, phrases.mine_phrases(small_documents, least=4).collect()))
    assert len(found) > 500
    assert found == plain_phrases(docs, 4)


# Made up: overlaps, ties, missing values, control characters that are no blanks, and breaks next to each other.
ODD = [
    ("en", "New York City. new york city!new york,, york city\tnew  york"),
    ("en", "a a a a a a a b a b"),
    (None, "é É é É \x1c x \x1c x"),
    (None, None),
    ("de", ""),
    ("de", " . \r\n ."),
    ("en", "New York City. new york city!new york,, york city\tnew  york"),
]


def test_odd_rows(table):
    docs = table([(*row, "x", 1) for row in ODD], "lang string, text string, phrase string, n int")
    for least in (1, 2, 3):
        wanted = plain_phrases(ODD, least, top=3)
        assert sorted(map(tuple, phrases.mine_phrases(docs, least=least, top=3).collect())) == wanted
    assert phrases.mine_phrases(docs.filter("false")).count() == 0


def test_slices_lose_no_window(monkeypatch):
    texts = pa.RecordBatch.from_pylist([{"lang": "en", "text": text or ""} for _, text in ODD])

    def windows():
        return [
            tuple(words[int(c)].as_py() for c in codes[i : i + 3])
            for _, codes, words in phrases._slices(iter([texts]))
            for i in range(len(codes) - 2)
        ]

    whole = windows()
    assert ("new", "york", "city") in whole
    monkeypatch.setattr(phrases, "SLICE_WORDS", 3)
    assert windows() == whole
