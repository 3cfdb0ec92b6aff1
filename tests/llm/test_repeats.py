import random

import numpy as np
import pandas as pd
import pytest

from regiscope.llm import repeats


def by_brute_force(texts, size):
    """(kept, removed, runs) of each document, from the first owner of every window."""
    owner = {}
    for doc in sorted(texts):
        for i in range(len(texts[doc]) - size + 1):
            owner.setdefault(texts[doc][i : i + size], doc)
    found = {}
    for doc, text in texts.items():
        gone = [False] * len(text)
        for i in range(len(text) - size + 1):
            if owner[text[i : i + size]] < doc:
                gone[i : i + size] = [True] * size
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        found[doc] = (bytes(b for b, g in zip(text, gone) if not g), sum(gone), runs)
    return found


@pytest.mark.parametrize("crowded_reports", [repeats.CROWDED_REPORTS, 2, 0])
def test_matches_brute_force(table, monkeypatch, crowded_reports):
    # Made-up texts: shared passages of just under and over 50 bytes, copies, periodic and very short ones.
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 9)))
    passages = [" ".join(word() for _ in range(12))[:n] for n in (48, 49, 50, 51, 60, 75)]
    texts = {}
    for doc in rng.sample(range(-50, 400), 150):
        parts = [" ".join(word() for _ in range(rng.randrange(30))) for _ in range(3)]
        texts[doc] = rng.choice(passages).join(parts)
    texts |= {500: "", 501: "a" * 300, 502: "a" * 120, 503: "ab" * 100, 504: texts[rng.choice(list(texts))], 505: "x" * 49, 506: "x" * 49}
    coded = {doc: text.encode() for doc, text in texts.items()}
    docs = table([*texts.items(), (900, None)], "doc_id long, text string")
    expected = by_brute_force(coded, 50) | {900: (b"", 0, 0)}
    monkeypatch.setattr(repeats, "_GROUP_BYTES", 5000)  # several groups for these few texts
    rows = repeats.remove_repeats(docs, crowded_reports=crowded_reports).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in rows} == expected


def test_levels_stay_few_and_find_every_repeat():
    rng, index, seen = np.random.default_rng(1), repeats.SuffixLevels(), set()
    for batch in range(40):
        keys = np.array([b"%05d" % k for k in rng.integers(0, 5000, 100)], "S5")
        repeated = index.add(keys, np.full(100, batch))
        assert repeated.tolist() == [k in seen for k in keys.tolist()]
        seen |= set(keys.tolist())
        assert len(index.levels) <= 12


def test_documents_without_id_and_empty_tables(table):
    docs = table([(None, "same words " * 20), (1, "same words " * 20)], "doc_id long, text string")
    assert {(r.doc_id, r.n_removed) for r in repeats.remove_repeats(docs).collect()} == {(None, 0), (1, 0)}
    assert repeats.remove_repeats(docs.filter("false")).count() == 0


def test_a_batch_is_filed_in_one_frame_however_many_groups_there_are():
    # Made-up texts: each pair shares a passage, and the pieces go to dozens of groups.
    rng = random.Random(3)
    passages = ["".join(rng.choice("abcdefgh ") for _ in range(300)) for _ in range(40)]
    texts = [(passage + str(copy)).encode() for copy in range(2) for passage in passages]
    found = repeats.RepeatedHashes(50, 4000)
    found.repeated[:] = 255
    filed = repeats._packed(np.arange(80), texts, 50, found)
    assert len(filed) == filed["group"].nunique() > 50
    pieces = sum(len(sizes) // 4 for sizes in filed["sizes"])
    assert pieces == len(repeats.file_pieces(texts, 50))


def test_only_windows_that_may_be_repeats_enter_the_index(monkeypatch):
    # Made-up pieces: all are filed alike, and two documents share 60 bytes between different ends.
    rng, entered, add = random.Random(4), [], repeats.SuffixLevels.add
    other = lambda n: bytes(rng.randrange(1, 256) for _ in range(n))
    shared = other(60)
    texts = [other(500) + shared + other(500) for _ in range(2)]
    monkeypatch.setattr(repeats.SuffixLevels, "add", lambda self, windows, docs: entered.append(len(windows)) or add(self, windows, docs))
    pack = lambda values, kind: [np.array(values, kind).tobytes()]
    group = pd.DataFrame({"group": [0], "docs": pack([1, 2], "i8"), "starts": pack([0, 0], "i4"), "sizes": pack([1060, 1060], "i4"), "filed": pack([7, 7], "u4"), "bytes": [b"".join(texts)]})
    found = repeats._repeats_of_group(group, 50)
    assert [tuple(row) for row in found.to_numpy()] == [(2, 500, 560)]
    assert 22 <= sum(entered) < 30
