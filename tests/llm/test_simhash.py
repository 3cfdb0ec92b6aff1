import random

import numpy as np
import pytest
import xxhash

from regiscope.llm import simhash
from regiscope.llm.components import connected_components


def plain_fingerprint(text, k):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text).encode().split()
    if not words:
        return 0
    grams = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_brute_force(prints, limit):
    """Smallest node reachable from each (fingerprint, node), comparing all pairs."""
    parent = {node: node for _, node in prints}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, (a, x) in enumerate(prints):
        for b, y in prints[:i]:
            if bin(a ^ b).count("1") <= limit:
                low, high = sorted((find(x), find(y)))
                parent[high] = low
    return {node: find(node) for node in parent}


def test_fingerprints_match_a_plain_count():
    rng = random.Random(5)
    texts = ["", " \t\n", "One", "one two three", "a b c d", "ÀÉ b c d e\x0bf", "x\x1cy b c d e"]
    texts += [" ".join(rng.choice(["Aa", "b", "cé", "d"]) for _ in range(rng.randrange(60))) for _ in range(60)]
    for text in texts:
        assert simhash.fingerprint_of(text.encode(), 4) == plain_fingerprint(text, 4)


def test_hash_is_that_of_the_sql_function(spark):
    row = spark.sql("select xxhash64('some four word shingle') h").first()
    assert simhash.fingerprint_of(b"some four word shingle", 4) == row.h % (1 << 64)


@pytest.mark.parametrize("block_rows", [4, 2048])
def test_links_connect_what_brute_force_connects(table, block_rows):
    rng = random.Random(block_rows)
    found = {0, (1 << 64) - 1}
    for _ in range(12):  # chains of near fingerprints around random centres
        at = rng.getrandbits(64)
        for _ in range(25):
            for _ in range(rng.randrange(1, 6)):
                at ^= 1 << rng.randrange(64)
            found.add(at)
    prints = list(zip(sorted(found), rng.sample(range(10_000), len(found))))
    signed = [(int(np.uint64(f).astype(np.int64)), n) for f, n in prints]
    links = simhash.fingerprint_links(table(signed, "fingerprint long, node long"), 4, block_rows)
    reached = {r.node: r.component for r in connected_components(links).collect()}
    expected = groups_by_brute_force(prints, 4)
    assert {n: reached.get(n, n) for _, n in prints} == expected


def test_thresholds_add_up_to_the_pigeonhole_budget():
    rng = np.random.default_rng(0)
    bits = rng.integers(0, 2, (500, 64)).astype(float)
    for limit in (0, 1, 4, 6):
        pieces = simhash.plan_pieces(bits.T @ bits, 500, limit)
        used = [b for group, _ in pieces for b in group]
        assert len(used) == len(set(used))
        assert sum(t + 1 for _, t in pieces) == limit + 1


def test_documents_with_odd_rows(table):
    # Made-up texts: null and empty ones, copies, a repeated row, a null id, a clashing column.
    long = " ".join(f"w{i}" for i in range(50_000))
    rows = [(5, long), (3, long.upper()), (7, None), (6, ""), (8, "quite other words here now"), (8, "quite other words here now"), (None, long)]
    docs = table([(i, t, 1) for i, t in rows], "doc_id int, text string, component_id int")
    found = sorted(
        ((r.doc_id or -1, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()), key=str
    )
    assert found == sorted([(5, 3), (3, 3), (7, 6), (6, 6), (8, 8), (8, 8), (-1, None)], key=str)
    assert simhash.near_duplicate_groups(docs.filter("false")).count() == 0


def test_long_chains_become_one_component(table):
    links = table([(i, i + 1) for i in range(300)] + [(None, 3), (1000, 1001)], "x long, y long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 301)}, 1001: 1000}
