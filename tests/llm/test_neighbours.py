import numpy as np
from pyspark.sql import functions as F

from regiscope.llm import neighbours

SCHEMA = "vec_id long, embedding array<double>, id int, bucket string"


def found_by(table, rows, is_query, k=10):
    vectors = table([(*row, 0, "") for row in rows], SCHEMA)
    found = {}
    for r in neighbours.nearest_neighbours(vectors, is_query, k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    return found


def test_finds_nearly_all_nearest_vectors(table):
    # Made-up vectors around common centres.
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(20, 48))[rng.integers(0, 20, 2000)] + 0.7 * rng.normal(size=(2000, 48))
    found = found_by(table, [(i, v.tolist()) for i, v in enumerate(vectors)], F.col("vec_id") % 40 == 0)
    hits = 0
    for query in range(0, 2000, 40):
        exact = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        best = sorted((s, i) for i, s in enumerate(exact.tolist()) if i != query)[:10]
        hits += len({i for _, i in best} & {i for _, i in found[query]})
        assert found[query] == sorted(found[query])
        assert all(abs(score - exact[i]) < 1e-12 for score, i in found[query])
    assert hits >= 0.9 * 500


def test_small_tables_give_all_candidates(table):
    # Made-up, unrelated vectors.
    for size, count in ((48, 8), (48, 14), (1, 5)):
        vectors = np.random.default_rng(5).normal(size=(count, size))
        found = found_by(table, [(i, v.tolist()) for i, v in enumerate(vectors)], F.lit(True))
        assert {query: len({i for _, i in near}) for query, near in found.items()} == dict.fromkeys(range(count), min(10, count - 1))


def test_odd_vectors_and_ties(table):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), *((i, [1.0, 0.0]) for i in range(20, 2, -1)), (30, [0.0, 0.0]), (31, None)]
    rows += [(32, [nan, 1.0]), (33, [inf, 1.0]), (34, [None, 1.0]), (35, []), (None, [1.0, 0.0]), (36, [1.0, 0.0, 0.0])]
    assert found_by(table, rows, F.lit(True), k=3) == {
        **{i: [(0.0, j) for j in (0, 3, 4, 5) if j != i][:3] for i in (0, *range(3, 21))}
    }
    assert found_by(table, [], F.lit(True)) == {}
