import os

import numpy as np
from pyspark.sql import functions as F

from regiscope.llm import jobs, quality


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = jobs.document_quality(spark, folder).join(labels, "doc_id").filter("held_out").toPandas()
    assert len(found) > 500
    assert (found.predicted == found.quality).mean() > 0.98
    assert found[found.quality == 1].predicted.mean() > 0.99


def test_score_is_the_posterior_of_two_gaussians(table):
    rng = np.random.default_rng(3)
    size = len(quality.STATISTICS)
    rows = [(int(y), *map(float, rng.normal(y, 1 + y, size))) for y in rng.integers(0, 2, 400)]
    data = table(rows, "quality int, " + ", ".join(f"{s} double" for s in quality.STATISTICS))
    model = quality.fit(data, shrinkage=0.0)
    x = np.array([r[1:] for r in rows])
    y = np.array([r[0] for r in rows])
    density = []
    for label in (0, 1):
        own = x[y == label]
        cov, mean = np.cov(own.T, bias=True), own.mean(axis=0)
        away = x - mean
        density.append(
            np.log((y == label).mean())
            - 0.5 * np.linalg.slogdet(cov)[1]
            - 0.5 * np.einsum("ij,jk,ik->i", away, np.linalg.inv(cov), away)
        )
    expected = 1 / (1 + np.exp(density[0] - density[1]))
    assert np.allclose(model.score(x), expected, atol=1e-9)


def test_odd_rows(table):
    # Made-up texts: null, empty, a very long one, repeated rows, a null id.
    docs = table(
        [(1, None, "x"), (2, "", "x"), (3, "word " * 200_000, "x"), (4, "Same.", "x"), (4, "Same.", "x"), (None, "Same.", "x")],
        "doc_id long, text string, score string",
    )
    labels = table([(1, 0), (3, 1), (4, 1), (2, None), (9, 1)], "doc_id long, quality int")
    found = {(r.doc_id, r.score, r.predicted) for r in jobs.quality_of(docs, labels).collect()}
    assert {r[0] for r in found} == {1, 2, 3, 4, None}
    assert all(0 <= r[1] <= 1 for r in found)


def test_one_label_or_none_gives_a_constant(table):
    docs = table([(1, "a b"), (2, "c")], "doc_id long, text string")
    for labels, score in (([], 0.5), ([(1, 1)], 1.0), ([(1, 0)], 0.0)):
        known = table(labels, "doc_id long, quality int")
        stats = quality.text_statistics(docs)
        model = quality.fit(stats.join(known, "doc_id"))
        assert {r.score for r in quality.score(stats, model).collect()} == {score}
    assert jobs.quality_of(docs.filter("false"), table([], "doc_id long, quality int")).count() == 0


def test_held_out_fold_is_a_checksum_of_the_id(table):
    import zlib

    ids = table([(i,) for i in range(50)], "doc_id long")
    for row in ids.select("doc_id", quality.held_out().alias("h"), F.lit(1)).collect():
        assert row.h == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
