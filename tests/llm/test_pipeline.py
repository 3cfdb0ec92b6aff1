import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"


@pytest.fixture()
def corpus(table, scratch):
    """Made-up documents: good and poor ones, a near copy, a benchmark passage, an e-mail address, and odd rows."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice(("an", "be", "ti", "or", "st", "e")) for _ in range(rng.randrange(1, 5)))
    good = lambda size=120: " ".join(word() for _ in range(size)).capitalize() + "."
    poor = lambda: " ".join(rng.choice(("BUY", "$$$", "NOW!!!", "99%")) for _ in range(120))
    texts = {i: good() for i in range(60)} | {100 + i: poor() for i in range(30)}
    passage = good(30)
    texts |= {200: texts[3], 201: texts[4] + " end", 202: f"{good()} {passage} {good()}", 203: good() + " write to a.b@c.org soon"}
    rows = [(i, text) for i, text in texts.items()] + [(None, texts[5] + " " + good()), (300, good(3000))]
    table([(i, t, None, "s", len(t), 0.0) for i, t in rows], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 100), 0) for i in texts if i < 200]
    table(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    table([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_each_stage_takes_effect(spark, corpus):
    docs, kept = spark.read.parquet(f"{corpus}/documents.parquet"), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus)
        assert docs.columns == columns
        kept.append({r.doc_id: r.text for r in docs.collect()})
    after_quality, after_copies, after_benchmark, after_surrogates = kept
    clean = {*range(60), 300, None}
    assert after_quality.keys() == clean | {200, 201, 202, 203}
    assert after_copies.keys() == clean | {202, 203}
    assert after_benchmark.keys() == after_surrogates.keys() == clean | {203}
    assert "a.b@c.org" not in after_surrogates[203]
    assert all(after_surrogates[i] == after_quality[i] for i in clean)


def test_run_encodes_what_is_left(spark, corpus):
    found = corpus_pipeline.run(spark, corpus)
    assert found.count() == 63 and found.filter("size(ids) = 0").count() == 0


def test_empty_table_and_empty_texts(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.filter("false"), corpus).count() == 0
        odd = docs.limit(2).selectExpr("doc_id", "cast(null as string) text", "lang", "source", "n_chars", "score")
        assert stage(spark, odd.union(odd), corpus).count() >= 0


def test_rows_are_judged_one_by_one(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    passage = spark.read.parquet(f"{corpus}/benchmark.parquet").first().text
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = [(None, f"{texts[1]} {passage}"), (7, f"{texts[2]} {passage}"), (7, texts[6]), (8, texts[6]), (None, texts[6]), (None, texts[9]), (None, texts[9])]
    made = spark.createDataFrame([(i, t, None, "s", 1, 0.0) for i, t in rows], SCHEMA)
    left = corpus_pipeline.drop_contaminated(spark, made, corpus)
    assert sorted((str(r.doc_id), r.text) for r in left.collect()) == sorted((str(i), t) for i, t in rows[2:])
    left = corpus_pipeline.drop_near_duplicates(spark, left, corpus)
    assert sorted((str(r.doc_id), r.text) for r in left.collect()) == sorted([("7", texts[6]), ("None", texts[9])])
