import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from regiscope.llm import bpe, jobs


@pytest.fixture(scope="module")
def both(vocabulary_path):
    return bpe.Vocabulary.read(vocabulary_path), Tokenizer.from_file(vocabulary_path)


def own_ids(vocabulary, texts):
    return [ids.tolist() for ids in vocabulary.encode(texts, {}, bpe.Runs.none())[0].split()]


ODD = ["", "aaaa aaa aa", "<|endoftext|>x<|startoftext|> y", "ΑΣ ΣΑΣ", "İstanbul", "é à", "\x1c\x85  x", "don't WE'LL", "١٢٣ ½", "<|endoftext|", "a" * 3000]


def test_odd_texts_match_the_library(both):
    vocabulary, library = both
    ids = own_ids(vocabulary, ODD)
    assert ids == [library.encode(t, add_special_tokens=False).ids for t in ODD]
    assert [vocabulary.decode(i) for i in ids] == [library.decode(i, skip_special_tokens=False) for i in ids]


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.one_of(st.characters(exclude_categories=("Cn", "Cs")), st.sampled_from("aeinst AE'ß́<|>0\n")), max_size=40))
def test_any_text_matches_the_library(both, text):
    vocabulary, library = both
    assert own_ids(vocabulary, [text]) == [library.encode(text, add_special_tokens=False).ids]


def test_documents_match_the_library(spark, both):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    library = both[1]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = jobs.document_tokens(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_odd_rows(table, both):
    docs = table([(1, None, 3), (1, None, 3), (None, "two words", 4)], "doc_id long, text string, ids int")
    encoded = bpe.encode(docs, both[0])
    assert sorted(len(r.ids) for r in encoded.collect()) == [0, 0, 2]
    assert sorted(r.text for r in bpe.decode(encoded, both[0]).collect()) == ["", "", "two</w> words</w>"]
    assert bpe.encode(docs.filter("false"), both[0], decoded=True).count() == 0
