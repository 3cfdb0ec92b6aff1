import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from regiscope.llm import jobs, token_files


@pytest.fixture(scope="module")
def vocabulary():
    return token_files.ByteVocabulary.read(token_files.default_vocabulary())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(token_files.default_vocabulary())


def listed(library, rows, end_id=2):
    """What the files should hold: id, start, tokens."""
    found, start = [], 0
    for key, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, end_id]
        found.append((key, start, ids))
        start += len(ids)
    return found


def read(spark, folder):
    rows = token_files.read_tokens(spark, folder).orderBy("start").collect()
    assert all(len(r.ids) == 4 * r.n_tokens for r in rows)
    return [(r.id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in rows]


def test_all_documents_match_the_library(spark, library, small_documents):
    rows = jobs.document_token_files(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).collect()
    texts = sorted((r.doc_id, r.text) for r in small_documents.collect())
    wanted = [(key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for key, start, ids in listed(library, texts)]
    assert sorted(map(tuple, rows)) == wanted


# Made up: missing and repeated ids, special tokens, control characters and a very long run of blanks.
ODD = [(None, "no id"), (3, None), (3, "<|endoftext|> a"), (3, "x" + " " * 1_000_000 + "x"), (7, "\x1c\x85  ​ é"), (-4, "")]


@pytest.mark.parametrize("end_id, shard_bytes, width", [(2, 1, 2), (2, 1 << 20, 2), (50256, 100, 4)])
def test_odd_rows_in_small_shards(spark, table, scratch, monkeypatch, vocabulary, library, end_id, shard_bytes, width):
    monkeypatch.setattr(token_files, "SHARD_BYTES", shard_bytes)
    docs = table([(*row, 1) for row in ODD], "doc_id long, text string, id int").coalesce(1)
    token_files.write_tokens(docs, scratch + "/tokens", vocabulary, end_id)
    ordered = sorted(ODD, key=lambda row: token_files.NO_ID if row[0] is None else row[0])
    wanted = [(token_files.NO_ID if key is None else key, start, ids) for key, start, ids in listed(library, ordered, end_id)]
    assert read(spark, scratch + "/tokens") == wanted
    sizes = [os.path.getsize(f.tokens.removeprefix("file:")) for f in spark.read.parquet(scratch + "/tokens/index").collect()]
    assert sum(sizes) == width * sum(len(ids) for _, _, ids in wanted)


def test_empty_table(spark, table, scratch, vocabulary):
    token_files.write_tokens(table([], "doc_id long, text string"), scratch + "/tokens", vocabulary, 2)
    assert read(spark, scratch + "/tokens") == []
