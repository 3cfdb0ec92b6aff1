"""Write the token ids of documents as flat binary files and read them through memory maps.

Below a folder, ``data/shard=<number>/part=tokens`` holds one file of unsigned
integers, end to end, 2 bytes each where the vocabulary fits and else 4.
``part=documents`` holds one record of 16 bytes for each document in it: its id and
the offset behind its last token, both with 64 bits. All numbers are little-endian.
Documents go through the shards in ascending order of their ids. The table ``index``
lists the shards with the number of tokens before each, a prefix sum over their sizes.

Spark writes and commits the files, so a lost executor leaves no half-written one.
Reading maps them into memory, which needs a folder that every executor has mounted.

Defined results: a null text is an empty one, which still gets an end token. A
document without an id comes first and is listed as ``NO_ID``. Repeated ids keep the
order of the table. Special tokens spelled out in a text become those tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regiscope.llm.bpe import _byte_symbols

#: Bytes of token ids after which a task starts a new shard.
SHARD_BYTES = 64 * 1024 * 1024
#: Documents that a task returns at a time.
READ_DOCUMENTS = 2_000
#: Stands for a missing document id.
NO_ID = -(2**63)
_DOCUMENT = np.dtype([("id", "<i8"), ("end", "<u8")])
#: How byte-level vocabularies of this kind split a text before they merge.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@dataclass
class ByteVocabulary:
    """A byte-level vocabulary, read once on Spark's driver and sent to the tasks."""

    spec: str
    ranks: dict[bytes, int]
    special: dict[str, int]

    @classmethod
    def read(cls, path: str) -> ByteVocabulary:
        with open(path, encoding="utf-8") as file:
            spec = file.read()
        parsed = json.loads(spec)
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        byte_of = {symbol: byte for byte, symbol in enumerate(_byte_symbols())}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in parsed["model"]["vocab"].items() if t not in special}
        return cls(spec, ranks, special)

    def id_type(self, end_id: int) -> np.dtype:
        """The narrowest type that holds every id and leaves the highest byte of ``end_id`` zero."""
        narrow = max(*self.ranks.values(), *self.special.values()) < 1 << 16 and end_id < 1 << 8
        return np.dtype("<u2" if narrow else "<u4")

    def encoder(self):
        """A function from a text to its ids."""
        fast = tiktoken.Encoding("own", pat_str=_PATTERN, mergeable_ranks=self.ranks, special_tokens=self.special)
        library = Tokenizer.from_str(self.spec)

        def encode(text: str) -> np.ndarray:
            try:
                return fast.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # its pattern gives up on runs of many thousand blanks
                return np.array(library.encode(text, add_special_tokens=False).ids, np.uint32)

        return encode


def write_tokens(
    docs: DataFrame, folder: str, vocabulary: ByteVocabulary, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode ``docs`` and write their ids, each document followed by ``end_id``, below a new ``folder``."""
    id_type = vocabulary.id_type(end_id)

    def shard(number: int, parts: list[np.ndarray], ids: list[int]) -> pd.DataFrame:
        documents = np.empty(len(ids), _DOCUMENT)
        documents["id"], documents["end"] = ids, np.cumsum([len(p) for p in parts])
        # The line end that Spark's text writer adds is a zero byte: the last byte of both files, left out here.
        contents = [np.concatenate(parts).tobytes()[:-1], documents.tobytes()[:-1]]
        return pd.DataFrame({"shard": number, "part": ["tokens", "documents"], "content": contents})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = vocabulary.encoder(), np.array([end_id], id_type)
        number, parts, ids, size = TaskContext.get().partitionId() << 24, [], [], 0
        for batch in batches:
            for key, text in zip(batch["id"], batch["text"], strict=True):
                parts.append(np.concatenate((encode(text).astype(id_type), end)))
                ids.append(key)
                size += parts[-1].nbytes
                if size >= SHARD_BYTES:
                    yield shard(number, parts, ids)
                    number, parts, ids, size = number + 1, [], [], 0
        if ids:
            yield shard(number, parts, ids)

    rows = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.monotonically_increasing_id().alias("place"),
    )
    ordered = rows.repartitionByRange("id", "place").sortWithinPartitions("id", "place").select("id", "text")
    shards = ordered.mapInPandas(pack, "shard long, part string, content binary")
    files = shards.select("shard", "part", F.col("content").cast("string").alias("value"))
    files.write.partitionBy("shard", "part").option("lineSep", "\0").text(f"{folder}/data")
    _write_index(docs.sparkSession, folder, id_type)


def _write_index(spark: SparkSession, folder: str, id_type: np.dtype) -> None:
    """List the shards with the number of tokens before each; there is one row for many megabytes of tokens."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{folder}/data")
    place = r"/shard=(\d+)/part=(\w+)/[^/]*$"
    named = files.select("path", "length", F.regexp_extract("path", place, 1).cast("long").alias("shard"), F.regexp_extract("path", place, 2).alias("part"))
    of = lambda part, column: F.max(F.when(F.col("part") == part, F.col(column)))
    shards = named.groupBy("shard").agg(
        of("tokens", "path").alias("tokens"), of("documents", "path").alias("documents"), (of("tokens", "length") / id_type.itemsize).cast("long").alias("n_tokens")
    )
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    based = shards.withColumn("first_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    based.withColumn("id_bytes", F.lit(id_type.itemsize)).write.parquet(f"{folder}/index")


def _mapped(path: str, kind: np.dtype) -> np.ndarray:
    local = path.removeprefix("file:")
    if ":" in local.split("/", 1)[0]:
        raise ValueError(f"{path} can't be mapped into memory: mount its store on every executor")
    return np.memmap("/" + local.lstrip("/"), kind, "r")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: ``id``, ``start`` (the tokens of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are the token ids, end token included, as unsigned little-endian integers of 32 bits.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch.itertuples():
                tokens, documents = _mapped(shard.tokens, np.dtype(f"<u{shard.id_bytes}")), _mapped(shard.documents, _DOCUMENT)
                ends = documents["end"].astype(np.int64)
                starts = np.concatenate(([0], ends[:-1]))
                for at in range(0, len(ends), READ_DOCUMENTS):
                    some = slice(at, at + READ_DOCUMENTS)
                    ids = [tokens[a:b].astype("<u4").tobytes() for a, b in zip(starts[some], ends[some], strict=True)]
                    yield pd.DataFrame(
                        {"id": documents["id"][some], "start": starts[some] + shard.first_token, "n_tokens": ends[some] - starts[some], "ids": ids}
                    )

    index = spark.read.parquet(f"{folder}/index")
    # Each task reads about one shard.
    return index.repartition(max(1, index.count())).mapInPandas(read, "id long, start long, n_tokens long, ids binary")
