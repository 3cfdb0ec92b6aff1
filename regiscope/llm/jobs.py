"""Jobs that apply the corpus operators to whole tables.

Each function takes the session and the folder that holds the tables, and
returns one row per document, page, conversation or match. Full outputs (texts,
spans, archives) come from the operators themselves; some jobs reduce them to
counts and digests, so that results can be compared between runs.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope.llm import (
    bpe,
    chat,
    decontaminate,
    html_text,
    neighbours,
    phrases,
    quality,
    repeats,
    simhash,
    surrogates,
    token_files,
    turn_repair,
    warc,
)
from regiscope.session import work_dir
from regiscope.sources.sinks import materialise

#: Documents with a lower score count as poor.
QUALITY_THRESHOLD = 0.3
#: Names the setting with the secret key that surrogates are drawn with.
SURROGATE_KEY_CONF = "regiscope.surrogate.key"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quality_of(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``docs``, learning from the labelled ones outside the held-out fold."""
    statistics = materialise(quality.text_statistics(docs))
    known = labels.select("doc_id", "quality").filter(~quality.held_out())
    model = quality.fit(statistics.join(known, "doc_id"))
    return quality.score(statistics, model).select(
        "doc_id",
        quality.held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document: held-out flag, score and predicted label."""
    return quality_of(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=4, max_distance=4)
    return found.select("doc_id", simhash.hex_digits("fingerprint").alias("fingerprint"), "component_id")


def document_tokens(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    vocabulary = bpe.Vocabulary.read(vocabulary_path or bpe.default_vocabulary())
    found = bpe.encode(read_table(spark, folder, "documents"), vocabulary, decoded=True)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def surrogate_key(spark: SparkSession) -> str:
    """The session's surrogate key. If none is set, a random one that only this session knows."""
    key = spark.conf.get(SURROGATE_KEY_CONF, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(SURROGATE_KEY_CONF, key)
    return key


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with personal data replaced by surrogates."""
    return surrogates.replace_personal_data(read_table(spark, folder, "documents"), surrogate_key(spark))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items found."""
    return decontaminate.contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back and reduce each to counts and digests."""
    turns = chat.format_turns(chat.canonical_turns(conversations))
    return chat.conversation_digests(turns).withColumnRenamed("conversation", "conv_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, read these back and list their records."""
    archives = work_dir(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archives)
    number = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1)
    return warc.read_archives(spark, archives, payloads=False).select(
        number("record_id").try_cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        number("refers_to").try_cast("long").alias("refers_to"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    found = repeats.remove_repeats(read_table(spark, folder, "documents"), least_bytes=50)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    found = html_text.extract_text(read_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and digest of every conversation in ``conversations`` (conv_id), also of those without turns."""
    found = turn_repair.repair_summary(turn_repair.repair_turns(turns))
    known = conversations.select("conv_id").distinct().join(found, F.col("conv_id").eqNullSafe(F.col("conversation")), "left")
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return known.select("conv_id", *(F.coalesce(c, empty.get(c, F.lit(0).cast("long"))).alias(c) for c in found.columns[1:]))


def document_token_files(spark: SparkSession, folder: str, vocabulary_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the token ids of all documents as flat files, read these back and list the documents in them."""
    files = work_dir(spark, "tokens")
    vocabulary = token_files.ByteVocabulary.read(vocabulary_path or token_files.default_vocabulary())
    token_files.write_tokens(read_table(spark, folder, "documents"), files, vocabulary, end_id)
    found = token_files.read_tokens(spark, files).withColumn("doc_id", F.when(F.col("id") != token_files.NO_ID, F.col("id")))
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together far more often than by chance."""
    return phrases.mine_phrases(read_table(spark, folder, "documents"), least=10, top=2000)
