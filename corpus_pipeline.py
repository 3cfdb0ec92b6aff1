"""Prepare a document table for training in five stages.

Poor documents go, one document of each group of near duplicates stays,
documents that hold benchmark passages go, personal data are replaced, and the
rest is encoded. Each stage takes the session, the documents that the stage
before it kept, and the folder with the other tables (``labels`` and
``benchmark``). Between stages the documents are written as Parquet, so a lost
executor never costs more than the stage at hand.

Every stage keeps the columns of the documents, only the last returns token ids.
Documents are judged row by row, so missing and repeated ids do no harm: of near
duplicates, the row with the smallest id stays, and one without an id only if none has one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope.llm import bpe, decontaminate, jobs, quality, simhash, surrogates
from regiscope.session import work_dir
from regiscope.sources.sinks import materialise


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    known = jobs.read_table(spark, folder, "labels").select("doc_id", "quality").filter(~quality.held_out())
    labelled = quality.text_statistics(docs.join(known.select("doc_id").distinct(), "doc_id", "left_semi"))
    good = quality.scorer(quality.fit(labelled.join(known, "doc_id")))
    return docs.filter(good("text") >= jobs.QUALITY_THRESHOLD)


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a ``row`` of their own, kept in the checkpoint folder so that retries see the same numbers."""
    return materialise(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id."""
    rows = _numbered(docs)
    groups = simhash.near_duplicate_groups(rows.select("row", "doc.text"), shingle_words=4, max_distance=4, id_col="row")
    ids = rows.select("row", "doc.doc_id").join(groups.select("row", "component_id"), "row")
    first = ids.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row"))["row"].alias("row"))
    return rows.join(first, "row", "left_semi").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    rows = _numbered(docs)
    found = decontaminate.contaminated_documents(rows.select("row", "doc.text"), jobs.read_table(spark, folder, "benchmark"), id_col="row")
    return rows.join(found, "row", "left_anti").select("doc.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by surrogates."""
    return surrogates.replace_personal_data(docs, jobs.surrogate_key(spark))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts: one row per document with its token ids."""
    return bpe.encode(docs, bpe.Vocabulary.read(bpe.default_vocabulary()))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs, out = jobs.read_table(spark, folder, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/stage-{number}")
        docs = spark.read.parquet(f"{out}/stage-{number}")
    return docs
