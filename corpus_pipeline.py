"""The corpus pipeline: from raw documents to packed training sequences.

Toxic documents go, then copies and near copies, secrets are blanked out, and what is left is tokenised
and packed.  Each stage takes (spark, docs, source_dir) and returns a table; all but the last return
the columns of ``documents``.  :func:`run` stores each stage's table before the next one reads it, so a
lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.bpe import vocabulary_path
from wharf.llm.exact_dedup import drop_copies
from wharf.llm.ngram_join import drop_near_duplicates
from wharf.llm.packing import pack_documents
from wharf.llm.secret_scan import learn_ratio, redact
from wharf.llm.toxicity import without_toxic
from wharf.session import read_table, work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from ``labels``, doesn't reject."""
    return without_toxic(docs, read_table(spark, source_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def blank_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and n_chars kept in step with the text."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redact(docs, learn_ratio(docs)).withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), length))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pieces of documents and their places in sequences of 2,048 tokens."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("secrets", blank_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    docs = read_table(spark, source_dir, "documents")
    folder = work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
