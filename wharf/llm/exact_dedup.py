"""Exact deduplication of documents by a tree merge of digest runs, in DataFrame operations alone.

Every document belongs to one of ``runs`` runs, by a hash of its identifier.  A run is a table of
(digest, smallest identifier, members).  In each round, runs whose numbers differ in the next bit
exchange and merge their entries, as in a binomial tree, until one run is left; within a run, Spark
deals the entries out by digest, so no task holds a whole run.  The result travels back down to the
first round's entries, where the documents meet it by (run, digest): a text that a third of all
documents share is spread over all runs there, and it is one entry per run in every merge.

Entries merge only if SHA-256, length and a second, independent hash all agree, at every level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.groups import run_of
from wharf.session import cut_lineage, read_table

ROUNDS = 6
_PROOF = ["digest", "length", "second"]


def normalised(text: Column) -> Column:
    """Text with each run of ASCII white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def merge_runs(entries: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Merge runs 0 to 2**rounds - 1 pairwise into one: smallest identifier and members per digest."""
    for _ in range(rounds):
        entries = (entries.withColumn("run", F.shiftright("run", 1)).groupBy("run", *_PROOF)
                   .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    return entries.drop("run")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept, text_sha256.

    Of equal normalised texts the row with the smallest identifier stays.  NULL texts are equal to
    empty ones.  Identifiers are expected to be unique: rows that share one are counted each, but
    share a verdict.  A NULL identifier never wins over another one.  Other columns are not read, so
    their names don't matter; an empty table gives an empty result.
    """
    text = normalised(F.col(text_col))
    digests = cut_lineage(
        docs.select(F.col(id_col).alias("id"), text.alias("text"))
        .select("id", run_of("id", 2 ** rounds).alias("run"), F.unhex(F.sha2("text", 256)).alias("digest"),
                F.octet_length("text").alias("length"), F.xxhash64("text").alias("second")))
    runs = digests.groupBy("run", *_PROOF).agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    verdict = runs.select("run", *_PROOF).join(merge_runs(runs, rounds), _PROOF)
    return (digests.join(verdict, ["run", *_PROOF])
            .select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with their columns and texts unchanged: one row of each group of equal texts.

    Rows are told apart by identifier and text, so rows that share an identifier, or have none, lose only
    copies; of rows equal in both, one stays.
    """
    key = lambda digest: F.concat_ws(":", digest, F.col(id_col).cast("string"))  # without an identifier, the digest alone
    gone = exact_groups(docs, id_col, text_col).where(~F.col("kept")).select(key(F.col("text_sha256")).alias("__key")).distinct()
    keyed = docs.withColumn("__key", key(F.sha2(normalised(F.col(text_col)), 256)))
    return keyed.join(gone, "__key", "left_anti").dropDuplicates(["__key"]).select(*docs.columns)


def exact_dedup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact groups of all documents."""
    return exact_groups(read_table(spark, source_dir, "documents"))
