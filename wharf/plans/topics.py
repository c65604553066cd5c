"""Batch text jobs over topic records: word counts, token counts, top words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.operators import text
from wharf.session import read_table, work_path
from wharf.sinks import write_text


def word_count_lines(spark: SparkSession, counts: DataFrame, path: str) -> DataFrame:
    """Write word counts as 'word<TAB>count' text lines and return them parsed back."""
    write_text(counts, path, "word", "count", sep="\t")
    line = r"(?s)^(.*)\t([0-9]+)\z"
    return spark.read.text(path).select(F.regexp_extract("value", line, 1).alias("word"),
                                        F.regexp_extract("value", line, 2).cast("bigint").alias("count"))


def word_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word counts over every topic value, written as text lines."""
    counts = text.word_count(read_table(spark, source_dir, "topic_records"))
    return word_count_lines(spark, counts, work_path(spark, "word_count"))


def token_count_job(spark: SparkSession, source_dir: str, delimiter: str = " ") -> DataFrame:
    return text.token_count(read_table(spark, source_dir, "topic_records"), delimiter)


def top_words_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return text.top_words(read_table(spark, source_dir, "topic_records"), 3)
