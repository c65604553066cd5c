"""Generic streaming building blocks: file sources, record splitting and emission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def stream_files(spark: SparkSession, folder: str, fmt: str = "text", schema: str | None = None,
                 glob: str | None = None, max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """Watch a folder: each new file is read once (tracked in the query checkpoint) and left
    in place; the source file of every row comes along as ``source``."""
    reader = spark.readStream.format(fmt).options(**options)
    if schema:
        reader = reader.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).withColumn("source", F.col("_metadata.file_path"))


def stream_split_records(spark: SparkSession, folder: str, header: bool = False, glob: str | None = None,
                         header_prefix: str | None = None) -> DataFrame:
    """One record per line of arriving text files; with ``header`` the header line of each
    file (recognized by ``header_prefix``) is dropped."""
    lines = stream_files(spark, folder, "text", glob=glob)
    if header and not header_prefix:
        raise ValueError("header lines are recognized by header_prefix")
    if header:
        lines = lines.where(~F.col("value").startswith(header_prefix))
    return lines


def stream_emit(df: DataFrame, mode: str = "complete", trigger: str | None = "1 second", sink: str = "console",
                checkpoint: str | None = None, **options) -> StreamingQuery:
    """Start a streaming query: output mode, trigger interval (None = as fast as possible,
    'available' = process what is there and stop), sink and checkpoint."""
    w = df.writeStream.outputMode(mode).format(sink).options(**options)
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    if trigger == "available":
        w = w.trigger(availableNow=True)
    elif trigger:
        w = w.trigger(processingTime=trigger)
    return w.start()
