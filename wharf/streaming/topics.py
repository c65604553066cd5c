"""Streaming jobs over topic records: consume, archive, count words, fan out.

A topic record is ``(topic, partition, offset, key, value, ts)``.  In production the
stream comes from Kafka (:func:`read_kafka`); :func:`read_topic_folder` reads the same
records from a folder of Parquet files, which is how the jobs run without a broker.
Every sink is checkpointed, so a stopped query resumes after the last committed batch:
file sinks commit exactly once, and ``foreachBatch`` sinks overwrite the partition of
their batch id, so a retried batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wharf.operators import text
from wharf.sinks.tables import session_setting

TOPIC_SCHEMA = "topic STRING, partition INT, offset BIGINT, key STRING, value STRING, ts TIMESTAMP_NTZ"
RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value", "ts"]


def read_kafka(spark: SparkSession, servers: str, topics: Sequence[str], starting: str = "earliest",
               group: str | None = None) -> DataFrame:
    """Subscribe to Kafka topics (needs the Kafka connector); key and value decoded as text."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics)).option("startingOffsets", starting))
    if group:
        reader = reader.option("kafka.group.id", group)
    return decode_kafka(reader.load())


def decode_kafka(df: DataFrame) -> DataFrame:
    """Kafka's source columns → topic records with text key and value."""
    return df.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                     F.col("value").cast("string").alias("value"),
                     F.col("timestamp").cast("timestamp_ntz").alias("ts"))


def read_topic_folder(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records arriving as Parquet files in a folder (oldest files first)."""
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(*RECORD_COLUMNS)


def run(query: StreamingQuery) -> None:
    """Wait for a started query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def consume_topic(records: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land every record once, as stored, into a Parquet sink."""
    w = records.select(*RECORD_COLUMNS).writeStream.format("parquet").option("path", sink).option(
        "checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()


def archive_topic(records: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Archive records as Parquet files partitioned by topic and day of ``ts``.

    Each micro-batch is clustered by (topic, day) over all cores before the write, so a day
    is written by one task as one file per batch instead of one small file per task, and the
    many day folders are written in parallel."""
    cores = records.sparkSession.sparkContext.defaultParallelism
    out = records.select(*RECORD_COLUMNS, F.to_date("ts").alias("day")).repartition(cores, "topic", "day")
    w = (out.writeStream.format("parquet").partitionBy("topic", "day").option("path", sink)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def word_counts(records: DataFrame, topic: str | None = "lines", delimiter: str = " ") -> DataFrame:
    """Running counts of words split at every ``delimiter`` (empty pieces dropped)."""
    if topic is not None:
        records = records.where(F.col("topic") == topic)
    return text.token_count(records, delimiter, name="word")


def stream_word_count(records: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                      every: str = "1 second", output_mode: str = "complete") -> StreamingQuery:
    """Running word count with a checkpoint.

    ``complete`` (the default) replaces the stored table with every count on each trigger,
    which is idempotent but rewrites the whole vocabulary.  ``update`` writes only the words
    whose counts changed, into the batch's own ``batch_id`` partition (overwritten if the
    batch is retried); :func:`current_word_counts` reads the latest count per word.  Use it
    when the vocabulary is large."""
    counts = word_counts(records)

    def replace_all(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        with session_setting(batch.sparkSession, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").partitionBy("batch_id")
             .parquet(table_path))

    sink = replace_all if output_mode == "complete" else write_changes
    w = counts.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=every)
    return w.start()


def current_word_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Latest count per word from an update-mode word-count table."""
    changes = spark.read.parquet(table_path)
    return changes.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))


def stream_fan_out(records: DataFrame, archive: str, key_counts: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Send every batch to two sinks: an archive of records and per-key record counts.

    Both writes go to the batch's own ``batch_id`` partition with dynamic overwrite, so a
    retried batch replaces what its first attempt wrote.  The batch is persisted so the
    two writes read the source once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
                (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
                 .partitionBy("batch_id").parquet(archive))
                (batch.groupBy("key").agg(F.count(F.lit(1)).alias("records")).withColumn("batch_id", F.lit(batch_id))
                 .write.mode("overwrite").partitionBy("batch_id").parquet(key_counts))
        finally:
            batch.unpersist()

    w = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def total_key_counts(spark: SparkSession, key_counts: str) -> DataFrame:
    """Records per key over every batch written to the key-count sink."""
    return spark.read.parquet(key_counts).groupBy("key").agg(F.sum("records").cast("bigint").alias("records"))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines read from a TCP socket (one column ``value``); for demos, not fault tolerant."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def socket_word_count(lines: DataFrame, every: str = "1 second") -> StreamingQuery:
    """Running word count of socket lines printed in full every ``every`` to the console."""
    counts = text.token_count(lines, " ", name="word")
    return counts.writeStream.outputMode("complete").format("console").trigger(processingTime=every).start()


def publish_records(df: DataFrame, servers: str, topic: str) -> None:
    """Write ``key``/``value`` text records to a Kafka topic (needs the Kafka connector)."""
    (df.select(F.col("key").cast("string"), F.col("value").cast("string")).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def publish_stream(df: DataFrame, servers: str, topic: str, checkpoint: str,
                   available_now: bool = False) -> StreamingQuery:
    """Continuously publish ``key``/``value`` text records of a streaming DataFrame to a Kafka
    topic (needs the Kafka connector); the checkpoint makes restarts resume where they left."""
    w = (df.select(F.col("key").cast("string"), F.col("value").cast("string")).writeStream.format("kafka")
         .option("kafka.bootstrap.servers", servers).option("topic", topic)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()


def publish_to_folder(df: DataFrame, path: str, partitions: int = 8) -> None:
    """Write keyed records to a topic folder: one sub-folder per partition, every record of a
    key in the partition chosen by the key's hash (NULL keys spread round-robin)."""
    part = F.when(F.col("key").isNull(), F.spark_partition_id() % partitions).otherwise(
        F.pmod(F.xxhash64("key"), F.lit(partitions))).cast("int")
    df.select("key", "value", part.alias("partition")).write.mode("overwrite").partitionBy("partition").parquet(path)
