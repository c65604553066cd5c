"""Streaming jobs over watched folders: stay extracts, people feeds, enrichment."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from wharf.plans.stays import STAY_COLUMNS, enrich_with_facility, load_stays
from wharf.sinks.tables import session_setting
from wharf.sources.delimited import DISTINCT_EMPTY

STAGING_SCHEMA = ("num_hospitalisation BIGINT, id_patient BIGINT, identifiant_organisation STRING, "
                  "code_diagnostic STRING, suite_diagnostic_consultation STRING, date_entree STRING, "
                  "jour_hospitalisation INT, source_file STRING, line_no INT")


def watch_staging(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stay extract files (';' with a header) arriving in ``folder``, read once each, oldest first."""
    reader = spark.readStream.schema(STAGING_SCHEMA).options(header=True, sep=";", latestFirst=False,
                                                             **DISTINCT_EMPTY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(folder)


def stream_stays(staging: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append stays from arriving extract files to the fact, partitioned by year.

    The file sink and checkpoint make each file's rows land exactly once across restarts."""
    w = (load_stays(staging).select(*STAY_COLUMNS).repartition("year").writeStream.format("parquet").partitionBy("year")
         .option("path", table_path).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def stream_enrich(stays: DataFrame, facilities: DataFrame, sink: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Enrich arriving stay records with facility name and region from a static dimension."""
    out = enrich_with_facility(stays, facilities)
    w = out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def watch_text(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Lines of text files arriving in ``folder`` (column ``value``) with their source file."""
    reader = spark.readStream.format("text")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder).select("value", F.col("_metadata.file_path").alias("source"))


class Merging(StatefulProcessor):
    """Holds back lines until enough are there for a file, or until they have waited long enough."""

    def __init__(self, least: int, most: int, wait_ms: int):
        self.least, self.most, self.wait_ms = least, most, wait_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle, self.waiting = handle, handle.getListState("waiting", "value binary")

    def held(self) -> list[bytes]:
        return [bytes(row[0]) for row in self.waiting.get()] if self.waiting.exists() else []

    def files(self, lines: list[bytes]) -> pd.DataFrame:
        """One row per file: its lines, joined."""
        return pd.DataFrame({"value": [b"\n".join(lines[at:at + self.most]) for at in range(0, len(lines), self.most)]}, dtype=object)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        lines, new = self.held(), not self.waiting.exists()
        for batch in rows:
            lines += batch["value"].tolist()
            whole = len(lines) // self.most * self.most
            yield self.files(lines[:whole])
            lines = lines[whole:]
        if len(lines) >= self.least:
            yield self.files(lines)
            lines = []
        if lines:
            self.waiting.put([(line,) for line in lines])
            if new:
                self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.wait_ms)
        else:
            self.waiting.clear()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield self.files(self.held())
        self.waiting.clear()

    def close(self) -> None:
        pass


def merge_batches(lines: DataFrame, sink: str, checkpoint: str, min_records: int = 3, max_records: int = 1000,
                  wait_seconds: float = 60, lanes: int = 8, every: str = "10 seconds") -> StreamingQuery:
    """Pack arriving records into newline-joined text files of ``min_records`` to ``max_records`` lines.

    Lines too few for a file wait in keyed state, which the checkpoint keeps over restarts, and are written
    after ``wait_seconds`` however few they are.  Lines are dealt out to ``lanes`` by their hash; each lane
    fills files of its own, so no task sees all lines.  Their bytes stay as they are, whatever the encoding."""
    spark = lines.sparkSession
    dealt = lines.select(F.col("value").cast("binary").alias("value"), F.pmod(F.xxhash64("value"), F.lit(lanes)).alias("lane")).groupBy("lane")
    merged = dealt.transformWithStateInPandas(Merging(min_records, max_records, int(wait_seconds * 1000)), "value binary", "append", "processingTime")
    with session_setting(spark, "spark.sql.streaming.stateStore.providerClass",
                         "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"):
        return (merged.select(F.col("value").cast("string")).writeStream.format("text").option("path", sink).option("checkpointLocation", checkpoint)
                .option("maxRecordsPerFile", 1).trigger(processingTime=every).start())
