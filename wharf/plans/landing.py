"""Landing-folder ingestion: inventory, encoding repair, record tags and incremental loads.

Files land in a folder and may be replaced later by an edited version, so a file version
is a ``(path, modified)`` pair.  Each poll lists the folder without reading content,
anti-joins the listing with the versions already loaded, reads only the new versions as
numbered lines (in byte ranges, so files may be of any size), and commits lines and
versions idempotently:
a batch is keyed by a hash of its version set, so a rerun of the same batch overwrites
instead of appending twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions import decode_mixed, is_latin1, stable_name, timestamp_text
from wharf.sinks.tables import session_setting
from wharf.session import path_exists, read_table
from wharf.sources.files import file_inventory, file_lines

LINE_SCHEMA = "path STRING, modified TIMESTAMP_NTZ, line_no INT, content BINARY"
LOG_SCHEMA = "path STRING, modified TIMESTAMP_NTZ, lines BIGINT, bytes BIGINT, load_id STRING"


# --------------------------------------------------------------------------- row-level jobs

def repair_encoding(lines: DataFrame) -> DataFrame:
    """Decode line bytes as UTF-8 when valid, else Latin-1; one trailing CR removed."""
    return lines.select("path", "modified", "line_no", decode_mixed("content").alias("text"),
                        is_latin1("content").alias("latin1"))


def tag_records(lines: DataFrame, prefix: str = "people_", suffix: str = ".json") -> DataFrame:
    """A stable unique name per landed record from its file, version time and line number."""
    name = stable_name(prefix, suffix, F.col("path"), timestamp_text("modified"), F.col("line_no").cast("string"))
    return lines.select("path", "modified", "line_no", name.alias("name"))


def parse_people_lines(lines: DataFrame) -> DataFrame:
    """People records from decoded lines: skip empty and header lines, split on ';', route by
    the date format and extract id (digits only), surname, first name and date text."""
    text = decode_mixed("content")
    rec = lines.select("path", "modified", "line_no", text.alias("_t")).where(
        (F.col("_t") != "") & ~F.col("_t").startswith("id;"))
    parts = F.split(F.col("_t"), ";", -1)

    def field(i: int):
        return F.when(F.size(parts) >= i, F.element_at(parts, i))

    date = field(4)
    route = (F.when(date.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.lit("dmy"))
             .when(date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.lit("iso"))
             .otherwise(F.lit("unmatched")))
    first = field(1)
    return rec.select("path", "modified", "line_no", route.alias("route"),
                      F.when(first.rlike(r"^[0-9]+\z"), first).try_cast("bigint").alias("id"),
                      field(2).alias("nom"), field(3).alias("prenom"), date.alias("date_text"))


# --------------------------------------------------------------------------- polling

def list_versions(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Current file versions under ``root``: relative path, modification time (also as a number) and size."""
    return file_inventory(spark, root, recursive=True, glob=glob).select(
        "path", F.col("modified").cast("timestamp_ntz").alias("modified"), "size", F.unix_micros("modified").alias("stamp"))


def _load_id(versions: DataFrame) -> str:
    """Deterministic id of a version set (same set → same id), from order-independent
    aggregates (XOR and sum of per-version hashes, count), so no task ever holds the set."""
    h = F.xxhash64(F.col("path"), timestamp_text("modified"))
    row = versions.agg(F.bit_xor(h).alias("x"), F.count(F.lit(1)).alias("n"),
                       F.bit_xor(F.xxhash64(h)).alias("y")).first()
    return f"{row['x'] & 0xFFFFFFFFFFFFFFFF:016x}{row['y'] & 0xFFFF:04x}{row['n']:x}"


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def poll_versions(spark: SparkSession, root: str, target: str, state: str, glob: str | None = None,
                  process=None) -> str | None:
    """Load the lines of new or updated file versions under ``root`` into ``target`` and record
    each loaded version (with its line and byte counts) in ``state``.

    ``state`` is the commit log: a batch's lines (and whatever ``process(lines, load_id)``
    writes) go into the batch's ``load_id`` partition first, and the batch counts only once
    its versions are appended to ``state``.  Readers keep committed batches only, so a batch
    that failed half-way stays invisible and its versions are picked up again by the next
    poll.  A version already committed is never loaded again; a rerun with no new versions
    changes nothing.  Returns the committed ``load_id``, or None when nothing was new."""
    listed = list_versions(spark, root, glob)
    done = _read_or_empty(spark, state, LOG_SCHEMA).select("path", "modified")
    new = listed.join(done, ["path", "modified"], "left_anti").persist()
    try:
        if new.isEmpty():
            return None
        load_id = _load_id(new)
        lines = file_lines(spark, root, new).withColumn("load_id", F.lit(load_id))
        with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            lines.write.mode("overwrite").partitionBy("load_id").parquet(target)
            written = spark.read.schema(f"{LINE_SCHEMA}, load_id STRING").parquet(target).where(F.col("load_id") == load_id)
            if process is not None:
                process(written, load_id)
            counts = written.groupBy("path", "modified").agg(F.count(F.lit(1)).alias("lines"),
                                                             F.sum(F.length("content")).cast("bigint").alias("bytes"))
            log = (new.select("path", "modified").join(counts, ["path", "modified"], "left")  # an empty file is loaded too
                   .fillna(0, ["lines", "bytes"]))
            log.withColumn("load_id", F.lit(load_id)).write.mode("overwrite").partitionBy("load_id").parquet(state)
        return load_id
    finally:
        new.unpersist()


def committed(spark: SparkSession, data: str, state: str) -> DataFrame:
    """Rows of a batch-partitioned output whose batch is committed in ``state``."""
    ids = _read_or_empty(spark, state, LOG_SCHEMA).select("load_id").distinct()
    return spark.read.parquet(data).join(ids, "load_id", "left_semi")


def incremental_file_load(spark: SparkSession, root: str, target: str, state: str,
                          glob: str | None = None) -> DataFrame:
    """One poll of the incremental file load; returns the load log of every version loaded so far."""
    poll_versions(spark, root, target, state, glob)
    return load_log(spark, state)


def loaded_lines(spark: SparkSession, target: str, state: str) -> DataFrame:
    """Every line of every committed file version."""
    return committed(spark, target, state).drop("load_id")


def load_log(spark: SparkSession, state: str) -> DataFrame:
    """Every loaded file version with its line and byte counts."""
    return _read_or_empty(spark, state, LOG_SCHEMA).select("path", "modified", "lines", "bytes")


RECORD_SCHEMA = ("path STRING, modified TIMESTAMP_NTZ, line_no INT, route STRING, id BIGINT, nom STRING, "
                 "prenom STRING, date_text STRING")


def ingest_people_files(spark: SparkSession, root: str, out: str, state: str) -> DataFrame:
    """One poll of the people file flow: list '.csv' files, read each new or changed version
    once, split into records, skip headers and empty lines, route by date format, extract
    the fields, and land the records as Parquet files per route.  Source files are left in
    place.  The records of a batch are landed before the batch is committed, so a failure
    never leaves a committed batch without its records.  Returns every committed record."""
    lines_path = out.rstrip("/") + "_lines"

    def land(lines: DataFrame, load_id: str) -> None:
        records = parse_people_lines(lines).withColumn("load_id", F.lit(load_id))
        records.write.mode("overwrite").partitionBy("route", "load_id").parquet(out)

    poll_versions(spark, root, lines_path, state, glob="*.csv", process=land)
    if not path_exists(spark, out) or not path_exists(spark, state):
        return spark.createDataFrame([], RECORD_SCHEMA)
    return committed(spark, out, state).select("path", "modified", "line_no", "route", "id", "nom", "prenom",
                                               "date_text")


def file_name(path_col: str = "path"):
    """The part of a path after the last '/'."""
    return F.substring_index(F.col(path_col), "/", -1)


def repair_encoding_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return repair_encoding(read_table(spark, source_dir, "landing_files"))


def tag_records_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return tag_records(read_table(spark, source_dir, "landing_files"))
