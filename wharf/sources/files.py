"""Files as tables: listings of whole folder trees, and the numbered lines of files of any size.

Both work on the file system that the path names (local or mounted folders, HDFS, object stores), inside
tasks: folders are walked in parallel, and files are read in byte ranges, so no task holds a whole file.
"""

from __future__ import annotations

import fnmatch
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.window import Window

LISTING_SCHEMA = "path STRING, name STRING, size BIGINT, modified TIMESTAMP"
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
WALKS = 64
BLOCK_BYTES = 64 << 20
PIECE_BYTES = 1 << 20


def open_path(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system behind a qualified path, and the path on it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(uri)


class Folder(InputPartition):
    """One folder to list: with all folders below it, or its own files alone."""

    def __init__(self, path: str, recursive: bool):
        self.path, self.recursive = path, recursive


class FolderReader(DataSourceReader):
    def __init__(self, root: str, recursive: bool):
        self.root, self.recursive = root, recursive

    def partitions(self) -> list[Folder]:
        """Go down from the root until there are folders enough to walk in parallel."""
        system, root = open_path(self.root)
        if not self.recursive:
            return [Folder(root, False)]
        above, level = [], [root]
        while level and len(level) < WALKS:
            below = [i.path for folder in level for i in system.get_file_info(fs.FileSelector(folder)) if i.type == fs.FileType.Directory]
            above, level = above + level, below
        return [Folder(path, False) for path in above] + [Folder(path, True) for path in level]

    def read(self, partition: Folder) -> Iterator[tuple]:
        system, root = open_path(self.root)
        for info in system.get_file_info(fs.FileSelector(partition.path, recursive=partition.recursive)):
            if info.type == fs.FileType.File:
                yield "/" + info.path[len(root):].lstrip("/"), info.base_name, info.size, EPOCH + timedelta(microseconds=stamp_of(info))


class FolderTree(DataSource):
    """``spark.read.format("folder_tree").load(root)``: one row per file."""

    @classmethod
    def name(cls) -> str:
        return "folder_tree"

    def schema(self) -> str:
        return LISTING_SCHEMA

    def reader(self, schema) -> FolderReader:
        return FolderReader(self.options["path"], self.options.get("recursive", "true") == "true")


def stamp_of(info: fs.FileInfo) -> int:
    """The modification time in microseconds since 1970."""
    return info.mtime_ns // 1000


def file_inventory(spark: SparkSession, root: str, recursive: bool = True, glob: str | None = None) -> DataFrame:
    """One row per file under ``root``: path relative to the root, name, size and modification time.

    Every file counts, also an empty one or one whose name begins with ``_`` or ``.``.  No file is read, and
    folders are not rows.  ``glob`` keeps the files whose name it matches, case included."""
    spark.dataSource.register(FolderTree)
    files = spark.read.format("folder_tree").option("recursive", str(recursive).lower()).load(qualified_root(spark, root))
    return files.where(F.col("name").rlike(fnmatch.translate(glob).replace("\\Z", "\\z"))) if glob else files


def qualified_root(spark: SparkSession, root: str) -> str:
    """The folder as file listings spell it: qualified with the file system of the session's
    Hadoop configuration (``file:/…`` locally, ``hdfs://…`` or an object store on a cluster),
    without a trailing slash."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString().rstrip("/")


def open_version(root: str, path: str, stamp: int) -> pa.NativeFile:
    """Open one version of a file; raises if another has taken its place."""
    system, base = open_path(root)
    full = base.rstrip("/") + path
    if stamp_of(system.get_file_info(full)) != stamp:
        raise RuntimeError(f"{path} changed while it was read; read the folder again for the new version")
    return system.open_input_file(full)


def block_pieces(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The bytes of a block in pieces of bounded size."""
    for at in range(start, end, PIECE_BYTES):
        yield file.read_at(min(PIECE_BYTES, end - at), at)


def lines_of_block(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The lines that begin in a block, without their line feeds; the last may end in a later block."""
    size, at, begins, parts = file.size(), start, start, []
    inside = start > 0 and file.read_at(1, start - 1) != b"\n"  # within a line of the block before
    while at < size:
        piece = file.read_at(min(PIECE_BYTES, size - at), at)
        at += len(piece)
        *ended, tail = piece.split(b"\n")
        for part in ended:
            line = b"".join([*parts, part])
            if not inside:
                yield line
            begins, parts, inside = begins + len(line) + 1, [], False
            if begins >= end:
                return
        parts.append(tail)
    if not inside and any(parts):
        yield b"".join(parts)


def file_lines(spark: SparkSession, root: str, versions: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """path, modified, line_no (from 1) and content of every line of the given file versions.

    ``versions`` has path, modified, size and stamp (microseconds since 1970) of files below ``root``.  Each file is dealt out in
    blocks of ``block_bytes``.  A first pass counts the lines that begin in each block, running totals over a
    file's blocks give the number of each block's first line, and a second pass reads the lines: their bytes
    are never shuffled.  A file that was replaced since the listing ends the job with an error."""
    base = qualified_root(spark, root)
    blocks = (versions.where("size > 0")
              .select("path", "modified", "stamp", "size", F.explode(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / block_bytes))).alias("block"))
              .select("path", "modified", "stamp", (F.col("block") * block_bytes).alias("start"),
                      F.least("size", (F.col("block") + 1) * block_bytes).alias("end")))
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    blocks = blocks.repartition(parts, "path", "start")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = []
            for row in batch.to_pylist():
                with open_version(base, row["path"], row["stamp"]) as file:
                    begins = row["start"] == 0 or file.read_at(1, row["start"] - 1) == b"\n"
                    feeds = sum(piece.count(b"\n") for piece in block_pieces(file, row["start"], row["end"]))
                    counts.append(begins + feeds - (file.read_at(1, row["end"] - 1) == b"\n"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], names=[*batch.schema.names, "lines"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, row in enumerate(batch.to_pylist()):
                with open_version(base, row["path"], row["stamp"]) as file:
                    number, held, size = row["before"], [], 0
                    for line in lines_of_block(file, row["start"], row["end"]):
                        held.append(line)
                        size += len(line)
                        if size > PIECE_BYTES or len(held) == 10000:
                            yield numbered(batch, at, number, held)
                            number, held, size = number + len(held), [], 0
                    yield numbered(batch, at, number, held)

    def numbered(batch: pa.RecordBatch, at: int, before: int, lines: list[bytes]) -> pa.RecordBatch:
        same = batch.select(["path", "modified"]).take(pa.array([at] * len(lines), pa.int64()))
        return pa.RecordBatch.from_arrays([*same.columns, pa.array(range(before + 1, before + len(lines) + 1), pa.int32()), pa.array(lines, pa.binary())],
                                          names=["path", "modified", "line_no", "content"])

    kind = versions.schema["modified"].dataType.simpleString()
    counted = blocks.mapInArrow(count, f"path string, modified {kind}, stamp long, start long, end long, lines long")
    earlier = Window.partitionBy("path", "modified").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0))).where("lines > 0")
    return placed.repartition(parts, "path", "start").mapInArrow(read, f"path string, modified {kind}, line_no int, content binary")
