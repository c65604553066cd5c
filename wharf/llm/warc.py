"""Web archives in seekable Zstandard bundles.

A bundle is one file of WARC records.  Some hundred records form a frame that decompresses by itself;
a seek table in a skippable frame at the file's end lists all frames, in the public seekable format,
so any Zstandard tool can read the whole file.  The index has one row per frame and maps each record's
identifier to its place within the decompressed frame.

Of the pages with one payload, the one with the largest identifier is written as a response and the
others as revisits that name it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.groups import run_of, with_group
from wharf.session import cut_lineage, read_table, work_path

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
LEVEL = 3
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_INDEX = ("bundle string, frame_at long, frame_bytes long, raw_bytes long, record_ids array<long>, "
          "record_at array<long>")
_RECORDS = ("page_id long, record_type string, refers_to long, url string, payload_digest string, "
            "payload_bytes long, payload binary")


def payload_digest(payload: bytes) -> str:
    """SHA-1 of a payload in base32, as WARC headers state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def mark_revisits(pages: DataFrame) -> DataFrame:
    """page_id, url, html (NULL as empty) and refers_to: NULL for the largest page_id of each payload,
    and that page_id for the others."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = rows.select("page_id", run_of("page_id").alias("run"), F.unhex(F.sha2("html", 256)).alias("digest"))
    seen = with_group(digests, ["digest"], "run", [F.max("page_id").alias("last")], [F.max("last").alias("last")])
    others = seen.where("page_id < last").select("page_id", F.col("last").alias("refers_to"))
    return rows.join(others, "page_id", "left")


def one_line(value: str | None) -> str:
    """A header value without line breaks."""
    return " ".join((value or "").split())


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; a revisit has no payload of its own."""
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
            "WARC-Target-URI": one_line(url), "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
            "WARC-Payload-Length": len(payload), "Content-Length": len(payload) if refers_to is None else 0}
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + (payload if refers_to is None else b"") + b"\r\n\r\n"


def parse_record(raw: memoryview | bytes, at: int) -> tuple[dict[str, str], bytes]:
    """Headers and body of the record that starts at ``at``."""
    end = raw.find(b"\r\n\r\n", at)
    head = dict(line.split(": ", 1) for line in raw[at:end].decode().split("\r\n")[1:])
    return head, raw[end + 4:end + 4 + int(head["Content-Length"])]


class BundleWriter:
    """Writes records into one seekable bundle; ``index`` holds a row for each frame."""

    def __init__(self, path: str):
        self.path, self.at, self.index, self.frames = path, 0, [], []
        self.file = open_store(path, "output")
        self.coder = zstandard.ZstdCompressor(level=LEVEL)
        self.raw, self.ids, self.places = bytearray(), [], []

    def add(self, record_id: int, record: bytes) -> None:
        self.ids.append(record_id)
        self.places.append(len(self.raw))
        self.raw += record
        if len(self.raw) >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.ids:
            frame = self.coder.compress(bytes(self.raw))
            self.file.write(frame)
            self.index.append((self.path, self.at, len(frame), len(self.raw), self.ids, self.places))
            self.frames.append((len(frame), len(self.raw)))
            self.at += len(frame)
            self.raw, self.ids, self.places = bytearray(), [], []

    def close(self) -> list[tuple]:
        self.end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.file.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.file.close()
        return self.index


def open_store(path: str, way: str):
    """Open a file of any store that Arrow knows by its address, for ``input`` or ``output``."""
    store, name = pafs.FileSystem.from_uri(path if "://" in path else f"file://{path}")
    if way == "output":
        store.create_dir(name.rsplit("/", 1)[0], recursive=True)
        return store.open_output_stream(name, compression=None)
    return store.open_input_file(name)


def seek_table(path: str) -> list[tuple[int, int, int]]:
    """Start, compressed and decompressed size of each frame, from the bundle's own footer."""
    with open_store(path, "input") as f:
        size = f.size()
        frames, _, magic = struct.unpack("<IBI", f.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        entries = struct.iter_unpack("<II", f.read_at(8 * frames, size - 9 - 8 * frames))
    found, at = [], 0
    for packed, raw in entries:
        found.append((at, packed, raw))
        at += packed
    return found


def write_bundles(marked: DataFrame, folder: str) -> DataFrame:
    """Write the pages of :func:`mark_revisits` as bundles into ``folder``; returns the index.

    Every attempt of a task writes files of its own names, and the index is stored as soon as it is
    complete, so it names the files of successful attempts only.
    """
    def rows_of(index: list[tuple]) -> pa.RecordBatch:
        names = ["bundle", "frame_at", "frame_bytes", "raw_bytes", "record_ids", "record_at"]
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*index), kinds)], names)

    def run(batches) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name, part, writer = f"{folder}/pages-{task.partitionId():05d}-{task.taskAttemptId()}", 0, None
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                writer = writer or BundleWriter(f"{name}-{part:03d}.warc.zst")
                writer.add(page_id, record_bytes(page_id, url, html.encode(), refers_to))
                if writer.at >= BUNDLE_BYTES:
                    yield rows_of(writer.close())
                    writer, part = None, part + 1
        if writer:
            yield rows_of(writer.close())

    return cut_lineage(marked.select("page_id", "url", "html", "refers_to").mapInArrow(run, _INDEX))


def read_bundles(index: DataFrame, payloads: bool = True) -> DataFrame:
    """All records that an index names, read frame by frame: page_id, record_type, refers_to, url,
    payload_digest, payload_bytes and payload (NULL for revisits, or for all without ``payloads``).

    A response's length and digest are taken from the payload read; one that differs from its header
    ends the job.
    """
    def run(batches) -> Iterator[pa.RecordBatch]:
        decoder = zstandard.ZstdDecompressor()
        for batch in batches:
            for frame in batch.to_pylist():
                with open_store(frame["bundle"], "input") as f:
                    raw = decoder.decompress(f.read_at(frame["frame_bytes"], frame["frame_at"]), frame["raw_bytes"])
                rows = []
                for page_id, at in zip(frame["record_ids"], frame["record_at"]):
                    head, body = parse_record(raw, at)
                    digest, size = head["WARC-Payload-Digest"].removeprefix("sha1:"), int(head["WARC-Payload-Length"])
                    response = head["WARC-Type"] == "response"
                    if head["WARC-Record-ID"] != f"<urn:page:{page_id}>" or response and (payload_digest(body), len(body)) != (digest, size):
                        raise ValueError(f"{frame['bundle']}: record {page_id} is damaged")
                    refers = None if response else int(head["WARC-Refers-To"][len("<urn:page:"):-1])
                    rows.append((page_id, head["WARC-Type"], refers, head["WARC-Target-URI"], digest, size, body if response and payloads else None))
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [f.split()[0] for f in _RECORDS.split(", ")])

    return index.mapInArrow(run, _RECORDS)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) in ``folder`` and return the index of its bundles.

    NULL html is an empty payload, and empty payloads are equal like any others.  page_id is expected
    to be unique and not NULL; further columns are not read.
    """
    return write_bundles(mark_revisits(pages.where("page_id is not null")), folder)


def archive_round_trip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages and report every record as read back from the bundles."""
    index = archive_pages(read_table(spark, source_dir, "pages"), work_path(spark, "warc"))
    return read_bundles(index, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
