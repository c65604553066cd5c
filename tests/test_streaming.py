"""Streaming jobs over a topic folder on rows built here: arrivals in two rounds, restarts
from the same checkpoint, and the final state against brute force."""

from __future__ import annotations

import datetime as dt
import glob
import os
import time
from collections import Counter

from wharf.streaming import files as stream_files
from wharf.streaming import topics


def _records(spark, rows):
    return spark.createDataFrame(rows, topics.TOPIC_SCHEMA)


ROUND_1 = [("lines", 0, 0, "k1", "a b", dt.datetime(2020, 1, 1, 23, 59)),
           ("lines", 0, 1, None, None, dt.datetime(2020, 1, 2, 0, 0)),
           ("notes", 1, 0, "k1", "", dt.datetime(2020, 1, 1, 10, 0))]
ROUND_2 = [("lines", 0, 2, "k2", "c", dt.datetime(2020, 1, 1, 9, 0)),  # earlier time than lower offsets
           ("notes", 1, 1, None, "d e", dt.datetime(2020, 1, 3, 8, 0))]


def test_archive_and_fan_out_survive_restarts(spark, scratch):
    folder = os.path.join(scratch, "topic")
    archive, ckpt = os.path.join(scratch, "archive"), os.path.join(scratch, "archive_ckpt")
    fan_archive, counts, fan_ckpt = (os.path.join(scratch, n) for n in ("fan_archive", "counts", "fan_ckpt"))
    for rows in (ROUND_1, ROUND_2, []):
        if rows:
            _records(spark, rows).write.mode("append").parquet(folder)
        topics.run(topics.archive_topic(topics.read_topic_folder(spark, folder), archive, ckpt))
        topics.run(topics.stream_fan_out(topics.read_topic_folder(spark, folder), fan_archive, counts, fan_ckpt))
    everything = ROUND_1 + ROUND_2
    landed = spark.read.parquet(archive).collect()
    assert sorted((r.topic, r.partition, r.offset) for r in landed) == sorted((t, p, o) for t, p, o, *_ in everything)
    assert {(r.topic, r.offset): str(r.day) for r in landed} == {(t, o): str(ts.date()) for t, _, o, _, _, ts in
                                                               everything}
    got = {r.key: r.records for r in topics.total_key_counts(spark, counts).collect()}
    assert got == dict(Counter(k for _, _, _, k, _, _ in everything))
    assert spark.read.parquet(fan_archive).count() == len(everything)


def test_consume_keeps_values_as_stored(spark, scratch):
    folder, sink, ckpt = (os.path.join(scratch, n) for n in ("topic", "sink", "ckpt"))
    _records(spark, ROUND_1).write.parquet(folder)
    topics.run(topics.consume_topic(topics.read_topic_folder(spark, folder), sink, ckpt))
    topics.run(topics.consume_topic(topics.read_topic_folder(spark, folder), sink, ckpt))
    got = sorted(tuple(r) for r in spark.read.schema(topics.TOPIC_SCHEMA).parquet(sink).collect())
    assert got == sorted(ROUND_1)


def test_merged_files_wait_for_three_lines(spark, scratch):
    inbox, sink, state = (f"{scratch}/{n}" for n in ("in", "out", "state"))

    def arrive(name, lines):
        spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{scratch}/{name}")
        os.makedirs(inbox, exist_ok=True)
        [part] = [f for f in os.listdir(f"{scratch}/{name}") if f.startswith("part-")]
        os.rename(f"{scratch}/{name}/{part}", f"{inbox}/{name}.txt")

    def merged(until, wait=3600):
        query = stream_files.merge_batches(stream_files.watch_text(spark, inbox), sink, state, max_records=10, wait_seconds=wait, lanes=1, every="1 second")
        try:
            for _ in range(60):
                names = glob.glob(f"{sink}/part-*")
                found = sorted(open(name).read().split("\n")[:-1] for name in names if os.path.getsize(name))
                if sum(map(len, found)) >= until:
                    return found
                time.sleep(0.5)
            raise AssertionError(found)
        finally:
            query.stop()

    arrive("a", [str(i) for i in range(12)])
    assert sorted(map(len, merged(10))) == [10]  # two lines are too few for a file of their own
    arrive("b", ["x"])
    assert sorted(map(len, merged(13))) == [3, 10]  # a restart keeps what waits
    arrive("c", ["y", ""])
    assert sorted(map(len, merged(15, wait=1))) == [2, 3, 10]
