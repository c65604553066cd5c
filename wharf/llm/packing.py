"""Packing of tokenised documents into fixed windows by Karmarkar-Karp multiway differencing.

A document's tokens are cut into full windows and a rest; the rest is cut again into pieces short
enough to balance.  Pieces are dealt evenly, by hash, into groups of bounded size.  A group starts
as partial partitions: its pieces in order of length, one to each window of a partition.  The two partial
partitions with the largest imbalance merge again and again, the fullest windows of one with the
emptiest of the other, until one partition into near-equal windows is left.  If its fullest window
exceeds the capacity, the number of windows rises and the group is partitioned anew.
"""

from __future__ import annotations

import heapq
import zlib
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.bpe import PairIndexCoder, encoded_batches, vocabulary_path
from wharf.session import cut_lineage, read_table

WINDOW = 2048
SHARE = 4
GROUP_PIECES = 1024
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def difference(lengths: np.ndarray, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Partition ``lengths`` into near-equal windows; the window of each piece, and the windows' sums."""
    order, ties = np.argsort(-lengths, kind="stable"), count()
    partial = []
    for at in range(0, len(order), windows):  # as many of the largest as there are windows, one in each
        piece = order[at:at + windows]
        sums = np.zeros(windows, np.int64)
        sums[:len(piece)] = lengths[piece]
        heapq.heappush(partial, (int(sums.min() - sums.max()), next(ties), sums, [[p] for p in piece] + [[] for _ in range(windows - len(piece))]))
    while len(partial) > 1:
        (_, _, a, mine), (_, _, b, theirs) = heapq.heappop(partial), heapq.heappop(partial)
        sums = a + b[::-1]
        rank = np.argsort(-sums, kind="stable")
        held = [mine[i] + theirs[-1 - i] for i in rank.tolist()]
        heapq.heappush(partial, (int(sums.min() - sums.max()), next(ties), sums[rank], held))
    window = np.zeros(len(lengths), np.int64)
    for i, pieces in enumerate(partial[0][3]):
        window[pieces] = i
    return window, partial[0][2]


def pack(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each piece, in as few near-equal windows as the differencing finds within capacity."""
    windows = max(1, -(-int(lengths.sum()) // capacity))
    while True:
        window, sums = difference(lengths, windows)
        if sums.max() <= capacity:
            return window
        windows += 1


def document_pieces(docs: DataFrame, path: str, end_id: int = 1, window: int = WINDOW, share: int = SHARE) -> DataFrame:
    """Cut each document's tokens, ``end_id`` last, into full windows and rests of at most window / share.

    Returns doc_id, start (its document's tokens before it), length, ids_crc32 (CRC-32 of the
    little-endian 32-bit numbers) and doc_tokens.  NULL and empty texts hold ``end_id`` alone.
    """
    coder = PairIndexCoder.from_file(path)
    end, part = end_id.to_bytes(4, "little"), max(1, window // share)

    def run(batches):
        for keys, coded in encoded_batches(coder, batches):
            rows = []
            for key, ids in zip(keys, coded):
                ids += end
                n = len(ids) // 4
                full = n - n % window
                cuts = [*range(0, full, window), *range(full, n, part), n]
                rows += [(key, a, b - a, zlib.crc32(ids[4 * a:4 * b]), n) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"]))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _PIECES)


def pack_pieces(pieces: DataFrame, window: int = WINDOW, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with their sequence_id and offset there, in near-equal sequences of at most ``window``.

    Pieces meet in groups of about ``group_pieces``, dealt by the hash of (doc_id, start), so a very
    long document is spread like any other.  Sequence numbers are unique, not consecutive.
    """
    pieces = cut_lineage(pieces)
    groups = max(1, -(-pieces.count() // group_pieces))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start"], ignore_index=True)
        full = (group["length"] == window).to_numpy()
        place = np.arange(len(group))  # a full piece is a sequence of its own
        if not full.all():
            place[~full] = len(group) + pack(group["length"].to_numpy()[~full], window)
        group["sequence_id"] = (group.pop("group").astype("int64") * 2**32) + place
        group["offset"] = group.groupby("sequence_id")["length"].cumsum() - group["length"]
        return group

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(run, _PIECES + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, path: str, end_id: int = 1, window: int = WINDOW) -> DataFrame:
    """Sequences of at most ``window`` tokens that hold every token of every document once."""
    return pack_pieces(document_pieces(docs, path, end_id, window), window)


def packing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, source_dir, "documents"), vocabulary_path())
