"""Repeated passages: every byte that a 100-byte string covers which also starts earlier in the corpus.

Equal strings are brought together by anchors.  Of the 32-byte grams in a 100-byte string, the one that
hashes lowest is its anchor, so equal strings have equal anchors.  Neighbouring strings with one anchor form a
stretch.  Stretches are dealt out by anchor once.  Where all stretches of an anchor agree, only their first
occurrence is new.  Where they differ, one text of each kind is compared:

The texts of an anchor are joined and suffix-sorted, which gives their Burrows-Wheeler transform.  Intervals
of suffixes are then extended backward, breadth first.  An interval of strings of length l that reaches a new
border shows that the common prefix there has length l, so prefixes are found by increasing length.  The
search stops at the minimum length: borders not reached by then separate suffixes with that much in common.

A notice that many documents share, followed by different text, gives its anchor more texts than one task can
compare.  Their strings are dealt out again by a longer gram, at last by the whole string, until each group is small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.blocks import Block, span_hasher, text_blocks
from wharf.llm.groups import stored
from wharf.session import read_table

LENGTH = 100
GRAM = 32
COMPARED_BYTES = 1 << 20


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``width`` neighbouring values, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = pick(values[:-step], values[step:])
        have += step
    return values


def stretches(block: Block, length: int = LENGTH, width: int = GRAM) -> tuple[np.ndarray, ...]:
    """Document (in the block), start, end, anchor hash and own hash of the stretches of a block, with anchors of ``width`` bytes."""
    if len(block.data) < length:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    hashes = span_hasher(block.data)
    starts = np.arange(len(block.data) - width + 1)
    bits = np.uint64(len(block.data).bit_length())
    key = hashes(starts, starts + width) >> bits << bits | starts.astype(np.uint64)  # of equal grams, the first one counts
    anchor = (sliding(key, length - width + 1, np.minimum) & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    doc = np.repeat(np.arange(len(block.bounds) - 1), np.diff(block.bounds))
    anchor[doc[:len(anchor)] != doc[length - 1:]] = -1  # not within one document
    lo = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    hi = np.append(lo[1:], len(anchor)) + length - 1
    real = anchor[lo] >= 0
    lo, hi = lo[real], hi[real]
    gram = hashes(anchor[lo], anchor[lo] + width)
    return doc[lo], lo - block.bounds[doc[lo]], hi - block.bounds[doc[lo]], gram, hashes(lo, hi)


def stretch_table(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """gram (the anchor's hash), own (the text's), doc_id, lo and hi of all stretches."""
    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                doc, lo, hi, gram, own = stretches(block, length)
                yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(own.view(np.int64)), batch.column(0).take(pa.array(doc + block.first)),
                                                  pa.array(lo), pa.array(hi)], ["gram", "own", "doc_id", "lo", "hi"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "gram long, own long, doc_id long, lo long, hi long")


def sort_out(table: DataFrame) -> DataFrame:
    """doc_id, lo, hi and gram of stretches that matter: gram is NULL where the same text stands earlier, and
    set for the first of each kind where an anchor has several kinds."""
    def run(batches) -> Iterator[pa.RecordBatch]:
        last_gram = last_own = None
        waiting = None  # the first stretch of the last anchor, if no second kind came yet
        for batch in batches:
            if not batch.num_rows:
                continue
            gram, own, *place = (c.to_numpy() for c in batch.columns)
            same = np.append(gram[0] == last_gram, gram[1:] == gram[:-1])
            copy = same & np.append(own[0] == last_own, own[1:] == own[:-1])
            last_gram, last_own = gram[-1], own[-1]
            rows = [(*(c[copy] for c in place), gram[copy], np.ones(copy.sum(), bool))]
            kinds = np.flatnonzero(~copy)
            if len(kinds):
                second = same[kinds]
                if waiting and second[0]:
                    rows.append(waiting)
                stay = kinds[second | np.append(second[1:], False)]
                rows.append((*(c[stay] for c in place), gram[stay], np.zeros(len(stay), bool)))
                last = kinds[-1:]
                waiting = None if second[-1] else (*(c[last] for c in place), gram[last], np.zeros(1, bool))
            *place, gram, copies = (np.concatenate(c) for c in zip(*rows))
            yield pa.RecordBatch.from_arrays([*map(pa.array, place), pa.array(gram, mask=copies)], ["doc_id", "lo", "hi", "gram"])

    dealt = table.repartition("gram").sortWithinPartitions("gram", "own", "doc_id", "lo")
    return dealt.mapInArrow(run, "doc_id long, lo long, hi long, gram long")


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Rotations of a text sorted by at least their first ``depth`` symbols, by doubling the sorted length."""
    used = np.zeros(257, bool)
    used[text] = True
    text = (np.cumsum(used) - 1)[text].astype(np.uint64)
    n, bits = len(text), int(used.sum() - 1).bit_length() or 1
    have, key = 63 // bits, np.zeros(n, np.uint64)
    for i in range(have):
        key = key << np.uint64(bits) | np.roll(text, -i)
    while True:
        order = np.argsort(key)
        new = np.append(False, key[order[1:]] != key[order[:-1]])
        if have >= depth or new[1:].all():
            return order
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(new)
        key = rank << np.uint64(32) | np.roll(rank, -have)
        have *= 2


def borders(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in order has fewer than ``length`` symbols in common with the one before it."""
    n = len(text)
    transform = text[order - 1]
    back = np.empty(n, np.int64)
    back[np.argsort(transform, kind="stable")] = np.arange(n)  # where each suffix's longer neighbour stands
    head = text[order]
    found = np.zeros(n + 1, bool)
    found[[0, n]] = True
    lo, hi = np.array([0]), np.array([n])
    for _ in range(length):  # strings of this length, then one longer
        size = hi - lo
        own = np.repeat(np.arange(len(lo)), size)
        place = back[np.arange(size.sum()) + np.repeat(lo - np.cumsum(size) + size, size)]
        by = np.argsort(place)
        place, own = place[by], own[by]
        cut = np.append(True, (own[1:] != own[:-1]) | (head[place[1:]] != head[place[:-1]]))
        starts = np.flatnonzero(cut)
        lo, hi = place[starts], place[np.append(starts[1:], len(place)) - 1] + 1
        new = ~found[hi]
        lo, hi = lo[new], hi[new]
        found[hi] = True
        if not len(lo):
            break
    return found[:n]


def earlier_strings(texts: list[bytes], docs: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Text number and offset of each string of ``length`` that some text holds at an earlier (doc, start)."""
    sizes = np.array([len(t) for t in texts])
    joined = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.uint16) + 1
    first = np.cumsum(sizes + 1) - sizes - 1
    joined[first + sizes] = 0
    order = suffix_order(joined, length + 1)
    group = np.empty(len(joined), np.int64)
    group[order] = np.cumsum(borders(joined, order, length))
    text = np.repeat(np.arange(len(texts)), np.maximum(sizes - length + 1, 0))
    offset = np.arange(len(text)) - np.searchsorted(text, text)
    group = group[first[text] + offset]
    by = np.lexsort((starts[text] + offset, docs[text], group))
    text, offset, group = text[by], offset[by], group[by]
    begins = np.append(True, group[1:] != group[:-1])[:len(group)]
    lead = np.flatnonzero(begins)[np.cumsum(begins) - 1]
    later = (docs[text] != docs[text[lead]]) | (starts[text] + offset != starts[text[lead]] + offset[lead])
    return text[later], offset[later]


def settle(rows: pa.RecordBatch, length: int = LENGTH) -> pa.RecordBatch:
    """doc_id, lo and hi of the repeated strings among segments of whole groups."""
    docs, starts = rows.column("doc_id").to_numpy(), rows.column("start").to_numpy().astype(np.int64)
    text, offset = earlier_strings(rows.column("segment").to_pylist(), docs, starts, length)
    text, at = (np.array(v) for v in (text, starts[text] + offset))
    by = np.lexsort((at, docs[text]))
    doc, at = docs[text[by]], at[by]
    cut = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (at[1:] > at[:-1] + 1))[:len(doc)])
    ends = np.append(cut[1:], len(doc))[:len(cut)] - 1
    return ranges_of(doc[cut], at[cut], at[ends] + length)


def ranges_of(doc: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> pa.RecordBatch:
    """Ranges as rows of :func:`settle_groups`."""
    return pa.RecordBatch.from_arrays([pa.nulls(len(doc), pa.int64()), pa.array(doc), pa.array(lo), pa.array(hi), pa.nulls(len(doc), pa.binary())],
                                      ["gram", "doc_id", "lo", "hi", "segment"])


def dealt_again(rows: pa.RecordBatch, length: int, width: int) -> pa.RecordBatch:
    """The strings of segments as segments that share a gram of ``width`` bytes."""
    texts = rows.column("segment").to_pylist()
    bounds = np.cumsum([0, *map(len, texts)])
    doc, lo, hi, gram, _ = stretches(Block(0, bounds, np.frombuffer(b"".join(texts), np.uint8)), length, width)
    start = rows.column("start").to_numpy()[doc]
    parts = pa.array([texts[d][a:b] for d, a, b in zip(doc.tolist(), lo.tolist(), hi.tolist())], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(rows.column("doc_id").to_numpy()[doc]), pa.array(start + lo), pa.array(start + hi), parts],
                                      ["gram", "doc_id", "lo", "hi", "segment"])


def settle_groups(batches: Iterator[pa.RecordBatch], length: int = LENGTH, width: int | None = None) -> Iterator[pa.RecordBatch]:
    """Repeated ranges (gram is NULL) among segments sorted by gram, segment, doc_id and start.

    The segments of a gram with more than COMPARED_BYTES of different ones aren't held: they come back as
    segments by grams of ``width`` bytes, if that is given.
    """
    held, size = [], 0
    last_gram = last_segment = large = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.RecordBatch.from_arrays(batch.columns, batch.schema.names)
        gram, segment = rows.column("gram").to_numpy(), rows.column("segment")
        same = pc.equal(segment.slice(1), segment.slice(0, len(segment) - 1)).to_numpy(zero_copy_only=False)
        copy = np.append(gram[0] == last_gram and segment[0].as_py() == last_segment, same & (gram[1:] == gram[:-1])).astype(bool)
        last_gram, last_segment = gram[-1], segment[-1].as_py()
        if copy.any():
            gone = rows.filter(pa.array(copy))
            lo = gone.column("start").to_numpy()
            yield ranges_of(gone.column("doc_id").to_numpy(), lo, lo + pc.binary_length(gone.column("segment")).to_numpy())
            rows = rows.filter(pa.array(~copy))
        more = int((rows.column("gram").to_numpy() == large).sum()) if large is not None else 0
        if more:
            yield dealt_again(rows.slice(0, more), length, width)
            rows = rows.slice(more)
        if not rows.num_rows:
            continue
        held.append(rows)
        size += rows.nbytes
        if size >= COMPARED_BYTES:
            rows = pa.concat_batches(held)
            gram = rows.column("gram").to_numpy()
            whole = int(np.searchsorted(gram, gram[-1]))  # the last gram may go on
            for part in cut_groups(rows.slice(0, whole)):
                yield settle(part, length)
            held = [rows.slice(whole)]
            size = held[0].nbytes
            if width and size >= COMPARED_BYTES:
                large = gram[-1]
                yield dealt_again(held[0], length, width)
                held, size = [], 0
    if held:
        for part in cut_groups(pa.concat_batches(held)):
            yield settle(part, length)


def compared(segments: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, lo and hi of the repeated strings among ``segments`` (gram, doc_id, start, segment)."""
    ranges = None
    for width in (length - (length - GRAM) // 2, length - (length - GRAM) // 8, length, None):
        dealt = segments.repartition("gram").sortWithinPartitions("gram", "segment", "doc_id", "start")
        found = stored(dealt.mapInArrow(lambda batches, width=width: settle_groups(batches, length, width),
                                             "gram long, doc_id long, lo long, hi long, segment binary"))
        settled = found.where("gram is null").select("doc_id", "lo", "hi")
        ranges = settled if ranges is None else ranges.unionByName(settled)
        segments = found.where("gram is not null").select("gram", "doc_id", F.col("lo").alias("start"), "segment")
        if segments.isEmpty():
            break
    return ranges


def cut_groups(rows: pa.RecordBatch, size: int = COMPARED_BYTES) -> Iterator[pa.RecordBatch]:
    """Rows in parts of about ``size`` bytes that don't divide a gram."""
    gram, at = rows.column("gram").to_numpy(), 0
    step = max(1, int(size // max(1, rows.nbytes / max(1, len(gram)))))
    while at < len(gram):
        end = int(np.searchsorted(gram, gram[min(at + step, len(gram)) - 1], "right"))
        yield rows.slice(at, end - at)
        at = end


def repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document: doc_id, text, and ``gone``, the sorted, disjoint byte ranges (lo, hi) to remove.

    Documents are read as UTF-8 bytes; NULL counts as empty, and texts shorter than ``length`` lose nothing.
    Of equal strings, the one in the document with the least doc_id, or that starts first in one document,
    stays.  Rows that share an identifier, or have none, lose nothing, so a passage that stands only in them stays.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = stored(sort_out(stretch_table(texts.where("doc_id is not null"), length)))

    def cut(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, parts in zip(*(c.to_pylist() for c in batch.columns)):
                raw = text.encode()
                rows += [(p["gram"], doc, p["lo"], raw[p["lo"]:p["hi"]]) for p in parts]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                                                 ["gram", "doc_id", "start", "segment"])

    kinds = found.where("gram is not null").groupBy("doc_id").agg(F.collect_list(F.struct("gram", "lo", "hi")).alias("parts"))
    segments = texts.join(kinds, "doc_id").select("doc_id", "text", "parts").mapInArrow(cut, "gram long, doc_id long, start long, segment binary")
    copies = found.where("gram is null").select("doc_id", "lo", "hi")
    ranges = copies.unionByName(compared(segments, length)).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("lo", "hi"))).alias("gone"))
    shared = texts.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
    return texts.join(ranges.join(shared, "doc_id", "left_anti"), "doc_id", "left")


def kept_bytes(raw: bytes, ranges: list[dict] | None) -> tuple[bytes, int]:
    """The bytes outside the ranges, and the number of maximal runs removed."""
    parts, at, runs, end = [], 0, 0, -1
    for r in ranges or ():
        hi = min(r["hi"], len(raw))
        if r["lo"] > end:
            parts.append(raw[at:r["lo"]])
            runs += 1
        end = at = max(at, hi)
    return b"".join(parts) + raw[at:], runs


def removal_digests(found: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 from :func:`repeated_passages`."""
    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, ranges in zip(*(c.to_pylist() for c in batch.columns)):
                raw = (text or "").encode()
                kept, runs = kept_bytes(raw, ranges)
                rows.append((doc, len(raw), len(raw) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return found.select("doc_id", "text", "gone").mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_passages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What all documents lose and keep when repeated passages are removed."""
    return removal_digests(repeated_passages(read_table(spark, source_dir, "documents")))
