"""Quality rules: per-document counts, and lines that too many documents of a host share.

Lines are compared after lower-casing, with single spaces and with all digits equal.  The documents of a
host that hold a line are counted; lines above the limit are boilerplate and are removed, and a
document that loses too much of its words that way is rejected.  Exact copies of a text count one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.blocks import LOWER, Block, mix, run_hashes, span_hashes, text_blocks, word_spans
from wharf.session import cut_lineage, read_table

MAX_DOCS = 50
MAX_LOST_PERCENT = 50
RUNS = 32
_BREAK = np.zeros(256, bool)
_BREAK[0x0A] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_ALIKE = LOWER.copy()
_ALIKE[ord("0"):ord("9") + 1] = ord("0")
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def per_document(doc: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hashes that differ between documents."""
    return mix(values + doc.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def line_table(block: Block) -> dict[str, np.ndarray]:
    """Counts per document of a block, and its lines: document, hash, words, and the text's own hash."""
    n = len(block.bounds) - 1
    starts, ends, first = word_spans(block)
    doc = np.repeat(np.arange(n), np.diff(first))
    solid = np.zeros(len(block.data) + 1, np.int64)
    starting = (block.data & 0xC0) != 0x80
    inside = np.zeros(len(block.data) + 1, np.int8)
    np.add.at(inside, starts, 1)
    np.add.at(inside, ends, -1)
    np.cumsum(np.cumsum(inside[:-1]).astype(bool) & starting, out=solid[1:])
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[block.data])])

    words = span_hashes(block.data, starts, ends)
    repeated = np.zeros(len(words), bool)
    if len(words) > 2:
        window = per_document(doc[2:], run_hashes(words, np.arange(len(words) - 2), np.arange(2, len(words)) + 1))
        window[doc[2:] != doc[:-2]] = 0
        _, back, count = np.unique(window, return_inverse=True, return_counts=True)
        twice = (count[back] > 1) & (window != 0)
        for i in range(3):
            repeated[i:len(words) - 2 + i] |= twice

    line_start, line_end, line_first = word_spans(block, _BREAK)
    line_doc = np.repeat(np.arange(n), np.diff(line_first))
    from_word, to_word = np.searchsorted(starts, line_start), np.searchsorted(starts, line_end)
    real = to_word > from_word
    line_doc, from_word, to_word = line_doc[real], from_word[real], to_word[real]
    exact = per_document(line_doc, span_hashes(block.data, line_start[real], line_end[real]))
    distinct = np.unique(exact, return_index=True)[1]
    lines = run_hashes(span_hashes(_ALIKE[block.data], starts, ends), from_word, to_word)
    of = lambda which: np.bincount(which, minlength=n)
    return {"n_words": np.diff(first), "word_chars": np.diff(solid[block.bounds]), "n_symbols": np.diff(symbols[block.bounds]),
            "n_dup_lines": of(line_doc) - of(line_doc[distinct]), "n_repeat_words": of(doc[repeated]),
            "text": span_hashes(block.data, block.bounds[:-1], block.bounds[1:]),
            "line_doc": line_doc, "line": lines, "line_words": to_word - from_word}


def measure(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, host (a hash of source), the counts, text (its hash), and the hashes
    of its different lines that have a word, with the words in all places of each."""
    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                t = line_table(block)
                by = np.lexsort((t["line"], t["line_doc"]))
                doc, line, words = (t[c][by] for c in ("line_doc", "line", "line_words"))
                first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (line[1:] != line[:-1]))[:len(doc)])
                cuts = pa.array(np.searchsorted(doc[first], np.arange(len(block.bounds))).astype(np.int32))
                arrays = [pa.ListArray.from_arrays(cuts, pa.array(v)) for v in (line[first].view(np.int64), np.add.reduceat(words, first).astype(np.int64))]
                own = batch.slice(block.first, len(block.bounds) - 1)
                yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), *(pa.array(t[c].astype(np.int64)) for c in _COUNTS),
                                                  pa.array(t["text"].view(np.int64)), *arrays],
                                                 ["doc_id", "host", *_COUNTS, "text", "lines", "line_words"])

    kinds = "doc_id long, host long, " + "".join(f"{c} long, " for c in _COUNTS) + "text long, lines array<long>, line_words array<long>"
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("source").alias("host"), "text").mapInArrow(run, kinds)


def shared_lines(measured: DataFrame, max_docs: int = MAX_DOCS) -> DataFrame:
    """host, text, lost (words in lines that more than ``max_docs`` documents of the host hold) and common (those lines).

    Documents are counted per text and then per run of texts first, and hits are found per run, so a line
    that every document holds is spread over all runs.
    """
    lines = (measured.select("host", "text", F.explode(F.arrays_zip("lines", "line_words")).alias("l"))
             .groupBy("host", "text", F.col("l.lines").alias("line")).agg(F.count("*").alias("docs"), F.max("l.line_words").alias("words"))
             .withColumn("run", F.pmod("text", F.lit(RUNS)).cast("int")))
    parts = lines.groupBy("run", "host", "line").agg(F.sum("docs").alias("docs"))
    common = parts.groupBy("host", "line").agg(F.sum("docs").alias("docs")).where(F.col("docs") > max_docs)
    hits = lines.join(parts.join(common, ["host", "line"], "left_semi"), ["run", "host", "line"], "left_semi")
    return hits.groupBy("host", "text").agg(F.sum("words").alias("lost"), F.collect_list("line").alias("common"))


def judge(docs: DataFrame, max_docs: int = MAX_DOCS, max_lost_percent: int = MAX_LOST_PERCENT) -> DataFrame:
    """One row per document: doc_id, the counts, base_failed, kept, n_lost_words and common (its lines to remove).

    NULL and empty texts have no words and fail; a NULL source is a host of its own.
    """
    measured = cut_lineage(measure(docs))
    spread = F.explode(F.sequence(F.lit(0), F.lit(RUNS - 1)))  # copies of one text meet it in several tasks
    hits = shared_lines(measured, max_docs).withColumn("run", spread)
    joined = measured.drop("lines", "line_words").withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(RUNS)).cast("int")).join(hits, ["run", "host", "text"], "left")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (joined.withColumn("n_lost_words", F.coalesce("lost", F.lit(0).cast("long"))).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (100 * F.col("n_lost_words") <= max_lost_percent * F.col("n_words")))
            .select("doc_id", *_COUNTS, "base_failed", "kept", "n_lost_words", "common"))


def without_lines(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The kept documents, without the lines that :func:`judge` found to be common."""
    columns = docs.columns
    marked = docs.join(judged.where("kept").select("doc_id", "common"), "doc_id").select(*columns, "common")
    place = columns.index("text")

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, common in zip(batch.column(place).to_pylist(), batch.column(len(columns)).to_pylist()):
                if common:
                    lines = text.split("\n")
                    gone = set(common)
                    hashed = (line_table(next(text_blocks(pa.array([line]))))["line"].view(np.int64).tolist() for line in lines)
                    text = "\n".join(line for line, h in zip(lines, hashed) if not gone.intersection(h))
                texts.append(text)
            yield batch.select(columns).set_column(place, "text", pa.array(texts, batch.schema.field(place).type))

    return marked.mapInArrow(run, docs.schema)


def quality_rules_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    return judge(read_table(spark, source_dir, "documents")).drop("common")
