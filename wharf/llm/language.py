"""Language identification with bit-sliced Bloom filters over letter n-grams.

One filter holds all languages: a slot is a bitmask with a bit per language, so looking an n-gram up
returns every language that contains it at once.  A document's n-grams are looked up, each language's
bits are counted, the counts are corrected for the filter's false positives, and the largest share of
n-grams decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.llm.blocks import mix, text_blocks
from wharf.llm.samples import held_out
from wharf.session import cut_lineage, read_table

GRAM = 4
SLOTS = 1 << 20
HASHES = 3
DOCS_PER_LANGUAGE = 1_500
GRAMS_PER_LANGUAGE = 30_000
UNKNOWN = "und"
_GAPS = np.arange(256, dtype=np.uint8)
_GAPS[:0x80] = [c if chr(c).isalpha() else 0x20 for c in range(0x80)]


class LanguageFilter(NamedTuple):
    """``slots`` has a row of 64-bit masks per slot: bit i of mask j stands for language 64 * j + i."""

    languages: list[str]
    slots: np.ndarray
    false_share: np.ndarray


def letter_grams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    """Document (in the batch) and value of every n-gram of UTF-8 bytes, lower-cased, other than letters
    as spaces, by blocks; and the block's documents."""
    for block in text_blocks(pc.utf8_lower(pc.fill_null(column, ""))):
        data = _GAPS[block.data].astype(np.uint32)
        n = max(0, len(data) - GRAM + 1)
        gram = np.zeros(n, np.uint32)
        for i in range(GRAM):
            gram = gram << np.uint32(8) | data[i:i + n]
        doc = np.repeat(np.arange(len(block.bounds) - 1), np.diff(block.bounds))
        whole = (doc[:n] == doc[GRAM - 1:]) & (data[1:n + 1] != 0x20)
        yield block.first + doc[:n][whole], gram[whole], block.first, block.first + len(block.bounds) - 1


def places(gram: np.ndarray, slots: int) -> list[np.ndarray]:
    """The slots of each n-gram."""
    h = mix(gram.astype(np.uint64) + np.uint64(1))
    return [(h >> np.uint64(21 * i)).astype(np.int64) & (slots - 1) for i in range(HASHES)]


def build_filter(grams: pd.DataFrame, slots: int = SLOTS) -> LanguageFilter:
    """Filter of a table with columns lang and gram."""
    languages = sorted(grams["lang"].unique())
    masks = np.zeros((slots, max(1, -(-len(languages) // 64))), np.uint64)
    for i, language in enumerate(languages):
        own = grams.loc[grams["lang"] == language, "gram"].to_numpy(np.uint32)
        for at in places(own, slots):
            masks[at, i // 64] |= np.uint64(1 << i % 64)
    filled = [(masks[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean() for i in range(len(languages))]
    return LanguageFilter(languages, masks, np.array(filled) ** HASHES)


def typical_grams(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE, grams: int = GRAMS_PER_LANGUAGE) -> DataFrame:
    """lang and gram of the n-grams typical of each language, from a bounded sample of documents per
    language outside the held-out fold.

    An n-gram is typical of a language if it is at least a third as frequent there as in the language
    that has it most often.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull()).select("doc_id", "lang")
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= docs_per_language).select("doc_id", "lang"))

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(1).dictionary_encode()
            code, words = names.indices.to_numpy(zero_copy_only=False), names.dictionary.to_pylist()
            for doc, gram, _, _ in letter_grams(batch.column(0)):
                key, count = np.unique(code[doc].astype(np.uint64) << np.uint64(32) | gram, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([words[k] for k in (key >> np.uint64(32)).tolist()], pa.string()),
                                                  pa.array((key & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(count.astype(np.int64))],
                                                 ["lang", "gram", "n"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "lang")  # numbers of a bounded sample
    counts = cut_lineage(texts.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    most = F.max("share").over(Window.partitionBy("gram"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    return (counts.withColumn("share", share).withColumn("most", most).where("n > 1 and 3 * share >= most")
            .withColumn("rank", rank).where(F.col("rank") <= grams).select("lang", "gram"))


def identify(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """doc_id, lang_pred and score of every document.

    Texts that are NULL or have no letter are ``und`` with score 0, as is every text if the model knows
    no language.  A text too short for any n-gram gets the first language with score 0.
    """
    languages, slots, false_share = model
    names = pa.array([*languages, UNKNOWN], pa.string())

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros((batch.num_rows, max(1, len(languages))))
            total = np.zeros(batch.num_rows)
            for doc, gram, lo, hi in letter_grams(batch.column(1)):
                mask = np.bitwise_and.reduce([slots[at] for at in places(gram, len(slots))])
                total[lo:hi] = np.bincount(doc - lo, minlength=hi - lo)
                for i in range(len(languages)):
                    has = (mask[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)).astype(bool)
                    found[lo:hi, i] = np.bincount(doc[has] - lo, minlength=hi - lo)
            if languages:
                found = np.clip((found - total[:, None] * false_share) / (1 - false_share), 0, None)
            best = found.argmax(1)
            letters = pc.fill_null(pc.match_substring_regex(batch.column(1), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best[~letters] = len(languages)
            score = np.where(letters, found.max(1) / np.maximum(found.sum(1), 1e-9), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), names.take(pa.array(best)), pa.array(np.clip(score, 0, 1))], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def identify_languages(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score, learnt from the text and lang of the other folds."""
    model = build_filter(typical_grams(docs).toPandas())  # at most GRAMS_PER_LANGUAGE rows a language
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def language_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Languages of all documents."""
    return identify_languages(read_table(spark, source_dir, "documents"))
