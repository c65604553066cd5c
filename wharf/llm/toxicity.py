"""Toxicity scores: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

A document's features are the presence of its words, word pairs, and pairs with one word between, each
hashed to ``2**bits`` coordinates.  Every coordinate has a learning rate of its own, and the L1 penalty
leaves most weights at zero, so the model is a small table that travels with the scoring tasks.

Training takes a bounded, repeatable sample of the labelled documents; every document is scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.blocks import Block, mix, text_blocks, word_hashes
from wharf.llm.samples import bounded_sample, held_out
from wharf.session import read_table

BITS = 20
MAX_LABELLED = 40_000
_NOT_LETTERS = np.ones(256, bool)
_NOT_LETTERS[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(0x80, 0x100)]] = False


def features(block: Block, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """Document within the block and coordinate of each n-gram; a document's n-grams may repeat."""
    words, first = word_hashes(block, white=_NOT_LETTERS)
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    docs, grams = [doc], [words]
    for gap in (1, 2):
        same = doc[gap:] == doc[:-gap]
        docs.append(doc[gap:][same])
        grams.append(mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])[same])
    return np.concatenate(docs), (np.concatenate(grams) >> np.uint64(64 - bits)).astype(np.int64)


class FollowTheLeader:
    """FTRL-proximal logistic regression over binary features; coordinate 2**bits is the intercept."""

    def __init__(self, bits: int = BITS, alpha: float = 3.0, beta: float = 1.0, l1: float = 4.0, l2: float = 0.0):
        self.alpha, self.beta, self.l1, self.l2, self.bits = alpha, beta, l1, l2, bits
        self.z, self.n = np.zeros((2, (1 << bits) + 1))

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        w = -(z - np.sign(z) * self.l1) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        return np.where(np.abs(z) <= self.l1, 0.0, w)

    def learn(self, present: np.ndarray, label: int) -> None:
        """One step on one document, given the coordinates present in it."""
        at = np.append(present, 1 << self.bits)
        w = self.weights(at)
        slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        n = self.n[at]
        self.z[at] += slope - (np.sqrt(n + slope * slope) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + slope * slope


def train(labelled: DataFrame, bits: int = BITS, epochs: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Learn from ``labelled`` (doc_id, text, label 0 or 1), a bounded table, in one task.

    Returns the coordinates with a weight and their weights.  No rows, or labels of one kind only, give
    a model of the intercept alone.
    """
    def run(batches) -> Iterator[pa.RecordBatch]:
        seen = []
        for batch in batches:
            labels = batch.column("label").to_pylist()
            for block in text_blocks(batch.column("text")):
                doc, gram = features(block, bits)
                pairs = np.unique(doc << bits | gram)
                cuts = np.searchsorted(pairs, np.arange(len(block.bounds)) << bits)
                seen += [((pairs[a:b] & (1 << bits) - 1).astype(np.int32), labels[block.first + i]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        model = FollowTheLeader(bits)
        for _ in range(epochs):
            for present, label in seen:
                model.learn(present, label)
        w = model.weights()
        at = np.flatnonzero(w)
        yield pa.RecordBatch.from_pandas(pd.DataFrame({"at": at, "weight": w[at]}))

    one = labelled.select("doc_id", "text", "label").repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text")
    found = one.mapInArrow(run, "at long, weight double").toPandas()
    return found["at"].to_numpy(np.int64), found["weight"].to_numpy()


def text_scores(column: pa.Array, table: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Scores (0 to 1) of texts, from the table of all weights; empty and NULL texts get the intercept's."""
    total = np.full(len(column), table[-1])
    for block in text_blocks(column):
        doc, gram = features(block, bits)
        counts = table[gram] != 0
        pairs = np.unique(doc[counts] << bits | gram[counts])
        np.add.at(total, block.first + (pairs >> bits), table[pairs & (1 << bits) - 1])
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def weight_table(model: tuple[np.ndarray, np.ndarray], bits: int = BITS) -> np.ndarray:
    """All weights, the intercept last, from those that aren't 0."""
    table = np.zeros((1 << bits) + 1)
    table[model[0]] = model[1]
    return table


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], bits: int = BITS) -> DataFrame:
    """doc_id and score of every document."""
    def run(batches) -> Iterator[pa.RecordBatch]:
        table = weight_table(model, bits)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(text_scores(batch.column(1), table, bits))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str = "toxic", limit: int = MAX_LABELLED) -> DataFrame:
    """doc_id, text and label of at most ``limit`` labelled documents outside the held-out fold.

    NULL labels don't count.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col(label).isin(0, 1))
    return bounded_sample(docs.select("doc_id", "text"), usable.select("doc_id", F.col(label).cast("int").alias("label")), limit)


def toxicity_scores(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.5 on) of every document.

    ``labels`` has doc_id and toxic.  Repeated rows are scored alike; NULL and empty texts get the
    share of toxic documents as score; further columns of either table are not read.
    """
    scored = score(docs, train(labelled_sample(docs, labels, limit=limit)))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> DataFrame:
    """The documents that score below 0.5, each row judged by its own text and left as it was."""
    model, text = train(labelled_sample(docs, labels, limit=limit)), docs.columns.index("text")

    def run(batches) -> Iterator[pa.RecordBatch]:
        table = weight_table(model)
        for batch in batches:
            yield batch.filter(pa.array(text_scores(batch.column(text), table) < 0.5))

    return docs.mapInArrow(run, docs.schema)


def toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels beside them."""
    return toxicity_scores(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
