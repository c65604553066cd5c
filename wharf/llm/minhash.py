"""Near-duplicate documents by MinHash signatures, with sequential Bayesian verification of candidates.

Equal shingle sets are one node.  A node's signature has one byte for each of 256 hash functions; nodes that
agree in a whole band of it are candidates.  Their signatures are compared batch by batch: after each batch, a
pair goes once its posterior probability of being similar enough falls below the chosen chance of a miss.
Only the pairs that outlast all batches have their full sets compared, and that comparison alone makes a link.
It starts with the parities of both sets, which refute most pairs below the threshold where their signatures are.

A group of copies isn't expanded into pairs.  Every node is first compared with the most central node of each
of its buckets.  Where that leaves a bucket in several components, its nodes are compared across components,
in blocks of bounded size that only pass on the pairs that outlast all batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.components import components
from wharf.llm.groups import looked_up, run_of, stored
from wharf.llm.ngram_join import shingle_sets
from wharf.session import read_table

WORDS = 3
PERCENT = 85
HASHES = 256
BAND = 8
BATCH = 32
MISS = 1e-6
BLOCK = 1024
PARITIES = 2048
_FACTORS = np.random.default_rng(1).integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)


def signature(grams: np.ndarray) -> np.ndarray:
    """One byte per hash function, from the gram that it puts first."""
    values = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, (1 << 32) - 1, np.uint32)
    for at in range(0, len(values), 2048):
        np.minimum(least, np.multiply.outer(values[at:at + 2048], _FACTORS).min(axis=0), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)


@lru_cache(maxsize=8)
def least_matches(percent: int = PERCENT, miss: float = MISS) -> list[int]:
    """For each number of batches compared, the fewest equal bytes with which a pair stays.

    With m of n bytes equal and every similarity equally likely beforehand, the posterior of a similarity s is
    proportional to p^m (1 - p)^(n - m), where p = s + (1 - s) / 256 counts bytes that are equal by chance.
    """
    s = np.linspace(0, 1, 4001)[:-1]
    p = s + (1 - s) / 256
    found = []
    for n in range(BATCH, HASHES + 1, BATCH):
        m = np.arange(n + 1)[:, None]
        weight = m * np.log(p) + (n - m) * np.log1p(-p)
        weight = np.exp(weight - weight.max(axis=1, keepdims=True))
        similar = weight[:, s >= percent / 100].sum(axis=1) / weight.sum(axis=1)
        found.append(int(np.argmax(similar >= miss)))
    return found


class Signed(NamedTuple):
    """Signatures and parities as rows of bytes, and the sizes of the sets."""

    signature: np.ndarray
    parity: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, signature: list[bytes], parity: list[bytes], size: np.ndarray) -> Signed:
        rows = lambda column, width: np.frombuffer(b"".join(column), np.uint8).reshape(-1, width)
        return cls(rows(signature, HASHES), rows(parity, PARITIES // 8), size)


def parity(grams: np.ndarray) -> np.ndarray:
    """One bit per class of grams: whether the set has an odd number of them."""
    return np.packbits(np.bincount((grams % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES) & 1)


def outlasting(a: Signed, b: Signed, left: np.ndarray, right: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Which pairs of rows left[i] of ``a`` and right[i] of ``b`` may be similar enough.

    Sizes and parities never refute a similar pair: sets differ in at least as many grams as in parities.
    """
    one, other = a.size[left], b.size[right]
    alive = np.flatnonzero(100 * np.minimum(one, other) >= percent * np.maximum(one, other))
    equal = np.zeros(len(left), np.int32)
    for batch, least in enumerate(least_matches(percent)):
        part = slice(batch * BATCH, (batch + 1) * BATCH)
        equal[alive] += (a.signature[left[alive], part] == b.signature[right[alive], part]).sum(axis=1, dtype=np.int32)
        alive = alive[equal[alive] >= least]
    apart = np.bitwise_count(a.parity[left[alive]] ^ b.parity[right[alive]]).sum(axis=1, dtype=np.int64)
    return alive[(100 + percent) * apart <= (100 - percent) * (one + other)[alive]]


def signed_sets(docs: DataFrame, words: int) -> DataFrame:
    """id, hash, size, node (a digest of the set; NULL for an empty one) signature and parity of every document."""
    kinds = {"id": pa.int64(), "hash": pa.int64(), "size": pa.int64(), "node": pa.binary(), "signature": pa.binary(), "parity": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(grams), blake2b(grams.tobytes(), digest_size=16).digest(), signature(grams).tobytes(), parity(grams).tobytes())
                     if len(grams) else (0, None, None, None) for grams in shingle_sets(batch.column("text"), words)]
            columns = [batch.column("id"), batch.column("hash"), *(list(zip(*found)) or [[]] * 4)]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))

    return docs.mapInArrow(run, "id long, hash long, size long, node binary, signature binary, parity binary")


def bucket_members(nodes: DataFrame) -> DataFrame:
    """bucket, node and n, the bucket's nodes, for every band that several nodes agree in."""
    bands = F.transform(F.sequence(F.lit(0), F.lit(HASHES // BAND - 1)),
                        lambda b: F.xxhash64(b, F.substring(F.col("signature"), b * BAND + 1, F.lit(BAND))))
    rows = nodes.select("node", F.explode(bands).alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    return rows.join(shared, "bucket")


def likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) that outlast the comparison of their signatures; one v may be in a large part of all pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            side = lambda name: Signed.of(*(batch.column(f"{name}_{c}").to_pylist() for c in ("signature", "parity")), batch.column(f"{name}_size").to_numpy())
            every = np.arange(batch.num_rows)
            yield batch.select(["u", "v"]).take(pa.array(outlasting(side("u"), side("v"), every, every, percent)))

    ends = lambda name: nodes.select(F.col("node").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in Signed._fields))
    both = looked_up(pairs.join(ends("u"), "u").withColumn("run", run_of("u")), ["v"], "run", ends("v"))
    return both.mapInArrow(run, "u binary, v binary")


def across_components(members: DataFrame, nodes: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Likely pairs (u, v) within buckets whose nodes lie in several components.

    A bucket is dealt out in blocks of about :data:`BLOCK` nodes, and a task compares two blocks at a time.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        signed = Signed.of(rows["signature"], rows["parity"], rows["size"].to_numpy())
        names, root, low = rows["node"].tolist(), pd.factorize(rows["root"])[0], (rows["block"] == rows["low"]).to_numpy()
        one = rows["low"].iat[0] == rows["high"].iat[0]
        found = []
        for i in np.flatnonzero(low):
            other = np.arange(i + 1, len(rows)) if one else np.flatnonzero(~low)
            other = other[root[other] != root[i]]
            stay = outlasting(signed, signed, np.full(len(other), i), other, percent)
            found += [(names[i], names[j]) for j in other[stay]]
        return pd.DataFrame(found, columns=["u", "v"])

    placed = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a <> b").select("bucket")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = (placed.join(mixed, "bucket").withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("bucket", "node", "root", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    return (dealt.join(nodes.select("node", *Signed._fields), "node").groupBy("bucket", "low", "high")
            .applyInPandas(run, "u binary, v binary").distinct())


def confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = shingle_sets(batch.column("u_text"), words)
            texts = batch.column("v_text").dictionary_encode()
            right = list(shingle_sets(texts.dictionary, words))
            stay = []
            for at, (a, place) in enumerate(zip(left, texts.indices.to_pylist())):
                both = len(np.intersect1d(a, right[place], assume_unique=True))
                if 100 * both >= percent * (len(a) + len(right[place]) - both):
                    stay.append(at)
            yield batch.select(["u", "v"]).take(pa.array(stay, pa.int64()))

    needed = (pairs.select(F.explode(F.array("u", "v")).alias("node")).distinct().join(nodes.select("node", "place"), "node")
              .select("node", F.col("place.id").alias("own_id"), F.col("place.hash").alias("own_hash")))
    here = docs.withColumn("hash", F.xxhash64("text")).join(needed, F.col("id").eqNullSafe(F.col("own_id")) & (F.col("hash") == F.col("own_hash")))
    texts = stored(here.groupBy("own_id", "own_hash", "node").agg(F.first("text").alias("text")).select("node", "text"))
    ends = lambda name: texts.select(F.col("node").alias(name), F.col("text").alias(f"{name}_text"))
    return (looked_up(pairs.join(ends("u"), "u").withColumn("run", run_of("u")), ["v"], "run", ends("v"))
            .select("u", "v", "u_text", "v_text").mapInArrow(run, "u binary, v binary"))


def linked_components(nodes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """node and root for every node of a component but its root."""
    members = stored(bucket_members(nodes.where(F.col("size") * (100 - percent) >= percent)))  # smaller sets can only be equal
    central = members.groupBy("node").agg(F.sum("n").alias("links"))
    centers = members.join(central, "node").groupBy("bucket").agg(F.max(F.struct("links", "node")).alias("center"))
    pairs = members.join(centers, "bucket").select(F.col("node").alias("u"), F.col("center.node").alias("v")).where("u <> v").distinct()
    roots = stored(components(confirmed(stored(likely(pairs, nodes, percent)), nodes, docs, words, percent)))
    rest = confirmed(stored(across_components(members, nodes, roots, percent)), nodes, docs, words, percent)
    top = lambda name: roots.select(F.col("node").alias(name), F.col("root").alias(f"{name}_root"))
    between = rest.join(top("u"), "u", "left").join(top("v"), "v", "left").select(F.coalesce("u_root", "u").alias("u"), F.coalesce("v_root", "v").alias("v"))
    later = components(between)
    last = later.select(F.col("node").alias("root"), F.col("root").alias("last"))
    return (roots.join(last, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
            .unionByName(later.join(roots.select("node"), "node", "left_anti")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: id, n_shingles, component_id, kept.

    Two documents are linked if the Jaccard similarity of their sets of word n-grams is at least ``percent``.
    A-Z are lower-cased, words end at ASCII white space, a text of fewer words is one n-gram.  component_id is the
    smallest identifier reachable by links, and the document that has it is kept.  A link confirmed is a link; one
    of just ``percent`` is overlooked about once in 25,000 times, more similar ones far less often.

    NULL and empty texts have no n-grams and link with nothing.  Rows that share an identifier are told apart by
    their texts.  Rows without an identifier take part, but name no component: where none has one, component_id is
    NULL.  Other columns are not read; an empty table gives an empty result.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(signed_sets(source.withColumn("hash", F.xxhash64("text")), words).withColumn("run", run_of("id")))
    nodes = stored(signed.where("node is not null").groupBy("node").agg(
        *(F.first(c).alias(c) for c in Signed._fields), F.min(F.struct("id", "hash")).alias("place")))
    roots = linked_components(nodes, source, words, percent)
    parts = (signed.where("node is not null").groupBy("run", "node").agg(F.min("id").alias("least"))
             .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    least = parts.groupBy("root").agg(F.min("least").alias("component_id"))
    found = signed.select("id", "size", "node", "run").join(looked_up(parts, ["root"], "run", least).drop("least", "root"), ["run", "node"], "left")
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return found.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), F.col("size").alias("n_shingles"),
                        component.cast(docs.schema[id_col].dataType).alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
