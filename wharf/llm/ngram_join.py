"""Near-duplicate documents: an exact Jaccard join of word n-gram sets with several global token orders.

If two sets are similar enough, then under any global order of tokens their first tokens, a quarter of
each set at a threshold of 75 percent, have one in common.  The first order puts rare tokens ahead, so
passages that many documents share hardly ever make candidates; its prefixes are the only ones dealt
out by token.  Sketches of 512 bits tell most candidates apart that can't be similar.  The others must
share a prefix token under each further order too, before their sets are compared in full.

A group of near copies isn't expanded into pairs.  Equal sets are one node.  Every node is first compared
with the most central node of each token it shares.  Pairs are listed only between the components that
this leaves, which loses no link between different components.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.blocks import mix, run_hashes, text_blocks, word_hashes
from wharf.llm.components import components
from wharf.llm.groups import RUNS, looked_up, release, run_of, stored, with_group
from wharf.session import read_table

WORDS = 5
PERCENT = 75
MORE_ORDERS = 2
COMMON = 16
COMMON_TOKENS = 1 << 18
SKETCH = [f"sketch{i}" for i in range(8)]
Order = tuple[np.ndarray, np.ndarray]


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_sets(column: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """Each text's distinct word n-grams as sorted hashes; a shorter text is one n-gram, an empty one none."""
    for block in text_blocks(column):
        hashes, first = word_hashes(block)
        starts = np.arange(len(hashes))
        ends = np.repeat(first[1:], np.diff(first))
        whole = (starts + words <= ends) | (starts == np.repeat(first[:-1], np.diff(first)))
        grams = run_hashes(hashes, starts[whole], np.minimum(starts + words, ends)[whole])
        cuts = np.searchsorted(starts[whole], first)
        for a, b in zip(cuts, cuts[1:]):
            yield distinct(grams[a:b])


def node_of(grams: np.ndarray) -> int:
    """A number that stands for a set: equal for equal sets."""
    return int.from_bytes(blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


def prefix_size(size: int, percent: int = PERCENT) -> int:
    """How many tokens of a set to look at: one more than a similar set can lack."""
    return size - -(-percent * size // 100) + 1


def common_grams(docs: DataFrame, limit: int = COMMON_TOKENS) -> Order:
    """The most frequent n-grams, sorted, and a class that grows with their number of texts.

    Repetitions are counted within each batch and then summed over all.  The table only shapes the
    order of tokens; any table gives the same links, so its size may be bounded.
    """
    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {node_of(s): s for s in shingle_sets(batch.column(0)) if len(s)}
            grams = np.sort(np.concatenate([*sets.values(), np.empty(0, np.uint64)]))
            starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))[:len(grams)]
            n = np.diff(np.append(starts, len(grams)))
            yield pa.RecordBatch.from_arrays([pa.array(grams[starts[n > 1]].view(np.int64)), pa.array(n[n > 1])], ["gram", "n"])

    found = (docs.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= COMMON).orderBy(F.desc("n"), "gram").limit(limit).toPandas())
    gram = found["gram"].to_numpy(np.int64).view(np.uint64)
    by = np.argsort(gram)
    return gram[by], (4 * np.log2(np.maximum(found["n"].to_numpy(float), 2))).astype(np.uint64)[by]


def ordered(grams: np.ndarray, order: Order) -> tuple[np.ndarray, np.ndarray]:
    """N-grams from rare to common, by hash among equals, and whether each is a common one."""
    known, classes = order
    rank = np.zeros(len(grams), np.uint64)
    if len(known):
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        rank = np.where(known[at] == grams, classes[at], np.uint64(0))
    by = np.argsort(rank << np.uint64(56) | mix(grams) >> np.uint64(8), kind="stable")
    return grams[by], rank[by] > 0


def sketch(grams: np.ndarray) -> np.ndarray:
    """512 bits in 64-bit words: for each bit, whether an odd number of the set's n-grams falls on it.

    An n-gram that two sets share changes the same bit in both, so their sketches differ in no more bits
    than there are n-grams in only one of the sets.
    """
    odd = np.bincount((mix(grams) & np.uint64(511)).astype(np.int64), minlength=512) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def document_nodes(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, node, n_shingles and the sketch of every document."""
    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(node_of(s), len(s), *sketch(s).tolist()) for s in shingle_sets(batch.column(1))]
            columns = zip(*rows) if rows else [()] * (2 + len(SKETCH))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *(pa.array(c, pa.int64()) for c in columns)], names)

    names = ["doc_id", "text_hash", "node", "n_shingles", *SKETCH]
    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text")).mapInArrow(run, ", ".join(f"{c} long" for c in names))


def shared_prefixes(docs: DataFrame, order: Order, percent: int = PERCENT) -> DataFrame:
    """gram, node, size and place (of the gram in the node's order) of all prefix tokens that may belong to
    several nodes.

    Tokens are dealt out once and sorted; repeated rows and tokens of one node are dropped as they pass by.  Common
    tokens are dealt out by node as well, so none fills a task; they stay.
    """
    def prefixes(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, parts = set(), []
            for grams in shingle_sets(batch.column(0)):
                node = node_of(grams)
                if len(grams) and node not in seen:
                    seen.add(node)
                    by, common = ordered(grams, order)
                    n = prefix_size(len(grams), percent)
                    parts.append((by[:n].view(np.int64), np.full(n, node), np.full(n, len(grams), np.int32), np.arange(n, dtype=np.int32),
                                  np.where(common[:n], 1 + node % RUNS, 0).astype(np.int32)))
                if len(parts) == 2000:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], ["gram", "node", "size", "place", "deal"])
                    parts = []
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], ["gram", "node", "size", "place", "deal"])

    def several(batches) -> Iterator[pa.RecordBatch]:
        waiting, waiting_stays = None, False  # the last row so far: whether it stays depends on the next one
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.concat_batches([waiting, batch.cast(waiting.schema)]) if waiting else batch
            gram, node = (table.column(c).to_numpy() for c in (0, 1))
            table = table.filter(pa.array(np.append((gram[1:] != gram[:-1]) | (node[1:] != node[:-1]), True)))
            gram, deal = (table.column(c).to_numpy() for c in (0, 4))
            joined = gram[1:] == gram[:-1]
            stay = (deal > 0) | np.append(joined, False) | np.insert(joined, 0, waiting_stays)
            waiting, waiting_stays = table.slice(table.num_rows - 1), bool(stay[-1])
            yield table.slice(0, table.num_rows - 1).filter(pa.array(stay[:-1]))
        if waiting and waiting_stays:
            yield waiting

    kinds = "gram long, node long, size int, place int, deal int"
    dealt = docs.select("text").mapInArrow(prefixes, kinds).repartition("gram", "deal").sortWithinPartitions("gram", "node")
    return dealt.mapInArrow(several, kinds).drop("deal")


def may_link(percent: int, *sides: str) -> Column:
    """Whether two nodes can be similar if this token is their first common one: enough tokens must follow."""
    a, b = sides
    need = percent * (F.col(f"{a}size") + F.col(f"{b}size"))
    left = F.least(F.col(f"{a}size") - F.col(f"{a}place"), F.col(f"{b}size") - F.col(f"{b}place"))
    return (100 + percent) * left >= need


def may_be_similar(percent: int, a: str, b: str) -> Column:
    """Whether the sketches differ in few enough bits for two nodes to be similar; true for all similar ones."""
    apart = sum((F.bit_count(F.col(a + c).bitwiseXOR(F.col(b + c))) for c in SKETCH), F.lit(0))
    return (100 + percent) * apart <= (100 - percent) * (F.col(f"{a}size") + F.col(f"{b}size"))


def named(rows: DataFrame, prefix: str, *columns: str) -> DataFrame:
    """These columns of ``rows`` with a prefix to their names."""
    return rows.select(*(F.col(c).alias(prefix + c) for c in columns))


def central_pairs(shared: DataFrame, sketches: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Distinct pairs (u, v) of each node with the node that has each of its tokens in the foremost place."""
    rows = shared.withColumn("run", F.pmod("node", F.lit(RUNS)).cast("int"))
    first = F.min(F.struct("place", "size", "node")).alias("c")
    found = with_group(rows, ["gram"], "run", [first], [F.min("c").alias("c")])
    found = found.select(*(F.col(c).alias(f"a_{c}") for c in ("node", "size", "place")), *(F.col(f"c.{c}").alias(f"b_{c}") for c in ("node", "size", "place")))
    pairs = found.where((F.col("a_node") != F.col("b_node")) & may_link(percent, "a_", "b_")).select("a_node", "a_size", "b_node", "b_size").distinct()
    side = lambda prefix: named(sketches, prefix, "node", *SKETCH)
    near = pairs.join(side("a_"), "a_node").join(side("b_"), "b_node").where(may_be_similar(percent, "a_", "b_"))
    return stored(near.select(F.greatest("a_node", "b_node").alias("u"), F.least("a_node", "b_node").alias("v")).distinct())


def pairs_between(shared: DataFrame, sketches: DataFrame, roots: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Distinct pairs (u, v) of nodes in different components that share a token and may link.

    Of each token's nodes, those of the foremost node's component meet only the others.
    """
    placed = (shared.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
              .withColumn("run", F.pmod("node", F.lit(RUNS)).cast("int")))
    main = [F.min(F.struct("place", "root")).alias("main"), F.min("root").alias("low"), F.max("root").alias("high")]
    total = [F.min("main")["root"].alias("main"), F.min("low").alias("low"), F.max("high").alias("high")]
    mixed = with_group(placed, ["gram"], "run", main, total).where("low <> high")
    columns = ["gram", "node", "size", "place", "root"]
    mixed = stored(mixed.select(*columns, "main").join(sketches, "node"))
    side = lambda rows, prefix: named(rows, prefix, *columns, *SKETCH)
    others = mixed.where("root <> main")
    meet = ((F.col("a_gram") == F.col("b_gram")) & (F.col("a_root") != F.col("b_root"))
            & may_link(percent, "a_", "b_") & may_be_similar(percent, "a_", "b_"))
    within = side(others, "a_").join(side(others, "b_"), meet & (F.col("a_node") < F.col("b_node")))
    across = side(others, "a_").join(side(mixed.where("root = main"), "b_"), meet)
    found = stored(within.unionByName(across).select(F.greatest("a_node", "b_node").alias("u"), F.least("a_node", "b_node").alias("v")).distinct())
    release(mixed)
    return found


def similar(a: np.ndarray, b: np.ndarray, percent: int, orders: int) -> bool:
    """Whether two sorted sets share a prefix token under each further order, and are similar enough."""
    for k in range(1, orders + 1):
        x, y = (mix(s + np.uint64(k)) for s in (a, b))
        x, y = (np.partition(s, n - 1)[:n] for s, n in ((x, prefix_size(len(x), percent)), (y, prefix_size(len(y), percent))))
        if not np.isin(x, y).any():
            return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def linked(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, percent: int = PERCENT, orders: int = MORE_ORDERS) -> DataFrame:
    """Those of the stored ``pairs`` whose sets are similar; sets are made again from the texts that stand for these nodes."""
    wanted = pairs.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    stand = (nodes.groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("s")).join(wanted, "node")
             .select("node", F.col("s.doc_id").alias("own_id"), F.col("s.text_hash").alias("own_hash")))
    own = F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.xxhash64("text") == F.col("own_hash"))

    def check(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(3).dictionary_encode()  # a central node's text comes again and again
            others = list(shingle_sets(texts.dictionary))
            hits = [similar(a, others[at], percent, orders) for a, at in zip(shingle_sets(batch.column(2)), texts.indices.to_pylist())]
            yield batch.select([0, 1]).filter(pa.array(hits, pa.bool_()))

    texts = stored(docs.select(F.col("doc_id").cast("long"), "text").join(stand, own).select("node", "text"))
    both = looked_up(pairs.join(named_text(texts, "u", "a"), "u").withColumn("run", run_of("u")), ["v"], "run", named_text(texts, "v", "b"))
    found = stored(both.select("u", "v", "a", "b").mapInArrow(check, "u long, v long"))
    release(pairs, texts)
    return found


def named_text(texts: DataFrame, node: str, text: str) -> DataFrame:
    """Nodes and texts under these names."""
    return texts.select(F.col("node").alias(node), F.col("text").alias(text))


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, text_hash (XXH64), n_shingles and component_id, the least doc_id it is linked
    to directly or through others.

    Two documents are linked if their sets of five-word shingles have a Jaccard similarity of at least
    ``percent`` / 100; case of A-Z and white space don't matter.  NULL and empty texts, and those of white
    space alone, are linked to nothing.  Rows that share an identifier are told apart by their texts; rows without one
    link others but name no component.
    """
    nodes = stored(document_nodes(docs).withColumn("run", run_of("doc_id")))
    shared = stored(shared_prefixes(docs, common_grams(docs), percent))
    sketches = nodes.select("node", *SKETCH).dropDuplicates(["node"])
    nodes = nodes.drop(*SKETCH)
    links = linked(central_pairs(shared, sketches, percent), docs, nodes, percent)
    links = links.unionByName(linked(pairs_between(shared, sketches, components(links), percent), docs, nodes, percent))
    release(shared)
    roots = components(links)
    parts = nodes.where("n_shingles > 0").groupBy("run", "node").agg(F.min("doc_id").alias("first"))
    placed = parts.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = with_group(placed, ["root"], "run", [F.min("first").alias("least")], [F.min("least").alias("component_id")])
    return (nodes.join(least.select("run", "node", "component_id"), ["run", "node"], "left")
            .select("doc_id", "text_hash", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One document of each group of near duplicates, the one with the least doc_id, as it was.

    Documents without an identifier go if one of their group has one."""
    gone = (near_duplicates(docs, percent).where(~F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select(F.col("doc_id").alias("__gone"), F.col("text_hash").alias("__hash")).distinct())
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["__gone"]) & (F.xxhash64(docs["text"]) == gone["__hash"]), "left_anti")


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, source_dir, "documents")).drop("text_hash")
