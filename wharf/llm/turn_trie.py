"""The prefix trie of conversations: which beginnings they share, and how much text sharing them would save.

Turns are encoded by a dictionary of distinct (role, text) pairs, equal conversations become one sequence, and
the sequences are dealt out in ranges of their order.  Each range is cut into shards of bounded size, and each
shard is built as a ternary search tree, the median sequence first, which keeps the trees of siblings balanced.
One pass over its nodes, children before parents, adds up members, leaves and savings.

Only the nodes on the first and the last path of a shard can also stand in another one.  Their sums are added
up over the shards, less what neighbouring shards both counted: the nodes that the paths on both sides of a
cut share.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wharf.llm.groups import looked_up, run_of, stored

SHARD_TURNS = 1 << 17
NONE = -1
ROOT_KEY = b"root"
NO_ENDS = sha256(b"").hexdigest()

NODE = ("shard long, conv string, depth long, parent_conv string, n_convs long, n_children long, n_leaves long, kept long, "
        "once long, own long, ends_sha256 string, key binary, parent_key binary")


def coded_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, digest, code and size in bytes of every turn; equal (role, text) have one code."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    rows = turns.select("conv_id", "turn", F.unhex(F.sha2(content, 256)).alias("digest"), F.octet_length(text).alias("size"),
                        F.pmod(F.xxhash64("conv_id", "turn"), F.lit(64)).alias("run"))
    dictionary = stored(rows.groupBy("digest").agg(F.count("*")).select("digest", F.monotonically_increasing_id().alias("code")))
    return looked_up(rows, ["digest"], "run", dictionary)


def group_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """First member, number of members and digest of their names for a stream of sorted (seq, conv)."""
    columns = ["conv", "n_convs", "ends_sha256"]
    key, first, members, total = None, None, 0, None
    for batch in batches:
        done = []
        for seq, conv in zip(batch["seq"], batch["conv"]):
            if seq != key:
                if total:
                    done.append((first, members, total.hexdigest()))
                key, first, members, total = seq, conv, 0, sha256()
            total.update(((b"," if members else b"") + (conv or "").encode()))
            members += 1
        yield pd.DataFrame(done, columns=columns)
    if total:
        yield pd.DataFrame([(first, members, total.hexdigest())], columns=columns)


def distinct_sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence: conv (its first conversation), n_convs, ends_sha256, codes, sizes."""
    lists = (coded_turns(turns).groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(F.struct("turn", "digest", "code", "size"))).alias("t")))
    names = conversations.select(F.col("conv_id").alias("name")).distinct()
    empty = lambda kind: F.array().cast(f"array<{kind}>")
    rows = stored(names.join(lists, names["name"].eqNullSafe(lists["conv_id"]), "left")
                  .select("name", F.coalesce("t.code", empty("bigint")).alias("codes"), F.coalesce("t.size", empty("int")).alias("sizes"))
                  .withColumn("seq", F.unhex(F.sha2(F.col("codes").cast("string"), 256))))
    groups = (rows.select("seq", "name").repartition("seq").sortWithinPartitions("seq", "name")
              .select("seq", F.col("name").cast("string").alias("conv")).mapInPandas(group_ends, "conv string, n_convs long, ends_sha256 string"))
    return groups.join(rows, groups["conv"].eqNullSafe(rows["name"].cast("string"))).select(
        "conv", "n_convs", "ends_sha256", "codes", "sizes")


class Shard:
    """A ternary search tree of sequences; node 0 is the root of the trie, and parents come before children."""

    def __init__(self):
        self.code, self.low, self.high, self.down = [NONE], [NONE], [NONE], [NONE]
        self.parent, self.depth, self.own = [NONE], [0], [0]

    def child(self, parent: int, code: int, size: int) -> int:
        """The child of ``parent`` with this code, added if it is new."""
        at, links, slot = self.down[parent], self.down, parent
        while at != NONE:
            here = self.code[at]
            if code == here:
                return at
            links, slot = (self.low if code < here else self.high), at
            at = links[slot]
        links[slot] = new = len(self.code)
        for column, value in ((self.code, code), (self.low, NONE), (self.high, NONE), (self.down, NONE),
                              (self.parent, parent), (self.depth, self.depth[parent] + 1), (self.own, size)):
            column.append(value)
        return new

    def insert(self, codes, sizes) -> int:
        """The node at which this sequence ends."""
        node = 0
        for code, size in zip(codes, sizes):
            node = self.child(node, code, size)
        return node


def medians_first(count: int) -> Iterator[int]:
    """0 to count - 1, the middle of each range before its halves."""
    ranges = [(0, count)]
    for low, high in ranges:
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def path_keys(shard: Shard, node: int, keys: dict[int, bytes]) -> None:
    """Give every node from the root to ``node`` a key made of all codes on the way."""
    path = []
    while node > 0 and node not in keys:
        path.append(node)
        node = shard.parent[node]
    for child in reversed(path):
        keys[child] = blake2b(keys[shard.parent[child]] + int(shard.code[child]).to_bytes(8, "little"), digest_size=16).digest()


def shard_nodes(number: int, rows: list[tuple]) -> pd.DataFrame:
    """All trie nodes of one shard of sorted, distinct (conv, order, n_convs, ends, codes, sizes)."""
    shard = Shard()
    end = [0] * len(rows)
    for at in medians_first(len(rows)):
        end[at] = shard.insert(rows[at][4].tolist(), rows[at][5].tolist())
    count = len(shard.code)
    members, children, leaves, ends, first = [0] * count, [0] * count, [0] * count, [NO_ENDS] * count, [None] * count
    for at, node in enumerate(end):
        members[node], ends[node], first[node] = rows[at][2], rows[at][3], rows[at][1]
    kept, once, parent = [0] * count, [0] * count, shard.parent
    for node in range(count - 1, -1, -1):
        leaves[node] = leaves[node] or 1
        kept[node] += members[node] * shard.own[node]
        once[node] += shard.own[node]
        if node:
            up = parent[node]
            members[up] += members[node]
            children[up] += 1
            leaves[up] += leaves[node]
            kept[up] += kept[node]
            once[up] += once[node]
            if first[up] is None or first[node] < first[up]:
                first[up] = first[node]
    keys = {0: ROOT_KEY}
    path_keys(shard, end[0], keys)
    path_keys(shard, end[-1], keys)
    names = [f[1] for f in first]
    inner = lambda node: node and parent[node] not in keys
    return pd.DataFrame({
        "shard": number, "conv": names, "depth": shard.depth, "parent_conv": [names[p] if inner(n) else None for n, p in enumerate(parent)],
        "n_convs": members, "n_children": children, "n_leaves": leaves, "kept": kept, "once": once, "own": shard.own, "ends_sha256": ends,
        "key": [keys.get(n) for n in range(count)], "parent_key": [None if not n or inner(n) else keys[p] for n, p in enumerate(parent)]})


def build_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trie nodes of a range of sequences, in shards of about :data:`SHARD_TURNS` turns."""
    number, rows, size = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        for conv, n_convs, ends, codes, sizes in zip(*(batch[c] for c in ("conv", "n_convs", "ends_sha256", "codes", "sizes"))):
            rows.append((conv, order_of(conv), n_convs, ends, np.asarray(codes, np.int64), np.asarray(sizes, np.int64)))
            size += len(codes) + 1
            if size >= SHARD_TURNS:
                yield shard_nodes(number, rows)
                number, rows, size = number + 1, [], 0
    if rows:
        yield shard_nodes(number, rows)


def order_of(conv: str | None) -> tuple:
    """Sorts whole numbers by value, other names after them, and no name first; the name itself comes second."""
    if conv is None:
        return (0, 0, ""), None
    return ((1, int(conv), "") if conv.lstrip("-").isdigit() else (2, 0, conv)), conv


def merged_border(nodes: DataFrame) -> DataFrame:
    """The nodes on first and last paths, each once, with what neighbouring shards both counted taken off.

    A node that stands in a shard and in a later one lies on the cut between that shard and the next.  Of each
    cut's path, all texts were counted once too often, every node but the deepest has a child too many, and
    the deepest was a leaf if the shard's last sequence ends there.
    """
    border = nodes.where("key is not null").withColumn("last", F.max("shard").over(Window.partitionBy("key")))
    below = Window.partitionBy("shard").orderBy(F.desc("depth"))
    cuts = (border.where("shard < last")
            .select("shard", "key", F.sum("own").over(below).alias("double"),
                    (F.row_number().over(below) > 1).cast("long").alias("child"),
                    F.first(F.col("n_children") == 0).over(below).cast("long").alias("leaf")))
    off = cuts.groupBy("key").agg(*(F.sum(c).alias(c) for c in ("double", "child", "leaf")))
    ends = F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256")))
    sums = border.groupBy("key").agg(
        F.first("parent_key", True).alias("parent_key"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "kept", "once")), F.coalesce(ends, F.lit(NO_ENDS)).alias("ends_sha256"))
    less = lambda column, part: (F.col(column) - F.coalesce(part, F.lit(0))).alias(column)
    return sums.join(off, "key", "left").select(
        "key", "parent_key", "conv_id", "depth", "n_convs", less("n_children", "child"), less("n_leaves", "leaf"), "kept", less("once", "double"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one (depth 0) on.

    conv_id is the smallest conversation that begins so, parent_conv_id that of the beginning one turn shorter
    (NULL at the root).  n_convs counts the conversations that begin so, n_children the ways in which they go on,
    n_leaves the nodes below, or here, at which nothing follows.  saved_tokens is the text, in bytes, that storing
    each node of this subtree once would save.  ends_sha256 digests the numbers of the conversations that end here.

    ``turns`` has conv_id, turn, role and text; ``conversations`` lists conv_id, those without a turn included.
    Turns are taken in order of ``turn``, NULL first; those of one number by a digest of role and text.  NULL
    roles and texts count as empty; repeated turns count each; other columns are not read; an empty list gives no row.
    """
    kind = conversations.schema["conv_id"].dataType
    sequences = distinct_sequences(turns, conversations)
    nodes = stored(sequences.repartitionByRange("codes").sortWithinPartitions("codes").mapInPandas(build_shards, NODE)
                   .withColumn("conv_id", F.col("conv").cast(kind)).withColumn("parent_conv_id", F.col("parent_conv").cast(kind)).drop("conv", "parent_conv"))
    border = stored(merged_border(nodes))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "kept", "once", "ends_sha256"]
    inner = nodes.where("key is null")
    parents = border.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    below = looked_up(inner.where("parent_key is not null").drop("parent_conv_id").withColumn("run", run_of("conv_id")), ["parent_key"], "run", parents)
    top = border.join(parents, "parent_key", "left")
    found = inner.where("parent_key is null").select(columns).unionByName(below.select(columns)).unionByName(top.select(columns))
    return found.select(*columns[:6], (F.col("kept") - F.col("once")).alias("saved_tokens"), "ends_sha256")
