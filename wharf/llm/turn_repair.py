"""Structure repair of conversations: the cheapest edits that leave an optional system turn and then pairs of
a user's and an assistant's turn.

Turns are dealt out by conversation, sorted, and streamed through each task.  A dynamic program over the four
places at which a well-formed conversation can stand is carried from turn to turn and from one Arrow batch to
the next, so a conversation of any length takes constant memory but for its backpointers: four bytes a turn,
packed away compressed in blocks once a conversation grows long.  A second stream applies the edits.

Edits and their costs: Keep 0; Rerole to user or assistant 2; Delete 3; Insert an empty user's or assistant's
turn 2.  A truncated turn that isn't deleted adds 1.  Blank and repeated turns must be deleted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wharf.llm.groups import stored

WHITE = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
FINE, TRUNCATED, REPEATED, BLANK = range(4)
PACK_BYTES = 1 << 20

# Where a conversation stands: nothing yet, after a system's, a user's or an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
FREE_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}  # what an insertion or a new role gives
LETTERS = [INSERT * inserts + edit for inserts in range(3) for edit in (KEEP, REROLE, DELETE)]
NEVER = 1 << 60
SLACK = 7  # two insertions and a deletion lead from any place to what another place allows
BEGIN = ((0, NEVER, NEVER, NEVER), (0, 1, 2, 3))


def after_free(place: int) -> int:
    """The place after a turn with the role that may be given there."""
    return FOLLOWS[place, FREE_ROLE[place][0]]


@lru_cache(maxsize=1 << 14)
def advance(costs: tuple[int, ...], ranks: tuple[int, ...], initial: str, fault: int) -> tuple:
    """One turn on: costs per place relative to the least, that least, ranks of the edits so far, backpointers.

    Of equally cheap edits those with the least letters win.  No string of edits up to a turn is the beginning
    of another, so ranks of the strings so far settle later ties.
    """
    best: list = [None] * 4
    for place in range(4):
        if costs[place] >= NEVER:
            continue
        at, cost = place, costs[place]
        for inserts in range(3):
            ends = [(DELETE, at, 0)]
            if fault < REPEATED:
                ends.append((REROLE, after_free(at), fault))
                if (at, initial) in FOLLOWS:
                    ends.append((KEEP, FOLLOWS[at, initial], fault))
            for edit, to, extra in ends:
                found = (cost + COSTS[edit] + extra, ranks[place], INSERT * inserts + edit, place)
                if best[to] is None or found < best[to]:
                    best[to] = found
            at, cost = after_free(at), cost + COSTS[INSERT]
    least = min(b[0] for b in best if b)
    best = [b if b and b[0] <= least + SLACK else None for b in best]
    order = sorted((b[1:3], to) for to, b in enumerate(best) if b)
    rank = {to: i for i, (_, to) in enumerate(order)}
    back = bytes(b[3] * len(LETTERS) + LETTERS.index(b[2]) if b else 255 for b in best)
    return tuple(b[0] - least if b else NEVER for b in best), least, tuple(rank.get(to, 4) for to in range(4)), back


class Conversation:
    """Running state of one conversation."""

    def __init__(self, key: str | None):
        self.key, self.cost, self.counts, self.illegal = key, 0, [0] * 4, 0
        self.turns, self.first, self.last, self.initial = 0, None, None, None
        self.costs, self.ranks = BEGIN
        self.back, self.packed = bytearray(), []

    def add(self, turn: int | None, initial: str, fault: int) -> None:
        if turn is not None and turn != self.last:
            self.turns, self.last = self.turns + 1, turn
            self.first = turn if self.first is None else self.first
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        self.counts[fault] += 1
        self.costs, least, self.ranks, back = advance(self.costs, self.ranks, initial, fault)
        self.cost += least
        self.back += back
        if len(self.back) >= PACK_BYTES:
            self.packed.append(zlib.compress(self.back))
            self.back = bytearray()

    def audit(self) -> tuple[int, str]:
        """The least cost and its edits, found by following the backpointers."""
        ends = {START: "", ASSISTANT: "", USER: INSERT, SYSTEM: INSERT * 2}
        cost, _, tail, place = min((self.costs[p] + COSTS[INSERT] * len(t), self.ranks[p], t, p) for p, t in ends.items())
        edits = [tail]
        for block in [self.back, *map(zlib.decompress, reversed(self.packed))]:
            for at in range(len(block) - 4, -1, -4):
                place, letters = divmod(block[at + place], len(LETTERS))
                edits.append(LETTERS[letters])
        return self.cost + cost, "".join(reversed(edits))

    def report(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.key, gaps, self.counts[BLANK], self.counts[REPEATED], self.counts[TRUNCATED], self.illegal, *self.audit())


REPORT = ["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]


def examine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One report per conversation of a stream of sorted turns (conv, turn, initial, fault)."""
    current = None
    for batch in batches:
        done = []
        for key, turn, initial, fault in zip(batch["conv"], batch["turn"], batch["initial"], batch["fault"]):
            if current is None or key != current.key:
                if current:
                    done.append(current.report())
                current = Conversation(key)
            current.add(None if turn is None else int(turn), initial, fault)
        yield pd.DataFrame(done, columns=REPORT)
    if current:
        yield pd.DataFrame([current.report()], columns=REPORT)


def known(turns: DataFrame) -> DataFrame:
    """The columns that count, NULL roles and texts as empty ones."""
    return turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))


def fault_of(text: Column, times: Column) -> Column:
    """The first fault of a turn that stands here for the ``times``-th time."""
    end = F.right(F.rtrim(text, F.lit(WHITE)), F.lit(1))
    return (F.when(end == "", BLANK).when(times > 1, REPEATED).when(~end.isin(".", "!", "?"), TRUNCATED).otherwise(FINE))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit.

    ``turns`` has conv_id, turn, role and text; other columns are not read.  Turns are taken in order of
    ``turn``, NULL first, those of one number by role and text.  gaps counts the missing turn numbers; blank,
    duplicate and truncated count turns by their first fault: no text; role and text seen earlier; no closing
    ``.``, ``!`` or ``?``.  illegal counts neighbours whose roles may not follow each other.  audit holds the initials of
    the cheapest edits in order, the first in ASCII order of several.  NULL roles and texts count as empty;
    turns without a conv_id form one conversation; an empty table gives no row.
    """
    times = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    dealt = known(turns).repartition("conv_id").withColumn("times", times)
    lines = (dealt.sortWithinPartitions("conv_id", "turn", "role", "text", "times")
             .select(F.col("conv_id").cast("string").alias("conv"), F.col("turn").cast("string").alias("turn"),
                     F.left("role", F.lit(1)).alias("initial"), fault_of(F.col("text"), F.col("times")).alias("fault")))
    found = lines.mapInPandas(examine, "conv string, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                       "cost long, audit string")
    return found.select(F.col("conv").cast(turns.schema["conv_id"].dataType).alias("conv_id"), *REPORT[1:])


def apply_edits(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Repaired turns (conv, position, turn, role, text, edit) of a stream that has each conversation's edits ahead of
    its turns."""
    key, edits, at, place, position = None, "", 0, START, 0

    def inserted():
        nonlocal at, place, position
        while at < len(edits) and edits[at] == INSERT:
            yield key, position, None, FREE_ROLE[place], "", INSERT
            at, place, position = at + 1, after_free(place), position + 1

    for batch in batches:
        for conv, audit, turn, role, text in zip(*(batch[c] for c in ("conv", "audit", "turn", "role", "text"))):
            if audit is not None:
                yield from inserted()
                key, edits, at, place, position = conv, audit, 0, START, 0
                continue
            yield from inserted()
            edit, at = edits[at], at + 1
            if edit == DELETE:
                continue
            role = FREE_ROLE[place] if edit == REROLE else role
            yield key, position, turn, role, text, edit
            place, position = FOLLOWS[place, role[0]], position + 1
    yield from inserted()


def with_edits(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Turns dealt out by conversation and sorted, each conversation's edits first."""
    nothing = F.lit(None)
    heads = audits.select("conv_id", "audit", nothing.cast(turns.schema["turn"].dataType).alias("turn"),
                          nothing.cast("string").alias("role"), nothing.cast("string").alias("text"))
    return (known(turns).withColumn("audit", nothing.cast("string")).unionByName(heads).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text")
            .select(F.col("conv_id").cast("string").alias("conv"), "audit", F.col("turn").cast("string").alias("turn"), "role", "text"))


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The well-formed conversations: conv_id, position (from 0), turn (the old number, NULL if inserted), role, text, edit.

    ``audits`` is :func:`audit_conversations` of the same turns.
    """
    columns = ["conv", "position", "turn", "role", "text", "edit"]

    def run(batches):
        rows = []
        for row in apply_edits(batches):
            rows.append(row)
            if len(rows) == 4096:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
        yield pd.DataFrame(rows, columns=columns)

    found = with_edits(turns, audits).mapInPandas(run, "conv string, position long, turn string, role string, text string, edit string")
    return found.select(*(F.col(old).cast(turns.schema[new].dataType).alias(new) for old, new in (("conv", "conv_id"),)), "position",
                        F.col("turn").cast(turns.schema["turn"].dataType).alias("turn"), "role", "text", "edit")


def repaired_digests(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of the repaired ``role:text`` lines, for conversations with a line left."""
    def run(batches):
        key, total, done = None, None, []
        for conv, _, _, role, text, _ in apply_edits(batches):
            line = f"{role}:{text}".encode()
            if total is None or conv != key:
                if total:
                    done.append((key, total.hexdigest()))
                key, total = conv, sha256(line)
            else:
                total.update(b"\n" + line)
            if len(done) == 4096:
                yield pd.DataFrame(done, columns=["conv", "sha256"])
                done = []
        yield pd.DataFrame([*done, *([(key, total.hexdigest())] if total else [])], columns=["conv", "sha256"])

    found = with_edits(turns, audits).mapInPandas(run, "conv string, sha256 string")
    return found.select(F.col("conv").cast(turns.schema["conv_id"].dataType).alias("conv_id"), "sha256")


def repair_reports(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The audit of every conversation with repaired_sha256, the digest of its repaired lines.

    Conversations listed in ``conversations`` (conv_id) that have no turn left get zeros, no edits and the
    digest of the empty text.
    """
    audits = stored(audit_conversations(turns))
    digests = repaired_digests(turns, audits)
    names = conversations.select(F.col("conv_id").alias("name")).distinct()
    return (names.join(audits, names["name"].eqNullSafe(audits["conv_id"]), "left").drop("conv_id")
            .join(digests, names["name"].eqNullSafe(digests["conv_id"]), "left")
            .select(F.col("name").alias("conv_id"), *(F.coalesce(c, F.lit(0)).alias(c) for c in REPORT[1:-1]),
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")))
