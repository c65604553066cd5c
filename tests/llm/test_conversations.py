"""Conversation repair and the prefix trie against brute force.  All chat turns here are made up for the test."""

from __future__ import annotations

import heapq
import random
from hashlib import sha256

import pytest

from wharf.llm import turn_repair, turn_trie

TURNS = "conv_id long, turn long, role string, text string, run string, digest int"
ROLES = ["system", "user", "assistant", "tool", "", None, "user", "assistant"]
TEXTS = ["One.", "Two!", "no end", "No end. ", "?", "", None, "  \n", "Three?\n", "x"]


@pytest.fixture(scope="module")
def turns():
    """Random short conversations with gaps, repeated and NULL turn numbers, roles, texts and identifiers."""
    r = random.Random(11)
    rows = []
    for conv in [None, -3, *range(120)]:
        for turn in range(r.randint(0, 6)):
            row = (conv, r.choice([turn, turn * 2, turn, None]), r.choice(ROLES), r.choice(TEXTS), "x", 1)
            rows += [row] * r.choice([1, 1, 1, 2])
    return rows


def by_conversation(turns):
    """Each conversation's (turn, role, text) in order."""
    found = {}
    for conv, turn, role, text, *_ in turns:
        found.setdefault(conv, []).append((turn, role or "", text or ""))
    return {c: sorted(t, key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2])) for c, t in found.items()}


def cheapest(rows):
    """Faults and the cheapest edits, by a search over (cost, edits) that tries every order of edits."""
    faults, seen = [], set()
    for _, role, text in rows:
        faults.append("blank" if not text.strip(" \t\n\x0b\f\r") else "duplicate" if (role, text) in seen
                      else "truncated" if text.strip(" \t\n\x0b\f\r")[-1] not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", "")], set()
    while True:
        cost, audit, at, roles, lines = heapq.heappop(queue)
        last = roles[-1:]
        if at == len(rows) and last in ("", "a"):
            return faults, cost, audit, lines[1:]
        if (at, last, audit[-3:]) in done:
            continue
        done.add((at, last, audit[-3:]))
        legal = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        for role in ("user", "assistant"):
            if role[0] in legal:
                heapq.heappush(queue, (cost + 2, audit + "I", at, roles + role[0], f"{lines}\n{role}:"))
                if at < len(rows) and faults[at] in ("", "truncated"):
                    heapq.heappush(queue, (cost + 2 + (faults[at] > ""), audit + "R", at + 1, roles + role[0], f"{lines}\n{role}:{rows[at][2]}"))
        if at < len(rows):
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, roles, lines))
            role = rows[at][1]
            if faults[at] in ("", "truncated") and role and role[0] in legal:
                heapq.heappush(queue, (cost + (faults[at] > ""), audit + "K", at + 1, roles + role[0], f"{lines}\n{role}:{rows[at][2]}"))


def test_repairs_are_the_cheapest(spark, turns):
    data = spark.createDataFrame(turns, TURNS)
    listed = spark.createDataFrame([(c,) for c in [None, -3, *range(125)]], "conv_id long")
    got = {r.conv_id: r for r in turn_repair.repair_reports(data, listed).collect()}
    expected = by_conversation(turns)
    assert len(got) == 127
    for conv, row in got.items():
        rows = expected.get(conv, [])
        faults, cost, audit, lines = cheapest(rows)
        numbers = {t for t, _, _ in rows if t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        assert tuple(row)[1:] == (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
                                  sha256(lines.encode()).hexdigest())


def test_repaired_turns_follow_each_other(spark, turns):
    data = spark.createDataFrame(turns, TURNS)
    repaired = turn_repair.repaired_turns(data, turn_repair.audit_conversations(data)).collect()
    found = {}
    for r in sorted(repaired, key=lambda r: (r.conv_id is not None, r.conv_id or 0, r.position)):
        found.setdefault(r.conv_id, []).append(r)
    for conv, rows in by_conversation(turns).items():
        lines = "\n".join(f"{r.role}:{r.text}" for r in found.get(conv, []))
        assert lines == cheapest(rows)[3]
        assert [r.position for r in found.get(conv, [])] == list(range(len(found.get(conv, []))))


def test_long_conversations_pack_their_backpointers(monkeypatch):
    r = random.Random(2)
    rows = [(r.choice("suat"), r.choice([0, 0, 0, 1, 2, 3])) for _ in range(5000)]
    audits = []
    for size in (1 << 20, 64):
        monkeypatch.setattr(turn_repair, "PACK_BYTES", size)
        conversation = turn_repair.Conversation("1")
        for at, (initial, fault) in enumerate(rows):
            conversation.add(at, initial, fault)
        audits.append(conversation.audit())
        assert len(conversation.back) <= size or size > 64
    assert audits[0] == audits[1] and sum(e != "I" for e in audits[0][1]) == 5000


def plain_trie(sequences):
    """All nodes by their beginnings: (conv_id, depth) to the other columns."""
    nodes = {}
    for conv, seq in sequences.items():
        for depth in range(len(seq) + 1):
            nodes.setdefault(tuple(seq[:depth]), []).append(conv)
    key = lambda c: (c is not None, c or 0)
    smallest = {n: min(c, key=key) for n, c in nodes.items()}
    found = {}
    for node, convs in nodes.items():
        under = [n for n in nodes if n[:len(node)] == node]
        childless = [n for n in under if not any(m[:-1] == n and m for m in nodes)]
        ends = sorted((c for c in convs if len(sequences[c]) == len(node)), key=key)
        found[smallest[node], len(node)] = (
            smallest[node[:-1]] if node else None, len(convs), sum(m[:-1] == node for m in nodes if m), len(childless),
            sum((len(nodes[n]) - 1) * len(n[-1][1].encode()) for n in under if n),
            sha256(",".join("" if c is None else str(c) for c in ends).encode()).hexdigest())
    return found


@pytest.mark.parametrize("shard_turns", [1 << 17, 7])
def test_trie_holds_every_beginning(spark, monkeypatch, shard_turns):
    r = random.Random(shard_turns)
    starts = [[(r.choice(["user", "assistant", None]), r.choice(["a", "bé", "ccc", None, ""])) for _ in range(5)] for _ in range(4)]
    convs = {conv: r.choice(starts)[:r.randint(0, 5)] + [("user", r.choice("xyz"))] * r.randint(0, 2) for conv in range(150)}
    turns = [(conv, i or None, *turn, "x", 1) for conv, seq in convs.items() for i, turn in enumerate(seq)]
    data = spark.createDataFrame(r.sample(turns, len(turns)), TURNS)
    listed = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    build = turn_trie.build_shards

    def small_shards(batches):
        turn_trie.SHARD_TURNS = shard_turns
        return build(batches)

    monkeypatch.setattr(turn_trie, "build_shards", small_shards)
    rows = turn_trie.prefix_trie(data, listed).collect()
    got = {(x.conv_id, x.depth): tuple(x)[2:] for x in rows}
    assert len(rows) == len(got)
    assert got == plain_trie({c: [(a or "", b or "") for a, b in seq] for c, seq in convs.items()})


def test_tables_without_conversations(spark):
    data, listed = spark.createDataFrame([], TURNS), spark.createDataFrame([], "conv_id long")
    assert turn_repair.repair_reports(data, listed).count() == 0
    assert turn_repair.repaired_turns(data, turn_repair.audit_conversations(data)).count() == 0
    assert turn_trie.prefix_trie(data, listed).count() == 0
