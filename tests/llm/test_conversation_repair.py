"""Conversation repair against a plain search over all edits. The chat turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from tillroll.llm.conversation_repair import END, node_before, read_audit, repair_conversations

GOOD = re.compile("(s?(ua)+)?")


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str]:
    """Least cost and first audit for rows of a role and a fault, by trying edits in order of cost."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(rows) and GOOD.fullmatch(roles):
            return cost, audit
        if len(roles) > len(rows) + 2:
            continue
        steps = [(2, "I", at, "u"), (2, "I", at, "a")]
        if at < len(rows):
            role, fault = rows[at]
            steps.append((3, "D", at + 1, ""))
            if fault not in ("blank", "duplicate"):
                cut = fault == "truncated"
                steps += [(cut, "K", at + 1, role[:1]), (2 + cut, "R", at + 1, "u"), (2 + cut, "R", at + 1, "a")]
        for more, edit, then, role in steps:
            heapq.heappush(heap, (cost + more, audit + edit, then, roles + role))


def plain(rows: list[tuple]) -> tuple:
    """The report on one conversation's rows of turn, role and text."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", hashlib.sha256((r[2] or "").encode()).digest()))
    seen, faults = set(), []
    for _, role, text in rows:
        role, text = role or "", text or ""
        body = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else
                      "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    turns = [t for t, _, _ in rows if t is not None]
    initials = [(role or "")[:1] for _, role, _ in rows]
    cost, audit = cheapest([(role or "", fault) for (_, role, _), fault in zip(rows, faults)])
    lines, last, left = [], "", iter(rows)
    for edit in audit:
        chosen = "assistant" if last == "u" else "user"
        _, role, text = next(left) if edit != "I" else (0, chosen, "")
        if edit != "D":
            role = chosen if edit == "R" else role or ""
            lines.append(f"{role}:{text or ''}")
            last = role[:1] or last
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_equals_a_plain_search(spark):
    rng = random.Random(3)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    texts = ["Yes.", "No!\n", "Why?\t ", "It was", " \r\n", "", None, "Été.", "a. ", "Yes.", "Go on.", "Right?"]
    talks = {i: [(rng.choice([None, *range(6)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 6))]
             for i in range(150)}
    talks[None] = [(1, "user", "No id."), (2, "assistant", "None.")]
    rows = [(i, *row, "x") for i, talk in talks.items() for row in talk]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, audit string").repartition(3)
    found = {row["conv_id"]: tuple(row)[1:] for row in repair_conversations(df).collect()}
    assert found == {i: plain(talk) for i, talk in talks.items()}


def test_suffixes_are_worked_out_once():
    nodes = [END]
    for symbol in "aua"[::-1]:
        nodes.append(node_before(symbol, nodes[-1]))
    assert read_audit(nodes) == "IKKK"
    assert (nodes[2][0][0], read_audit(nodes[:3])) == (0, "KK")


def test_long_conversation_passes_message_by_message(spark):
    rows = spark.range(30_000).selectExpr(
        "7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text")
    row = repair_conversations(rows.unionAll(rows.selectExpr("8L", "turn + 5", "role", "text").limit(3))).orderBy("conv_id").collect()
    text = "\n".join(f"{'assistant' if i % 2 else 'user'}:Turn {i}." for i in range(30_000))
    assert (row[0]["cost"], set(row[0]["audit"]), row[0]["repaired_sha256"]) == (0, {"K"}, hashlib.sha256(text.encode()).hexdigest())
    assert (row[1]["cost"], row[1]["audit"]) == (2, "KKKI")


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert repair_conversations(empty).count() == 0
