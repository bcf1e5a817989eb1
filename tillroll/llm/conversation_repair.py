"""Cheapest repair of conversations, found once for every distinct way in which one can end.

A conversation should have an optional system message and then user and
assistant in turn, the assistant last; or no message at all. Each message is
one symbol: whose it is, and whether it is cut short or can't stay. The
symbols in order are the conversation's signature.

Signatures that end alike share a suffix, and what remains to be done from a
place in a conversation depends on that suffix alone. So the distinct
signatures form an automaton that is built from their ends. Its nodes are the
distinct suffixes; each gets the least cost to go and the best next edit for
every state of the grammar, once. Sorted from the end, neighbouring signatures
share as many nodes as any, so a task keeps only the nodes of the signature at
hand, however many signatures or conversations there are.

Texts move once, at the end, when each conversation's messages pass in order
through a task that applies the edits, one message after another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import fresh_folder, ship_package

SPACE = r"\x20\x09-\x0D"
ORDER = ["turn", "role", "digest"]  # ascending, nulls first
REPORT = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
HASH = "repaired_sha256"
# Symbols: x must go; else s, u, a (role initials), e (no role) or o (another role), in upper case if cut short.
MUST_GO, NO_ROLE = "x", "e"
# Grammar states: nothing yet, after a system, after a user, after an assistant message.
START, SYSTEM, USER, ASSISTANT = range(4)
ADVANCE = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# The one state that a message with a chosen role, user or assistant, leads to.
FILL = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, CUT_COST = 2, 3, 2, 1

Node = list[tuple[float, str, int]]  # for each grammar state: cost to go, next edit, state after it


def _with_inserts(node: Node) -> Node:
    """The node's best choices if messages may also be inserted before it."""
    changed = True
    while changed:
        inserted = [min(best, (node[FILL[state]][0] + INSERT_COST, INSERT, FILL[state])) for state, best in enumerate(node)]
        changed, node = inserted != node, inserted
    return node


END: Node = _with_inserts([(0, "", START), (float("inf"), "", SYSTEM), (float("inf"), "", USER), (0, "", ASSISTANT)])


def node_before(symbol: str, after: Node) -> Node:
    """The node of a message ``symbol`` that the suffix of ``after`` follows.

    Edits of equal cost are ordered by their initials. The choices of one
    state all have different initials, so the first one settles the order.
    """
    role, cut = symbol.lower(), CUT_COST * symbol.isupper()
    node = []
    for state in range(4):
        choices = [(DELETE_COST + after[state][0], DELETE, state)]
        if symbol != MUST_GO:
            choices.append((REROLE_COST + cut + after[FILL[state]][0], REROLE, FILL[state]))
            kept = state if role == NO_ROLE else ADVANCE.get((state, role))
            if kept is not None:
                choices.append((cut + after[kept][0], KEEP, kept))
        node.append(min(choices))
    return _with_inserts(node)


def read_audit(nodes: list[Node]) -> str:
    """The edits along a signature's nodes, given from its end to its start."""
    state, audit = START, []
    for node in reversed(nodes):
        edit = INSERT
        while edit == INSERT:
            _, edit, state = node[state]
            audit.append(edit)
    return "".join(audit)


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and audit of signatures that come sorted by their turned text."""
    nodes, last = [END], ""
    for batch in batches:
        costs, audits = [], []
        for turned in batch.column("turned").to_pylist():
            del nodes[len(commonprefix((last, turned))) + 1:]
            for symbol in turned[len(nodes) - 1:]:
                nodes.append(node_before(symbol, nodes[-1]))
            last = turned
            costs.append(int(nodes[-1][START][0]))
            audits.append(read_audit(nodes))
        yield pa.RecordBatch.from_arrays([batch.column("turned"), pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
                                         ["turned", "cost", "audit"])


def plan_repairs(signatures: DataFrame) -> DataFrame:
    """``turned`` (a signature from its end), ``cost`` and ``audit`` of every distinct signature."""
    return signatures.select("turned").distinct().repartitionByRange("turned").sortWithinPartitions("turned") \
        .mapInArrow(_plan, "turned string, cost bigint, audit string")


class Repaired:
    """The repaired form of one conversation, hashed as its messages pass in order."""

    def __init__(self, audit: str):
        self.edits, self.hash, self.last, self.messages = iter(audit), hashlib.sha256(), "", 0

    def _add(self, role: str, text: str) -> None:
        self.hash.update((("\n" if self.messages else "") + f"{role}:{text}").encode())
        self.messages, self.last = self.messages + 1, role[:1] or self.last

    def _chosen_role(self) -> str:
        return "assistant" if self.last == "u" else "user"

    def _next_edit(self) -> str:
        """The next edit of a message; inserted messages before it are added."""
        for edit in self.edits:
            if edit != INSERT:
                return edit
            self._add(self._chosen_role(), "")
        return ""

    def message(self, role: str, text: str) -> None:
        edit = self._next_edit()
        if edit != DELETE:
            self._add(role if edit == KEEP else self._chosen_role(), text)

    def finish(self) -> str:
        self._next_edit()
        return self.hash.hexdigest()


def _hash_repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of conversations with their hash; each comes before its messages, which come in order."""
    found, at_hand, schema = [], None, None
    for batch in batches:
        schema = pa.schema([field for field in batch.schema if field.name in REPORT]).append(pa.field(HASH, pa.string()))
        told = batch.select(REPORT).to_pylist()
        for row, role, text in zip(told, batch.column("role").to_pylist(), batch.column("text").to_pylist()):
            if row["audit"] is None:
                at_hand.message(role, text)
                continue
            if found:
                found[-1][HASH] = at_hand.finish()
            if len(found) >= 10_000:
                yield pa.RecordBatch.from_pylist(found, schema)
                found = []
            found.append(row)
            at_hand = Repaired(row["audit"])
    if found:
        found[-1][HASH] = at_hand.finish()
        yield pa.RecordBatch.from_pylist(found, schema)


def _symbol(fault: Column) -> Column:
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "", NO_ROLE).when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return F.when(fault.isin("blank", "duplicate"), MUST_GO).when(fault == "truncated", F.upper(role)).otherwise(role)


def find_faults(messages: DataFrame) -> DataFrame:
    """Each conversation's counts of faults and its signature, read from its end (``turned``).

    Only a digest of each text moves to where its conversation is.
    """
    told = messages.select(
        "conv_id", "turn", "role", "digest", (~F.col("text").rlike(rf"[^{SPACE}]")).alias("blank"),
        (~F.col("text").rlike(rf"[.!?][{SPACE}]*\z")).alias("cut"))
    whole = Window.partitionBy("conv_id").orderBy(*ORDER)
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(*ORDER)
    placed = told.select(
        "*", F.row_number().over(whole).alias("place"), F.lag("role").over(whole).alias("role_before"),
        F.lag("turn").over(whole).alias("turn_before"), (F.row_number().over(same) > 1).alias("again"))
    fault = F.when(F.col("blank"), "blank").when(F.col("again"), "duplicate").when(F.col("cut"), "truncated")
    legal = F.concat(F.substring("role_before", 1, 1), F.substring("role", 1, 1)).isin("su", "ua", "au")
    rows = placed.withColumn("fault", fault).withColumn("symbol", F.struct("place", _symbol(F.col("fault")).alias("of")))
    turns = F.count_if(F.col("turn").isNotNull() & ~F.equal_null("turn", "turn_before"))
    return rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - turns, F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if(F.col("role_before").isNotNull() & ~legal).alias("illegal"),
        F.array_join(F.sort_array(F.collect_list("symbol"), asc=False)["of"], "").alias("turned"))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: what is wrong with it, its cheapest repair, and the repaired text's hash.

    ``conversations`` has ``conv_id``, ``turn`` (a whole number), ``role`` and
    ``text``; other columns are ignored. Messages are ordered by turn, those
    without one first, then by role and a digest of the text. A message's first
    fault counts: ``blank`` (only white space), ``duplicate`` (role and text
    came before) or ``truncated`` (doesn't end in ``.``, ``!`` or ``?``).
    ``gaps`` counts missing turns, ``illegal`` neighbours whose roles can't
    follow each other.

    Edits are K (keep), R (give the role user or assistant, cost 2), D (delete,
    cost 3, the only choice for blank and duplicate messages) and I (insert an
    empty message, cost 2); a truncated message that stays costs 1. ``audit``
    has the edits of least ``cost`` in order, the first in the alphabet among
    equals. ``repaired_sha256`` is taken over the repaired ``role:text``,
    joined by line ends. Null roles and texts count as empty; a message without
    a role may stay and takes no turn. Messages without ``conv_id`` are one
    conversation. An empty table gives no rows.
    """
    spark = conversations.sparkSession
    ship_package(spark)
    messages = conversations.select("conv_id", F.col("turn").cast("bigint").alias("turn"),
                                    *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]) \
        .withColumn("digest", F.unhex(F.sha2("text", 256)))
    faults, planned = fresh_folder(spark, "conversation-faults"), fresh_folder(spark, "conversation-plans")
    find_faults(messages).write.parquet(faults)
    found = spark.read.parquet(faults)
    found.join(plan_repairs(found), "turned").select(*REPORT).write.parquet(planned)
    rows = spark.read.parquet(planned).unionByName(messages, allowMissingColumns=True)
    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
    schema = spark.read.parquet(planned).withColumn(HASH, F.lit("")).schema
    return dealt.mapInArrow(_hash_repaired, schema)
