"""Conversation repair against a search over all edits; the conversations are made up for the tests."""

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from shopledger.llm import conversation_repair as repair
from shopledger.llm import queries


def plain_audit(turns):
    """The cheapest edits, least in ASCII order, of turns given as role * 3 + fault."""
    heap, seen = [(0, "", 0, 0)], set()
    while True:
        cost, edits, i, last = heapq.heappop(heap)
        if i == len(turns) and last in (0, 3):
            return cost, edits
        if (i, last) in seen:
            continue
        seen.add((i, last))
        due = 3 if last == 2 else 2
        heapq.heappush(heap, (cost + 5, edits + "I", i, due))
        if i < len(turns):
            role, fault = divmod(turns[i], 3)
            heapq.heappush(heap, (cost + 2, edits + "D", i + 1, last))
            if fault < 2:
                if role == due or (role, last) == (1, 0):
                    heapq.heappush(heap, (cost + 5 * fault, edits + "K", i + 1, role))
                heapq.heappush(heap, (cost + 5 * fault + 1, edits + "R", i + 1, due))


def test_edits_are_the_cheapest_and_least():
    pick = random.Random(1)
    for _ in range(1500):
        turns = bytes(pick.randrange(12) for _ in range(pick.randrange(14)))
        state, audit = 0, ""
        for turn, edits in zip(turns, repair.cheapest(turns, 0, repair.AT_END)):
            state, audit = repair._steps(state, edits, turn // 3)[0], audit + edits
        assert audit + "I" * (repair.AT_END[state] // 5) == plain_audit(turns)[1]


NAMES = [("tool", "other"), ("system", "s"), ("user", "u"), ("assistant", "a")]
FAULTS = [".", ",", ""]


@pytest.mark.parametrize("partitions", [1, 7])
def test_long_conversations_are_repaired_across_partitions(spark, partitions):
    pick = random.Random(partitions)
    rows, wanted = [], {}
    for conv, n in enumerate([400, 1, 0, 9, 300, 2, 2]):
        codes = [pick.randrange(12) for _ in range(n)]
        for turn, code in enumerate(codes):
            role, fault = divmod(code, 3)
            rows.append((conv, turn, pick.choice(NAMES[role]), f"{turn}{FAULTS[fault]}" if fault < 2 else "\t"))
        wanted[conv] = (*plain_audit(codes), sum(c % 3 == 2 for c in codes), sum(c % 3 == 1 for c in codes))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("at", F.lit("clash"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        found = queries.repaired_conversations(turns, spark.range(7).withColumnRenamed("id", "conv_id")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {r.conv_id: (r.cost, r.audit, r.blank, r.truncated) for r in found} == wanted


def test_edits_of_odd_turns(spark):
    rows = [(1, None, "user", "hello."), (1, 0, None, "no role."), (1, 0, "assistant", "hi."), (1, 0, "assistant", "hi."), (1, 1, "assistant", "hi."),
            (1, 2, "user", None), (1, 3, "user", "and then")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = repair.repair_conversations(turns).orderBy("step").collect()
    assert [(r.edit, r.times, r.role, r.text, r.fault) for r in found] == [
        ("K", 1, "user", "hello.", None), ("D", 1, None, None, None), ("K", 1, "assistant", "hi.", None), ("D", 1, None, None, "duplicate"),
        ("D", 1, None, None, "duplicate"), ("D", 1, None, None, "blank"), ("D", 1, None, None, "truncated")]
    row = queries.repaired_conversations(turns, turns).first()
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.cost, row.audit) == (0, 1, 2, 1, 10, "KDKDDDD")
    assert row.repaired_sha256 == hashlib.sha256(b"user:hello.\nassistant:hi.").hexdigest()
    assert queries.repaired_conversations(turns.limit(0), turns.limit(0)).count() == 0
    empty = queries.repaired_conversations(turns.limit(0), turns).first()
    assert (empty.cost, empty.audit, empty.repaired_sha256) == (0, "", hashlib.sha256().hexdigest())
