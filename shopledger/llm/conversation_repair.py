"""Conversations brought back into the order system, user, assistant, user, assistant.

A conversation is sound if it is empty, or an optional system turn is followed by
turns of user and assistant in alternation, the last by the assistant. Turns are
kept (free), given the role that is due (1), deleted (2), and turns with an empty
text are inserted (5). Blank and repeated turns must go; a turn that stays
although its text breaks off costs 5 more. The cheapest list of edits is taken,
and of several the one that comes first in ASCII order.

Which edits are cheapest depends on everything before and after, but only through
four states: nothing said, system, user or assistant spoke last. Costs forward
from the start and back from the end, four each, meet in the middle of the
conversation; the best state there cuts it in two, and each half is solved alike.
So no table of costs over all turns is kept.

Turns are range-partitioned in their order, which cuts a long conversation into
parts. Only the first and last conversation of a partition can go on elsewhere:
for these, the costs from every state to every state decide which states the
parts start and end in. Texts are not needed for that and stay out of it.

Defined cases: a null role or text is empty; null turn numbers come first; turns of
equal number are ordered by role, then by the start of the text; repeated rows are
repeated turns; conversations of any length are repaired whole; other columns are
ignored.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.session import shared_dir

NOTHING, SYSTEM, USER, ASSISTANT = range(4)  # who spoke last; roles have the same numbers, and any other role is 0
DUE = (USER, USER, ASSISTANT, USER)  # the role that may always follow
NAMES = (None, "system", "user", "assistant")
FOLLOWS = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
FINE, BROKEN_OFF, MUST_GO = range(3)  # faults of a turn
REROLE, DELETE, INSERT, BREAK = 1, 2, 5, 5
NEVER = 1 << 40

# Costs behind the last turn: what must be inserted after it.
AT_END = (0, 2 * INSERT, INSERT, 0)

# Costs by state, and the order of the cheapest edits that lead there.
Front = tuple[tuple[int, ...], tuple[int, ...]]


def start_in(state: int) -> Front:
    return tuple(0 if s == state else NEVER for s in range(4)), (0, 1, 2, 3)


@lru_cache(None)
def _options(state: int, turn: int) -> list[tuple[int, str, int]]:
    """Cost, edits and next state of all that can be done with a turn, which is its role * 3 + fault."""
    role, fault = divmod(turn, 3)
    found = [(DELETE, "D", state)]
    if fault != MUST_GO:
        for before, edits, at in ((0, "", state), (INSERT, "I", DUE[state])):
            kept = before + (BREAK if fault == BROKEN_OFF else 0)
            if role == DUE[at] or (role == SYSTEM and at == NOTHING):
                found.append((kept, edits + "K", role))
            found.append((kept + REROLE, edits + "R", DUE[at]))
    return found


@lru_cache(None)
def _after(front: Front, turn: int) -> tuple[int, Front]:
    """The costs one turn later: what they all grew by, and the rest. The same few recur, so they are remembered."""
    costs, order = front
    best = [(NEVER, (s, "")) for s in range(4)]
    for state in range(4):
        for cost, edits, there in _options(state, turn):
            best[there] = min(best[there], (min(NEVER, costs[state] + cost), (order[state], edits)))
    least = min(c for c, _ in best)
    ranked = sorted(range(4), key=lambda s: (best[s][0] == NEVER, best[s][1]))
    return least, (tuple(c if c == NEVER else c - least for c, _ in best), tuple(ranked.index(s) for s in range(4)))


@lru_cache(None)
def _before(costs: tuple[int, ...], turn: int) -> tuple[int, ...]:
    """The costs to the end one turn earlier, less the smallest."""
    found = [min(cost + costs[there] for cost, _, there in _options(state, turn)) for state in range(4)]
    return tuple(min(NEVER, c - min(found)) for c in found)


def walk(front: Front, turns: bytes) -> tuple[int, Front]:
    total = 0
    for turn in turns:
        more, front = _after(front, turn)
        total += more
    return total, front


@lru_cache(1 << 16)
def cheapest(turns: bytes, state: int, end: tuple[int, ...]) -> tuple[str, ...]:
    """The edits of each turn, starting in ``state``; ``end`` has the costs behind the last turn."""
    if not turns:
        return ()
    if len(turns) == 1:
        return (min((cost + end[there], edits) for cost, edits, there in _options(state, turns[0]))[1],)
    middle = len(turns) // 2
    costs, order = walk(start_in(state), turns[:middle])[1]
    back = end
    for turn in reversed(turns[middle:]):
        back = _before(back, turn)
    crossing = min(range(4), key=lambda s: (costs[s] + back[s], order[s]))
    return cheapest(turns[:middle], state, start_in(crossing)[0]) + cheapest(turns[middle:], crossing, end)


@lru_cache(None)
def _steps(state: int, edits: str, role: int) -> tuple[int, list[dict]]:
    """The state after edits, and each edit with the role that it gives (none if the turn keeps its own or goes)."""
    steps = []
    for edit in edits:
        given = DUE[state] if edit in "IR" else None
        steps.append({"edit": edit, "times": 1, "role": NAMES[given] if given else None, "copy": False})
        state = given or (role if edit == "K" else state)
    return state, steps


def _role(role: Column) -> Column:
    initial = F.substring(role, 1, 1)
    return F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)


def _rows(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns with ``row``, which tells different rows of a conversation apart, and ``what``, which tells what is said."""
    rows = turns.select(F.col(conversation).alias("conv"), F.col(turn).alias("turn"),
                        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    what = F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"), 256))
    number = F.coalesce(F.col("turn").cast("string"), F.lit(""))
    return rows.withColumn("what", what).withColumn("number", number)


def _judged(rows: DataFrame) -> DataFrame:
    """One row per different turn, without its text: its fault and how often it is repeated, in order."""
    end = F.rtrim(F.translate("text", "\t\n\x0b\f\r", "     "))
    fault = F.when(end == "", "blank").when(~F.substring(end, -1, 1).isin(".", "!", "?"), "truncated")
    distinct = rows.groupBy("conv", "turn", "number", "role", "what", F.left("text", F.lit(60)).alias("head"), fault.alias("fault")).agg(
        F.count(F.lit(1)).alias("copies"))
    first = distinct.groupBy("conv", "what").agg(F.min(F.struct(F.col("turn").isNotNull(), "turn", "number"))["number"].alias("number"))
    judged = distinct.join(first.withColumn("new", F.lit(True)), ["conv", "what", "number"], "left")
    fault = F.when(F.col("fault") == "blank", "blank").when(F.col("new").isNull(), "duplicate").otherwise(F.col("fault"))
    return judged.withColumn("fault", fault).drop("new")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.RecordBatch], bytes, bool]]:
    """The rows of each conversation of a partition, its turns as numbers, and whether it is at an edge of the partition."""
    rows, conv, edge = [], None, True

    def turns() -> bytes:
        return b"".join(r.column("code").to_numpy().astype("u1").tobytes() for r in rows)

    for batch in batches:
        convs, at = batch.column("conv").to_pylist(), 0
        while at < len(convs):
            end = next((i for i in range(at, len(convs)) if convs[i] != convs[at]), len(convs))
            if rows and convs[at] != conv:
                yield rows, turns(), edge
                rows, edge = [], False
            rows.append(batch.slice(at, end - at))
            conv, at = convs[at], end
    if rows:
        yield rows, turns(), True


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs and order from every state to every state, for the conversations at the edges of a partition."""
    for rows, turns, edge in _conversations(batches):
        if edge:
            fronts = [walk(start_in(s), turns) for s in range(4)]
            costs = [min(NEVER, total + c) for total, (costs, _) in fronts for c in costs]
            yield pa.RecordBatch.from_pylist([{
                "conv": rows[0].column("conv")[0].as_py(), "part": rows[0].column("at")[0].as_py() >> 33, "last_role": turns[-1] // 3,
                "costs": costs, "ranks": [r for _, (_, order) in fronts for r in order]}])


def _join_parts(edges: list) -> dict[tuple, tuple]:
    """By partition and conversation at its edge: the state it starts in, the costs at its end, the role before, and whether it ends there."""
    parts, found = defaultdict(list), {}
    for e in sorted(edges, key=lambda e: e.part):
        parts[e.conv].append(e)
    for conv, own in parts.items():
        ends = [AT_END]
        for e in reversed(own[1:]):
            ends.append(tuple(min(e.costs[4 * s + t] + ends[-1][t] for t in range(4)) for s in range(4)))
        state, role = NOTHING, None
        for e, end in zip(own, reversed(ends)):
            there = min(range(4), key=lambda t: (e.costs[4 * state + t] + end[t], e.ranks[4 * state + t]))
            last = e is own[-1]
            found[e.part, conv] = (state, AT_END if last else start_in(there)[0], role, last)
            state, role = there, e.last_role
    return found


def _editor(cut: dict[tuple, tuple]):
    """Adds ``steps`` and ``illegal`` to the rows of a partition."""
    step = pa.list_(pa.struct([("edit", pa.string()), ("times", pa.int64()), ("role", pa.string()), ("copy", pa.bool_())]))

    def flush(rows: list[pa.RecordBatch], steps: list, illegal: list) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(rows).append_column("steps", pa.array(steps, step)).append_column("illegal", pa.array(illegal))
        yield from table.combine_chunks().to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, steps, illegal = [], [], []
        for rows, turns, _ in _conversations(batches):
            key = rows[0].column("at")[0].as_py() >> 33, rows[0].column("conv")[0].as_py()
            state, end, before, last = cut.get(key, (NOTHING, AT_END, None, True))
            copies = (n for r in rows for n in r.column("copies").to_pylist())
            for turn, edits, n in zip(turns, cheapest(turns, state, end), copies):
                role = turn // 3
                state, own = _steps(state, edits, role)
                # Copies follow the turn and are deleted.
                steps.append(own if n == 1 else [*own, {"edit": "D", "times": n - 1, "role": None, "copy": True}])
                illegal.append(before is not None and (before, role) not in FOLLOWS)
                before = role
            if last:
                steps[-1] = steps[-1] + _steps(state, "I" * (AT_END[state] // INSERT), 0)[1]
            ready += rows
            if len(steps) >= 10_000:
                yield from flush(ready, steps, illegal)
                ready, steps, illegal = [], [], []
        if ready:
            yield from flush(ready, steps, illegal)

    return run


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """All edits, in order of ``step`` within a conversation; what is not deleted is the repaired conversation.

    ``edit`` is K (kept), R (given another role), D (deleted) or I (inserted) and holds for ``times`` turns in a row;
    ``role`` and ``text`` are those after the edit, null for deleted turns. ``fault`` is what was wrong with the turn:
    blank, duplicate or truncated. ``illegal`` tells that its role could not follow the role before it.
    """
    shared_dir(turns.sparkSession)
    rows = _rows(turns, conversation, turn, role, text)
    order = ["conv", "turn", "role", "head", "what"]
    code = _role(F.col("role")) * 3 + F.when(F.col("fault") == "truncated", BROKEN_OFF).when(F.col("fault").isNull(), FINE).otherwise(MUST_GO)
    placed = (_judged(rows).withColumn("code", code.cast("int")).repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("at", F.monotonically_increasing_id()).drop("turn", "head").checkpoint())
    kind = dict(placed.dtypes)["conv"]
    edges = placed.select("conv", "code", "at").mapInArrow(
        _edges, f"conv {kind}, part long, last_role long, costs array<long>, ranks array<long>")
    added = "steps array<struct<edit:string,times:long,role:string,copy:boolean>>, illegal boolean"
    schema = T.StructType([*placed.schema.fields, *T.StructType.fromDDL(added).fields])
    edited = placed.mapInArrow(_editor(_join_parts(edges.collect())), schema)  # two rows of each partition at most are collected

    log = edited.select("conv", "number", "what", "at", "fault", "illegal", F.col("role").alias("own"), F.posexplode("steps").alias("i", "s"))
    kept, inserted = F.col("s.edit").isin("K", "R"), F.col("s.edit") == "I"
    texts = rows.select("conv", "number", "what", "text").dropDuplicates(["conv", "number", "what"])
    return log.join(texts, (log["conv"].eqNullSafe(texts["conv"])) & (log["number"] == texts["number"]) & (log["what"] == texts["what"]), "left").select(
        log["conv"].alias(conversation), (F.col("at") * 8 + F.col("i")).alias("step"), "s.edit", "s.times",
        F.when(F.col("s.edit") == "K", F.col("own")).otherwise(F.col("s.role")).alias("role"),
        F.when(kept, F.col("text")).when(inserted, "").alias("text"),
        F.when(F.col("s.copy") & ~F.coalesce(F.col("fault") == "blank", F.lit(False)), "duplicate").when(~inserted, F.col("fault")).alias("fault"),
        (F.col("s.copy") | ~inserted & F.col("illegal")).alias("illegal"))


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums, edits and the digest of the texts of each conversation, whose pieces come one after another."""
    conv, sums, audit, digest = None, None, [], None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"conv": conv, "sums": sums, "audit": "".join(audit), "sha256": digest.hexdigest()}])

    for batch in batches:
        for row in batch.to_pylist():
            if sums is None or row["conv"] != conv:
                if sums is not None:
                    yield done()
                conv, sums, audit, digest, said = row["conv"], [0] * len(row["sums"]), [], hashlib.sha256(), False
            sums = [a + b for a, b in zip(sums, row["sums"])]
            audit.append(row["audit"])
            if row["said"] is not None:
                digest.update((("\n" if said else "") + row["said"]).encode())
                said = True
    if sums is not None:
        yield done()


def summarise(repairs: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Per conversation the number of faulty turns, the ``cost`` and ``audit`` of its edits, and a digest of the repaired turns.

    The digest is that of ``role:text``, joined by newlines. A conversation's turns are joined piece by piece, and the
    pieces pass through one task in order.
    """
    times, fault = F.col("times"), F.col("fault")
    cost = F.when(F.col("edit") == "D", DELETE * times).when(F.col("edit") == "I", INSERT).otherwise(
        F.when(F.col("edit") == "R", REROLE).otherwise(0) + F.when(fault == "truncated", BREAK).otherwise(0))
    counts = [F.when(fault == f, times).otherwise(0) for f in ("blank", "duplicate", "truncated")] + [F.when(F.col("illegal"), times).otherwise(0), cost]
    line = F.when(F.col("edit") != "D", F.concat("role", F.lit(":"), "text"))
    steps = F.sort_array(F.collect_list(F.struct("step", F.repeat("edit", times.cast("int")).alias("edits"), line.alias("line"))))
    pieces = repairs.groupBy(F.col(conversation).alias("conv"), F.shiftright("step", 15).alias("piece")).agg(
        F.array(*[F.sum(c).cast("long") for c in counts]).alias("sums"), steps.alias("steps"))
    lines = F.filter(F.transform("steps", lambda s: s["line"]), lambda x: x.isNotNull())
    joined = pieces.select("conv", "piece", "sums", F.array_join(F.transform("steps", lambda s: s["edits"]), "").alias("audit"),
                           F.when(F.size(lines) > 0, F.array_join(lines, "\n")).alias("said"))
    folded = joined.repartition("conv").sortWithinPartitions("conv", "piece").mapInArrow(
        _fold, f"conv {dict(joined.dtypes)['conv']}, sums array<long>, audit string, sha256 string")
    names = ["blank", "duplicate", "truncated", "illegal", "cost"]
    return folded.select(F.col("conv").alias(conversation), *[F.col("sums")[i].alias(n) for i, n in enumerate(names)], "audit", "sha256")
