"""Repairing the structure of conversations: a system turn at most, then user and assistant in turn.

Each turn is kept, given the other role or deleted, and empty turns may be inserted. The cheapest edits are a
Viterbi path over four states: nothing yet, or the last turn was the system's, the user's or the assistant's.
Backward costs tell at each turn which edits still lead to a cheapest whole; the path takes the first
of them in the order of their letters.

Long conversations are cut into chunks that different tasks take. What a chunk costs depends on what follows it, so
it starts from speculative cost vectors, one for each state that may come next. After a few turns they mostly
differ by constants only, and one of them stands for all. The chunks' costs are stitched from the last to the first,
a second pass reruns each chunk with its true costs, and its edits are traced from each state it may begin in.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from nosewise.llm.tables import discard, stored, tasks, with_package, without

#: Conversations with more turns are dealt to several tasks.
LONG_TURNS = 50_000
CHUNK_TURNS = 4096
DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
NONE, SYSTEM, USER, ASSISTANT = range(4)
#: The only state that an inserted or re-labelled turn can lead to.
FOLLOWS = USER, USER, ASSISTANT, USER
#: Where a kept turn leads, by its role's first letter.
KEPT = {"s": {NONE: SYSTEM}, "u": {NONE: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
NAMES = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 50
END = 0, 2 * INSERT, INSERT, 0
_WHITE = " \t\n\x0b\x0c\r"
FAULTS = "blank", "duplicate", "truncated"


def fault(text: str, seen: bool) -> str | None:
    """The first fault of a turn; `seen` tells that its role and text stood earlier in the conversation."""
    text = text.rstrip(_WHITE)
    return "blank" if not text else "duplicate" if seen else "truncated" if text[-1] not in ".!?" else None


def sign(role: str, found: str | None) -> str:
    """All that the edits of a turn depend on: '-' if it must go, else its role's letter, large when cut off."""
    if found in ("blank", "duplicate"):
        return "-"
    letter = role[:1] if role[:1] in KEPT else "o"
    return letter.upper() if found == "truncated" else letter


def edits(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits that a turn allows in a state: letter, next state, cost."""
    yield "D", state, DELETE
    if turn != "-":
        more, to = CUT_OFF * turn.isupper(), KEPT.get(turn.lower(), {}).get(state)
        if to is not None:
            yield "K", to, more
        yield "R", FOLLOWS[state], REROLE + more


@lru_cache(1 << 16)
def _step(turn: str, after: tuple[int, ...]) -> tuple[int, ...]:
    cost = [min(c + after[to] for _, to, c in edits(turn, s)) for s in range(4)]
    cost[USER], cost[ASSISTANT] = min(cost[USER], INSERT + cost[ASSISTANT]), min(cost[ASSISTANT], INSERT + cost[USER])
    return min(cost[NONE], INSERT + cost[USER]), min(cost[SYSTEM], INSERT + cost[USER]), cost[USER], cost[ASSISTANT]


def costs(turns: str, after: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The least cost from before each turn, and after the last, to the end, for each state."""
    out = [after]
    for turn in reversed(turns):
        least = min(after)
        # Vectors that differ by a constant only share one step.
        after = tuple(c + least for c in _step(turn, tuple(c - least for c in after)))
        out.append(after)
    return out[::-1]


def speculative(turns: str) -> list[list[int]]:
    """For each state that may follow the chunk: the least cost from each state before it."""
    ends = [tuple(0 if s == end else NEVER for s in range(4)) for end in range(4)]
    for i in range(len(turns) - 1, -1, -1):
        ends = [_step(turns[i], e) for e in ends]
        if len({tuple(c - e[0] for c in e) for e in ends}) == 1:
            begin = costs(turns[:i], ends[0])[0]
            return [[c + e[0] - ends[0][0] for c in begin] for e in ends]
    return [list(e) for e in ends]


def trace(turns: str, left: list[tuple[int, ...]], state: int, last: bool) -> tuple[list[str], list[int], int]:
    """The first cheapest edits by letter: for each turn the letters up to its own, the states they lead to in one list, and the end."""
    groups, states, letters, i = [], [], "", 0
    while i < len(turns) or (last and left[i][state]):
        now = left[i][state]
        steps = [(letter, to, c + left[i + 1][to], 1) for letter, to, c in edits(turns[i], state)] if i < len(turns) else []
        steps.append(("I", FOLLOWS[state], INSERT + left[i][FOLLOWS[state]], 0))
        letter, state, _, on = min(s for s in steps if s[2] == now)
        letters, i = letters + letter, i + on
        states.append(state)
        if on:
            groups.append(letters)
            letters = ""
    if letters and groups:
        groups[-1] += letters
    return groups, states, state


@lru_cache(1 << 16)
def _whole(turns: str) -> tuple[list[str], list[int]]:
    return trace(turns, costs(turns, END), NONE, True)[:2]


def _row_type(kind: DataType) -> StructType:
    """A row of a repaired conversation; inserted turns have no old role and deleted ones no new role."""
    row = StructType().add("id", kind)
    for name, of in (("turn", "long"), ("old_role", "string"), ("role", "string"), ("text", "string"), ("fault", "string"), ("edit", "string")):
        row.add(name, of)
    return row


def _edited(row: tuple, letters: str, states: Iterator[int]) -> Iterator[tuple]:
    """The rows that stand for one turn (id, turn, role, text, fault) after its edits."""
    key, turn, role, text, found = row
    for letter, state in zip(letters, states):
        if letter == "I":
            yield key, None, None, NAMES[state], "", None, letter
        else:
            yield key, turn, role, None if letter == "D" else NAMES[state] if letter == "R" else role, text, found, letter


def _batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    types = [kind, pa.int64(), *[pa.string()] * 5]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                      ["id", "turn", "old_role", "role", "text", "fault", "edit"])


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair whole conversations, whose turns stand together in order."""
    own: list[tuple] = []

    def whole() -> list[tuple]:
        seen, rows = set(), []
        for key, turn, role, text in own:
            found = fault(text, (role, text) in seen)
            seen.add((role, text))
            rows.append((key, turn, role, text, found))
        groups, states = _whole("".join(sign(r[2], r[4]) for r in rows))
        states = iter(states)
        return [new for row, letters in zip(rows, groups) for new in _edited(row, letters, states)]

    kind = None
    for batch in batches:
        out, kind = [], batch.schema.field(0).type
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if own and own[0][0] != row[0]:
                out += whole()
                own = []
            own.append(row)
        yield _batch(out, kind)
    if own:
        yield _batch(whole(), kind)


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up each repaired conversation, whose rows stand together in order."""
    names = ["id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    price, now = {"D": DELETE, "I": INSERT, "R": REROLE, "K": 0}, None

    def line(kind: pa.DataType) -> pa.RecordBatch:
        gaps = now["turn"] - now["first"] - now["steps"] if now["turn"] is not None else 0
        row = [now["id"], gaps, *(now[f] for f in FAULTS), now["illegal"], now["cost"], "".join(now["audit"]), now["hash"].hexdigest()]
        return pa.RecordBatch.from_arrays([pa.array([v], kind if i == 0 else None) for i, v in enumerate(row)], names)

    kind = None
    for batch in batches:
        done, kind = [], batch.schema.field(0).type
        for key, turn, old_role, role, text, found, edit in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or now["id"] != key:
                if now is not None:
                    done.append(line(kind))
                now = {"id": key, "turn": None, "first": 0, "steps": 0, "illegal": 0, "cost": 0, "audit": [], "before": None,
                       "hash": hashlib.sha256(), "joint": b"", **dict.fromkeys(FAULTS, 0)}
            now["audit"].append(edit)
            now["cost"] += price[edit] + CUT_OFF * (found == "truncated" and edit != "D")
            if found:
                now[found] += 1
            if edit != "I":
                if now["before"] is not None:
                    now["illegal"] += now["before"] + old_role[:1] not in ("su", "ua", "au")
                now["before"] = old_role[:1]
                if turn is not None and turn != now["turn"]:
                    if now["turn"] is None:
                        now["first"] = turn
                    else:
                        now["steps"] += 1
                    now["turn"] = turn
            if role is not None:
                now["hash"].update(now["joint"] + f"{role}:{text}".encode())
                now["joint"] = b"\n"
        yield from done
    if now is not None:
        yield line(kind)


def _signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        role, text, seen = (batch.column(i).to_pylist() for i in (2, 3, 4))
        found = [fault(t, s) for t, s in zip(text, seen)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(map(sign, role, found), pa.string()), pa.array(found, pa.string())],
            ["id", "place", "sign", "fault"])


def _long_repaired(turns: DataFrame, kind: DataType, made: list[str]) -> DataFrame:
    """Repair conversations of any length, chunk by chunk; adds `at` and `nth`, the order of the rows."""
    order = ["id", "turn", "role", "text"]
    rows = stored(turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "turns", made)
    digest = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    first = rows.groupBy("id", digest.alias("digest")).agg(F.min("place").alias("place")).select("place", F.lit(False).alias("seen"))
    marked = rows.join(first, "place", "left").select("id", "place", "role", "text", F.coalesce("seen", F.lit(True)).alias("seen"))
    signs = stored(marked.mapInArrow(_signs, StructType().add("id", kind).add("place", "long").add("sign", "string").add("fault", "string")), "signs", made)
    # A chunk is named by its first place, which no other conversation has.
    chunks = stored(signs.groupBy("id", F.floor(F.col("place") / CHUNK_TURNS)).agg(F.array_sort(F.collect_list(F.struct("place", "sign"))).alias("turns")).select(
        "id", F.col("turns")[0]["place"].alias("chunk"), F.array_join("turns.sign", "").alias("signs"), F.col("turns.place").alias("places")), "chunks", made)

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(
                [speculative(s) for s in b.column(2).to_pylist()], pa.list_(pa.list_(pa.int64())))], ["id", "chunk", "ends"])

    def stitch(table: pa.Table) -> pa.Table:
        """True costs after each chunk, from the last one back."""
        table, after, out = table.sort_by([("chunk", "descending")]), END, []
        for ends in table["ends"].to_pylist():
            out.append(list(after))
            after = [min(after[e] + ends[e][s] for e in range(4)) for s in range(4)]
        return pa.table({"id": table["id"], "chunk": table["chunk"], "after": pa.array(out, pa.list_(pa.int64())),
                         "last": [i == 0 for i in range(len(out))]})

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            paths = []
            for signs_, after, last in zip(*(b.column(i).to_pylist() for i in (2, 3, 4))):
                left = costs(signs_, tuple(after))
                paths.append([dict(zip(("groups", "states", "end"), trace(signs_, left, s, last))) if left[0][s] < NEVER else None for s in range(4)])
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(paths, pa.list_(pa.struct(
                [("groups", pa.list_(pa.string())), ("states", pa.list_(pa.int64())), ("end", pa.int64())])))], ["id", "chunk", "paths"])

    def begins(table: pa.Table) -> pa.Table:
        """The state in which each chunk begins, from the first one on."""
        table, state, out = table.sort_by("chunk"), NONE, []
        for ends in table["ends"].to_pylist():
            out.append(state)
            state = ends[state]
        return pa.table({"id": table["id"], "chunk": table["chunk"], "begin": pa.array(out, pa.int64())})

    key = StructType().add("id", kind).add("chunk", "long")

    def typed(more: str) -> StructType:
        return StructType([*key, *StructType.fromDDL(more)])

    after = chunks.select("id", "chunk", "signs").mapInArrow(guess, typed("ends array<array<long>>")) \
        .groupBy("id").applyInArrow(lambda t: stitch(t), typed("after array<long>, last boolean"))
    paths = stored(chunks.select("id", "chunk", "signs").join(after.drop("id"), "chunk").select("id", "chunk", "signs", "after", "last").mapInArrow(
        follow, typed("paths array<struct<groups: array<string>, states: array<long>, end: long>>")), "paths", made)
    begin = paths.select("id", "chunk", F.col("paths.end").alias("ends")).groupBy("id").applyInArrow(lambda t: begins(t), typed("begin long"))
    path = paths.join(begin.drop("id"), "chunk").select("chunk", F.get("paths", F.col("begin")).alias("path"))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for places, way in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                ends = [0]
                for g in way["groups"]:
                    ends.append(ends[-1] + len(g))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(places, pa.int64()), pa.array(way["groups"], pa.string()),
                     pa.array([way["states"][a:e] for a, e in zip(ends, ends[1:])], pa.list_(pa.int64()))], ["place", "letters", "states"])

    ways = chunks.join(path, "chunk").select("places", "path").mapInArrow(dealt, "place long, letters string, states array<long>")
    whole = rows.join(signs.select("place", "fault"), "place").join(ways, "place")

    def changed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            *own, letters, states, place = (c.to_pylist() for c in b.columns)
            news = [[*_edited(row, group, iter(to))] for row, group, to in zip(zip(*own), letters, states)]
            rows_ = _batch([new for n in news for new in n], b.schema.field(0).type)
            yield pa.RecordBatch.from_arrays(
                [*rows_.columns, pa.array([p for p, n in zip(place, news) for _ in n], pa.int64()), pa.array([i for n in news for i in range(len(n))], pa.int64())],
                [*rows_.schema.names, "at", "nth"])

    return whole.select("id", "turn", "role", "text", "fault", "letters", "states", "place").mapInArrow(
        changed, _row_type(kind).add("at", "long").add("nth", "long"))


def repair_conversations(turns: DataFrame, audit: bool = False, long_turns: int = LONG_TURNS, id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Make conversations of at most one system turn and then pairs of a user's and an assistant's turn.

    Turns are taken by number (null first), then by role and text. Keeping a turn costs nothing, another role or an
    inserted empty turn 3, deleting one 4. Blank turns and repeats of an earlier role and text must go; one that
    doesn't end in . ! or ? costs 3 more unless it goes. Of equally cheap edits those whose letters (D, I, K, R) come first win.

    Returns a row for each turn, the deleted and inserted ones included, in order within each conversation: the id column, turn,
    old_role, role (null if deleted), text, fault and edit. With `audit`, one row for each conversation instead: the id
    column, gaps (numbers missing between the first and last turn), blank, duplicate, truncated (turns by first fault),
    illegal (neighbours whose roles may not follow each other), cost, audit (the edits' letters) and repaired_sha256 (of the
    lines role:text that are left). Null roles and texts count as empty, null ids as one conversation. No turns give no rows.
    """
    spark, kind, made = with_package(turns.sparkSession), turns.schema[id_col].dataType, []
    turns = turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
                         F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    whole = turns.withColumn("key", F.struct("id"))  # unlike the id, never null
    long = stored(whole.groupBy("key").count().where(F.col("count") > long_turns).select("key"), "long")
    out = _row_type(kind)
    sums = StructType([out["id"], *StructType.fromDDL("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")])
    some = not long.isEmpty()
    short = without(whole, long, "key").drop("key") if some else turns
    short = short.repartition(tasks(spark), "id").sortWithinPartitions("id", "turn", "role", "text")
    found = short.mapInArrow(lambda b: _audited(_repaired(b)), sums) if audit else short.mapInArrow(_repaired, out)
    if some:
        rest = stored(_long_repaired(whole.join(long, "key", "left_semi").drop("key"), kind, made), "repaired")
        discard(spark, made)
        rest = rest.repartition(tasks(spark), "id").sortWithinPartitions("id", "at", "nth").drop("at", "nth")
        found = found.unionByName(rest.mapInArrow(_audited, sums) if audit else rest)
    return found.withColumnRenamed("id", id_col)
