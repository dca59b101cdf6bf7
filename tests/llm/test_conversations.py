import hashlib
import random
import re
from itertools import product

import pytest

from nosewise.llm import conversations
from nosewise.llm.conversations import repair_conversations


def brute(rows):
    """Try all edits of a short conversation, given as (turn, role, text) in order."""
    seen, faults = set(), []
    for _, role, text in rows:
        ink = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not ink else "duplicate" if (role, text) in seen else "truncated" if ink[-1] not in ".!?" else "")
        seen.add((role, text))
    options = []
    for (_, role, text), fault in zip(rows, faults):
        own = [("D", 4, None)]
        if fault in ("", "truncated"):
            more = 3 * (fault == "truncated")
            own += [("K", more, (role, text)), ("R", 3 + more, ("user", text)), ("R", 3 + more, ("assistant", text))]
        options.append(own)
    inserts = [[("I" * n, 3 * n, [(r, "") for r in roles]) for n in range(3) for roles in product(("user", "assistant"), repeat=n)]] * (len(rows) + 1)
    best = None
    for own in product(*options):
        for extra in product(*inserts):
            audit, cost, out = extra[0][0], extra[0][1], list(extra[0][2])
            for (letter, price, kept), (letters, more, new) in zip(own, extra[1:]):
                audit, cost = audit + letter + letters, cost + price + more
                out += ([kept] if kept else []) + new
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out)):
                best = min(best or (cost, audit, out), (cost, audit, out), key=lambda x: x[:2])
    turns = [t for t, _, _ in rows if t is not None]
    first = [r[:1] for _, r, _ in rows]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(first, first[1:])), best[0], best[1],
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in best[2]).encode()).hexdigest())


def invented(seed, n, most):
    """Made-up turns with every fault, in which numbers are missing, null or repeated."""
    r = random.Random(seed)
    texts = ["", " \n", "Yes.", "No!", "Why? ", "and then", "é ", "\xa0"]
    return {i: sorted({(r.choice((None, 0, 1, 2, 3, 5, 9)), r.choice(("system", "user", "user", "assistant", "assistant", "tool", "")), r.choice(texts)): 0
                       for _ in range(r.randint(1, most))}, key=lambda x: (x[0] is not None, x)) for i in range(n)}


@pytest.mark.parametrize("long_turns", [100, 0])
def test_audits_equal_brute_force(spark, monkeypatch, long_turns):
    monkeypatch.setattr(conversations, "CHUNK_TURNS", 2)
    all_ = invented(5, 150, 3)
    rows = [(i, *t, 0) for i, turns in all_.items() for t in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost int").repartition(5)
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(table, audit=True, long_turns=long_turns).collect()}
    assert got == {i: brute(turns) for i, turns in all_.items()}


def test_long_conversations_are_repaired_as_short_ones(spark, monkeypatch):
    monkeypatch.setattr(conversations, "CHUNK_TURNS", 7)
    r = random.Random(6)
    rows = [(r.choice((1, 1, 1, 2, None)), r.choice((None, *range(400))), r.choice((None, "system", "user", "assistant", "x")),
             r.choice((None, "Yes.", f"Made up {i}.", f"Made up {i}", "."))) for i in range(900)]
    rows += [(3, i, "user", f"Alone {i}") for i in range(60)] + rows[:40]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for audit in (True, False):
        short, long = (sorted(map(tuple, repair_conversations(table, audit, n).collect()), key=str) for n in (10_000, 20))
        assert short == long and len(short) >= 4


def test_repaired_turns(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "Hello."), (1, 3, "tool", "Well."), (1, 4, "user", "Bye.")]  # made-up turns
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = [(r.edit, r.old_role, r.role, r.text, r.fault) for r in repair_conversations(table).collect()]
    assert got == [("K", "user", "user", "Hello.", None), ("D", "user", None, "Hello.", "duplicate"), ("R", "tool", "assistant", "Well.", None),
                   ("K", "user", "user", "Bye.", None), ("I", None, "assistant", "", None)]
    assert repair_conversations(table.limit(0)).count() == repair_conversations(table.limit(0), audit=True).count() == 0
