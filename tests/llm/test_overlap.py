import random
import re
from collections import Counter

import pyarrow as pa

from nosewise.llm import overlap
from nosewise.llm.components import components
from nosewise.llm.overlap import _shared, overlap_groups


def brute(texts, size, percent):
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        runs = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    root = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            both = len(x & sets[j])
            if both and 100 * both >= percent * len(x | sets[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return [(len(x), r) for x, r in zip(sets, root)]


def invented_texts():
    """Made-up words: families of near copies, a passage that many texts share, and odd rows."""
    r = random.Random(8)
    words = ["".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(900)]
    passage = r.choices(words, k=40)
    texts = [None, "", " \n", "One", "one", "two words", "a b c d", "A b\tc  d", "a b c d e", "é ü", "ß " * 30]
    for family in range(14):
        base = r.choices(words, k=r.choice((8, 30, 120, 300)))
        for _ in range(60 if family == 3 else r.randint(1, 9)):
            own = list(base)
            for _ in range(r.randint(0, 1 + len(base) // 45)):
                own[r.randrange(len(own))] = r.choice(words)
            texts.append(" ".join(own + (passage if r.random() < 0.2 else [])))
    for _ in range(80):
        texts.append(" ".join(r.choices(words, k=r.randint(1, 60)) + passage))
    r.shuffle(texts)
    return texts + texts[:20]


def test_groups_equal_brute_force(spark):
    texts = invented_texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, component long").repartition(4)
    for size, percent in ((4, 85), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap_groups(docs, size=size, percent=percent).collect()}
        assert got == dict(enumerate(brute(texts, size, percent)))


def test_empty_table(spark):
    assert overlap_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(i, 200) for i in range(201, 240)] + [(300, 300), (7, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 200 for i in range(200, 240)}


def test_shared_keys_are_found_across_batches():
    r = random.Random(1)
    for _ in range(200):
        keys = sorted(r.choices(range(12), k=r.randint(0, 14)))
        cuts = sorted(r.choices(range(len(keys) + 1), k=4))
        batches = [pa.RecordBatch.from_arrays([pa.array(keys[b:e], pa.int64()), pa.array(range(b, e), pa.int64()), pa.array(range(b, e), pa.int64())],
                                              ["key", "node", "n"]) for b, e in zip([0, *cuts], [*cuts, len(keys)])]
        got = [x for b in _shared(iter(batches)) for x in b.column("node").to_pylist()]
        assert got == [i for i, k in enumerate(keys) if Counter(keys)[k] > 1]


def test_copies_that_changed_too_much_are_hardly_compared(spark, monkeypatch):
    """Made-up copies of one long text, each with changes of its own; every tenth is changed so little that it is linked."""
    r = random.Random(5)
    texts = []
    for i in range(120):
        own = [f"word{j}" for j in range(1500)]
        for j in r.sample(range(len(own)), 75 if i % 10 else 10):
            own[j] = f"change{i}of{j}"
        texts.append(" ".join(own))
    compared, store = [], overlap.stored

    def counted(df, name, made=None):
        table = store(df, name, made)
        if name == "pairs":
            compared.append(table.count())
        return table

    monkeypatch.setattr(overlap, "stored", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap_groups(docs, size=4, percent=85).collect()}
    assert got == dict(enumerate(brute(texts, 4, 85)))
    assert 0 < sum(compared) <= 2 * len(texts)
