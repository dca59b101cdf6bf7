import hashlib
import tracemalloc

import numpy as np
import pyarrow as pa

from nosewise.llm import copies
from nosewise.llm.copies import exact_copies


def normal(t):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")


def test_groups_equal_texts(spark):
    texts = [None, "", "A", "a", "É", "é", "same length 1", "same length 2", "x" * 70 + "1", "x" * 70 + "2",
             "X" * 70 + "1", *["copy Me"] * 40, "copy me", "copy mE ", "ß" * 5000, "ß" * 5000]
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(normal(t), []).append(i)
    for every in (True, False):
        got = {r.doc_id: r for r in exact_copies(docs.repartition(5), all_digests=every).collect()}
        assert len(got) == len(texts)
        for i, t in enumerate(texts):
            g, r = groups[normal(t)], got[i]
            assert (r.keep_id, r.group_size, r.kept) == (max(g), len(g), i == max(g))
            if every or len(g) > 1:
                assert r.digest == hashlib.sha256(normal(t).encode()).hexdigest()


def test_one_row_stays_when_ids_repeat_or_are_null(spark):
    docs = spark.createDataFrame([(7, "a"), (7, "A"), (None, "b"), (None, "b"), (None, "c")], "doc_id long, text string")
    kept = sorted((r.digest or "", r.doc_id is None) for r in exact_copies(docs).collect() if r.kept)
    assert len(kept) == 3
    assert exact_copies(docs.limit(0)).count() == 0


def test_memory_of_large_batches_stays_near_their_size():
    batch = pa.RecordBatch.from_pydict({"id": list(range(2000)), "text": [f"{i} " + "Some Text " * 500 for i in range(2000)]})
    every = np.ones(copies.LENGTH_SLOTS, bool), np.ones(copies.PREFIX_SLOTS, bool)
    tracemalloc.start()
    found = [d for b in copies._digests(iter([batch]), *every, every=True) for d in b.column("digest").to_pylist()]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert found[7] == hashlib.sha256(("7 " + "some text " * 500).encode()).hexdigest()
    assert peak < batch.nbytes
