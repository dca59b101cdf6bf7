"""Cheaper products with similar notes, against a comparison of all pairs."""

import random

from nosewise.operators import lookalikes as K


def _products(spark, n, n_notes):
    # Made-up perfumes; the first two are spellings of one.
    rng = random.Random(5)
    rows = [(f"Oud {i}", "House", rng.sample([f"note {k}" for k in range(n_notes)], rng.randint(1, 9)), float(rng.randint(1, 30))) for i in range(n)]
    rows[:2] = [("Oud A", "House", ["note 1", "note 2"], 9.0), ("oud a ", "HOUSE", ["note 1", "note 2"], 3.0)]
    return rows, spark.createDataFrame(rows, "name string, brand string, notes array<string>, price_per_ml double")


def test_equals_all_pairs_when_notes_share_a_mark(spark, monkeypatch):
    monkeypatch.setattr(K, "BLOCK_PRODUCTS", 7)
    rows, products = _products(spark, 150, 80)
    want = set()
    for a, _, x, p in rows:
        for b, _, y, q in rows:
            both = len({*x} & {*y})
            if q < p and a.lower().strip() != b.lower().strip() and both / (len(x) + len(y) - both) >= 0.3:
                want.add((a, b, both / (len(x) + len(y) - both)))
    got = [(r.name, r.alt_name, r.similarity) for r in K.cheaper_lookalikes(products).collect()]
    assert len(got) == len(want) and {*got} == want


def test_marks_hold_a_bit_for_each_note(spark):
    _, products = _products(spark, 60, 40)
    assert all(r.marks.bit_count() == len(r.ranked) for r in K.ranked_notes(products).collect())
