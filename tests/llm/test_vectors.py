import numpy as np

from nosewise.llm.vectors import similar_vectors


def test_links_equal_brute_force(spark, monkeypatch):
    draw = np.random.default_rng(3)
    rows = []
    for i in range(500):
        x = draw.normal(size=16)
        for _ in range(draw.integers(1, 5)):
            rows.append((len(rows), (x + draw.normal(size=16) * draw.choice([0, 0.1, 0.3])).tolist(), int(i % 3)))
    odd = [None, [], [0.0] * 16, [1.0] * 15 + [None], [float("nan")] * 16, [1e300] * 16, [1e300] * 16, [1.0, 2.0], [2.0, 4.0]]
    rows += [(len(rows) + k, v, 1) for k, v in enumerate(odd)] + [(9000, rows[0][1], None), (9001, rows[0][1], 0)]
    ids = [r[0] for r in rows]
    links = {i: set() for i in ids}
    for a, (i, x, l) in enumerate(rows):
        for j, y, m in rows[:a]:
            if l is not None and l == m and x and y and len(x) == len(y) and None not in x + y and any(x) and any(y):
                u, v = np.array(x) / np.abs(x).max(), np.array(y) / np.abs(y).max()
                if u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= 0.93:
                    links[i].add(j)
                    links[j].add(i)
    root = {i: i for i in ids}
    for _ in ids:
        new = {i: min([root[i], *(root[j] for j in links[i])]) for i in ids}
        if new == root:
            break
        root = new
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(docs).collect()}
    assert got == {i: (len(links[i]), root[i], root[i] == i) for i in ids}
    assert similar_vectors(docs.limit(0)).count() == 0
