import hashlib
import random

from nosewise.llm.repeats import repeated_passages


def brute(texts, length):
    seen = {}
    for t in texts:
        for p in range(len(t) - length + 1):
            seen[t[p:p + length]] = seen.get(t[p:p + length], 0) + 1
    out = []
    for t in texts:
        gone = [False] * len(t)
        for p in range(len(t) - length + 1):
            if seen[t[p:p + length]] > 1:
                gone[p:p + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), runs, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()))
    return out


def invented_texts():
    """Made-up words with copied, edited, overlapping and periodic passages."""
    r = random.Random(5)
    words = ["".join(r.choices("abcdeéß ", k=r.randint(2, 8))) for _ in range(3000)]
    text = lambda n: " ".join(r.choices(words, k=n))
    passages = [text(n) for n in (6, 20, 60)]
    texts = [None, "", "a", "x" * 19, "x" * 20, "x" * 21, "ab" * 300, "abc" * 40 + "q" + "abc" * 40]
    for i in range(120):
        t = text(r.choice((1, 5, 40, 200)))
        for p in r.sample(passages, r.randint(0, 3)):
            cut = r.randint(0, len(t))
            b = r.randint(0, len(p) // 2)
            t = t[:cut] + p[b:r.randint(b, len(p))] + t[cut:]
        texts.append(t)
        if i % 9 == 0:
            texts.append(t)
            texts.append(t[:len(t) // 2] + "#" + t[len(t) // 2 + 1:])
    return texts


def test_equals_brute_force(spark):
    texts = invented_texts()
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    for length in (20, 60):
        docs = spark.createDataFrame(rows, "doc_id long, text string, n_bytes string").repartition(3)
        got = {r.doc_id: (r.n_bytes, len(r.removed), hashlib.sha256(bytes(r.kept_text)).hexdigest())
               for r in repeated_passages(docs, length=length).collect()}
        want = brute([(t or "").encode() for t in texts], length)
        assert got == dict(enumerate(want))


def test_many_parts_find_each_others_copies(spark, monkeypatch):
    texts = invented_texts()[8:60]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(16)
    got = {r.doc_id: len(r.kept_text) for r in repeated_passages(docs, length=30).collect()}
    one = {r.doc_id: len(r.kept_text) for r in repeated_passages(docs.coalesce(1), length=30).collect()}
    assert got == one and any(got[i] < len(t.encode()) for i, t in enumerate(texts))


def test_empty_table_and_repeated_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages(empty).count() == 0
    docs = spark.createDataFrame([(1, "z" * 5), (1, "z" * 5), (None, "y" * 400)], "doc_id long, text string")
    assert sorted(len(r.kept_text) for r in repeated_passages(docs, length=200).collect()) == [0, 5, 5]
