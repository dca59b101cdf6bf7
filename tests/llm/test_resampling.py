import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from nosewise.llm.resampling import resample


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def brute(docs, target, percent):
    s, t = (Counter(b for _, text in rows for b in runs(text)[1]) for rows in (docs, target))
    big_s, big_t = sum(s.values()), sum(t.values())
    out = []
    for i, text in docs:
        n, own = runs(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (big_s + 10000) / ((s[b] + 1) * (big_t + 10000)))) for b in own)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n])
    most = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for k, r in enumerate(most[:percent * len(most) // 100], 1):
        r[4] = k
    return sorted(tuple(r[:5]) for r in out)


def test_weights_and_draw_equal_brute_force(spark):
    r = random.Random(4)
    words = ["".join(r.choices("abcdéñß0", k=r.randint(1, 5))) for _ in range(60)]  # invented words
    docs = [(i * 2**40 - 2**47, " ".join(r.choices(words, k=r.randint(0, 60)))) for i in range(400)]
    docs += [(7, None), (8, ""), (9, "One, TWO;three\x7f4"), (-5, "ÀB " * 30)]
    target = [(i, " ".join(r.choices(words[:9], k=30))) for i in range(20)] + [(None, None)]
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score long").repartition(5)
    goal = spark.createDataFrame(target, "item_id long, text string")
    for percent in (5, 40, 100):
        assert sorted(map(tuple, resample(table, goal, percent).collect()), key=lambda x: x[0]) == brute(docs, target, percent)


def test_repeated_rows_and_empty_tables(spark):
    text = "the same twenty words " * 6
    table = spark.createDataFrame([(1, text)] * 10 + [(None, text)] * 10, "doc_id long, text string")
    none = table.limit(0)
    got = resample(table, none, percent=50).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [*range(1, 11)] and len(got) == 20
    assert len({r.score for r in got}) == 2
    assert resample(none, table).count() == 0
