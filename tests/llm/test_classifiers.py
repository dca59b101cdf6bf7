import random

import numpy as np
import pyarrow as pa

from nosewise.llm.language import fit_languages, page_languages
from nosewise.llm.quality import fit_quality, isotonic, measured, score_quality
from nosewise.llm.toxicity import fit_toxicity, score_toxicity

ODD = [None, "", " ", "\n\n", "é", "x" * 50_000, "one"]


def sentences(r, words, n):
    return " ".join(r.choices(words, k=n)).capitalize() + "."


def test_isotonic_rates_never_fall_and_pool_neighbours():
    assert isotonic(np.array([1., 3, 1, 4]), np.array([4., 4, 4, 4])).tolist() == [0.25, 0.5, 0.5, 1.0]


def test_quality_on_held_out_texts(spark):
    r = random.Random(3)
    words = ["".join(r.choices("abcdefghij", k=r.randint(2, 9))) for _ in range(400)]  # invented words
    rows = []
    for i in range(600):
        t = sentences(r, words, r.randint(5, 120))
        rows.append((i, t if i % 2 else t.replace(" ", r.choice(["$$$ ", "!! ", " spam "])), i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int").repartition(4)
    found = measured(docs)
    model = fit_quality(found.join(docs.where("doc_id < 400").selectExpr("doc_id id", "label"), "id"))
    got = {x.doc_id: x.score for x in score_quality(found, model).collect()}
    assert np.mean([(got[i] >= 0.5) == bool(y) for i, _, y in rows[400:]]) > 0.95
    odd = spark.createDataFrame([(None, t) for t in ODD], "doc_id long, text string")
    scores = [x.score for x in score_quality(measured(odd), model).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
    assert fit_quality(found.selectExpr("statistics", "1 label").limit(0)).levels[0] == 0.5


def test_toxicity_on_held_out_texts(spark):
    r = random.Random(4)
    words = ["".join(r.choices("abcdefghij", k=r.randint(3, 9))) for _ in range(400)]
    slurs = ["zonkard", "quibblox", "vrentish"]  # invented words that stand for insults
    rows = []
    for i in range(900):
        own = r.choices(words, k=r.randint(5, 200))
        toxic = i % 5 == 0
        if toxic:
            own[r.randrange(len(own))] = r.choice(slurs) + r.choice(["", "s", "ed", "!"])
        rows.append((i, " ".join(own), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, truth int")
    # A third of the toxic texts are confirmed; the others are among the unlabelled ones.
    weights = fit_toxicity(docs.where("doc_id < 600").selectExpr("text", "int(truth = 1 and doc_id % 3 = 0) toxic"), prior=0.14)
    got = {x.doc_id: x.score for x in score_toxicity(docs, weights).collect()}
    assert np.mean([(got[i] >= 0.7) == bool(y) for i, _, y in rows[600:]]) > 0.95
    odd = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    assert all(x.score < 0.5 for x in score_toxicity(odd, weights).collect())


def test_language_fuses_evidence(spark):
    en, de = "the of and that which with there this", "der die und nicht ist schön über auch"
    docs = spark.createDataFrame([("en", en), ("de", de), (None, "x"), ("de", None)], "lang string, text string")
    model = fit_languages(docs, ["de", "en"])
    tag = "<html lang={}><script>the of and</script><p>{}</p></html>"
    rows = [(i, f"http://a.example.de/{i}", tag.format("de", de)) for i in range(9)]
    rows += [(20 + i, f"http://b.example.com/{i}", tag.format("en", en)) for i in range(30)]
    rows += [(100, "http://a.example.de/x", "<p></p>"), (101, None, None), (102, "http://[", tag.format("de", en)),
             (103, "http://new.example.de/", ""), (104, "http://c.example.org/", "<html lang='de-AT'></html>")]
    got = {r.page_id: r.lang for r in page_languages(
        spark.createDataFrame(rows, "page_id long, url string, html string"), model, ["de", "en"]).collect()}
    assert len(got) == len(rows) and [got[i] for i in (0, 20, 100, 101, 102, 103, 104)] == ["de", "en", "de", "en", "en", "de", "de"]


def test_statistics_of_sliced_columns():
    from nosewise.llm.quality import statistics
    column = pa.array(["skipped", *ODD, "some more words here"])
    assert np.allclose(statistics(column)[3:], statistics(column.slice(3)))
