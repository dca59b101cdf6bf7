import random

from corpus_pipeline import one_of_each_group, one_of_each_text, packed, without_repeats


def test_stages_keep_one_of_each_and_all_columns(spark):
    r = random.Random(9)
    words = ["".join(r.choices("abcdefghij", k=r.randint(3, 8))) for _ in range(2000)]  # invented words
    texts = [" ".join(r.choices(words, k=80)) for _ in range(30)]
    passage = " ".join(r.choices(words, k=60))
    rows = list(enumerate(texts)) + [(100, texts[3].upper()), (101, texts[4] + " end"), (102, None), (103, ""), (5, texts[5])]
    sides = [" ".join(r.choices(words, k=40)) for _ in range(4)]
    rows += [(200, f"é one {sides[0]} {passage} {sides[1]}"), (201, f"{sides[2]} {passage} {sides[3]} ü"), (210, passage)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, lang string, n_chars long")
    first = one_of_each_text(spark, docs, "")
    kept = sorted(x.doc_id for x in first.collect())
    assert first.columns == docs.columns and kept == sorted({i for i, _ in rows} - {3, 102})
    second = one_of_each_group(spark, first, "")
    assert sorted(x.doc_id for x in second.collect()) == sorted(set(kept) - {101})
    third = {x.doc_id: x for x in without_repeats(spark, second, "").collect()}
    assert passage not in third[200].text and third[200].text.startswith("é one") and third[200].n_chars == len(third[200].text)
    assert 210 not in third and third[7].text == texts[7] and set(third) == set(kept) - {101, 210}


def test_near_copies_are_dropped_by_row(spark):
    r = random.Random(10)
    words = ["".join(r.choices("abcdefghij", k=r.randint(3, 8))) for _ in range(2000)]  # invented words
    a, b, c, d, clean = (" ".join(r.choices(words, k=80)) for _ in range(5))
    rows = [(1, a), (2, a + " end"), (2, clean), (3, b), (3, b + " end"), (None, c), (None, c + " end"), (None, d), (9, d + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(x.doc_id, x.text) for x in one_of_each_group(spark, docs, "").collect()]
    assert len(kept) == 5 and {(1, a), (2, clean), (9, d + " end")} < set(kept)
    assert sum(i == 3 for i, _ in kept) == 1 and sum(i is None and t.startswith(c) for i, t in kept) == 1


def test_the_copy_with_the_largest_id_stays_in_any_row_order(spark):
    rows = [(7, "Same text"), (3, "same text"), (None, "SAME text"), (2, "other"), (2, "Other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    kept = [(x.doc_id, x.text) for x in one_of_each_text(spark, docs, "").collect()]
    assert len(kept) == 2 and (7, "Same text") in kept and {i for i, _ in kept} == {7, 2}


def test_helper_columns_never_clash_and_genuine_signs_stay(spark, tmp_path):
    r = random.Random(11)
    words = ["".join(r.choices("abcdefghijé", k=r.randint(3, 8))) for _ in range(900)]  # invented words
    passage, ends = "é" * 120, ["".join(r.choices(words, k=30)) for _ in range(4)]
    rows = [(1, f"\ufffd {ends[0]} ü{passage}à {ends[1]} \ufffd"), (2, f"{ends[2]} ñ{passage}ç {ends[3]}"), (2, "Other"), (None, None)]
    names = ["number", "Number_", "row", "id", "cut", "was cut", "slot", "removed", "a.b"]
    docs = spark.createDataFrame([(*x, *range(len(names))) for x in rows], ["doc_id", "text", *names])
    docs.write.parquet(f"{tmp_path}/docs")
    for docs in (docs, spark.read.parquet(f"{tmp_path}/docs")):
        for stage in (one_of_each_text, one_of_each_group, without_repeats):
            docs = stage(spark, docs, "")
            assert docs.columns == ["doc_id", "text", *names]
        left = {x.text: x for x in docs.collect()}
        assert len(left) == 4 and all(x["a.b"] == 8 and x["number"] == 0 for x in left.values())
        # The first byte of à and ç repeats with the passage, so these characters go with it.
        assert f"\ufffd {ends[0]} ü {ends[1]} \ufffd" in left and f"{ends[2]} ñ {ends[3]}" in left


def test_packed_pieces_hold_their_ids(spark):
    rows = packed(spark, spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string"), "").collect()
    assert all(len(x.ids) == 4 * x.length and x.ids[-4:] == bytes(4) for x in rows) and len(rows) == 2
