import os
import uuid

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from nosewise.llm import pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("abthe é1'.\n\t  ▁\xa0日🙂"), max_size=40))
def test_ids_equal_the_librarys_and_decode(text):
    known = pieces.words(PATH)
    ids = known.encode(text)
    assert np.frombuffer(ids, "<u2").tolist() == known.model.encode(text)
    if "▁" not in text:
        assert known.decode(ids) == text


def test_chunks_of_giant_texts(spark, monkeypatch):
    texts = [None, "", "word " * 30_000, "no-space" * 20_000, " x  y " * 9000]
    rows = pieces.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), PATH).collect()
    for i, t in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.chunk)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u2").tolist() == pieces.words(PATH).model.encode(t or "")
        assert all(r.restored for r in own) and [r.first_token for r in own] == np.cumsum([0, *(r.n_tokens for r in own)]).tolist()[:-1]
    assert sum(r.doc_id == 2 for r in rows) > 2


def test_stored_ids_turn_back_into_whole_texts(spark):
    texts = [None, "", " ", "word " * 30_000, "one two", "one two", "日本 é🙂\n\tx  y " * 9000, "no-space" * 20_000]
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "key long, text string, chunk int")
    path = f"{spark.sparkContext.getCheckpointDir()}/ids-{uuid.uuid4().hex}"
    pieces.encode(docs, PATH, "key").orderBy("n_tokens").write.parquet(path)
    stored = spark.read.parquet(path)
    assert {r.key: r.text for r in pieces.decode(stored, PATH, "key").collect()} == {i: t or "" for i, t in enumerate(texts)}
    repeated = pieces.decode(stored.union(stored), PATH, "key")
    assert {r.key: r.text for r in repeated.collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert pieces.decode(stored.limit(0), PATH, "key").isEmpty()
