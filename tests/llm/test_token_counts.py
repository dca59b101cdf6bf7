import os

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nosewise.llm import token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(PATH)
#: Made-up pieces that meet every rule of splitting, merging and normalising.
PIECES = ["a", "th", "the", "ing", "ÉTÉ", "é", "é", "İ", "Σ", "ſ", "日本", "가", "🙂", "😂😂", "❤️", "1", "22", "½", "'", "'s", "'re", "'LL", "''", ".", "!!", "-",
          " ", "\n", "\xa0", "\x85", "​", "\x00", "<|endoftext|>", "<|startoftext|>", "<|", "|>"]


def expected(text):
    return len(LIBRARY.encode(text or "", add_special_tokens=False).ids)


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=25).map("".join) | st.text(max_size=30))
def test_counts_equal_the_librarys(text):
    known = token_counts.counter(PATH)
    assert known.totals([known.stream(text)])[0] == expected(text)


def test_states_are_made_anew_when_too_many(monkeypatch):
    monkeypatch.setattr(token_counts, "MOST_STATES", 50)
    known = token_counts.Counter(PATH)
    for text in ("some words, and then others", "international understanding", "some words again " * 40):
        assert known.totals([known.stream(text)])[0] == expected(text)


def test_rows_of_any_length(spark):
    texts = [None, "", " ", "One text.", "One text.", "words, it's 1999 " * 500, "nospaces" * 900, "é<|endoftext|>ü" * 300, "日本語 " * 700]
    rows = [(i if i != 4 else 3, t, i) for i, t in enumerate(texts)] + [(None, "no id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")
    for giant, chunk in ((1 << 20, 1 << 19), (1000, 257)):
        got = token_counts.count_tokens(docs, PATH, giant_bytes=giant, chunk_bytes=chunk).collect()
        assert sorted(map(tuple, got), key=str) == sorted(((i, len((t or "").encode()), expected(t)) for i, t, _ in rows), key=str)
    assert token_counts.count_tokens(docs.limit(0), PATH).count() == 0
