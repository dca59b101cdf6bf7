import re

from nosewise.llm.notices import PHRASES, licence_notices


def test_places_equal_a_plain_search_by_words(spark):
    texts = [None, "", "MIT License", "mit-license x mit\n LICENSE", "the mit licenses", "cc by cc by-sa", "cc", "gnu general public",
             "GNU General Public License. Apache License, apache  license", "émit license", "a " * 70_000 + "mit license",
             "gnu general", "public license"]
    got = {r.doc_id: r for r in licence_notices(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)).collect()}
    for i, t in enumerate(texts):
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = {(p, w) for p in PHRASES for w in range(len(words)) if words[w:w + len(p.split())] == p.split()}
        assert got[i].n_words == len(words)
        assert {(p.phrase, p.word) for p in got[i].places} == places


def test_notices_with_errors_have_spans(spark):
    texts = ["This is under the Apache Licence, v2", "x" * 300 + " redistributon and use in source & binary forms ",
             "unter the mitt license", "under a patchy lie", "mozilla public license mozilla public licence"]
    got = {r.doc_id: [(s.notice, texts[r.doc_id][s.begin:s.end].lower(), s.errors) for s in r.spans] for r in licence_notices(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got[0] == [("under the apache license", "under the apache licence", 1)]
    assert [(n, e) for n, _, e in got[1]] == [("redistribution and use in source and binary forms", 4)]
    assert [n for n, _, _ in got[2]] == ["under the mit license"]
    assert got[3] == []
    assert [e for _, _, e in got[4]] == [0, 1]


def test_notices_wrapped_in_comments_have_spans(spark):
    texts = ["/* é Mozilla Public\n *  License, v2 */", "# Creative\n#     Commons\n#     Attribution", "-- mozilla public", " -- license"]
    got = {r.doc_id: [(s.notice, texts[r.doc_id].encode()[s.begin:s.end].decode(), s.errors) for s in r.spans] for r in licence_notices(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)).collect()}
    assert got[0] == [("mozilla public license", "Mozilla Public\n *  License", 0)]
    assert got[1] == [("creative commons attribution", "Creative\n#     Commons\n#     Attribution", 0)]
    assert got[2] == got[3] == []
