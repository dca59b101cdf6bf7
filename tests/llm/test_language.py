from nosewise.llm.queries import identify_languages


def test_pages_without_labelled_documents_have_no_language(spark, tmp_path):
    docs = spark.createDataFrame([(1, "Some text", None)], "doc_id long, text string, lang string")
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>Text</p>"), (2, None, None)], "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    for i, rows in enumerate((docs, docs.limit(0))):
        rows.write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
        assert sorted(map(tuple, identify_languages(spark, str(tmp_path)).collect())) == [(p, None, None, None, None, None) for p in (1, 2)]


def test_languages_of_clear_pages(spark, tmp_path):
    texts = {"en": "the quick fox and the lazy dog were there with the others ", "de": "der schnelle Fuchs und die faulen Hunde waren auch dabei "}
    docs = [(i, t * 20, lang) for i, (lang, t) in enumerate(texts.items())]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    pages = [(i, f"http://{lang}.example/", f"<html lang='{lang}'><p>{texts[lang] * 3}</p>") for i, lang in enumerate(("de", "en", "de", "de"))]
    spark.createDataFrame(pages + pages[:1], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = identify_languages(spark, str(tmp_path)).collect()
    assert len(got) == 5 and {(r.page_id, r.lang) for r in got} == {(0, "de"), (1, "en"), (2, "de"), (3, "de")}
