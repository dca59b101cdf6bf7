from nosewise.llm import queries, toxicity


def test_toxicity_learns_from_all_documents_and_the_share_of_all_labels(spark, tmp_path, monkeypatch):
    rows = [(i, f"text {i}", int(i % 10 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").coalesce(1)
    table.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    table.where("doc_id < 500").select("doc_id", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    learnt = {}

    def fit(examples, prior=None):
        learnt.update(prior=prior, rows=examples.collect())
        return toxicity.np.zeros((toxicity.SLOTS + 1, 1), "f4")

    monkeypatch.setattr(queries, "fit_toxicity", fit)
    monkeypatch.setattr(queries, "TOXIC_EXAMPLES", 20)
    monkeypatch.setattr(queries, "OTHER_EXAMPLES", 300)
    assert queries.classify_toxicity(spark, str(tmp_path)).count() == 600
    held_out = {r.doc_id for r in table.where(queries._held_out("doc_id")).collect()}
    known = [toxic for i, _, toxic in rows[:500] if i not in held_out]
    assert abs(learnt["prior"] - sum(known) / len(known)) < 1e-9
    unlabelled = {int(r.text.split()[1]) for r in learnt["rows"] if r.toxic == 0}
    assert len(unlabelled) == 300 and not unlabelled & held_out
    assert any(i % 10 == 0 for i in unlabelled) and any(i >= 500 for i in unlabelled)
    assert sum(r.toxic for r in learnt["rows"]) == 20
