"""Per-row features, encoders and analyses on small hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F

from nosewise.operators import analytics as A
from nosewise.operators import features as FE

ORIGINS = [("lattafa", "arabic"), ("creed", "niche")]


def _rows(spark):
    cols = ("brand string, name string, gender string, year int, rating double, votes long, price_per_ml double, "
            "fragrance_family string, votes_love long, votes_like long, votes_ok long, votes_dislike long, votes_hate long, "
            "season_spring long, season_summer long, season_fall long, season_winter long, top_notes string, "
            "middle_notes string, base_notes string, scrape_date date, country string, price_eur double")
    data = [
        ("Dior", "Sauvage", "male", 2015, 4.2, 21000, 1.5, "Aromatic Fougere", 500, 300, 100, 50, 50, 40, 80, 60, 30,
         "bergamot, pepper", "lavender", "ambroxan, cedar", dt.date(2026, 1, 1), "USA", 120.0),
        ("Lattafa", "Asad", "male", 2020, 4.0, 3000, 0.2, "Amber Woody", 200, 400, 150, 80, 170, 10, 15, 70, 90,
         "saffron", "rose, oud", "amber", dt.date(2026, 1, 1), "USA", 35.0),
    ]
    return spark.createDataFrame(data, cols)


def test_row_features(spark):
    origins = spark.createDataFrame(ORIGINS, "brand string, origin string")
    got = {r.name: r for r in FE.add_row_features(_rows(spark), origins, "2026-04-26").collect()}
    assert got["Sauvage"].brand_origin == "designer" and got["Asad"].brand_origin == "arabic"
    assert abs(got["Sauvage"].sentiment_polarisation - 0.45) < 1e-12
    assert abs(got["Sauvage"].crowd_pleaser_index - 0.8) < 1e-12
    assert abs(got["Asad"].sentiment_polarisation - 0.03) < 1e-12
    assert got["Sauvage"].season_dominant == "summer" and got["Asad"].season_dominant == "winter"
    assert got["Sauvage"].note_count == 5 and got["Asad"].note_count == 4
    assert got["Sauvage"].years_on_market == 11


def test_sentiment_null_and_zero(spark):
    df = spark.createDataFrame([(0, 0, 0, 0, 0), (5, None, 1, 1, 1), (10, 0, 0, 0, 0)],
                               "votes_love long, votes_like long, votes_ok long, votes_dislike long, votes_hate long")
    got = [tuple(r) for r in df.select(*FE.sentiment_columns()).collect()]
    assert got == [(None, None), (None, None), (1.0, 1.0)]


def test_season_ties_and_unknown(spark):
    df = spark.createDataFrame([(5, 5, 1, 5), (0, 0, 0, 0), (None, 2, 2, None)],
                               "season_spring long, season_summer long, season_fall long, season_winter long")
    assert [r[0] for r in df.select(FE.season_dominant()).collect()] == ["spring", "unknown", "summer"]


def test_note_count_distinct_case_folded(spark):
    df = spark.createDataFrame([("rose, oud", "Rose", "amber, ")], "top_notes string, middle_notes string, base_notes string")
    assert df.select(FE.note_count()).first()[0] == 3


def test_fit_and_transform_unseen_values(spark):
    origins = spark.createDataFrame(ORIGINS, "brand string, origin string")
    rows = FE.add_row_features(_rows(spark), origins, "2026-04-26")
    model = FE.fit(rows)
    assert model.labels["brand_origin"] == {"arabic": 0, "designer": 1}
    assert model.labels["gender"] == {"male": 0}
    new = spark.createDataFrame([("female", "niche", "Chypre", 4.0, 1.0, 100)],
                                "gender string, brand_origin string, fragrance_family string, rating double, "
                                "price_per_ml double, votes long")
    r = model.transform(new).first()
    assert r.gender_id is None and r.brand_origin_id is None and r.family_column is None
    # Scaled with the fitted range, so new values may fall outside [0, 1].
    assert abs(r.rating_scaled - 0.0) < 1e-12 and r.price_per_ml_scaled < 1.0


def test_model_round_trip(spark, tmp_path):
    origins = spark.createDataFrame(ORIGINS, "brand string, origin string")
    model = FE.fit(FE.add_row_features(_rows(spark), origins, "2026-04-26"))
    model.save(spark, str(tmp_path / "m"))
    assert sorted(FE.FeatureModel.load(spark, str(tmp_path / "m")).to_rows()) == sorted(model.to_rows())


def test_low_variance_keeps_all_when_none_pass(spark):
    cols = spark.createDataFrame([("fam_a", 100, 100)], "column string, ones long, rows long")
    assert FE.low_variance(cols).first().kept is True


def test_exact_percentiles_interpolate(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 4]] + [("b", 5.0)], "g string, v double")
    got = {r.g: r for r in A.exact_percentiles(df, ["g"], "v", {"q1": 0.25, "m": 0.5}).collect()}
    assert got["a"].m == 2.5 and got["a"].q1 == 1.75 and got["b"].m == 5.0


def test_value_leaderboard_is_mean_of_ratios(spark):
    df = spark.createDataFrame([("P", "B", "designer", 4.0, 2.0), ("P", "B", "designer", 3.0, 1.0),
                                ("Q", "B", "designer", 4.0, 0.0)],
                               "name string, brand string, brand_origin string, rating double, price_per_ml double")
    r = A.value_leaderboard(df).collect()
    assert [(x.name, x.value_score, x.rating, x.price_per_ml) for x in r] == [("P", 2.5, 3.5, 1.5)]


def test_sentiment_buckets_examples(spark):
    df = spark.createDataFrame([(n, p) for n, p in [("e", 0.6), ("d", 0.7), ("c", 0.5), ("b", 0.9), ("a", 0.8),
                                                     ("f", 0.55), ("z", 0.1)]], "name string, sentiment_polarisation double")
    got = {r.bucket: r for r in A.sentiment_buckets(df).collect()}
    assert got["crowd_pleaser"].examples == "a, b, c, d, e" and got["crowd_pleaser"].n_products == 6
    assert "neutral" not in got and got["polarising"].n_products == 1
