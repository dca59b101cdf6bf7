"""Card scoring, size checks, listing rejection and the per-page pick, on hand-written cards."""

import datetime as dt

from pyspark.sql import functions as F

from nosewise.functions import text as T
from nosewise.operators import matching as M
from nosewise.plans import pages

CATALOG = ("entry_no long, name string, brand string, category string, profile_url string, search_query string, "
           "bottle_ml double, size_ml double, size string, size_alternatives array<double>, size_strict boolean")
CARDS = ("page_id long, position int, scrape_date date, country string, name string, brand string, url string, "
         "title string, card_text string, size_badges array<string>")


def _catalog(spark):
    return spark.createDataFrame([
        (1, "Aventus", "Creed", "niche", "u", None, None, 100.0, None, None, None),
        (2, "Aventus", "Creed", "niche", "u2", "Creed Aventus 50ml", None, 50.0, None, None, None),
    ], CATALOG)


def _cards(spark, titles, page=1):
    rows = [(page, i, dt.date(2026, 4, 22), "USA", "Aventus", "Creed", "url", t, t, []) for i, t in enumerate(titles)]
    return spark.createDataFrame(rows, CARDS)


def test_scores(spark):
    titles = ["Creed Aventus 100 ml", "Creed Aventus", "Creed Aventus 50 ml", "Creed Aventus sample"]
    got = [r.score for r in M.candidate_scores(_cards(spark, titles), _catalog(spark)).orderBy("position").collect()]
    assert got == [20, 8, 1, -999]


def test_brands_with_signs_are_found_when_normalised(spark):
    title = "Dolce & Gabbana Light Blue"
    cards = spark.createDataFrame([(1, 0, dt.date(2026, 4, 22), "USA", "Light Blue", "Dolce & Gabbana", "u", title, title, [])], CARDS)
    assert M.scored_cards(cards, _catalog(spark)).first().score == -999
    assert M.scored_cards(cards, _catalog(spark), normalize_brand=True).first().score == 9


def test_best_match_needs_score_two_and_breaks_ties_by_size(spark):
    titles = ["Creed Aventus 50 ml", "Creed Aventus 3.4 fl oz", "Creed Aventus 100 ml"]
    best = M.best_matches(M.scored_cards(_cards(spark, titles), _catalog(spark))).collect()
    assert [(r.position, r.score) for r in best] == [(2, 20)]
    low = M.best_matches(M.scored_cards(_cards(spark, ["Creed Aventus 50 ml"]), _catalog(spark))).collect()
    assert low == []


def test_size_verdicts(spark):
    cards = spark.createDataFrame([
        (1, 0, dt.date(2026, 4, 22), "USA", "Aventus", "Creed", "u", "Creed Aventus 112ml", "", []),
        (1, 1, dt.date(2026, 4, 22), "USA", "Aventus", "Creed", "u", "Creed Aventus 113ml", "", []),
        (1, 2, dt.date(2026, 4, 22), "USA", "Aventus", "Creed", "u", "Creed Aventus", "", ["Size: 3.4 Fl Oz"]),
        (1, 3, dt.date(2026, 4, 22), "USA", "Aventus", "Creed", "u", "Creed Aventus", "", ["$12.00/Fl Oz"]),
        (1, 4, dt.date(2026, 4, 22), "USA", "Nope", "Creed", "u", "Creed Aventus", "", []),
    ], CARDS)
    got = [(r.verdict, r.target_ml) for r in M.size_verdicts(cards, _catalog(spark)).orderBy("position").collect()]
    assert got == [("match", 100.0), ("conflict", 100.0), ("match", 100.0), ("unknown", 100.0), (None, None)]


def test_rejections(spark):
    titles = ["Inspired by Creed Aventus", "Aventus, Erolfa and Viking trio", "Creed Aventus vial",
              "Creed Aventus 100ml", "Creed Aventus Roll-On", "Creed Aventus 3 Pack"]
    got = [r.reason for r in M.rejected_listings(_cards(spark, titles)).orderBy("position").collect()]
    assert got == ["blacklist", "bundle", "sample", None, "blacklist", "blacklist"]


def test_match_keys(spark):
    cat = spark.createDataFrame([
        (7, "L'Homme Ideal 9pm", "Guerlain", None, "u", "Guerlain L'Homme Ideal Eau de Toilette 100ml", None, None,
         None, [200.0, 0.0], None),
    ], CATALOG)
    r = M.match_keys(cat).first()
    assert r.name_tokens == ["ideal", "lhomme", "pm"]
    assert r.target_ml == 100.0 and r.allowed_sizes == [100.0, 200.0] and r.variant == "edt"


def test_search_keys_strip_sizes_for_usa(spark):
    cat = spark.createDataFrame([(3, "Oud", "Brand", None, "u", " Brand Oud 3.4 oz EDP 100ml ", None, None, None, None, None)], CATALOG)
    got = {r.country: (r.query, r.url) for r in M.search_keys(cat).collect()}
    assert got["USA"] == ("Brand Oud EDP", "https://shop-us.example/s?k=Brand+Oud+EDP")
    assert got["UAE"][0] == "Brand Oud 3.4 oz EDP 100ml"


def test_rule_matches_prefers_strict_then_loose(spark):
    cat = spark.createDataFrame([
        (1, "Aventus Cologne", "Creed", "niche", "u", "Creed Aventus EDP 100ml", None, None, None, None, None),
    ], CATALOG)
    rows = [
        (1, 0, dt.date(2026, 4, 22), "USA", "Aventus Cologne", "Creed", "u", "Creed Aventus 50ml edp", "Creed Aventus 50ml edp", []),
        (1, 1, dt.date(2026, 4, 22), "USA", "Aventus Cologne", "Creed", "u", "Creed Aventus EDP 3.4 oz", "x", []),
        (2, 0, dt.date(2026, 4, 22), "USA", "Aventus Cologne", "Creed", "u", None, "creed aventus tester", []),
        (3, 0, dt.date(2026, 4, 22), "USA", "Aventus Cologne", "Creed", "u", "Other thing", "other", []),
    ]
    got = {r.page_id: (r.position, r.rule) for r in M.rule_matches(spark.createDataFrame(rows, CARDS), cat).collect()}
    assert got == {1: (1, "strong"), 2: (0, "fallback")}


def test_offers_parse_each_page_once(spark, sf001):
    rows = pages.offer_snapshot_rows(spark, sf001)
    assert rows._jdf.queryExecution().executedPlan().toString().count("MapInPandas") == 1
    best = {r.page_id: r for r in pages.best_card_matches(spark, sf001).collect()}
    prices = {(r.page_id, r.position): r.price_raw for r in pages.card_prices(spark, sf001).collect()}
    got = {r.page_id: r for r in rows.collect()}
    assert got.keys() == best.keys() and all(r.price_raw == prices[i, best[i].position] for i, r in got.items())


def test_normalized_brands_only_add_matches(spark, sf001):
    plain = {r.page_id: (r.position, r.score) for r in pages.best_card_matches(spark, sf001).collect()}
    rows = pages.normalized_brand_matches(spark, sf001).collect()
    assert {r.page_id for r in rows if not r.newly_matched} == plain.keys() and any(r.newly_matched for r in rows)


def test_brands_with_signs_and_accents(spark):
    one = spark.createDataFrame([("Ash & Élan", "ASH &  ÉLAN Oud 100 ml"), ("&", "any card"), ("O’Hara", "OHARA no 1")], "brand string, card string")
    words = [M.one_spaced(T.normalize_listing_text(c)) for c in ("brand", "card")]
    assert [r[0] for r in one.select((words[0] != "") & F.contains(words[1], words[0])).collect()] == [True, False, True]


def test_a_rejected_card_has_its_text_normalised_once(spark):
    plan = M.rejected_listings(_cards(spark, ["Creed Aventus vial"]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("translate(") == 1
