"""Round trips: pages rendered from known values, then extracted back by the jobs."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from nosewise.functions import html as H
from nosewise.operators import extract as X

# Pages below are made up for the tests: minimal markup in the shape of stored pages.
PAD = "<p>" + "filler text " * 500 + "</p>"


def profile_page(desc, tiers=None, accords=None, noses=None, votes=None, wear=None, rating=("4.2", "1,234")):
    parts = ["<html><head><title>Test Perfume for women</title></head><body>"]
    parts.append(f'<span itemprop="ratingValue">{rating[0]}</span><span itemprop="ratingCount">{rating[1]}</span>')
    parts.append(f'<div id="perfume-description-content"><p>{desc}</p></div>')
    for tier in tiers or []:
        spans = "".join(f'<div><span class="pyramid-note-label x">{n}</span></div>' for n in tier)
        parts.append(f'<div class="pyramid-level-container">{spans}</div>')
    if accords is not None:
        spans = "".join(f'<div><span class="truncate">{a}</span></div>' for a in accords)
        parts.append(f"<div><h6>Main Accords</h6><div>{spans}</div></div>")
    for n in noses or []:
        parts.append(f'<a href="/noses/{n}"><span> {n} </span></a>')
    for label, data in (("Rating", votes), ("When To Wear", wear)):
        if data:
            blocks = "".join(f'<div class="flex-col items-center"><span>{k}</span><span class="tabular-nums">{v}</span></div>'
                             for k, v in data)
            parts.append(f'<div class="tw-rating-card"><span class="tw-rating-card-label">{label}</span>{blocks}</div>')
    parts.append(PAD + "</body></html>")
    return "".join(parts)


def test_profile_round_trip(spark):
    pages = [
        (1, profile_page("X by Y is a Woody Spicy fragrance for women and men. Launched 1999 &amp; loved.",
                         tiers=[["Bergamot", " "], ["Rose"], ["Musk", "Amber"]], accords=["woody", "", "warm spicy"],
                         noses=["Ann Example", "Bo Example"],
                         votes=[("love", "1.2k"), ("like", "40"), ("ok", "3"), ("dislike", "2"), ("hate", "1"), ("love", "7")],
                         wear=[("winter", "5"), ("spring", "6"), ("summer", "7"), ("fall", "8"), ("day", "9"), ("night", "10")])),
        (2, profile_page("A fragrance for men. Top notes are lemon and mint; middle notes are rose. Base notes is oak.")),
        (3, profile_page("Top notes are fig; base notes are musk and")),
    ]
    df = spark.createDataFrame(pages, "page_id long, html string")
    parts = X.page_parts(df)
    rows = {r.page_id: r for r in parts.select("page_id", *X.description_columns(), *X.note_columns(),
                                                 *X.accord_columns()).collect()}
    votes = {r.page_id: r for r in X.vote_columns(parts).collect()}
    a, b = rows[1], rows[2]
    assert (a.year_raw, a.fragrance_family, a.gender_raw) == ("1999", "Woody Spicy", "unisex")
    assert (a.top_notes_raw, a.middle_notes_raw, a.base_notes_raw) == ("Bergamot", "Rose", "Musk, Amber")
    assert a.main_accords_raw == "woody, warm spicy" and a.perfumers == "Ann Example, Bo Example"
    assert votes[1].votes_love == 7 and votes[1].votes_like == 40 and votes[1].wear_night == 10
    assert (b.year_raw, b.fragrance_family, b.gender_raw) == (None, None, "male")
    assert (b.top_notes_raw, b.middle_notes_raw, b.base_notes_raw) == ("lemon, mint", "rose", "oak")
    assert (rows[3].top_notes_raw, rows[3].middle_notes_raw, rows[3].base_notes_raw) == ("fig", None, None)
    assert b.main_accords_raw is None and b.perfumers is None and votes[2].votes_love is None


def test_usable_pages(spark):
    pages = spark.createDataFrame([
        (1, profile_page("d")), (2, "<html>Just a moment...</html>"), (3, "x" * 6000),
    ], "page_id long, html string")
    assert [r.page_id for r in X.usable_pages(pages).collect()] == [1]


def card(title=None, price=None, secondary=None, badge=None, stars=None, reviews=None):
    h = ['<div data-component-type="s-search-result">']
    if title is not None:
        h.append(f'<div data-cy="title-recipe"><h2><span>{title}</span></h2></div>')
    if badge:
        h.append(f'<span class="s-background-color-platinum">{badge}</span>')
    if stars:
        h.append(f'<i class="a-icon a-icon-star-small"><span class="a-icon-alt">{stars}</span></i>')
    if reviews:
        h.append(f'<a class="a-link-normal" href="/x#customerReviews"><span class="a-size-base">{reviews}</span></a>')
    if price:
        h.append(f'<div data-cy="price-recipe"><span class="a-price"><span class="a-offscreen">{price}</span></span>'
                 f'<span class="a-size-base">({price}/Fl Oz)</span></div>')
    if secondary:
        h.append(f'<div data-cy="secondary-offer-recipe"><span class="a-color-base">{secondary}</span></div>')
    h.append("</div>")
    return "".join(h)


def test_cards_round_trip(spark):
    html = "<html><body>" + "".join([
        card("Brand Oud 100 ml", price="AED 1,245.00", badge="3.4 Fl Oz", stars="4.5 out of 5 stars", reviews="1,234"),
        card(None, secondary="US$99.00"),
        card("Brand Oud &amp; Co", price="see options"),
    ]) + "</body></html>"
    pages = spark.createDataFrame([(5, dt.date(2026, 4, 22), "UAE", "Oud", "Brand", "u", html)],
                                  "page_id long, scrape_date date, country string, name string, brand string, url string, html string")
    cards = X.card_pieces(pages)
    got = {r.position: r for r in cards.collect()}
    assert len(got) == 3 and got[1].title is None and got[2].title == "Brand Oud & Co"
    assert got[0].card_html.startswith('<div data-component-type="s-search-result">') and got[0].card_html.endswith("</div>")
    prices = {r.position: (r.price_text, r.price_raw) for r in X.card_prices(cards).collect()}
    assert prices == {0: ("AED 1,245.00", "AED1,245.00"), 1: ("US$99.00", "$99.00"), 2: (None, None)}


def test_parser_survives_broken_markup():
    # Deliberately broken markup, made up for the test.
    root = H.parse("<div><span>a<b>b</div><p>unclosed <i>x")
    assert root.text_content() == "abunclosed x"
    assert H.search_page_cards(None) == [] and H.profile_page_parts("")["description"] is None


def test_text_after_a_comment_is_its_own_node():
    node = H.parse("<p>Oud<!-- x -->100 ml</p>").children[0]
    assert [c for c in node.children if c] == ["Oud", "100 ml"]


def test_older_price_rule_accepts_no_break_spaces(spark):
    from nosewise.operators.extract import card_prices_text_order
    cards = spark.createDataFrame([(1, 0, "now AED 405.70", None), (1, 1, "$ 12.50", None)],
                                  "page_id long, position int, card_text string, first_a_price string")
    assert {r.position: r.price_raw for r in card_prices_text_order(cards).collect()} == {0: "AED 405.70", 1: "$ 12.50"}


def test_absent_vote_labels_give_null(spark):
    from pyspark.sql import functions as F

    from nosewise.operators.extract import _vote_text
    widgets = spark.createDataFrame([((("rating", [(["love"], "968")])),)], "w struct<label:string,blocks:array<struct<labels:array<string>,count:string>>>")
    got = widgets.select(*(_vote_text(F.col("w"), x, ["love", "hate"]).alias(x) for x in ("love", "hate"))).first()
    assert tuple(got) == ("968", None)


def _shape(node):
    return node if isinstance(node, str) else (node.tag, node.attrs, node.start, node.end, [_shape(c) for c in node.children])


def test_usual_markup_gives_the_tree_of_the_tolerant_parser():
    page = ("<!DOCTYPE html><p class='a b'>Oud &amp; <br>x</p>\n<!-- c -->y<script>if (a<b) '</p>'</script>"
            '<div data-x="<1>" hidden><i>z</div></b>&lt')
    assert H._regular_tree(page) is not None
    assert _shape(H.parse(page)) == _shape(H._tolerant_tree(page))
    for odd in ("a < b<p>", "<p a='1'b=2>x", "<script>no end", "<p\u00a0q>x"):
        assert H._regular_tree(odd) is None or _shape(H._regular_tree(odd)) == _shape(H._tolerant_tree(odd))


def test_cards_leave_in_small_batches_with_the_named_pieces_only(monkeypatch):
    monkeypatch.setattr(X, "BATCH_CHARS", 200)
    html = '<div data-component-type="s-search-result"><h2>Oud</h2></div>' * 3
    pages = pd.DataFrame([
        {"page_id": i, "scrape_date": None, "country": "USA", "name": "Oud", "brand": "B", "url": "u", "html": html} for i in range(9)])
    batches = [b for b in X._card_batches(2, ["title"])([pages]) if len(b)]
    assert max(map(len, batches)) <= 4 and sum(map(len, batches)) == 18
    assert [*batches[0]] == [*X.CARD_CARRY, "position", "title"]
    assert [(r["page_id"], r["position"], r["title"]) for b in batches for r in b.to_dict("records")][:3] == [(0, 0, "Oud"), (0, 1, "Oud"), (1, 0, "Oud")]
