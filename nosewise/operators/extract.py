"""Extraction jobs over stored pages: profile pages to raw profiles, search pages to cards.

One Python pass per page (mapInPandas, Arrow batches) walks the markup and returns
text pieces; everything else — usability checks, year/family/gender rules, note
fallbacks, vote parsing, price resolution — is a Spark expression on those pieces.
Pages are filtered and projected before the Python pass, which Catalyst cannot see
into.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosewise.functions import html as H
from nosewise.functions import text as T
from nosewise.functions.cache import per_context
from nosewise.session import ship_package

# Marker of a real profile page's description block, and the minimum page length.
DESCRIPTION_MARKER = "perfume-description-content"
MIN_PAGE_CHARS = 5000

SENTIMENT_LABELS = ["love", "like", "ok", "dislike", "hate"]
WEAR_LABELS = ["winter", "spring", "summer", "fall", "day", "night"]
# Output column of each vote label.
VOTE_COLUMNS = {
    "love": "votes_love", "like": "votes_like", "ok": "votes_ok", "dislike": "votes_dislike", "hate": "votes_hate",
    "spring": "season_spring", "summer": "season_summer", "fall": "season_fall", "winter": "season_winter",
    "day": "wear_day", "night": "wear_night",
}
COUNT_ORDER = ["love", "like", "ok", "dislike", "hate", "spring", "summer", "fall", "winter", "day", "night"]


def usable_pages(pages: DataFrame) -> DataFrame:
    """Pages of at least 5,000 characters holding the description marker."""
    return pages.where(
        (F.length("html") >= MIN_PAGE_CHARS) & F.contains(F.col("html"), F.lit(DESCRIPTION_MARKER))
    ).withColumn("n_chars", F.length("html"))


# ------------------------------------------------------------------ profile pages

BLOCK = "struct<labels:array<string>,count:string>"
PARTS_SCHEMA = (
    "page_id bigint, description string, page_text string, rating_value string, rating_count string, "
    "tiers array<array<string>>, accords array<string>, perfumers array<string>, "
    f"widgets array<struct<label:string,blocks:array<{BLOCK}>>>"
)


def spread(pages: DataFrame) -> DataFrame:
    """Deal pages out by id before the Python pass: parsing a page costs far more than moving it."""
    return pages.repartition(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), "page_id")


PART_FIELDS = ["description", "page_text", "rating_value", "rating_count", "tiers", "accords", "perfumers", "widgets"]


def _page_parts_batches(carry):
    def run(batches):
        for pdf in batches:
            parsed = [H.profile_page_parts(h) for h in pdf["html"]]
            out = pd.DataFrame(parsed, columns=PART_FIELDS)
            for c in carry:
                out[c] = pdf[c].values
            yield out[[*carry, *PART_FIELDS]]
    return run


def page_parts(pages: DataFrame, carry: list | None = None) -> DataFrame:
    """Text pieces of each page (one Python pass per page, Arrow-batched).

    `carry` columns (page_id by default) pass through unchanged, so the page table is
    scanned once even when its other columns are needed after parsing.
    """
    ship_package(pages.sparkSession)
    carry = carry or ["page_id"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pages.select(*carry).schema.fields)
    schema = f"{schema}, " + PARTS_SCHEMA.split(", ", 1)[1]
    return spread(pages.select(*carry, "html")).mapInPandas(_page_parts_batches(carry), schema)


@per_context
def description_columns() -> list:
    """year_raw, fragrance_family and gender_raw from the description, else the page text."""
    desc, page = F.col("description"), F.col("page_text")
    year = F.regexp_extract(desc, r"\b(19[5-9][0-9]|20[0-4][0-9])\b", 1)
    launched = F.regexp_extract(page, r"(?i)(?:launched|created|released)\s+in\s+([0-9]{4})", 1)
    family = F.regexp_extract(desc, r"(?i)is\s+a\s+(.*?)\s+fragrance", 1)
    family_ok = F.regexp_like(desc, F.lit(r"(?i)is\s+a\s+(.*?)\s+fragrance"))

    def gender_of(c):
        t = F.lower(c)
        return (
            F.when(F.contains(t, F.lit("for women and men")) | F.contains(t, F.lit("for men and women")), "unisex")
            .when(F.contains(t, F.lit("for women")), "female")
            .when(F.contains(t, F.lit("for men")), "male")
        )

    return [
        F.coalesce(F.nullif(year, F.lit("")), F.nullif(launched, F.lit(""))).alias("year_raw"),
        F.when(family_ok, T.strip(family)).alias("fragrance_family"),
        F.coalesce(gender_of(desc), gender_of(page)).alias("gender_raw"),
    ]


def _tier(i: int) -> F.Column:
    t = F.get(F.col("tiers"), i)
    return F.when(F.size(F.coalesce(t, F.array())) > 0, F.array_join(t, ", "))


def _from_description(word: str) -> F.Column:
    """The notes that a sentence names for a tier; text that just breaks off isn't such a sentence."""
    sentence = rf"(?i)\b{word}\s+notes?\s+(?:are|is)\s+([^;.\n]*)[;.\n]"
    notes = F.regexp_extract(F.col("description"), sentence, 1)
    return F.when(F.regexp_like(F.col("description"), F.lit(sentence)), F.replace(T.strip(notes), F.lit(" and "), F.lit(", ")))


@per_context
def note_columns() -> list:
    """Top, middle and base notes from the pyramid, else from the description sentence."""
    top, mid, base = _tier(0), _tier(1), _tier(2)
    none = top.isNull() & mid.isNull() & base.isNull()
    return [
        F.when(none, _from_description("top")).otherwise(top).alias("top_notes_raw"),
        F.when(none, _from_description("middle")).otherwise(mid).alias("middle_notes_raw"),
        F.when(none, _from_description("base")).otherwise(base).alias("base_notes_raw"),
    ]


def _join_nonempty(c: F.Column) -> F.Column:
    kept = F.filter(c, lambda x: x != "")
    return F.when(F.size(F.coalesce(kept, F.array())) > 0, F.array_join(kept, ", "))


@per_context
def accord_columns() -> list:
    return [
        _join_nonempty(F.col("accords")).alias("main_accords_raw"),
        _join_nonempty(F.col("perfumers")).alias("perfumers"),
    ]


def _widget(label_part: str) -> F.Column:
    found = F.filter(F.col("widgets"), lambda w: F.contains(F.lower(w["label"]), F.lit(label_part)))
    return F.get(found, 0)


def _vote_text(widget: F.Column, label: str, wanted: list) -> F.Column:
    """Count text of the last block whose first wanted label is `label`."""
    wanted_arr = F.array(*[F.lit(x) for x in wanted])
    blocks = F.transform(
        widget["blocks"],
        lambda b: F.struct(F.get(F.filter(b["labels"], lambda x: F.array_contains(wanted_arr, x)), 0).alias("label"),
                           b["count"].alias("count")),
    )
    match = F.filter(blocks, lambda b: b["label"] == F.lit(label))
    return F.try_element_at(match, F.lit(-1))["count"]  # a page may lack the label


@per_context
def vote_text_columns() -> list:
    """The eleven vote count texts (before parsing), named by label."""
    rating_w, wear_w = _widget("rating"), _widget("when to wear")
    cols = []
    for label in COUNT_ORDER:
        w, wanted = (rating_w, SENTIMENT_LABELS) if label in SENTIMENT_LABELS else (wear_w, WEAR_LABELS)
        cols.append(F.when(F.size(F.coalesce(w["blocks"], F.array())) > 0, _vote_text(w, label, wanted)).alias(label))
    return cols


def vote_columns(parts: DataFrame) -> DataFrame:
    """page_id and the eleven parsed vote counts."""
    v = parts.select("page_id", *vote_text_columns())
    return v.select("page_id", *[T.parse_display_count(F.col(l)).alias(VOTE_COLUMNS[l]) for l in COUNT_ORDER])


def first_catalog_entries(catalog: DataFrame) -> DataFrame:
    """The catalog entry with the smallest entry_no per exact (name, brand)."""
    return catalog.groupBy("name", "brand").agg(
        F.min_by(F.struct(*[c for c in catalog.columns if c not in ("name", "brand")]), F.col("entry_no")).alias("e")
    ).select("name", "brand", "e.*")


RAW_PROFILE_OUTPUT = [
    "page_id", "scrape_date", "name", "brand", "category", "profile_url", "year_raw", "gender_raw",
    "fragrance_family", "rating_raw", "votes_raw", "top_notes_raw", "middle_notes_raw", "base_notes_raw",
    "main_accords_raw", "perfumers",
    *[f"{VOTE_COLUMNS[l]}_raw" for l in ["love", "like", "ok", "dislike", "hate", "spring", "summer", "fall", "winter", "day", "night"]],
]


def profile_rows(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """One raw profile row (all text) per usable page of a catalog product.

    Pages are filtered to usable ones and to catalog products before parsing, so the
    Python pass only sees pages that yield rows.
    """
    entries = first_catalog_entries(catalog).select(
        F.col("name").alias("_cn"), F.col("brand").alias("_cb"),
        F.coalesce(F.col("category"), F.lit("")).alias("category"), "profile_url",
    )
    usable = usable_pages(pages)
    keyed = usable.join(entries, (F.col("name") == F.col("_cn")) & (F.col("brand") == F.col("_cb")), "inner")
    keyed = keyed.select("page_id", F.date_format("scrape_date", "yyyy-MM-dd").alias("scrape_date"),
                         "name", "brand", "category", "profile_url", "html")
    parts = page_parts(keyed, ["page_id", "scrape_date", "name", "brand", "category", "profile_url"])
    fields = parts.select(
        "page_id", "scrape_date", "name", "brand", "category", "profile_url",
        *description_columns(), T.strip("rating_value").alias("rating_raw"),
        T.strip("rating_count").alias("votes_raw"), *note_columns(), *accord_columns(), *vote_text_columns(),
    )
    counts = [T.parse_display_count(F.col(l)).cast("string").alias(f"{VOTE_COLUMNS[l]}_raw") for l in COUNT_ORDER]
    out = fields.select(*[c for c in fields.columns if c not in COUNT_ORDER], *counts)
    return out.select(
        "page_id", "scrape_date", "name", "brand", "category", "profile_url", "year_raw", "gender_raw",
        "fragrance_family", "rating_raw", "votes_raw", "top_notes_raw", "middle_notes_raw", "base_notes_raw",
        "main_accords_raw", "perfumers",
        *[f"{VOTE_COLUMNS[l]}_raw" for l in COUNT_ORDER],
    )


# ------------------------------------------------------------------ search pages

#: Text pieces of a result card, and the columns of its page that go with them.
CARD_PIECES = {
    "title": "string", "card_text": "string", "card_html": "string", "price_candidates": "array<string>",
    "first_a_price": "string", "size_badges": "array<string>", "title_raw": "string", "stars": "array<string>",
    "reviews": "array<string>",
}
CARD_CARRY = ["page_id", "scrape_date", "country", "name", "brand", "url"]
#: Cards leave a Python task in batches of about so many characters of page markup.
BATCH_CHARS = 4_000_000


def _card_batches(max_cards, pieces):
    def rows(pdf, pages, cards):
        carried = pdf[CARD_CARRY].iloc[pages].reset_index(drop=True)
        return pd.concat([carried, pd.DataFrame(cards, columns=["position", *pieces])], axis=1)

    def run(batches):
        for pdf in batches:
            pages, cards, chars = [], [], 0
            for i, html in enumerate(pdf["html"]):
                found = H.search_page_cards(html, max_cards, pieces)
                pages += [i] * len(found)
                cards += found
                chars += len(html or "")
                if chars >= BATCH_CHARS:
                    yield rows(pdf, pages, cards)
                    pages, cards, chars = [], [], 0
            yield rows(pdf, pages, cards)
    return run


def card_pieces(search_pages: DataFrame, max_cards: int = 60, pieces: list | None = None) -> DataFrame:
    """One row per result card (first `max_cards` per page) with its text pieces: all, or those named.

    The page's own columns travel through the Python pass, so pages are scanned once. Spark can't see which pieces
    are used later; naming them saves reading and moving the others.
    """
    ship_package(search_pages.sparkSession)
    pieces = list(pieces or CARD_PIECES)
    schema = ("page_id bigint, scrape_date date, country string, name string, brand string, url string, position int, "
              + ", ".join(f"{p} {CARD_PIECES[p]}" for p in pieces))
    return spread(search_pages.select(*CARD_CARRY, "html")).mapInPandas(_card_batches(max_cards, pieces), schema)


def search_result_cards(cards: DataFrame) -> DataFrame:
    return cards.select("page_id", "position", "scrape_date", "country", "name", "brand", "title", "card_text", "card_html")


# A displayed price: a currency sign or code, optional spaces, then digits, commas and dots.
PRICE_TEXT = r"^(AED|US\$|\$|£|€)\s*[0-9][0-9,.]*$"


def _clean_price_text(c: F.Column) -> F.Column:
    return T.strip(F.replace(F.replace(c, F.lit(" "), F.lit(" ")), F.lit("Â"), F.lit("")))


def displayed_price() -> tuple:
    """price_text: the first candidate that is wholly a price; price_raw: symbol joined to the number."""
    cleaned = F.transform(F.col("price_candidates"), _clean_price_text)
    price_text = F.get(F.filter(cleaned, lambda x: x.rlike(PRICE_TEXT)), 0)
    sym = F.regexp_extract(price_text, r"(AED|\$) ?([0-9][0-9,.]*)", 1)
    num = F.regexp_extract(price_text, r"(AED|\$) ?([0-9][0-9,.]*)", 2)
    return price_text.alias("price_text"), F.when(sym != "", F.concat(sym, num)).otherwise(price_text).alias("price_raw")


def card_prices(cards: DataFrame) -> DataFrame:
    return cards.select("page_id", "position", *displayed_price())


def card_prices_text_order(cards: DataFrame) -> DataFrame:
    """Older rule: the first of five text patterns that matches the card's text."""
    t = F.col("card_text")
    amount = r"[0-9][0-9,.]*"

    def found(pattern, c=t):
        v = F.regexp_extract(c, pattern, 1)
        return F.when(v != "", v)

    product_page = F.contains(t, F.lit("Price, product page"))
    p1 = F.when(product_page, found(rf"Price, product page\s*(\$[  ]?{amount})"))
    p2 = found(rf"^(\$[  ]?{amount})", F.col("first_a_price"))
    p3 = F.when(F.contains(t, F.lit("More Buying Choices")) & ~product_page,
                found(rf"(\$[  ]?{amount})\s*\([0-9]+ new offers\)"))
    p4 = found(rf"(AED[  ]?{amount})")
    p5 = found(rf"(\$[  ]?{amount})")
    return cards.select("page_id", "position", F.coalesce(p1, p2, p3, p4, p5).alias("price_raw"))


def extraction_time() -> F.Column:
    """Fetch time recorded for rows extracted from stored pages: the start of their scrape day.

    Deterministic, so re-running an extraction stores identical rows.
    """
    return F.to_timestamp(F.col("scrape_date"), "yyyy-MM-dd").cast("timestamp_ntz")
