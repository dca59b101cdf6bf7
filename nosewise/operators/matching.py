"""Matching marketplace result cards to catalog products.

Candidates are blocked by the search that returned them: a card is only ever
compared with the product its page searched for, so scoring is an equi-join on the
page's (name, brand) followed by a per-page top-1 (min_by), never a cross join.
All rules are native expressions over arrays and regexes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosewise.functions import text as T
from nosewise.operators.extract import displayed_price, first_catalog_entries

# Marketplaces searched, with their search URL prefix.
MARKETS = {"USA": "https://shop-us.example/s?k=", "UAE": "https://shop-ae.example/s?k="}

# Words ignored when tokenising a product name for matching.
STOP_WORDS = [
    "the", "by", "for", "of", "and", "eau", "de", "parfum", "toilette", "cologne", "edp", "edt",
    "men", "women", "mens", "womens", "spray", "perfume", "ml", "oz", "fl",
]

# Concentration phrases found in a search query, in the order they are tried, and their code.
VARIANTS = [
    ("eau de toilette", "edt"), ("edt", "edt"), ("eau de parfum", "edp"), ("edp", "edp"),
    ("parfum", "parfum"), ("elixir", "elixir"),
]

# Listings that are not a single bottle of perfume (matched as whole words on normalised text).
BLACKLIST = (
    r"\b(roll\s+on|roller|(fragrance|body|perfume|essential)\s+oil|diffuser|inspired\s+by|our\s+impression|"
    r"our\s+version|type\s+of|type\s+for|type|dupe|clone|alternative|decant|sample|atomiser|atomizer|"
    r"gift\s+set|travel\s+size|mini|refill|tester|body\s+wash|shower\s+gel|lotion|deodorant|aftershave|balm|"
    r"candle|wax\s+melt|air\s+freshener|t\s+shirt|hoodie|mug|poster|creations?\s+of|"
    r"[0-9]+\s*(in\s*[0-9]+|original|pack|bundle|popular)|set\s+of\s+[0-9]+|[0-9]+\s+piece\s+set|"
    r"(variety|sampler|discovery)\s+(set|pack)|comparable\s+to|similar\s+to|matches\s+the\s+scent|oil\s+cologne)\b"
)

# Well-known product lines; a listing naming three or more of them is a bundle.
BUNDLE_LINES = [
    "aventus", "erolfa", "imagination", "oud wood", "tobacco vanille", "baccarat", "green irish tweed",
    "silver mountain", "millesime", "viking", "neroli savage", "spice wood",
]

SIZE_TOLERANCE = 0.12


# ------------------------------------------------------------------ keys

USA_SIZE = r"(?i)\s*[0-9]+(?:\.[0-9]+)?\s*(?:ml|fl\s*\.?\s*oz|oz|ounce)s?\b"


def search_keys(catalog: DataFrame, markets: dict | None = None) -> DataFrame:
    """One search query and URL per catalog entry and market.

    Markets are a literal list exploded per row (no join); the USA query drops size mentions.
    """
    markets = markets or MARKETS
    base = T.strip(F.coalesce(F.col("search_query"), F.concat_ws(" ", F.col("brand"), F.col("name"))))
    m = catalog.select("entry_no", base.alias("_q"), F.explode(F.array(*[
        F.struct(F.lit(k).alias("country"), F.lit(v).alias("prefix")) for k, v in markets.items()
    ])).alias("_m"))
    q = F.when(F.col("_m.country") == "USA", T.strip(F.regexp_replace(F.col("_q"), USA_SIZE, ""))).otherwise(F.col("_q"))
    out = m.select("entry_no", F.col("_m.country").alias("country"), q.alias("query"), F.col("_m.prefix").alias("_p"))
    return out.select("entry_no", "country", "query", F.concat(F.col("_p"), F.replace(F.col("query"), F.lit(" "), F.lit("+"))).alias("url"))


#: How the USA market writes bottle sizes, by millilitres.
OUNCES = {30: "1 oz", 50: "1.7 oz", 60: "2 oz", 100: "3.4 oz", 125: "4.2 oz", 150: "5 oz", 200: "6.7 oz"}


def ounce_search_keys(catalog: DataFrame) -> DataFrame:
    """Search queries whose USA form states the bottle size in ounces; other sizes stay as they are."""
    query = T.strip(F.coalesce(F.col("search_query"), F.concat_ws(" ", F.col("brand"), F.col("name"))))
    ml = F.regexp_extract(query, r"(?i)([0-9]+)\s*ml", 1)
    usa = query
    for size, text in OUNCES.items():
        usa = F.when(ml == str(size), F.regexp_replace(query, rf"(?i)(?<![0-9]){size}\s*ml", text)).otherwise(usa)
    rows = catalog.select("entry_no", F.explode(F.array(*(
        F.struct(F.lit(market).alias("country"), (usa if market == "USA" else query).alias("query"), F.lit(url).alias("url"))
        for market, url in MARKETS.items()))).alias("key"))
    return rows.select("entry_no", "key.country", "key.query", F.concat("key.url", F.replace("key.query", F.lit(" "), F.lit("+"))).alias("url"))


def match_keys(catalog: DataFrame) -> DataFrame:
    """Name tokens, target size, allowed sizes and variant code per catalog entry."""
    name = F.regexp_replace(F.lower(F.col("name")), "['’]", "")
    runs = F.regexp_extract_all(name, F.lit("([a-z]+)"), 1)
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    tokens = F.array_sort(F.array_distinct(F.filter(runs, lambda t: (F.length(t) >= 2) & ~F.array_contains(stop, t))))
    query = F.coalesce(F.col("search_query"), F.concat_ws(" ", F.col("brand"), F.col("name")))
    size_ml = F.regexp_extract(F.lower(F.col("size")), r"([0-9]+)\s*ml", 1)
    query_ml = F.regexp_extract(F.lower(query), r"([0-9]+)\s*ml", 1)
    nz = lambda c: F.when(c != 0, c)
    target = F.coalesce(
        nz(F.col("size_ml")), nz(F.col("bottle_ml")),
        nz(F.nullif(size_ml, F.lit("")).try_cast("double")), nz(F.nullif(query_ml, F.lit("")).try_cast("double")),
    )
    alts = F.coalesce(F.col("size_alternatives").cast("array<double>"), F.array().cast("array<double>"))
    allowed = F.filter(F.concat(F.array(target), alts), lambda x: x.isNotNull() & (x != 0))
    lq = F.lower(query)
    variant = None
    for phrase, code in VARIANTS:
        cond = F.contains(lq, F.lit(phrase))
        variant = F.when(cond, F.lit(code)) if variant is None else variant.when(cond, F.lit(code))
    return catalog.select(
        "entry_no", tokens.alias("name_tokens"), target.alias("target_ml"), allowed.alias("allowed_sizes"),
        variant.alias("variant"),
    )


# ------------------------------------------------------------------ card rules

SIZE_MENTION = r"(?i)[0-9]+\s*(?:ml|fl\s*\.?\s*oz|oz|ounce)"
PER_UNIT_PRICE = r"(?i)\$\s*[0-9]+(?:\.[0-9]+)?\s*/\s*(?:fl\s*\.?\s*)?(?:oz|ounce)"


def card_size_columns() -> F.Column:
    """The ml sizes a card states in its title and size badges (array<double>)."""
    badges = F.filter(F.coalesce(F.col("size_badges"), F.array()), lambda b: b.rlike(SIZE_MENTION))
    s = F.concat_ws(" ", F.col("title"), badges)
    s = F.lower(F.regexp_replace(s, PER_UNIT_PRICE, ""))
    ml = F.transform(F.regexp_extract_all(s, F.lit(r"([0-9]+(?:\.[0-9]+)?)\s*ml"), 1), lambda x: x.cast("double"))
    oz = F.transform(F.regexp_extract_all(s, F.lit(r"([0-9]+(?:\.[0-9]+)?)\s*(?:fl\s*)?oz"), 1),
                     lambda x: x.cast("double") * F.lit(29.5735))
    return F.concat(ml, oz)


def card_sizes(cards: DataFrame) -> DataFrame:
    return cards.select("page_id", "position", card_size_columns().alias("sizes_ml"))


def size_verdict(sizes: F.Column, target: F.Column) -> F.Column:
    fits = F.exists(sizes, lambda v: F.abs(v - target) / target <= SIZE_TOLERANCE)
    return (
        F.when(target.isNull(), F.lit(None).cast("string"))
        .when(F.size(sizes) == 0, "unknown")
        .when(fits, "match")
        .otherwise("conflict")
    )


def page_products(cards: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach the searched product's catalog entry (smallest entry_no) and match key to each card."""
    entries = first_catalog_entries(catalog)
    keys = match_keys(entries)
    e = entries.join(keys, "entry_no").select(
        F.col("name").alias("_pn"), F.col("brand").alias("_pb"), "entry_no", F.col("category").alias("catalog_category"),
        F.col("size").alias("catalog_size"), F.col("search_query").alias("catalog_query"),
        "name_tokens", "target_ml", "allowed_sizes", "variant",
    )
    cond = (F.col("name") == F.col("_pn")) & (F.col("brand") == F.col("_pb"))
    return cards.join(e, cond, "left").drop("_pn", "_pb")


def size_verdicts(cards: DataFrame, catalog: DataFrame) -> DataFrame:
    c = page_products(cards, catalog)
    return c.select("page_id", "position", "target_ml", size_verdict(card_size_columns(), F.col("target_ml")).alias("verdict"))


def normalized_card_text() -> F.Column:
    text = F.when(F.coalesce(F.col("card_text"), F.lit("")) == "", F.col("title")).otherwise(F.col("card_text"))
    return T.normalize_listing_text(F.coalesce(text, F.lit("")))


def rejection_reason(n: F.Column, bundle_lines: list | None = None) -> F.Column:
    lines = bundle_lines or BUNDLE_LINES
    pattern = r"\b(" + "|".join(l.replace(" ", r"\s+") for l in lines) + r")\b"
    hits = F.transform(F.regexp_extract_all(n, F.lit(pattern), 1), lambda x: F.regexp_replace(x, r"\s+", " "))
    return (
        F.when(n.rlike(BLACKLIST), "blacklist")
        .when(F.size(F.array_distinct(hits)) >= 3, "bundle")
        .when(n.rlike(r"\bvial\b"), "sample")
    )


def rejected_listings(cards: DataFrame, bundle_lines: list | None = None) -> DataFrame:
    texts = cards.select("page_id", "position", normalized_card_text().alias("text"))  # a column, so that it's made once
    return texts.select("page_id", "position", rejection_reason(F.col("text"), bundle_lines).alias("reason"))


def one_spaced(c: F.Column) -> F.Column:
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def scored_cards(cards: DataFrame, catalog: DataFrame, normalize_brand: bool = False) -> DataFrame:
    """Every titled card with its score against the product its page searched for.

    Brands are only lower-cased, so one with '&' or an accent is never found in the card's
    normalised text; `normalize_brand` normalises brands as well.
    """
    c = page_products(cards.where(F.col("title").isNotNull()), catalog)
    n = normalized_card_text()
    brand = F.lower(F.col("brand"))
    named = F.contains(n, brand)
    if normalize_brand:
        words = one_spaced(T.normalize_listing_text(F.col("brand")))
        named = (words != "") & F.contains(one_spaced(n), words)
    c = c.select("*", n.alias("_n"), card_size_columns().alias("_sizes"), brand.alias("_b"), named.alias("_named"),
                 T.normalize_listing_text(F.col("name")).alias("_full"))
    words = F.array_distinct(F.split(F.trim(T.normalize_listing_text(F.col("title"))), r"\s+"))
    tokens = F.coalesce(F.col("name_tokens"), F.array().cast("array<string>"))
    overlap = F.size(F.array_intersect(tokens, words))
    n_tok = F.size(tokens)
    reason = rejection_reason(F.col("_n"))
    reject = (
        reason.isin("blacklist", "bundle")
        | ~F.col("_named")
        | F.col("_n").rlike(r"\b(sample|vial|mini|decant)\b")
        | ((n_tok > 0) & (overlap / n_tok < 0.45))
    )
    brand_pts = F.when(F.col("_b") == "dior", F.when(F.contains(F.col("_n"), F.lit("christian dior")), 3).otherwise(0)).otherwise(1)
    small = F.when(F.col("_n").rlike(r"\b(5|10)\s*ml\b"), -8).otherwise(0)
    full = F.when(F.contains(F.col("_n"), F.col("_full")), 8).otherwise(0)
    sizes, allowed, target = F.col("_sizes"), F.coalesce(F.col("allowed_sizes"), F.array().cast("array<double>")), F.col("target_ml")
    any_fit = F.exists(allowed, lambda s: F.exists(sizes, lambda v: F.abs(v - s) / s <= SIZE_TOLERANCE))
    size_pts = F.when(F.size(allowed) == 0, 0).when(F.size(sizes) == 0, -2).when(any_fit, 6).otherwise(-6)
    closest = F.array_min(F.transform(sizes, lambda v: F.abs(v - target) / target))
    closest_pts = (
        F.when((F.size(sizes) == 0) | target.isNull(), 0)
        .when(closest < 0.05, 4).when(closest < 0.12, 2).otherwise(-3)
    )
    variant_pts = F.when(F.col("variant").isNotNull() & F.contains(F.col("_n"), F.col("variant")), 1).otherwise(0)
    score = F.when(reject, -999).otherwise(brand_pts + small + overlap + full + size_pts + closest_pts + variant_pts)
    distance = F.array_min(F.transform(sizes, lambda v: F.abs(v - target)))
    return c.select("*", score.cast("int").alias("score"), distance.alias("_distance"))


def candidate_scores(cards: DataFrame, catalog: DataFrame) -> DataFrame:
    return scored_cards(cards, catalog).select("page_id", "position", "score")


def _best_first() -> F.Column:
    """Orders a page's cards: highest score, then nearest stated size (when the product has a size), then position."""
    inf = F.lit(float("inf"))
    dist = F.when(F.col("target_ml").isNull(), F.lit(0.0)).otherwise(F.coalesce(F.col("_distance"), inf))
    return F.struct((-F.col("score")).alias("s"), dist.alias("d"), F.col("position").alias("p"))


def best_matches(scored: DataFrame, min_score: int = 2, keep: tuple = ()) -> DataFrame:
    """The best card of each page, with the columns `keep` of that card.

    A grouped min_by over at most 60 cards per page; the score floor applies after.
    """
    g = scored.groupBy("page_id").agg(F.min_by(F.struct("position", "score", *keep), _best_first()).alias("b"))
    return g.select("page_id", "b.*").where(F.col("score") >= min_score)


def normalized_brand_matches(cards: DataFrame, catalog: DataFrame, min_score: int = 2) -> DataFrame:
    """The best card of each page with brands normalised like the card text, and whether only that made it match."""
    scored = scored_cards(cards, catalog, normalize_brand=True)
    # A brand that is found as written is found normalised too, so both ways give such a card the same score.
    plain = F.when(F.contains(F.col("_n"), F.col("_b")), F.col("score"))
    g = scored.groupBy("page_id").agg(F.min_by(F.struct("position", "score"), _best_first()).alias("b"), F.max(plain).alias("plain"))
    return g.select("page_id", "b.position", "b.score", (F.coalesce("plain", F.lit(-999)) < min_score).alias("newly_matched")).where(
        F.col("score") >= min_score)


def offer_rows(cards: DataFrame, catalog: DataFrame, min_score: int = 2) -> DataFrame:
    """One raw offer row per search page that has a best match, read from that card."""
    kept = ("scrape_date", "country", "name", "brand", "url", "catalog_category", "catalog_size", "title_raw", "stars", "reviews", "price_candidates")
    chosen = best_matches(scored_cards(cards, catalog), min_score, kept).withColumn("price_raw", displayed_price()[1])
    size_from_title = F.regexp_extract(F.col("title_raw"), r"(?i)([0-9]+(?:\.[0-9]+)?\s*(?:ml|fl\s*oz|oz))", 1)
    size_raw = F.when(F.coalesce(F.col("catalog_size"), F.lit("")) != "", F.col("catalog_size")).otherwise(
        F.nullif(size_from_title, F.lit(""))
    )
    star = F.get(F.col("stars"), 0)
    stars_raw = F.when(F.contains(F.lower(star), F.lit("out of")), star)
    reviews_raw = F.get(F.filter(F.col("reviews"), lambda r: r.rlike(r"^[0-9,]+$")), 0)
    currency = F.when(F.col("country") == "USA", "USD").when(F.col("country") == "UAE", "AED")
    return chosen.select(
        "page_id", F.date_format("scrape_date", "yyyy-MM-dd").alias("scrape_date"), "country",
        currency.alias("currency"), "name", "brand",
        F.coalesce(F.col("catalog_category"), F.lit("fragrance")).alias("category"),
        "price_raw", size_raw.alias("bottle_size_raw"), stars_raw.alias("stars_raw"),
        reviews_raw.alias("reviews_raw"), "title_raw", F.col("url").alias("listing_url"),
        F.when(F.col("price_raw").isNotNull(), "in_stock").otherwise("unavailable").alias("availability"),
    )


def rule_matches(cards: DataFrame, catalog: DataFrame, strict_window: int = 15, loose_window: int = 5) -> DataFrame:
    """Older matcher: first of `strict_window` titled cards naming brand, first name word,
    variant and size; else first of `loose_window` cards whose text has brand and that word.

    The size is the integer before 'ml' or 'oz' in the product's search query; a title
    matches with that whole ml figure, or when its first oz figure is within 5 ml of it.
    """
    c = page_products(cards, catalog)
    query = F.lower(F.coalesce(F.col("catalog_query"), F.concat_ws(" ", F.col("brand"), F.col("name"))))
    title = F.lower(F.coalesce(F.col("title"), F.lit("")))
    text = F.lower(F.coalesce(F.col("card_text"), F.lit("")))
    brand = F.lower(F.col("brand"))
    first_word = F.lower(F.get(F.split(T.strip(F.col("name")), r"\s+"), 0))
    qsize = F.nullif(F.regexp_extract(query, r"([0-9]+)\s*(?:ml|oz)", 1), F.lit("")).try_cast("int")
    exact_ml = F.regexp_like(title, F.concat(F.lit(r"\b"), qsize.cast("string"), F.lit(r"\s*ml\b")))
    oz = F.nullif(F.regexp_extract(title, r"([0-9]+(?:\.[0-9]+)?)\s*oz", 1), F.lit("")).try_cast("double")
    size_ok = qsize.isNull() | exact_ml | (F.abs(oz * F.lit(29.5735) - qsize) <= 5)
    variant_ok = F.col("variant").isNull() | F.contains(title, F.col("variant"))
    strong = (F.col("position") < strict_window) & F.col("title").isNotNull() & F.contains(title, brand) \
        & F.contains(title, first_word) & variant_ok & F.coalesce(size_ok, F.lit(False))
    loose = (F.col("position") < loose_window) & F.contains(text, brand) & F.contains(text, first_word)
    tier = F.when(strong, 0).when(loose, 1)
    g = c.where(tier.isNotNull()).groupBy("page_id").agg(
        F.min_by(F.struct("position", tier.alias("tier")), F.struct(tier, F.col("position"))).alias("m")
    )
    return g.select("page_id", F.col("m.position").alias("position"),
                    F.when(F.col("m.tier") == 0, "strong").otherwise("fallback").alias("rule"))
