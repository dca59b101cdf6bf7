"""Jobs over stored pages: profile page extraction, search result cards and matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nosewise.operators import extract as X
from nosewise.operators import matching as M
from nosewise.sources.tables import read_table


def usable_product_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored profile pages that are real product pages."""
    pages = read_table(spark, data_dir, "product_pages")
    return X.usable_pages(pages).select("page_id", "scrape_date", "name", "brand", F.col("n_chars").cast("int"))


def _usable_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.page_parts(X.usable_pages(read_table(spark, data_dir, "product_pages")))


def product_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch year, family and gender read from each usable page."""
    return _usable_parts(spark, data_dir).select("page_id", *X.description_columns())


def note_pyramids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top, middle and base notes of each usable page."""
    return _usable_parts(spark, data_dir).select("page_id", *X.note_columns())


def accords_and_perfumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main accords and perfumers of each usable page."""
    return _usable_parts(spark, data_dir).select("page_id", *X.accord_columns())


def vote_widgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment and wear votes of each usable page."""
    return X.vote_columns(_usable_parts(spark, data_dir))


def profile_snapshot_rows(spark: SparkSession, data_dir: str, date: str | None = None) -> DataFrame:
    """Raw profile rows extracted from the stored pages (of one date, or all)."""
    pages = read_table(spark, data_dir, "product_pages")
    if date:
        pages = pages.where(F.col("scrape_date") == F.lit(date).cast("date"))
    return X.profile_rows(pages, read_table(spark, data_dir, "perfume_catalog"))


#: The pieces of a card that matching reads, and those that an offer row is read from.
MATCHED = ["title", "card_text", "size_badges"]
OFFERED = [*MATCHED, "price_candidates", "title_raw", "stars", "reviews"]


def _cards(spark: SparkSession, data_dir: str, pieces: list | None = None, date: str | None = None) -> DataFrame:
    pages = read_table(spark, data_dir, "search_pages")
    if date:
        pages = pages.where(F.col("scrape_date") == F.lit(date).cast("date"))
    return X.card_pieces(pages, pieces=pieces)


def search_result_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 60 result cards of every stored search page."""
    return X.search_result_cards(_cards(spark, data_dir, ["title", "card_text", "card_html"]))


def card_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The displayed price of each result card."""
    return X.card_prices(_cards(spark, data_dir, ["price_candidates"]))


def card_prices_text_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older text-pattern price of each result card."""
    return X.card_prices_text_order(_cards(spark, data_dir, ["card_text", "first_a_price"]))


def search_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search query and URL per catalog entry and market."""
    return M.search_keys(read_table(spark, data_dir, "perfume_catalog"))


def match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching key per catalog entry."""
    return M.match_keys(read_table(spark, data_dir, "perfume_catalog"))


def card_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes stated by each result card."""
    return M.card_sizes(_cards(spark, data_dir, ["title", "size_badges"]))


def size_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size fit of each result card against the searched product."""
    return M.size_verdicts(_cards(spark, data_dir, ["title", "size_badges"]), read_table(spark, data_dir, "perfume_catalog"))


def rejected_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why a result card is not a single perfume bottle, if it is not."""
    return M.rejected_listings(_cards(spark, data_dir, ["title", "card_text"]))


def candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every titled card against its page's product."""
    return M.candidate_scores(_cards(spark, data_dir, MATCHED), read_table(spark, data_dir, "perfume_catalog"))


def best_card_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best card of each search page scoring at least 2."""
    scored = M.scored_cards(_cards(spark, data_dir, MATCHED), read_table(spark, data_dir, "perfume_catalog"))
    return M.best_matches(scored)


def rule_based_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older rule-based card pick per search page."""
    return M.rule_matches(_cards(spark, data_dir, ["title", "card_text"]), read_table(spark, data_dir, "perfume_catalog"))


def offer_snapshot_rows(spark: SparkSession, data_dir: str, date: str | None = None) -> DataFrame:
    """Raw offer rows read from the best-matching card of each search page."""
    return M.offer_rows(_cards(spark, data_dir, OFFERED, date), read_table(spark, data_dir, "perfume_catalog"))


def ounce_search_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search queries that state bottle sizes in ounces for the USA market."""
    return M.ounce_search_keys(read_table(spark, data_dir, "perfume_catalog"))


def normalized_brand_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best card of each search page when brands are normalised like the card text."""
    return M.normalized_brand_matches(_cards(spark, data_dir, MATCHED), read_table(spark, data_dir, "perfume_catalog"))
