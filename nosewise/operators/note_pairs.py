"""Which notes go together in perfumes, and how such perfumes are received."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosewise.operators.catalog_links import folded
from nosewise.operators.lookalikes import notes

SENTIMENTS = ["votes_love", "votes_like", "votes_ok", "votes_dislike", "votes_hate"]


def latest_profiles(profile_facts: DataFrame) -> DataFrame:
    """Each product's notes, rating and polarisation on its latest day; spellings of one name count as one product."""
    total = sum((F.col(c) for c in SENTIMENTS[1:]), F.col(SENTIMENTS[0]))
    polarisation = F.when(total > 0, (F.col("votes_love") - F.col("votes_hate")) / total)
    own = F.struct(F.array_sort(notes(["top_notes", "middle_notes", "base_notes"])).alias("notes"), "rating", polarisation.alias("polarisation"))
    newest = F.struct(-F.unix_date("scrape_date"), "name", "brand")
    return profile_facts.groupBy(folded("name").alias("name_key"), folded("brand").alias("brand_key")).agg(
        F.min_by(own, newest).alias("own")).select("own.*").where(F.size("notes") > 0)


def loved_note_pairs(products: DataFrame) -> DataFrame:
    """Per two notes of one product: how many have both, how much more than by chance (lift), and their mean reception.

    Pairs are made within a product's own short list of notes and counted before they are shuffled.
    """
    later = lambda note, i: F.transform(F.slice("notes", i + 2, F.size("notes")), lambda other: F.struct(note.alias("note_a"), other.alias("note_b")))
    pairs = products.select(F.explode(F.flatten(F.transform("notes", later))).alias("pair"), "rating", "polarisation").groupBy("pair").agg(
        F.count(F.lit(1)).alias("n_products"), F.avg("rating").alias("mean_rating"), F.avg("polarisation").alias("mean_polarisation"))
    having = products.select(F.explode("notes").alias("note")).groupBy("note").agg(F.count(F.lit(1)).alias("n"))
    a, b = (having.select(F.col("note").alias(f"note_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    lift = F.col("n_products") * F.lit(float(products.count())) / (F.col("n_a") * F.col("n_b"))
    return pairs.select("pair.*", "n_products", "mean_rating", "mean_polarisation").join(a, "note_a").join(b, "note_b").select(
        "note_a", "note_b", "n_products", lift.alias("lift"), "mean_rating", "mean_polarisation")
