"""Products that share much of their notes: a set-similarity join on rare notes, spread over tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nosewise.operators.catalog_links import folded
from nosewise.operators.numbering import numbered_in_order

#: A note's products are compared in blocks of about so many, each block with all of them.
BLOCK_PRODUCTS = 5000


def notes(tiers: list) -> Column:
    """The distinct notes of some comma-joined columns, trimmed and lower-cased."""
    parts = F.split(F.concat_ws(",", *tiers), ",")
    return F.array_distinct(F.filter(F.transform(parts, lambda x: F.lower(F.trim(x))), lambda x: x != ""))


def ranked_notes(products: DataFrame) -> DataFrame:
    """Each product's notes as numbers from rare to common, and as marks: a bit for each note, which some notes may share."""
    listed = products.select("name", "brand", F.explode("notes").alias("note"))
    counts = listed.groupBy("note").agg(F.count(F.lit(1)).alias("n"))
    numbers = numbered_in_order(counts, [F.col("n"), F.col("note")], "rank").select("note", F.col("rank").cast("int").alias("rank"), "n")
    return listed.join(numbers, "note").groupBy("name", "brand").agg(
        F.array_sort(F.collect_list(F.struct("rank", "n"))).alias("ranked"), F.expr("bit_or(shiftleft(1L, rank % 64))").alias("marks"))


def cheaper_lookalikes(products: DataFrame, min_similarity: float = 0.3) -> DataFrame:
    """For each product the cheaper ones with similar notes; `products` has name, brand, notes and price_per_ml.

    Similarity is the number of shared notes over that of all notes of the two. Each product's notes are ordered from rare
    to common. Two similar products share a note among the first few of that order, and are only compared
    under the first such note. A common note's products are dealt in blocks, so none gathers in one task.

    Where a few notes are in most products, nearly all pairs meet. So the marks come first: common bits, and the notes that
    share a bit, bound the number of shared notes from above. Only pairs that may reach the similarity have their notes compared.
    """
    products = products.where((F.size("notes") > 0) & F.col("price_per_ml").isNotNull())
    n = F.size("ranked")
    least = F.greatest(F.ceil(n * F.lit(float(min_similarity)) - 1e-9), F.lit(1)).cast("int")  # notes that a similar product shares at least
    rows = products.drop("notes").join(ranked_notes(products), ["name", "brand"]).select(
        "name", "brand", "price_per_ml", folded("name").alias("own_name"), folded("brand").alias("own_brand"), "marks",
        F.col("ranked.rank").alias("notes"), (n - F.bit_count("marks")).alias("hidden"), F.explode(F.slice("ranked", 1, n - least + 1)).alias("first"))
    rows = rows.select("*", F.col("first.rank").alias("key"), F.ceil(F.col("first.n") / BLOCK_PRODUCTS).cast("int").alias("blocks")).drop("first")
    left = rows.withColumn("block", F.pmod(F.xxhash64("name", "brand"), "blocks").cast("int")).drop("blocks")
    right = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    right = right.select("key", "block", *(F.col(c).alias(f"alt_{c}") for c in right.columns if c not in ("key", "block")))
    # The pairs are the work, not the rows, so a fixed number of tasks keeps small partitions from being merged.
    tasks = int(products.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (side.repartition(tasks, "key", "block") for side in (left, right))

    def alike(shared: Column) -> Column:
        return shared / (F.size("notes") + F.size("alt_notes") - shared)

    most = F.bit_count(F.col("marks").bitwiseAND(F.col("alt_marks"))) + F.least("hidden", "alt_hidden")
    both = F.array_intersect("notes", "alt_notes")
    pairs = left.join(right, ["key", "block"]).where(
        (F.col("alt_price_per_ml") < F.col("price_per_ml")) & (alike(most) >= min_similarity) & (F.array_min(both) == F.col("key"))
        & ((F.col("own_name") != F.col("alt_own_name")) | (F.col("own_brand") != F.col("alt_own_brand"))))
    saving = (F.col("price_per_ml") - F.col("alt_price_per_ml")) / F.col("price_per_ml") * 100
    return pairs.select("name", "brand", "alt_name", "alt_brand", alike(F.size(both)).alias("similarity"), "price_per_ml", "alt_price_per_ml",
                        saving.alias("saving_pct")).where(F.col("similarity") >= min_similarity)
