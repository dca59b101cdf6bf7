"""Feature engineering over merged offer/profile rows, as a fit/transform pair.

Per-row features (origin, sentiment, dominant season, note count, age, market gap)
are native expressions. The fitted state (label vocabularies, one-hot columns,
min/max/mean of scaled columns, pruning decisions) comes from a handful of global
aggregates whose results are tiny by construction (one row per category or per
column), so they are collected to the driver and applied as literal maps; later
days are transformed with a saved state and never refitted.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nosewise.functions import text as T
from nosewise.functions.cache import per_context
from nosewise.operators import joins

SEASON_ORDER = ["spring", "summer", "fall", "winter"]
SCALED = ["rating", "price_per_ml", "votes"]
# Candidates for correlation pruning, in the order earlier columns win.
PRUNE_CANDIDATES = [
    "sentiment_polarisation", "crowd_pleaser_index", "note_count", "years_on_market",
    "rating_scaled", "price_per_ml_scaled", "votes_scaled",
]
PRUNE_CANDIDATES_EXTENDED = [
    "sentiment_polarisation", "crowd_pleaser_index", "note_count", "years_on_market",
    "usa_uae_gap_pct", "rating_scaled", "price_per_ml_scaled", "votes_scaled", "value_score",
]
VARIANCE_THRESHOLD = 0.01
CORRELATION_THRESHOLD = 0.95


# ---------------------------------------------------------------- per-row features

def brand_origins(brands: DataFrame, origin_lists: DataFrame, brand_col: str = "brand") -> DataFrame:
    """Add brand_origin: the list origin of the trimmed, lower-cased brand, else 'designer'.

    A NULL brand is 'unknown'. The origin list is a small curated reference table;
    adaptive execution broadcasts it after measuring it (and shuffles if it is not small).
    """
    lists = origin_lists.select(F.col("brand").alias("_ob"), F.col("origin").alias("_oo"))
    key = F.lower(T.strip(F.col(brand_col)))
    j = brands.join(lists, key == F.col("_ob"), "left")
    origin = F.when(F.col(brand_col).isNull(), "unknown").otherwise(F.coalesce(F.col("_oo"), F.lit("designer")))
    return j.withColumn("brand_origin", origin).drop("_ob", "_oo")


@per_context
def sentiment_columns() -> list:
    love, like, ok, dislike, hate = (F.col(f"votes_{v}") for v in ["love", "like", "ok", "dislike", "hate"])
    total = love + like + ok + dislike + hate
    valid = total.isNotNull() & (total != 0)
    return [
        F.when(valid, (love - hate) / total).alias("sentiment_polarisation"),
        F.when(valid, (love + like) / total).alias("crowd_pleaser_index"),
    ]


@per_context
def season_dominant() -> F.Column:
    vals = {s: F.coalesce(F.col(f"season_{s}"), F.lit(0)) for s in SEASON_ORDER}
    top = F.greatest(*vals.values())
    expr = F.when(top == 0, F.lit("unknown"))
    for s in SEASON_ORDER:
        expr = expr.when(vals[s] == top, F.lit(s))
    return expr.alias("season_dominant")


@per_context
def note_count() -> F.Column:
    def tier(c):
        parts = F.split(F.coalesce(F.col(c), F.lit("")), ",")
        return F.transform(parts, lambda x: F.lower(T.strip(x)))

    notes = F.concat(tier("top_notes"), tier("middle_notes"), tier("base_notes"))
    return F.size(F.array_distinct(F.filter(notes, lambda x: x != ""))).alias("note_count")


def years_on_market(as_of: str) -> F.Column:
    return (F.lit(dt.date.fromisoformat(as_of).year) - F.col("year")).cast("int").alias("years_on_market")


def add_row_features(merged: DataFrame, origin_lists: DataFrame, as_of: str) -> DataFrame:
    """Origin, sentiment, dominant season, note count and years on market per row."""
    with_origin = brand_origins(merged, origin_lists)
    return with_origin.select(
        "*", *sentiment_columns(), season_dominant(), note_count(), years_on_market(as_of)
    )


def add_market_gap(rows: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """usa_uae_gap_pct: (USA − UAE) / UAE of the product's first priced market pair."""
    pairs = joins.market_pairs(source if source is not None else rows)
    gap = F.when(F.col("price_eur_uae") > 0, (F.col("price_eur_usa") - F.col("price_eur_uae")) / F.col("price_eur_uae"))
    pairs = pairs.select(F.col("name").alias("_gn"), F.col("brand").alias("_gb"), gap.alias("usa_uae_gap_pct"))
    cond = (F.col("name") == F.col("_gn")) & (F.col("brand") == F.col("_gb"))
    return rows.join(pairs, cond, "left").drop("_gn", "_gb")


def family_category() -> F.Column:
    fam = F.col("fragrance_family")
    return F.when(fam.isNull() | (fam == ""), F.lit("unknown")).otherwise(fam)


def column_name_of(category: F.Column, prefix: str = "fam_") -> F.Column:
    return F.concat(F.lit(prefix), F.replace(F.lower(category), F.lit(" "), F.lit("_")))


def python_column_name(category: str, prefix: str = "fam_") -> str:
    return prefix + category.lower().replace(" ", "_")


# ---------------------------------------------------------------- fitted state

@dataclass
class FeatureModel:
    """Fitted encoders: label codes, one-hot columns, scaling statistics, pruning."""

    labels: dict = field(default_factory=dict)        # feature -> {value: code}
    onehot: dict = field(default_factory=dict)        # category -> (column, kept)
    scale: dict = field(default_factory=dict)         # column -> {min, max, mean}
    prune: dict = field(default_factory=dict)         # candidate -> kept

    def to_rows(self) -> list:
        rows = []
        for feature, vocab in self.labels.items():
            rows += [("label", feature, v, float(c)) for v, c in vocab.items()]
        rows += [("onehot", "fragrance_family", cat, 1.0 if kept else 0.0) for cat, (_, kept) in self.onehot.items()]
        for c, stats in self.scale.items():
            rows += [("scale", c, k, float(stats[k])) for k in ("min", "max", "mean")]
        rows += [("prune", c, "kept", 1.0 if kept else 0.0) for c, kept in self.prune.items()]
        return rows

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = "kind string, column string, item string, value double"
        return spark.createDataFrame(self.to_rows(), schema)

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def from_rows(cls, rows) -> "FeatureModel":
        m = cls()
        for kind, column, item, value in rows:
            if kind == "label":
                m.labels.setdefault(column, {})[item] = int(value)
            elif kind == "onehot":
                m.onehot[item] = (python_column_name(item), value >= 0.5)
            elif kind == "scale":
                m.scale.setdefault(column, {})[item] = value
            elif kind == "prune":
                m.prune[column] = value >= 0.5
        return m

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureModel":
        rows = spark.read.parquet(path).collect()
        return cls.from_rows([(r["kind"], r["column"], r["item"], r["value"]) for r in rows])

    # ------------------------------------------------------------ transform

    def transform(self, rows: DataFrame, keep_pruned: bool = True) -> DataFrame:
        """Apply the fitted state: label codes, family column, scaled values."""
        out = rows
        for feature, src in (("gender", "gender"), ("brand_origin", "brand_origin")):
            vocab = self.labels.get(feature, {})
            value = F.coalesce(F.col(src), F.lit("unknown"))
            if vocab:
                lookup = F.create_map(*[x for k, v in vocab.items() for x in (F.lit(k), F.lit(v))])
                code = F.try_element_at(lookup, value)
            else:
                code = F.lit(None)
            out = out.withColumn(f"{feature}_id", code.cast("int"))
        kept = {cat: col for cat, (col, k) in self.onehot.items() if k}
        if kept:
            lookup = F.create_map(*[x for k, v in kept.items() for x in (F.lit(k), F.lit(v))])
            out = out.withColumn("family_column", F.try_element_at(lookup, family_category()))
        else:
            out = out.withColumn("family_column", F.lit(None).cast("string"))
        for c in SCALED:
            out = out.withColumn(f"{c}_scaled", self.scaled(c))
        return out

    def scaled(self, c: str) -> F.Column:
        stats = self.scale.get(c)
        if not stats:
            return F.lit(None).cast("double")
        lo, hi, mean = stats["min"], stats["max"], stats["mean"]
        x = F.coalesce(F.col(c).cast("double"), F.lit(mean))
        if hi == lo:
            return F.lit(0.0)
        return (x - F.lit(lo)) / F.lit(hi - lo)


def label_counts(rows: DataFrame) -> DataFrame:
    """feature, value, code, rows for gender and brand_origin (NULL read as 'unknown')."""
    parts = [
        rows.select(F.lit(f).alias("feature"), F.coalesce(F.col(f), F.lit("unknown")).alias("value"))
        for f in ("gender", "brand_origin")
    ]
    counted = parts[0].unionByName(parts[1]).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows"))
    # One row per distinct value: ranking it is a small, bounded window.
    w = Window.partitionBy("feature").orderBy("value")
    return counted.select("feature", "value", (F.row_number().over(w) - 1).cast("int").alias("code"), "rows")


def family_columns(rows: DataFrame) -> DataFrame:
    """column, categories, ones, rows of the family one-hot encoding."""
    per_cat = rows.groupBy(family_category().alias("category")).agg(F.count(F.lit(1)).alias("n"))
    per_col = per_cat.groupBy(column_name_of(F.col("category")).alias("column")).agg(
        F.array_sort(F.collect_list("category")).alias("categories"), F.sum("n").alias("ones")
    )
    return per_col.select("column", "categories", "ones", F.sum("ones").over(Window.partitionBy()).alias("rows"))


def low_variance(columns: DataFrame, threshold: float = VARIANCE_THRESHOLD) -> DataFrame:
    """column, variance (population, p(1 − p)), kept; everything is kept if nothing would be."""
    p = F.col("ones") / F.col("rows")
    v = columns.select("column", (p * (F.lit(1.0) - p)).alias("variance"))
    any_kept = F.max((F.col("variance") > threshold).cast("int")).over(Window.partitionBy())
    return v.select("column", "variance", ((F.col("variance") > threshold) | (any_kept == 0)).alias("kept"))


def scale_stats(rows: DataFrame) -> DataFrame:
    aggs = []
    for c in SCALED:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"), F.avg(x).alias(f"{c}__mean")]
    return rows.agg(*aggs)


def scaled_columns(rows: DataFrame, stats: dict) -> list:
    model = FeatureModel(scale=stats)
    return [model.scaled(c).alias(f"{c}_scaled") for c in SCALED]


def value_score() -> Column:
    """Scaled rating over scaled unit price."""
    price = F.col("price_per_ml_scaled")
    return F.when(price > 0, F.col("rating_scaled") / (price + F.lit(1e-6)))


def correlation_table(rows: DataFrame, candidates: list, threshold: float = CORRELATION_THRESHOLD) -> list:
    """(column, position, max_abs_r, dropped) from one aggregate of pairwise Pearson r.

    r uses rows where both columns are non-NULL; it is undefined (never exceeds)
    with fewer than two such rows or zero variance.
    """
    aggs = []
    for j, b in enumerate(candidates):
        for a in candidates[:j]:
            y, x = F.col(b).cast("double"), F.col(a).cast("double")
            r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
            r = F.when(F.regr_count(y, x) >= 2, r)
            aggs.append(r.alias(f"{a}__{b}"))
    vals = rows.agg(*aggs).first().asDict() if aggs else {}
    out = []
    for j, b in enumerate(candidates):
        rs = [vals.get(f"{a}__{b}") for a in candidates[:j]]
        rs = [abs(r) for r in rs if r is not None and not math.isnan(r)]
        mx = max(rs) if rs else None
        out.append((b, j + 1, mx, bool(mx is not None and mx > threshold)))
    return out


def fit(merged_features: DataFrame, threshold_var: float = VARIANCE_THRESHOLD,
        threshold_corr: float = CORRELATION_THRESHOLD, candidates: list | None = None) -> FeatureModel | None:
    """Fit the encoders on rows that already carry the per-row features.

    Two passes over the rows. The first groups by (gender, origin, family) — a table
    bounded by the number of category combinations — with row counts and partial
    min/max/sum/count of the scaled columns; vocabularies, one-hot counts, variances
    and scaling statistics are all derived from that small result. The second pass
    computes every pairwise correlation in one aggregate. Returns None for no rows.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in SCALED:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"),
                 F.sum(x).alias(f"{c}__sum"), F.count(x).alias(f"{c}__cnt")]
    groups = merged_features.groupBy(
        F.coalesce(F.col("gender"), F.lit("unknown")).alias("g"),
        F.coalesce(F.col("brand_origin"), F.lit("unknown")).alias("o"),
        family_category().alias("f"),
    ).agg(*aggs).collect()
    if not groups:
        return None
    model = FeatureModel()
    for feature, key in (("gender", "g"), ("brand_origin", "o")):
        values = sorted({r[key] for r in groups}, key=lambda v: v.encode("utf-8"))
        model.labels[feature] = {v: i for i, v in enumerate(values)}
    total = sum(r["_n"] for r in groups)
    per_cat: dict = {}
    for r in groups:
        per_cat[r["f"]] = per_cat.get(r["f"], 0) + r["_n"]
    per_col: dict = {}
    for cat, n in per_cat.items():
        per_col[python_column_name(cat)] = per_col.get(python_column_name(cat), 0) + n
    variance = {col: (n / total) * (1 - n / total) for col, n in per_col.items()}
    keep = {col: v > threshold_var for col, v in variance.items()}
    if not any(keep.values()):
        keep = {col: True for col in keep}
    for cat in per_cat:
        model.onehot[cat] = (python_column_name(cat), keep[python_column_name(cat)])
    for c in SCALED:
        cnt = sum(r[f"{c}__cnt"] for r in groups)
        if cnt:
            mins = [r[f"{c}__min"] for r in groups if r[f"{c}__min"] is not None]
            maxs = [r[f"{c}__max"] for r in groups if r[f"{c}__max"] is not None]
            sums = math.fsum(r[f"{c}__sum"] for r in groups if r[f"{c}__sum"] is not None)
            model.scale[c] = {"min": min(mins), "max": max(maxs), "mean": sums / cnt}
    scaled = merged_features.select("*", *scaled_columns(merged_features, model.scale)).withColumn("value_score", value_score())
    for col, _, _, dropped in correlation_table(scaled, candidates or PRUNE_CANDIDATES, threshold_corr):
        model.prune[col] = not dropped
    return model


def engineer(merged: DataFrame, origin_lists: DataFrame, as_of: str, extended: bool = False,
             prune: bool = True) -> tuple[DataFrame, FeatureModel | None]:
    """The feature table and its fitted model.

    Adds origin, sentiment, season, note count and age; with `extended`, also the
    market gap, price band and value score. Then label codes, one 0/1 column per
    kept family, scaled values, and drops low-variance and correlated columns.
    """
    rows = add_row_features(merged, origin_lists, as_of)
    if extended:
        rows = add_market_gap(rows).withColumn("price_band", T.price_band("price_per_ml"))
    # Fitting runs several aggregates over the same rows: materialise them once.
    rows = rows.checkpoint(eager=True)
    model = fit(rows, candidates=PRUNE_CANDIDATES_EXTENDED if extended else PRUNE_CANDIDATES)
    if model is None:
        return rows.limit(0), None
    out = model.transform(rows)
    fam = family_category()
    by_column: dict = {}
    for cat, (col, kept) in model.onehot.items():
        if kept:
            by_column.setdefault(col, []).append(cat)
    out = out.select("*", *[fam.isin(cats).cast("int").alias(col) for col, cats in sorted(by_column.items())])
    if extended:
        out = out.withColumn("value_score", value_score())
        for band, _, _ in T.PRICE_BANDS + [("unknown", None, None)]:
            out = out.withColumn(f"band_{band}", (F.col("price_band") == band).cast("int"))
    out = out.drop("family_column")
    if prune:
        dropped = [c for c, kept in model.prune.items() if not kept and c in out.columns]
        out = out.drop(*dropped)
    return out, model
