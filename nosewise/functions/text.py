"""Column expressions that parse scraped text into typed values.

Every parser is a native Spark expression (no Python per row), returns NULL on bad
input and never raises, even with ANSI mode on: numbers are validated by a pattern
before any cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that Python's str.strip() removes, as a Java regex class.
_WS = r"[\s\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\x1c-\x1f]"

# Whole-text numeric forms accepted by Python's int() and float().
INT_PATTERN = r"^[+-]?[0-9]+$"
FLOAT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Trim leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col_(c), f"^{_WS}+|{_WS}+$", "")


def blank_to_null(c) -> Column:
    return F.nullif(strip(c), F.lit(""))


def round_half_even(c, places: int) -> Column:
    """Round a double to `places` decimals, ties to even on the scaled binary value."""
    scale = float(10 ** places)
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale)


def _whole(c, pattern: str) -> Column:
    """The text of `c` when it is wholly `pattern` (surrounding space allowed), else ''."""
    return F.regexp_extract(col_(c), f"^{_WS}*({pattern}){_WS}*$", 1)


def parse_int(c) -> Column:
    """A whole-text integer (surrounding space allowed), else NULL."""
    return _whole(c, INT_PATTERN[1:-1]).try_cast("long")


def parse_float(c) -> Column:
    """A whole-text decimal number (surrounding space allowed), else NULL."""
    return _whole(c, FLOAT_PATTERN[1:-1]).try_cast("double")


def parse_rating(c) -> Column:
    """A community rating: a number in [0, 5], else NULL."""
    v = parse_float(c)
    return F.when((v >= 0) & (v <= 5), v)


def parse_year(c) -> Column:
    """A launch year: an integer in [1900, 2030], else NULL ('2015.0' is not an integer)."""
    v = parse_int(c)
    return F.when((v >= 1900) & (v <= 2030), v.cast("int"))


def parse_plain_count(c) -> Column:
    """A count written with separators: every ',' and '.' is dropped before reading."""
    return parse_int(F.translate(col_(c), ",.", ""))


def parse_display_count(c) -> Column:
    """A displayed vote count such as '968', '1,201.0' or '10.5k'.

    With a 'k' the rest is read as a binary double and multiplied by 1000, then
    truncated, so '32.3k' gives 32299. Otherwise the number is truncated.
    """
    t = F.translate(F.lower(col_(c)), ",", "")
    value = F.when(F.contains(t, F.lit("k")), parse_float(F.translate(t, "k", "")) * F.lit(1000.0)).otherwise(
        parse_float(t)
    )
    return F.when(F.abs(value) < F.lit(9.2e18), value).cast("long")


def parse_price(c) -> Column:
    """The first number of a price text once currency codes, '£' and commas are removed."""
    t = col_(c)
    for token in ["GBP", "AED", "USD", "EUR", "£", ","]:
        t = F.replace(t, F.lit(token), F.lit(""))
    m = F.regexp_extract(t, r"([0-9]+\.?[0-9]*)", 1)
    return F.when(m != "", m.try_cast("double"))


def parse_stars(c) -> Column:
    """The number before 'out of 5' in a star text; no range check."""
    m = F.regexp_extract(col_(c), r"([0-9]+\.?[0-9]*)\s*out\s*of\s*5", 1)
    return F.when(m != "", m.try_cast("double"))


# Bottle size assumed when a listing states none (ml).
DEFAULT_BOTTLE_ML = 100.0
# Millilitres in one US fluid ounce.
ML_PER_FL_OZ = 29.5735


def parse_bottle_ml(c, default_ml: float = DEFAULT_BOTTLE_ML) -> Column:
    """Bottle size in ml from a listing size text.

    The first '<n> ml' figure if it lies in [5, 500], else the default; with no ml
    figure, the first '<n> fl oz' figure converted at one decimal (no range check);
    else the default. NULL text gives the default.
    """
    t = F.lower(col_(c))
    ml_txt = F.regexp_extract(t, r"([0-9]+\.?[0-9]*)\s*ml", 1)
    ml = ml_txt.try_cast("double")
    oz_txt = F.regexp_extract(t, r"([0-9]+\.?[0-9]*)\s*fl\.?\s*oz", 1)
    oz_ml = round_half_even(oz_txt.try_cast("double") * F.lit(ML_PER_FL_OZ), 1)
    return (
        F.when(t.isNull(), F.lit(default_ml))
        .when(ml_txt != "", F.when((ml >= 5) & (ml <= 500), ml).otherwise(F.lit(default_ml)))
        .when(oz_txt != "", oz_ml)
        .otherwise(F.lit(default_ml))
    )


# Currency implied by a marketplace when a row carries none.
MARKET_CURRENCY = {"USA": "USD", "UAE": "AED"}


def fill_currency(currency, country, market_currency: dict | None = None) -> Column:
    """Keep a real currency; a NULL, blank or 'nan' one comes from the market."""
    mapping = market_currency or MARKET_CURRENCY
    cur = col_(currency)
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    missing = cur.isNull() | (strip(cur) == "") | (F.lower(cur) == "nan")
    return F.when(missing, F.try_element_at(lookup, col_(country))).otherwise(cur)


# Market bands of EUR unit price: (label, lower bound inclusive, upper bound exclusive).
PRICE_BANDS = [
    ("budget", 0.00, 0.30),
    ("affordable", 0.30, 0.60),
    ("mid_range", 0.60, 1.00),
    ("premium", 1.00, 2.00),
    ("luxury", 2.00, 5.00),
    ("ultra_luxury", 5.00, 999.0),
]


def price_band(c, bands=PRICE_BANDS) -> Column:
    """The named band of a unit price; NULL or out-of-range values are 'unknown'."""
    v = col_(c)
    expr = None
    for label, lo, hi in bands:
        cond = (v >= lo) & (v < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("unknown"))


def unit_price(price_eur, bottle_ml) -> Column:
    """EUR per ml at four places; NULL when either is missing or the size is not positive."""
    p, s = col_(price_eur), col_(bottle_ml)
    return F.when(p.isNotNull() & s.isNotNull() & (s > 0), round_half_even(p / s, 4))


# All characters but a-z, 0-9 and white space. As ranges this is matched several times faster than as a negated class.
_OTHER = r"[\x00-\x08\x0e-\x1f!-/:-`{-\x{10ffff}]"


def normalize_listing_text(c) -> Column:
    """Lower-case, drop apostrophes, and turn every other non a-z/0-9/space into a space."""
    return F.regexp_replace(F.translate(F.lower(col_(c)), "'’", ""), _OTHER, " ")
