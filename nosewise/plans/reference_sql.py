"""DuckDB reference SQL for queries whose result SQL can state exactly.

Each query's SQL lives in sql/<query>.sql and reads the stored tables as views of
the same names. A SQL file may embed another query's SQL as a common table
expression through a {query_name} placeholder. These are the tests' independent
statement of what a query returns; the jobs themselves run on Spark.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# The eleven vote count columns of a raw profile.
_COUNT_COLUMNS = [
    "votes_love", "votes_like", "votes_ok", "votes_dislike", "votes_hate",
    "season_spring", "season_summer", "season_fall", "season_winter", "wear_day", "wear_night",
]
_FLOAT = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _display_count(col: str) -> str:
    t = f"replace(lower(regexp_replace({col}, '^\\s+|\\s+$', '', 'g')), ',', '')"
    tk = f"replace({t}, 'k', '')"

    def num(x):
        return f"CASE WHEN regexp_full_match({x}, '\\s*{_FLOAT}\\s*') THEN TRY_CAST({x} AS DOUBLE) END"

    return (f"CAST(trunc(CASE WHEN contains({t}, 'k') THEN {num(tk)} * 1000.0 ELSE {num(t)} END) AS BIGINT) "
            f"AS {col[:-4]}")


def _all() -> list:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def names() -> list:
    """Queries with reference SQL (files starting with '_' are shared parts)."""
    return [n for n in _all() if not n.startswith("_")]


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    text = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    if "{counts}" in text:
        text = text.replace("{counts}", ",\n    ".join(_display_count(f"{c}_raw") for c in _COUNT_COLUMNS))
    for other in _all():
        token = "{" + other + "}"
        if token in text:
            text = text.replace(token, reference_sql(other))
    return text
