"""The product catalog in list order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosewise.operators.numbering import numbered_in_order


def catalog_products(catalog: DataFrame, limit: int | None = None) -> DataFrame:
    """Catalog entries with their 1-based list position, optionally only the first `limit`.

    With a limit the first entries are taken by a top-k on entry_no (no full sort).
    """
    if limit:
        catalog = catalog.orderBy("entry_no").limit(int(limit))
    rest = [c for c in catalog.columns if c != "entry_no"]
    return numbered_in_order(catalog, [F.col("entry_no")], "position", first=1).select("entry_no", "position", *rest)
