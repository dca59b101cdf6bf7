import os

from nosewise.operators.clean import clean_offers
from nosewise.plans import stores
from nosewise.sources.stores import read_stored
from nosewise.sources.tables import read_table

COLUMNS = ["scrape_date", "country", "name", "brand", "currency", "price", "price_eur", "price_per_ml"]


def test_only_changed_dates_are_restated(spark, data_root, tmp_path):
    folder, store = os.path.join(data_root, "sf0.001"), f"file://{tmp_path}"
    stores.store_clean_offers(spark, folder, store)
    files = {f: os.stat(f).st_mtime_ns for f in (x[7:] for x in read_stored(spark, f"{store}/offers").inputFiles())}
    old = sorted(map(tuple, read_stored(spark, f"{store}/offers").select(*COLUMNS).collect()), key=str)
    restated = stores.restate_eur_prices(spark, folder, store).collect()
    days = {str(r.scrape_date) for r in restated}
    assert restated and all(r.old_price_eur != r.new_price_eur for r in restated)

    cache = stores.refresh_fx_cache(spark, folder)
    rates = cache.groupBy("rate_date").agg(stores.F.map_from_entries(stores.F.collect_list(stores.F.struct("currency", "rate_to_eur"))).alias("rates"))
    expected = clean_offers(read_table(spark, folder, "raw_offers"), rates)
    now = read_stored(spark, f"{store}/offers")
    new = sorted(map(tuple, now.select(*COLUMNS).collect()), key=str)
    assert new == sorted(map(tuple, expected.select(*COLUMNS).collect()), key=str)
    assert len(restated) == sum(a[6] != b[6] for a, b in zip(old, new))

    left = {f for f in files if os.path.exists(f) and os.stat(f).st_mtime_ns == files[f]}
    assert left and all(not any(f"scrape_date={d}/" in f for d in days) for f in left)
    assert stores.restate_eur_prices(spark, folder, store).count() == 0
