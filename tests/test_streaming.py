"""Streams give the batch result whatever the batch boundaries, and restart without loss or repeats."""

import datetime as dt
import uuid

from nosewise.operators import analytics as A
from nosewise.operators import clean as C
from nosewise.plans import stores, streams
from nosewise.sources.stores import read_stored
from nosewise.streaming import ingest as I

RAW = ("scrape_date string, country string, currency string, name string, brand string, category string, "
       "price_raw string, bottle_size_raw string, stars_raw string, reviews_raw string, title_raw string, "
       "listing_url string, availability string, fetched_at timestamp")


def _offer(day, country, name, price, fetched, stars="4.5 out of 5 stars"):
    return (day, country, "", name, "Brand", None, price, "100ml", stars, "1,200", "t", "u",
            "in_stock" if price else "unavailable", fetched)


def _batches():
    # Made-up snapshot rows: a re-fetch, an exact repeat, a late row and a row cleaning drops.
    t = dt.datetime
    return [
        [_offer("2026-04-01", "USA", "A", "$100.00", t(2026, 4, 1, 8)),
         _offer("2026-04-01", "UAE", "A", "AED400.00", t(2026, 4, 1, 9))],
        # A re-fetch of the same key and an exact repeat.
        [_offer("2026-04-01", "USA", "A", "$90.00", t(2026, 4, 2, 8)),
         _offer("2026-04-01", "USA", "A", "$90.00", t(2026, 4, 2, 8))],
        # A late row for an old day, fetched days later, and a row cleaning drops.
        [_offer("2026-03-30", "USA", "B", "$50.00", t(2026, 4, 3, 8)),
         _offer("2026-04-02", "USA", "C", None, t(2026, 4, 3, 9), stars=None)],
    ]


def _fx(spark):
    return spark.createDataFrame([(dt.date(2026, 3, 1), {"EUR": 1.0, "USD": 0.9, "AED": 0.25})],
                                 "rate_date date, rates map<string,double>")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_offer_stream_matches_batch_and_restarts(spark):
    base = f"{spark.sparkContext.getCheckpointDir()}/stream-{uuid.uuid4().hex}"
    src = f"{base}/source"
    batches = _batches()
    fx = _fx(spark)
    # First two files arrive, the stream runs one file per batch, stops; the third arrives, it restarts.
    for i, rows in enumerate(batches[:2]):
        spark.createDataFrame(rows, RAW).coalesce(1).write.mode("append").parquet(src)
    I.offer_ingest(spark, src, fx, f"{base}/offers", f"{base}/ckpt", max_files=1, history_table=f"{base}/hist")
    spark.createDataFrame(batches[2], RAW).coalesce(1).write.mode("append").parquet(src)
    I.offer_ingest(spark, src, fx, f"{base}/offers", f"{base}/ckpt", max_files=1, history_table=f"{base}/hist")

    everything = spark.createDataFrame([r for b in batches for r in b], RAW)
    expected = A.pick_per_key(C.clean_offers(everything, fx, keep_fetched_at=True), I.OFFER_KEY, ["fetched_at"])
    got = spark.read.parquet(f"{base}/offers").select(*expected.columns)
    assert _rows(got) == _rows(expected)
    assert sorted((r.country, r.name, r.price) for r in got.collect()) == [
        ("UAE", "A", 400.0), ("USA", "A", 90.0), ("USA", "B", 50.0)]
    hist = {(r.scrape_date, r.country): (r.n_keys, r.n_priced) for r in spark.read.parquet(f"{base}/hist").collect()}
    assert hist[(dt.date(2026, 4, 1), "USA")] == (1, 1) and hist[(dt.date(2026, 3, 30), "USA")] == (1, 1)

    # Running again with nothing new changes nothing.
    I.offer_ingest(spark, src, fx, f"{base}/offers", f"{base}/ckpt", max_files=1)
    assert _rows(spark.read.parquet(f"{base}/offers").select(*expected.columns)) == _rows(expected)


def test_pages_are_extracted_once_across_restarts(spark, data_root):
    data, work = f"{data_root}/sf0.001", f"{spark.sparkContext.getCheckpointDir()}/pages-{uuid.uuid4().hex}"
    once = streams.streaming_page_extract(spark, data, work).collect()
    again = streams.streaming_page_extract(spark, data, work).collect()
    assert once and len({r.page_id for r in once}) == len(once)
    assert sorted(once, key=lambda r: r.page_id) == sorted(again, key=lambda r: r.page_id)
    stores.extract_profile_snapshots(spark, data, store_dir=f"{work}/at-once")
    stored, expected = (read_stored(spark, f"{work}/{folder}raw_profiles") for folder in ("", "at-once/"))
    expected = expected.select(*stored.columns)
    assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()
