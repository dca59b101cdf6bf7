-- Stored raw offers plus every re-scrape batch row, nothing removed.
SELECT scrape_date, country, currency, name, brand, category, price_raw, bottle_size_raw, stars_raw, reviews_raw,
       title_raw, listing_url, availability, fetched_at, NULL::VARCHAR AS batch_id FROM raw_offers
UNION ALL
SELECT scrape_date, country, currency, name, brand, category, price_raw, bottle_size_raw, stars_raw, reviews_raw,
       title_raw, listing_url, availability, fetched_at, batch_id FROM offer_batches
