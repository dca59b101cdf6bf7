-- Stored raw offers whose key is in no batch, plus every batch row.
SELECT scrape_date, country, currency, name, brand, category, price_raw, bottle_size_raw, stars_raw, reviews_raw,
       title_raw, listing_url, availability, fetched_at, NULL::VARCHAR AS batch_id FROM raw_offers r
WHERE NOT EXISTS (SELECT 1 FROM offer_batches b WHERE b.scrape_date = r.scrape_date AND b.country = r.country
                  AND b.name = r.name AND b.brand = r.brand)
UNION ALL
SELECT scrape_date, country, currency, name, brand, category, price_raw, bottle_size_raw, stars_raw, reviews_raw,
       title_raw, listing_url, availability, fetched_at, batch_id FROM offer_batches
