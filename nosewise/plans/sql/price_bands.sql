-- Every clean offer row with the named band of its EUR unit price.
WITH o AS ({clean_offer_snapshots})
SELECT scrape_date, country, name, brand, price_per_ml,
       CASE WHEN price_per_ml >= 0 AND price_per_ml < 0.30 THEN 'budget'
            WHEN price_per_ml >= 0.30 AND price_per_ml < 0.60 THEN 'affordable'
            WHEN price_per_ml >= 0.60 AND price_per_ml < 1 THEN 'mid_range'
            WHEN price_per_ml >= 1 AND price_per_ml < 2 THEN 'premium'
            WHEN price_per_ml >= 2 AND price_per_ml < 5 THEN 'luxury'
            WHEN price_per_ml >= 5 AND price_per_ml < 999 THEN 'ultra_luxury'
            ELSE 'unknown' END AS price_band
FROM o
