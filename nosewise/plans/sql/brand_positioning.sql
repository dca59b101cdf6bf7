-- Per brand origin and price band: rows, products, mean unit price and mean rating.
WITH pf AS ({_price_facts}),
rf AS ({_profile_facts}),
j AS (SELECT pf.*, rf.rating AS r,
             CASE WHEN pf.brand IS NULL THEN 'unknown' ELSE COALESCE(l.origin, 'designer') END AS brand_origin,
             CASE WHEN pf.price_per_ml >= 0 AND pf.price_per_ml < 0.30 THEN 'budget'
                  WHEN pf.price_per_ml >= 0.30 AND pf.price_per_ml < 0.60 THEN 'affordable'
                  WHEN pf.price_per_ml >= 0.60 AND pf.price_per_ml < 1 THEN 'mid_range'
                  WHEN pf.price_per_ml >= 1 AND pf.price_per_ml < 2 THEN 'premium'
                  WHEN pf.price_per_ml >= 2 AND pf.price_per_ml < 5 THEN 'luxury'
                  WHEN pf.price_per_ml >= 5 AND pf.price_per_ml < 999 THEN 'ultra_luxury'
                  ELSE 'unknown' END AS price_band
      FROM pf LEFT JOIN rf ON pf.name = rf.name AND pf.brand = rf.brand AND pf.scrape_date = rf.scrape_date
      LEFT JOIN origin_lists l ON lower(regexp_replace(pf.brand, '^\s+|\s+$', '', 'g')) = l.brand)
SELECT brand_origin, price_band, count(*) AS n_rows, count(DISTINCT (name, brand)) AS n_products,
       avg(price_per_ml) AS mean_price_per_ml, avg(r) AS mean_rating
FROM j GROUP BY ALL
