-- Per brand origin: distinct names, means and exact medians of unit price and rating.
WITH f AS ({_featured}),
b AS (SELECT * FROM f WHERE price_per_ml IS NOT NULL AND rating IS NOT NULL)
SELECT brand_origin, count(DISTINCT name) AS n_products,
       round_even(CAST(sum(CAST(price_per_ml AS DECIMAL(30,10))) AS DOUBLE) / count(*) * 1000.0, 0) / 1000.0 AS mean_price_per_ml,
       CAST(round_even(quantile_cont(CAST(price_per_ml AS DECIMAL(30,10)), 0.5), 3) AS DOUBLE) AS median_price_per_ml,
       round_even(CAST(sum(CAST(rating AS DECIMAL(30,10))) AS DOUBLE) / count(*) * 1000.0, 0) / 1000.0 AS mean_rating,
       CAST(round_even(quantile_cont(CAST(rating AS DECIMAL(30,10)), 0.5), 3) AS DOUBLE) AS median_rating
FROM b GROUP BY brand_origin ORDER BY mean_price_per_ml DESC
