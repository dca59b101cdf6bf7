-- Per product: mean rating, mean unrounded rating per unit price, mean unit price.
WITH f AS ({_featured})
SELECT name, brand, min(brand_origin) AS brand_origin, avg(rating) AS rating,
       avg(rating / price_per_ml) AS value_score, avg(price_per_ml) AS price_per_ml
FROM f WHERE rating IS NOT NULL AND price_per_ml > 0 GROUP BY name, brand
