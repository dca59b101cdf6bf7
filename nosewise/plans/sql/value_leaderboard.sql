-- Top ten products per brand origin by mean rating per EUR per ml.
WITH f AS ({_featured}),
b AS (SELECT *, round_even(rating / price_per_ml * 1000.0, 0) / 1000.0 AS score FROM f
      WHERE rating IS NOT NULL AND price_per_ml > 0),
p AS (
  SELECT name, brand, brand_origin,
         round_even(CAST(sum(CAST(rating AS DECIMAL(30,10))) AS DOUBLE) / count(*) * 1000.0, 0) / 1000.0 AS rating,
         round_even(CAST(sum(CAST(price_per_ml AS DECIMAL(30,10))) AS DOUBLE) / count(*) * 1000.0, 0) / 1000.0 AS price_per_ml,
         round_even(CAST(sum(CAST(score AS DECIMAL(30,10))) AS DOUBLE) / count(*) * 1000.0, 0) / 1000.0 AS value_score
  FROM b GROUP BY ALL
)
SELECT name, brand, brand_origin, rating, price_per_ml, value_score FROM p
QUALIFY row_number() OVER (PARTITION BY brand_origin ORDER BY value_score DESC, name, brand) <= 10
