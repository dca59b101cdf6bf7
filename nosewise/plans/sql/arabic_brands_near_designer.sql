-- Arabic brands by the distance of their mean unit price from that of designer brands in the family.
WITH m AS (SELECT *, CAST(price_per_ml AS DECIMAL(30, 10)) AS p FROM ({_featured}) WHERE price_per_ml IS NOT NULL AND fragrance_family <> ''),
d AS (SELECT fragrance_family, CAST(sum(p) AS DOUBLE) / count(*) AS designer_price_per_ml FROM m WHERE brand_origin = 'designer' GROUP BY ALL),
a AS (SELECT fragrance_family, brand, count(DISTINCT name) AS n_products, CAST(sum(p) AS DOUBLE) / count(*) AS mean_price_per_ml
      FROM m WHERE brand_origin = 'arabic' GROUP BY ALL),
r AS (SELECT a.*, designer_price_per_ml, mean_price_per_ml / designer_price_per_ml AS price_ratio
      FROM a JOIN d USING (fragrance_family) WHERE designer_price_per_ml <> 0)
SELECT *, row_number() OVER (PARTITION BY fragrance_family ORDER BY abs(price_ratio - 1), brand COLLATE "C") AS rank FROM r
