-- Box-plot statistics of unit price per brand origin.
WITH f AS ({_featured}),
b AS (SELECT brand_origin, price_per_ml AS v FROM f WHERE price_per_ml IS NOT NULL AND brand_origin IN ('arabic', 'designer', 'niche')),
q AS (SELECT brand_origin, count(*) AS n, avg(v) AS mean, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM b GROUP BY ALL),
w AS (SELECT q.brand_origin, min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM b JOIN q USING (brand_origin) GROUP BY ALL)
SELECT q.brand_origin, n, mean, q1, median, q3, whisker_low, whisker_high,
       (SELECT count(*) FROM b WHERE b.brand_origin = q.brand_origin AND (b.v < w.whisker_low OR b.v > w.whisker_high)) AS n_outliers
FROM q JOIN w USING (brand_origin)
