-- Rating, unit price and votes of every merged row min-max scaled over the whole history.
WITH m AS ({merge_snapshots}),
s AS (SELECT min(rating) AS r0, max(rating) AS r1, avg(rating) AS rm,
             min(price_per_ml) AS p0, max(price_per_ml) AS p1, avg(price_per_ml) AS pm,
             min(CAST(votes AS DOUBLE)) AS v0, max(CAST(votes AS DOUBLE)) AS v1, avg(CAST(votes AS DOUBLE)) AS vm FROM m)
SELECT scrape_date, country, name, brand,
       CASE WHEN r0 IS NULL THEN NULL WHEN r1 = r0 THEN 0.0 ELSE (COALESCE(rating, rm) - r0) / (r1 - r0) END AS rating_scaled,
       CASE WHEN p0 IS NULL THEN NULL WHEN p1 = p0 THEN 0.0 ELSE (COALESCE(price_per_ml, pm) - p0) / (p1 - p0) END AS price_per_ml_scaled,
       CASE WHEN v0 IS NULL THEN NULL WHEN v1 = v0 THEN 0.0 ELSE (COALESCE(CAST(votes AS DOUBLE), vm) - v0) / (v1 - v0) END AS votes_scaled
FROM m, s
