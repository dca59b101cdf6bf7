-- Scored rows bucketed by polarisation: distinct names, mean and the first five names.
WITH f AS ({_featured}),
b AS (SELECT *, CASE WHEN sentiment_polarisation >= 0.5 THEN 'crowd_pleaser'
                     WHEN sentiment_polarisation >= 0.2 THEN 'neutral' ELSE 'polarising' END AS bucket
      FROM f WHERE sentiment_polarisation IS NOT NULL),
names AS (SELECT DISTINCT bucket, name FROM b WHERE name IS NOT NULL),
ex AS (SELECT bucket, string_agg(name, ', ' ORDER BY name COLLATE "C") AS examples FROM (
         SELECT * FROM names QUALIFY row_number() OVER (PARTITION BY bucket ORDER BY name COLLATE "C") <= 5) GROUP BY bucket)
SELECT b.bucket, count(DISTINCT name) AS n_products,
       round_even(avg(sentiment_polarisation) * 1000.0, 0) / 1000.0 AS mean_polarisation,
       COALESCE(any_value(ex.examples), '') AS examples
FROM b LEFT JOIN ex ON b.bucket = ex.bucket GROUP BY b.bucket
