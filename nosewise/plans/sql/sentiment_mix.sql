-- Share of products per sentiment bucket from each product's first scored row.
WITH f AS ({_featured}),
s AS (SELECT * FROM f WHERE sentiment_polarisation IS NOT NULL),
first AS (SELECT name, brand, arg_min(crowd_pleaser_index, (scrape_date, country <> 'USA', crowd_pleaser_index)) AS ci
          FROM s GROUP BY ALL),
b AS (SELECT CASE WHEN ci >= 0.70 THEN 'crowd_pleaser' WHEN ci <= 0.40 THEN 'polarising' ELSE 'neutral' END AS bucket FROM first)
SELECT bucket, count(*) AS n_products, count(*) / sum(count(*)) OVER () AS share FROM b GROUP BY bucket
