-- Runs of successive days on which a listing was out of stock.
WITH d AS (
  SELECT country, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name, lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand,
         CAST(scrape_date AS DATE) AS day, arg_max(availability = 'in_stock', (fetched_at, availability = 'in_stock')) AS there
  FROM raw_offers GROUP BY ALL
),
r AS (
  SELECT *, row_number() OVER l - row_number() OVER s AS run, lead(day) OVER l AS next_day, lead(there) OVER l AS next_there
  FROM d WINDOW l AS (PARTITION BY country, name, brand ORDER BY day), s AS (PARTITION BY country, name, brand, there ORDER BY day)
)
SELECT country, name, brand, min(day) AS first_date, max(day) AS last_date, count(*) AS n_days,
       max(CASE WHEN next_there THEN next_day END) AS back_date
FROM r WHERE NOT there GROUP BY country, name, brand, run
