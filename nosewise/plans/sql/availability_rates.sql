-- Per day and market: listings (latest fetch per key) and the in-stock share.
WITH latest AS (
  SELECT scrape_date, country, name, brand, arg_max(availability, fetched_at) AS availability
  FROM raw_offers GROUP BY ALL
)
SELECT TRY_CAST(scrape_date AS DATE) AS scrape_date, country, count(*) AS n_listings,
       count(*) FILTER (WHERE availability = 'in_stock') AS n_in_stock,
       round_even(CAST(count(*) FILTER (WHERE availability = 'in_stock') AS DOUBLE) / count(*) * 10000.0, 0) / 10000.0 AS in_stock_share
FROM latest GROUP BY ALL
