-- Per offer scrape date, the whole rate map that applies and where it comes from.
WITH dates AS (SELECT DISTINCT TRY_CAST(scrape_date AS DATE) AS d FROM raw_offers WHERE TRY_CAST(scrape_date AS DATE) IS NOT NULL),
chosen AS (
  SELECT dates.d, f.rate_date, f.rates FROM dates ASOF LEFT JOIN fx_rates f ON dates.d >= f.rate_date
),
maps AS (
  SELECT d AS scrape_date,
         COALESCE(rates, MAP {'EUR': 1.0, 'USD': 0.853, 'GBP': 1.16, 'AED': 0.232}) AS rates,
         CASE WHEN rate_date = d THEN 'same_day' WHEN rate_date IS NOT NULL THEN 'earlier' ELSE 'fallback' END AS rate_source,
         rate_date
  FROM chosen
)
SELECT scrape_date, e.key AS currency, e.value AS rate_to_eur, rate_source, rate_date
FROM maps, UNNEST(map_entries(rates)) AS t(e)
