-- Catalog products with no profile, or no offer in a market, on each scrape date.
WITH dates AS (
  SELECT TRY_CAST(scrape_date AS DATE) AS d FROM raw_profiles UNION SELECT TRY_CAST(scrape_date AS DATE) FROM raw_offers
),
products AS (SELECT DISTINCT name, brand FROM perfume_catalog),
sources AS (SELECT unnest(['profile', 'USA', 'UAE']) AS source),
seen AS (
  SELECT DISTINCT TRY_CAST(scrape_date AS DATE) AS d, 'profile' AS source, name, brand FROM raw_profiles
  UNION SELECT DISTINCT TRY_CAST(scrape_date AS DATE), country, name, brand FROM raw_offers
)
SELECT dates.d AS scrape_date, sources.source, products.name, products.brand
FROM dates, sources, products
WHERE dates.d IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM seen WHERE seen.d = dates.d AND seen.source = sources.source
    AND seen.name = products.name AND seen.brand = products.brand)
