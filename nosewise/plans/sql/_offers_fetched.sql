-- Clean offer rows with their fetch time.
WITH o AS (
  SELECT *, TRY_CAST(scrape_date AS DATE) AS d,
         regexp_extract(replace(replace(replace(replace(replace(replace(price_raw, 'GBP', ''), 'AED', ''), 'USD', ''), 'EUR', ''), '£', ''), ',', ''),
                        '([0-9]+\.?[0-9]*)', 1) AS price_txt,
         regexp_extract(lower(bottle_size_raw), '([0-9]+\.?[0-9]*)\s*ml', 1) AS ml_txt,
         regexp_extract(lower(bottle_size_raw), '([0-9]+\.?[0-9]*)\s*fl\.?\s*oz', 1) AS oz_txt,
         regexp_extract(stars_raw, '([0-9]+\.?[0-9]*)\s*out\s*of\s*5', 1) AS stars_txt,
         regexp_replace(replace(replace(reviews_raw, ',', ''), '.', ''), '^\s+|\s+$', '', 'g') AS reviews_txt
  FROM raw_offers
),
dates AS (SELECT DISTINCT d FROM o WHERE d IS NOT NULL),
as_of_rates AS (
  SELECT dates.d AS ad,
         COALESCE(f.rates, MAP {'EUR': 1.0, 'USD': 0.853, 'GBP': 1.16, 'AED': 0.232}) AS rates
  FROM dates ASOF LEFT JOIN fx_rates f ON dates.d >= f.rate_date
),
typed AS (
  SELECT o.d AS scrape_date, name, brand, category, country,
         CASE WHEN currency IS NULL OR regexp_replace(currency, '^\s+|\s+$', '', 'g') = '' OR lower(currency) = 'nan'
              THEN CASE country WHEN 'USA' THEN 'USD' WHEN 'UAE' THEN 'AED' END
              ELSE currency END AS currency,
         TRY_CAST(NULLIF(price_txt, '') AS DOUBLE) AS price,
         CASE WHEN bottle_size_raw IS NULL THEN 100.0
              WHEN ml_txt <> '' THEN CASE WHEN CAST(ml_txt AS DOUBLE) BETWEEN 5 AND 500 THEN CAST(ml_txt AS DOUBLE) ELSE 100.0 END
              WHEN oz_txt <> '' THEN round_even(CAST(oz_txt AS DOUBLE) * 29.5735 * 10.0, 0) / 10.0
              ELSE 100.0 END AS bottle_size_ml,
         TRY_CAST(NULLIF(stars_txt, '') AS DOUBLE) AS stars,
         CASE WHEN regexp_full_match(reviews_txt, '[+-]?[0-9]+') THEN TRY_CAST(reviews_txt AS BIGINT) END AS reviews,
         availability, listing_url, fetched_at, rates
  FROM o LEFT JOIN as_of_rates r ON o.d = r.ad
),
priced AS (
  SELECT *, map_extract_value(rates, upper(regexp_replace(currency, '^\s+|\s+$', '', 'g'))) AS rate FROM typed
),
eur AS (
  SELECT *, CASE WHEN price IS NOT NULL AND rate IS NOT NULL AND rate <> 0
                 THEN round_even(price * rate * 100.0, 0) / 100.0 END AS price_eur
  FROM priced
)
SELECT scrape_date, name, brand, category, country, currency, price, price_eur, bottle_size_ml,
       CASE WHEN price_eur IS NOT NULL AND bottle_size_ml > 0
            THEN round_even(price_eur / bottle_size_ml * 10000.0, 0) / 10000.0 END AS price_per_ml,
       stars, reviews, availability, listing_url, fetched_at
FROM eur
WHERE price IS NOT NULL OR stars IS NOT NULL
