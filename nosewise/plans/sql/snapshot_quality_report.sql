-- Per source and scrape date: rows, exact repeats, repeated keys, dropped rows, unparseable values, late rows.
WITH p AS (
  SELECT TRY_CAST(scrape_date AS DATE) AS d, fetched_at, rating_raw, votes_raw, year_raw,
    CASE WHEN regexp_full_match(regexp_replace(rating_raw, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND TRY_CAST(regexp_replace(rating_raw, '^\s+|\s+$', '', 'g') AS DOUBLE) BETWEEN 0 AND 5
         THEN 1 END AS rating,
    CASE WHEN regexp_full_match(regexp_replace(replace(replace(votes_raw, ',', ''), '.', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
         THEN 1 END AS votes,
    CASE WHEN regexp_full_match(regexp_replace(year_raw, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
          AND TRY_CAST(regexp_replace(year_raw, '^\s+|\s+$', '', 'g') AS BIGINT) BETWEEN 1900 AND 2030 THEN 1 END AS year
  FROM raw_profiles
),
o AS (
  SELECT TRY_CAST(scrape_date AS DATE) AS d, fetched_at, price_raw, stars_raw,
    NULLIF(regexp_extract(replace(replace(replace(replace(replace(replace(price_raw, 'GBP', ''), 'AED', ''), 'USD', ''), 'EUR', ''), '£', ''), ',', ''),
                          '([0-9]+\.?[0-9]*)', 1), '') AS price,
    NULLIF(regexp_extract(stars_raw, '([0-9]+\.?[0-9]*)\s*out\s*of\s*5', 1), '') AS stars
  FROM raw_offers
),
pa AS (
  SELECT d, count(*) AS raw_rows,
         count(*) FILTER (WHERE rating IS NULL AND votes IS NULL) AS dropped_empty,
         count(*) FILTER (WHERE rating_raw IS NOT NULL AND rating IS NULL)
           + count(*) FILTER (WHERE votes_raw IS NOT NULL AND votes IS NULL)
           + count(*) FILTER (WHERE year_raw IS NOT NULL AND year IS NULL) AS bad_values,
         count(*) FILTER (WHERE CAST(fetched_at AS DATE) > d) AS late_rows
  FROM p GROUP BY d
),
pd AS (SELECT TRY_CAST(scrape_date AS DATE) AS d, count(*) AS n FROM (SELECT DISTINCT * FROM raw_profiles) GROUP BY 1),
pk AS (SELECT TRY_CAST(scrape_date AS DATE) AS d, count(*) AS n FROM (SELECT DISTINCT scrape_date, name, brand FROM raw_profiles) GROUP BY 1),
oa AS (
  SELECT d, count(*) AS raw_rows,
         count(*) FILTER (WHERE price IS NULL AND stars IS NULL) AS dropped_empty,
         count(*) FILTER (WHERE price_raw IS NOT NULL AND price IS NULL)
           + count(*) FILTER (WHERE stars_raw IS NOT NULL AND stars IS NULL) AS bad_values,
         count(*) FILTER (WHERE CAST(fetched_at AS DATE) > d) AS late_rows
  FROM o GROUP BY d
),
od AS (SELECT TRY_CAST(scrape_date AS DATE) AS d, count(*) AS n FROM (SELECT DISTINCT * FROM raw_offers) GROUP BY 1),
ok AS (SELECT TRY_CAST(scrape_date AS DATE) AS d, count(*) AS n FROM (SELECT DISTINCT scrape_date, country, name, brand FROM raw_offers) GROUP BY 1)
SELECT 'profiles' AS source, pa.d AS scrape_date, raw_rows, raw_rows - pd.n AS exact_repeats, raw_rows - pk.n AS repeated_keys,
       dropped_empty, bad_values, late_rows
FROM pa JOIN pd ON pa.d IS NOT DISTINCT FROM pd.d JOIN pk ON pa.d IS NOT DISTINCT FROM pk.d
UNION ALL
SELECT 'offers', oa.d, raw_rows, raw_rows - od.n, raw_rows - ok.n, dropped_empty, bad_values, late_rows
FROM oa JOIN od ON oa.d IS NOT DISTINCT FROM od.d JOIN ok ON oa.d IS NOT DISTINCT FROM ok.d
