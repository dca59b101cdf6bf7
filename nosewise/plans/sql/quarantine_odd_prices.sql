-- Offers priced over three times, or under a third of, their product's median unit price.
WITH o AS (SELECT *, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS n, lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS b
           FROM ({clean_offer_snapshots}) WHERE price_per_ml IS NOT NULL),
m AS (SELECT *, median(price_per_ml) OVER (PARTITION BY n, b) AS median_price_per_ml FROM o)
SELECT scrape_date, country, name, brand, price_eur, bottle_size_ml, price_per_ml, median_price_per_ml, listing_url
FROM m WHERE price_per_ml > 3 * median_price_per_ml OR 3 * price_per_ml < median_price_per_ml
