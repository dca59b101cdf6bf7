-- Per merged row: years since launch and the product's signed USA-over-UAE gap of its first priced rows.
WITH f AS ({_featured}),
usa AS (SELECT name, brand, arg_min(price_eur, (scrape_date, price_eur)) AS p FROM f
        WHERE price_eur IS NOT NULL AND country = 'USA' GROUP BY ALL),
uae AS (SELECT name, brand, arg_min(price_eur, (scrape_date, price_eur)) AS p FROM f
        WHERE price_eur IS NOT NULL AND country = 'UAE' GROUP BY ALL),
pairs AS (SELECT usa.name, usa.brand, CASE WHEN uae.p > 0 THEN (usa.p - uae.p) / uae.p END AS gap
          FROM usa JOIN uae ON usa.name = uae.name AND usa.brand = uae.brand)
SELECT f.scrape_date, f.country, f.name, f.brand, f.years_on_market, pairs.gap AS usa_uae_gap_pct
FROM f LEFT JOIN pairs ON f.name = pairs.name AND f.brand = pairs.brand
