-- Each product's first priced USA and UAE rows, their gap and the cheaper market.
WITH m AS ({merge_snapshots}),
usa AS (SELECT name, brand, arg_min(price_eur, (scrape_date, price_eur)) AS p
        FROM m WHERE price_eur IS NOT NULL AND country = 'USA' GROUP BY ALL),
uae AS (SELECT name, brand, arg_min(price_eur, (scrape_date, price_eur)) AS p
        FROM m WHERE price_eur IS NOT NULL AND country = 'UAE' GROUP BY ALL)
SELECT usa.name, usa.brand,
       CASE WHEN usa.brand IS NULL THEN 'unknown' ELSE COALESCE(l.origin, 'designer') END AS brand_origin,
       usa.p AS price_eur_usa, uae.p AS price_eur_uae,
       CASE WHEN least(usa.p, uae.p) <> 0 THEN round_even(abs(usa.p - uae.p) / least(usa.p, uae.p) * 100.0 * 10.0, 0) / 10.0 END AS gap_pct,
       CASE WHEN usa.p < uae.p THEN 'USA' ELSE 'UAE' END AS cheaper_in
FROM usa JOIN uae ON usa.name = uae.name AND usa.brand = uae.brand
LEFT JOIN origin_lists l ON lower(regexp_replace(usa.brand, '^\s+|\s+$', '', 'g')) = l.brand
