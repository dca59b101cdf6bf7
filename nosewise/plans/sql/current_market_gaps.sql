-- Each product's latest EUR price in both markets, and their gap.
WITH m AS (SELECT * FROM ({merge_snapshots}) WHERE price_eur IS NOT NULL),
l AS (SELECT name, brand, country, price_eur AS p, scrape_date AS d FROM m
      QUALIFY row_number() OVER (PARTITION BY name, brand, country ORDER BY scrape_date DESC NULLS LAST, price_eur) = 1)
SELECT u.name, u.brand, u.p AS price_eur_usa, u.d AS date_usa, a.p AS price_eur_uae, a.d AS date_uae,
       CASE WHEN least(u.p, a.p) <> 0 THEN round_even(abs(u.p - a.p) / least(u.p, a.p) * 100.0 * 10.0, 0) / 10.0 END AS gap_pct,
       CASE WHEN u.p < a.p THEN 'USA' ELSE 'UAE' END AS cheaper_in
FROM l u JOIN l a ON u.name = a.name AND u.brand = a.brand AND u.country = 'USA' AND a.country = 'UAE'
