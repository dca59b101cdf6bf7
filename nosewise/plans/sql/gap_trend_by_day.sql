-- Same-day USA versus UAE EUR price gap per product.
WITH f AS (SELECT * FROM ({_price_facts}) WHERE price_eur IS NOT NULL),
g AS (SELECT name, brand, scrape_date, max(price_eur) FILTER (WHERE country = 'USA') AS price_eur_usa,
             max(price_eur) FILTER (WHERE country = 'UAE') AS price_eur_uae FROM f GROUP BY ALL)
SELECT name, brand, scrape_date, price_eur_usa, price_eur_uae,
       CASE WHEN price_eur_uae <> 0 THEN round_even((price_eur_usa - price_eur_uae) / price_eur_uae * 100.0 * 10.0, 0) / 10.0 END AS gap_pct,
       CASE WHEN price_eur_usa < price_eur_uae THEN 'USA' ELSE 'UAE' END AS cheaper_in
FROM g WHERE price_eur_usa IS NOT NULL AND price_eur_uae IS NOT NULL
