-- Products whose first USA and UAE EUR prices differ by at least 25 percent.
WITH m AS ({merge_snapshots}),
usa AS (SELECT name, brand, arg_min(price_eur, (scrape_date, price_eur)) AS p
        FROM m WHERE price_eur IS NOT NULL AND country = 'USA' GROUP BY ALL),
uae AS (SELECT name, brand, arg_min(price_eur, (scrape_date, price_eur)) AS p
        FROM m WHERE price_eur IS NOT NULL AND country = 'UAE' GROUP BY ALL),
pairs AS (
  SELECT usa.name, usa.brand, usa.p AS price_eur_usa, uae.p AS price_eur_uae,
         round_even(abs(usa.p - uae.p) * 100.0, 0) / 100.0 AS abs_gap_eur
  FROM usa JOIN uae ON usa.name = uae.name AND usa.brand = uae.brand
),
pct AS (
  SELECT *, CASE WHEN least(price_eur_usa, price_eur_uae) <> 0
                 THEN round_even(abs_gap_eur / least(price_eur_usa, price_eur_uae) * 100.0 * 10.0, 0) / 10.0 END AS abs_gap_pct,
         CASE WHEN price_eur_usa < price_eur_uae THEN 'USA' ELSE 'UAE' END AS cheaper_in
  FROM pairs
)
SELECT name, brand, price_eur_usa, price_eur_uae, abs_gap_eur, abs_gap_pct, cheaper_in
FROM pct WHERE abs_gap_pct >= 25 ORDER BY abs_gap_pct DESC
