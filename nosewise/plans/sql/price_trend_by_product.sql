-- Daily EUR price per product and market with the change from the previous day and a 7-day mean.
WITH f AS (SELECT * FROM ({_price_facts}) WHERE price_eur IS NOT NULL),
t AS (SELECT name, brand, country, scrape_date, price_eur,
             lag(price_eur) OVER (PARTITION BY name, brand, country ORDER BY scrape_date) AS prev_price_eur,
             avg(price_eur) OVER (PARTITION BY name, brand, country ORDER BY scrape_date
                                  RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS ma7_price_eur
      FROM f)
SELECT name, brand, country, scrape_date, price_eur, prev_price_eur,
       CASE WHEN prev_price_eur IS NOT NULL AND prev_price_eur <> 0
            THEN round_even((price_eur - prev_price_eur) / prev_price_eur * 100.0 * 100.0, 0) / 100.0 END AS change_pct,
       ma7_price_eur
FROM t
