-- Daily mean unit price and rows per market over the 30 days before 2026-04-26.
WITH f AS ({_price_facts})
SELECT scrape_date, country, avg(price_per_ml) AS mean_ppm, count(*) AS n
FROM f WHERE price_per_ml IS NOT NULL AND scrape_date >= DATE '2026-03-27'
GROUP BY ALL ORDER BY scrape_date
