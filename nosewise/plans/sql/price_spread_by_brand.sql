-- The cheapest and dearest unit price of each brand and day.
SELECT brand, scrape_date, count(*) AS n_prices, min(price_per_ml) AS min_price_per_ml, max(price_per_ml) AS max_price_per_ml,
       round_even((max(price_per_ml) - min(price_per_ml)) * 10000.0, 0) / 10000.0 AS spread
FROM ({_price_facts}) WHERE price_per_ml IS NOT NULL GROUP BY brand, scrape_date
