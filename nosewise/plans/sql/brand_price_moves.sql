-- Per brand and market, the listings that became dearer, cheaper or neither within 30 days.
WITH f AS (SELECT * FROM ({_price_facts}) WHERE price > 0 AND scrape_date BETWEEN DATE '2026-03-27' AND DATE '2026-04-26'),
m AS (
  SELECT name, brand, country, (arg_max(price, scrape_date) - arg_min(price, scrape_date)) / arg_min(price, scrape_date) * 100 AS move
  FROM f GROUP BY ALL HAVING count(DISTINCT scrape_date) > 1
)
SELECT brand, country, count(*) AS n_listings, count(*) FILTER (move > 0) AS n_raised, count(*) FILTER (move < 0) AS n_lowered,
       count(*) FILTER (move = 0) AS n_held, avg(move) AS mean_move_pct
FROM m GROUP BY ALL
