-- Per product: rating and votes on its first and last rated day.
WITH f AS (SELECT * FROM ({_profile_facts}) WHERE rating IS NOT NULL),
g AS (SELECT name, brand, min(scrape_date) AS first_date, max(scrape_date) AS last_date,
             arg_min({'r': rating, 'v': votes}, scrape_date) AS fr, arg_max({'r': rating, 'v': votes}, scrape_date) AS lr,
             count(DISTINCT scrape_date) AS days FROM f GROUP BY ALL)
SELECT name, brand, first_date, last_date, fr.r AS first_rating, lr.r AS last_rating,
       round_even((lr.r - fr.r) * 100.0, 0) / 100.0 AS rating_change, lr.v - fr.v AS votes_gained
FROM g WHERE days >= 2
