-- All pairs of products with similar notes, the second one cheaper.
WITH t AS (
  SELECT name, brand, arg_max(concat_ws(',', top_notes, middle_notes, base_notes), scrape_date) AS t FROM ({_profile_facts}) GROUP BY ALL
),
n AS (SELECT name, brand, list_distinct(list_filter(list_transform(string_split(t, ','), lambda x: lower(trim(x))), lambda x: x <> '')) AS notes FROM t),
p AS (
  SELECT name, brand, CAST(sum(CAST(price_per_ml AS DECIMAL(30, 10))) AS DOUBLE) / count(*) AS price
  FROM ({_price_facts}) WHERE price_per_ml IS NOT NULL GROUP BY ALL
),
q AS (
  SELECT *, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS fn, lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS fb
  FROM n JOIN p USING (name, brand) WHERE len(notes) > 0
),
pairs AS (
  SELECT a.name, a.brand, b.name AS alt_name, b.brand AS alt_brand, a.price AS price_per_ml, b.price AS alt_price_per_ml,
         len(list_intersect(a.notes, b.notes)) AS both_, len(a.notes) + len(b.notes) AS all_
  FROM q a JOIN q b ON b.price < a.price AND (a.fn <> b.fn OR a.fb <> b.fb)
)
SELECT name, brand, alt_name, alt_brand, CAST(both_ AS DOUBLE) / (all_ - both_) AS similarity, price_per_ml, alt_price_per_ml,
       (price_per_ml - alt_price_per_ml) / price_per_ml * 100 AS saving_pct
FROM pairs WHERE CAST(both_ AS DOUBLE) / (all_ - both_) >= 0.3
