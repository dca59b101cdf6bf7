-- What becomes of every snapshot row, by stage.
WITH cp AS ({clean_profile_snapshots}),
co AS ({clean_offer_snapshots}),
prod AS ({_products}),
n AS (
  SELECT (SELECT count(*) FROM raw_profiles) AS rp, (SELECT count(*) FROM raw_offers) AS ro,
         (SELECT count(*) FROM cp) AS cp, (SELECT count(*) FROM co) AS co,
         (SELECT count(*) FROM cp SEMI JOIN prod USING (name, brand)) AS kp, (SELECT count(*) FROM co SEMI JOIN prod USING (name, brand)) AS ko,
         (SELECT count(*) FROM ({_profile_facts})) AS fp, (SELECT count(*) FROM ({_price_facts})) AS fo
)
SELECT 'clean_profiles' AS stage, rp AS rows_in, rp - cp AS dropped_empty, 0 AS unresolved, 0 AS superseded, cp AS rows_out FROM n
UNION ALL SELECT 'clean_offers', ro, ro - co, 0, 0, co FROM n
UNION ALL SELECT 'profile_facts', cp, 0, cp - kp, kp - fp, fp FROM n
UNION ALL SELECT 'price_facts', co, 0, co - ko, ko - fo, fo FROM n
