-- Codes of gender and brand origin values in code-point order, with row counts.
WITH f AS ({_featured}),
v AS (SELECT 'gender' AS feature, COALESCE(gender, 'unknown') AS value FROM f
      UNION ALL SELECT 'brand_origin', COALESCE(brand_origin, 'unknown') FROM f),
c AS (SELECT feature, value, count(*) AS rows FROM v GROUP BY ALL)
SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value COLLATE "C") - 1 AS INTEGER) AS code, rows FROM c
