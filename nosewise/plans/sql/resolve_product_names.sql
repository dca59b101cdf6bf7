-- Product spellings of the snapshots with their catalog entry, by exact or folded name and brand.
WITH s AS (
  SELECT 'profiles' AS source, name, brand, count(*) AS n_rows FROM raw_profiles GROUP BY ALL
  UNION ALL
  SELECT 'offers', name, brand, count(*) FROM raw_offers GROUP BY ALL
),
f AS (SELECT *, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS fn, lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS fb FROM s),
c AS (SELECT *, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS fn, lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS fb FROM perfume_catalog),
m AS (
  SELECT f.source, f.name, f.brand, f.n_rows, c.name AS catalog_name, c.brand AS catalog_brand, c.entry_no,
         CASE WHEN c.entry_no IS NULL THEN 2 WHEN c.name = f.name AND c.brand = f.brand THEN 0 ELSE 1 END AS kind
  FROM f LEFT JOIN c ON f.fn = c.fn AND f.fb = c.fb
)
SELECT source, name, brand, ['exact', 'folded', 'none'][kind + 1] AS match, catalog_name, catalog_brand, n_rows
FROM m QUALIFY row_number() OVER (PARTITION BY source, name, brand ORDER BY kind, entry_no) = 1
