-- Search queries whose USA form states known bottle sizes in ounces.
WITH q AS (
  SELECT entry_no, regexp_replace(COALESCE(search_query, brand || ' ' || name), '^\s+|\s+$', '', 'g') AS q FROM perfume_catalog
),
s AS (
  SELECT *, regexp_extract(q, '([0-9]+)\s*ml', 1, 'i') AS ml,
         MAP {'30': '1 oz', '50': '1.7 oz', '60': '2 oz', '100': '3.4 oz', '125': '4.2 oz', '150': '5 oz', '200': '6.7 oz'}[ml] AS oz FROM q
),
m AS (
  SELECT entry_no, 'USA' AS country, 'https://shop-us.example/s?k=' AS prefix,
         CASE WHEN oz IS NULL THEN q ELSE regexp_replace(q, '(^|[^0-9])' || ml || '\s*ml', '\1' || oz, 'gi') END AS query FROM s
  UNION ALL
  SELECT entry_no, 'UAE', 'https://shop-ae.example/s?k=', q FROM q
)
SELECT entry_no, country, query, prefix || replace(query, ' ', '+') AS url FROM m
