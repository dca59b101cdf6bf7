-- One search query and URL per catalog entry and market; the USA query drops sizes.
WITH q AS (
  SELECT entry_no, regexp_replace(COALESCE(search_query, brand || ' ' || name), '^\s+|\s+$', '', 'g') AS q FROM perfume_catalog
),
m AS (
  SELECT entry_no, 'USA' AS country,
         regexp_replace(regexp_replace(q, '\s*[0-9]+(?:\.[0-9]+)?\s*(?:ml|fl\s*\.?\s*oz|oz|ounce)s?\b', '', 'gi'), '^\s+|\s+$', '', 'g') AS query,
         'https://shop-us.example/s?k=' AS prefix FROM q
  UNION ALL
  SELECT entry_no, 'UAE', q, 'https://shop-ae.example/s?k=' FROM q
)
SELECT entry_no, country, query, prefix || replace(query, ' ', '+') AS url FROM m
