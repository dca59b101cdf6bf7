-- Each brand text seen in the snapshots with its origin from the lists, else designer.
WITH b AS (SELECT brand FROM raw_offers UNION SELECT brand FROM raw_profiles)
SELECT b.brand,
       CASE WHEN b.brand IS NULL THEN 'unknown' ELSE COALESCE(l.origin, 'designer') END AS brand_origin
FROM b LEFT JOIN origin_lists l ON lower(regexp_replace(b.brand, '^\s+|\s+$', '', 'g')) = l.brand
