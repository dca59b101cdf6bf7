-- The catalog with each entry's 1-based position by entry_no.
SELECT entry_no, row_number() OVER (ORDER BY entry_no) AS position, name, brand, category, profile_url,
       search_query, bottle_ml, size_ml, size, size_alternatives, size_strict
FROM perfume_catalog
