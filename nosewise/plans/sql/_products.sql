-- Profiled (name, brand) pairs whose brand has a known category.
WITH p AS ({clean_profile_snapshots}),
b AS (SELECT DISTINCT brand FROM p WHERE category IS NOT NULL AND brand IS NOT NULL)
SELECT DISTINCT p.name, p.brand FROM p JOIN b ON p.brand = b.brand WHERE p.name IS NOT NULL
